"""Topic sources: Spark's Kafka source, or topic records landed as Parquet
files with the envelope schema (one folder per topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.schemas import ENVELOPE


def topic_stream(
    spark: SparkSession,
    topic: str,
    landing_dir: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream of envelope rows.

    With bootstrap_servers, Kafka is read from `starting_offsets`
    (`earliest`, `latest` or a JSON offset map) with an optional rate limit.
    Otherwise the landed files of `landing_dir` are read oldest first; the
    checkpoint of the consuming query records which files it has processed.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(landing_dir)

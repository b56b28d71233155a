"""Topic sinks: keyless records to Kafka, or landed as envelope Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_records(df: DataFrame, value_col: str = "value", topic: str | None = None) -> DataFrame:
    """Shape rows as keyless topic records (key null, value bytes)."""
    value = F.col(value_col)
    if dict(df.dtypes)[value_col] == "string":
        value = F.encode(value, "UTF-8")
    cols = [F.lit(None).cast("binary").alias("key"), value.alias("value")]
    if topic:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Batch write of records to Kafka (at-least-once)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def kafka_stream_writer(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, name: str):
    """Streaming writer of records to Kafka; the checkpoint makes a restart
    resume after the last relayed input."""
    return (
        df.writeStream.format("kafka")
        .queryName(name)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )

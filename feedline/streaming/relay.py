"""The raw relay as a stream: every landed frame's data becomes one keyless
record of the change topic, nothing parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.plans.captures import raw_relay_records
from feedline.schemas import CHANGE_TOPIC
from feedline.sinks.topics import kafka_stream_writer


def start_relay(
    frames: DataFrame,
    checkpoint: str,
    topic: str = CHANGE_TOPIC,
    bootstrap_servers: str | None = None,
    landing_dir: str | None = None,
    name: str = "raw_relay",
    available_now: bool = True,
) -> StreamingQuery:
    """Relay frames to Kafka (bootstrap_servers) or land them as topic
    records (landing_dir). Delivery is at-least-once; the checkpoint makes a
    restart resume after the last relayed input file."""
    records = raw_relay_records(frames, topic).select(F.lit(None).cast("binary").alias("key"), "value", "topic")
    if bootstrap_servers:
        writer = kafka_stream_writer(records.drop("topic"), bootstrap_servers, topic, checkpoint, name)
    else:
        writer = (
            records.writeStream.format("parquet").queryName(name)
            .option("path", landing_dir).option("checkpointLocation", checkpoint)
        )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()

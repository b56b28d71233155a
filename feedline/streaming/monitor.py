"""The per-minute site monitor as a stream with a bounded lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.changes import valid_changes
from feedline.plans.reports import minute_counts


def minute_counts_watermarked(records: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Changes per site and one-minute event-time window. A window is
    emitted once the watermark (latest event time minus `lateness`) passes
    its end; events arriving after that are dropped. Re-deliveries within
    the allowance are counted once."""
    events = valid_changes(records).where(F.col("change_timestamp").isNotNull())
    events = events.withColumn("event_time", F.col("change_timestamp")).withWatermark("event_time", lateness)
    once = events.dropDuplicatesWithinWatermark(["meta_id"])
    return minute_counts(once)

"""New-page jobs over the change topic: compact rows, rejects, daily counts
and the publisher's batches per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.payload import utf8_text, with_parsed_object
from feedline.operators.changes import first_deliveries
from feedline.operators.new_pages import compact_pages
from feedline.operators.sequence import batch_columns, running_position
from feedline.schemas import COMPACT_COLUMNS, RAW_CHANGE

# Offsets per numbering bucket: bounds the rows any one task numbers.
OFFSETS_PER_BUCKET = 1 << 16


def _topic_payloads(records: DataFrame) -> DataFrame:
    df = records.select("partition", "offset", F.col("timestamp").alias("arrived_at"), "value")
    return with_parsed_object(df, utf8_text(F.col("value")), RAW_CHANGE, drop=("value",))


def new_pages_from_topic(records: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Compact new-page rows from the change topic, one per kept record,
    keyed by (partition, offset); repeated deliveries stay."""
    pages = compact_pages(_topic_payloads(records).drop("arrived_at"), namespaces)
    return pages.select("partition", "offset", *COMPACT_COLUMNS)


def new_pages_by_site_day(records: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Pages created per site, UTC day and user type; each (domain, id) once."""
    pages = compact_pages(_topic_payloads(records), namespaces)
    pages = pages.withColumnRenamed("arrived_at", "timestamp_arrival")
    first = first_deliveries(pages, ["domain", "id"], ["timestamp_arrival", "partition", "offset"])
    return (
        first.withColumn("day", F.to_date(F.substring("timestamp", 1, 10)))
        .groupBy("domain", "day", "user_type")
        .agg(F.count_distinct("id").alias("pages"), F.sum("new_length").alias("total_new_length"))
    )


def topic_new_page_batches(records: DataFrame, namespaces: DataFrame, size: int = 10) -> DataFrame:
    """Kept new pages numbered per topic partition in offset order and cut
    into batches of `size`; only a partition's last batch may be short."""
    pages = new_pages_from_topic(records, namespaces)
    numbered = running_position(
        pages, ["offset"], F.floor(F.col("offset") / OFFSETS_PER_BUCKET), group=["partition"]
    )
    return numbered.select("partition", *batch_columns(F.col("n"), size), *COMPACT_COLUMNS)

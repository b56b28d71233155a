"""Change-topic records: decode, flatten to the 32 archive columns, keep the
usable ones and drop re-deliveries.

Every job over the change topic starts here, so the payload is parsed once by
Spark's JSON reader into a typed struct and every later step is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.payload import utf8_text, with_parsed_object
from feedline.functions.times import event_time, utc_date
from feedline.schemas import ARCHIVE_COLUMNS, RAW_CHANGE

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# First delivery of an event: earliest broker time, then partition, then offset.
DELIVERY_ORDER = ["timestamp", "partition", "offset"]


def decode_payload(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `payload`: the value as a typed change struct, null unless the
    bytes are UTF-8 text holding one strict JSON object.

    Each value is parsed exactly once (see with_parsed_object).
    """
    return with_parsed_object(records, utf8_text(F.col(value_col)), RAW_CHANGE)


def _payload_columns(p: Column) -> list[Column]:
    ts = event_time(p["timestamp"])
    return [
        p["$schema"].alias("schema"),
        p["bot"].alias("bot"),
        p["comment"].alias("comment"),
        p["id"].alias("id"),
        p["length"]["new"].alias("length_new"),
        p["length"]["old"].alias("length_old"),
        p["minor"].alias("minor"),
        p["namespace"].alias("namespace"),
        p["parsedcomment"].alias("parsedcomment"),
        p["patrolled"].alias("patrolled"),
        p["revision"]["new"].alias("revision_new"),
        p["revision"]["old"].alias("revision_old"),
        p["server_name"].alias("server_name"),
        p["server_script_path"].alias("server_script_path"),
        p["server_url"].alias("server_url"),
        ts.alias("change_timestamp"),
        utc_date(ts).alias("change_timestamp_date"),
        p["title"].alias("title"),
        p["type"].alias("type"),
        p["user"].alias("user"),
        p["wiki"].alias("wiki"),
        p["meta"]["domain"].alias("meta_domain"),
        p["meta"]["dt"].alias("meta_dt"),
        p["meta"]["id"].alias("meta_id"),
        p["meta"]["offset"].alias("meta_offset"),
        p["meta"]["partition"].alias("meta_partition"),
        p["meta"]["request_id"].alias("meta_request_id"),
        p["meta"]["stream"].alias("meta_stream"),
        p["meta"]["topic"].alias("meta_topic"),
        p["meta"]["uri"].alias("meta_uri"),
    ]


def archive_rows(records: DataFrame) -> DataFrame:
    """Envelope records → the 32 archive columns, one row per record.

    Nothing is filtered: a record without a usable payload keeps its envelope
    columns and has every payload column null.
    """
    decoded = decode_payload(records)
    p = F.col("payload")
    cols = [F.col("key").cast("string").alias("event_key"), F.col("topic").alias("event_topic")]
    return decoded.select(*cols, *_payload_columns(p)).select(*ARCHIVE_COLUMNS)


def with_meta_id(records: DataFrame, keep_unusable: bool = True) -> DataFrame:
    """Topic records and their event id, null where the value is no JSON object
    (such records go without keep_unusable) or has none."""
    decoded = decode_payload(records.select(*ENVELOPE_COLUMNS))
    if not keep_unusable:
        decoded = decoded.where(F.col("payload").isNotNull())
    return decoded.select(*ENVELOPE_COLUMNS, F.col("payload.meta.id").alias("meta_id"))


def valid_changes(records: DataFrame) -> DataFrame:
    """Records whose payload is one JSON object, flattened.

    Columns: partition, offset, timestamp (broker arrival time), value, the
    payload columns of the archive, `domain` (= meta_domain), log_type and
    log_action.
    """
    decoded = decode_payload(records).where(F.col("payload").isNotNull())
    p = F.col("payload")
    return decoded.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        *_payload_columns(p),
        p["meta"]["domain"].alias("domain"),
        p["log_type"].alias("log_type"),
        p["log_action"].alias("log_action"),
    )


def first_deliveries(df: DataFrame, key: str | list[str], order: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the first by `order` (default: delivery order).

    `row_number() == 1` lets Spark cut each group to one row before the
    shuffle (a partial window group limit), so only candidates move.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*(order or DELIVERY_ORDER))
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def distinct_changes(records: DataFrame) -> DataFrame:
    """Valid changes counted once per event: rows without meta.id are dropped
    and re-deliveries of a meta.id are skipped, keeping the first delivery."""
    valid = valid_changes(records).where(F.col("meta_id").isNotNull())
    return first_deliveries(valid, "meta_id")


def timed_changes(records: DataFrame) -> DataFrame:
    """Distinct changes that have an event time, with `event_time` and `day`."""
    return (
        distinct_changes(records)
        .where(F.col("change_timestamp").isNotNull())
        .withColumn("event_time", F.col("change_timestamp"))
        .withColumn("day", F.col("change_timestamp_date"))
    )

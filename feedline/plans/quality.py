"""Data-quality jobs over the change topic: unusable records, re-deliveries,
late arrivals, namespace coverage, schema drift and the site dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.payload import json_value, utf8_text
from feedline.functions.times import seconds_between
from feedline.operators.changes import valid_changes
from feedline.operators.lookup import name_namespaces, namespace_dimension
from feedline.schemas import DECLARED_FIELDS, DECLARED_META_FIELDS


def change_record_quality(records: DataFrame) -> DataFrame:
    """Records whose value yields no JSON object, with the first failing reason."""
    value = F.col("value")
    text = utf8_text(value)
    parsed = json_value(text)
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(text.isNull(), F.lit("not_utf8"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object"))
    )
    return records.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def change_dedup(records: DataFrame) -> DataFrame:
    """One row per meta.id: its first delivery and how many copies arrived."""
    df = valid_changes(records).where(F.col("meta_id").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    agg = df.groupBy("meta_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select("meta_id", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies")


def late_changes(records: DataFrame, lag_seconds: int = 60) -> DataFrame:
    """Records that reached the topic more than lag_seconds after their event time."""
    df = valid_changes(records).where(F.col("change_timestamp").isNotNull())
    delay = seconds_between(F.col("timestamp"), F.col("change_timestamp"))
    return df.where(delay > lag_seconds).select(
        "partition", "offset", "meta_id", "change_timestamp",
        F.col("timestamp").alias("arrived_at"), F.floor(delay).cast("long").alias("delay_seconds"),
    )


def namespace_lookup(records: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Each usable record's namespace code and its name (`unknown` if unlisted)."""
    df = valid_changes(records).select("partition", "offset", "namespace")
    return name_namespaces(df, "namespace", namespaces)


def unknown_namespaces(records: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Namespace codes seen in changes but missing from the dimension."""
    dim = namespace_dimension(namespaces).select(F.col("code").alias("namespace"))
    df = valid_changes(records).select("namespace", "domain")
    missing = df.join(dim, "namespace", "left_anti")
    return missing.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("domain").alias("sites")
    )


def undeclared_fields(records: DataFrame) -> DataFrame:
    """Payload fields the archive schema does not declare, per change type."""
    df = valid_changes(records)
    text = F.col("value").cast("string")
    meta = F.get_json_object(text, "$.meta")
    meta_keys = F.when(meta.rlike(r"^[ \t\r\n]*\{"), F.json_object_keys(meta))
    top = F.filter(F.json_object_keys(text), lambda k: ~k.isin(*DECLARED_FIELDS))
    nested = F.transform(
        F.filter(F.coalesce(meta_keys, F.array().cast("array<string>")), lambda k: ~k.isin(*DECLARED_META_FIELDS)),
        lambda k: F.concat(F.lit("meta."), k),
    )
    fields = F.array_distinct(F.concat(top, nested))
    exploded = df.select("type", "meta_id", F.explode(fields).alias("field"))
    return exploded.groupBy("type", "field").agg(
        F.count(F.lit(1)).alias("records"), F.min("meta_id").alias("example_meta_id")
    )


def site_dimension(records: DataFrame) -> DataFrame:
    """Each site's most frequent URL, wiki code and script path, with
    conflicting variants and name mismatches counted."""
    df = valid_changes(records).where(F.col("domain").isNotNull())
    mismatch = F.col("server_name").isNotNull() & (F.col("server_name") != F.col("domain"))
    return df.groupBy("domain").agg(
        F.mode("server_url", deterministic=True).alias("server_url"),
        F.mode("wiki", deterministic=True).alias("wiki"),
        F.mode("server_script_path", deterministic=True).alias("server_script_path"),
        F.count_distinct("server_url", "wiki", "server_script_path", "server_name").alias("variants"),
        F.count(F.when(mismatch, F.lit(1))).alias("name_mismatch"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


# Reference SQL (DuckDB dialect) for the record-quality job.
CHANGE_RECORD_QUALITY_SQL = """
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN try(decode(value)) IS NULL THEN 'not_utf8'
      WHEN NOT coalesce(json_valid(decode(value)), false) OR trim(decode(value)) = '' THEN 'not_json'
      WHEN json_type(decode(value)::JSON) <> 'OBJECT' THEN 'not_object'
    END AS reason
  FROM change_records
) WHERE reason IS NOT NULL
"""

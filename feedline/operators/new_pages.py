"""Page creations cut to the compact 8-field form, with reasons for rejects.

A payload is judged once and gets one outcome:
`unparsable` (not one strict JSON object), `filtered` (type is not exactly
`new`), `missing_id`, `missing_domain`, `missing_bot`, `bad_dt` (first that
applies), or `accepted`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.times import strict_dt_text
from feedline.operators.lookup import name_namespaces

ACCEPTED = "accepted"
FILTERED = "filtered"
UNPARSABLE = "unparsable"


def is_new(p: Column) -> Column:
    return F.coalesce(p["type"] == F.lit("new"), F.lit(False))


def reject_reason(p: Column) -> Column:
    """Why a page creation cannot be published, or null."""
    return (
        F.when(p["id"].isNull(), F.lit("missing_id"))
        .when(p["meta"]["domain"].isNull(), F.lit("missing_domain"))
        .when(p["bot"].isNull(), F.lit("missing_bot"))
        .when(strict_dt_text(p["meta"]["dt"]).isNull(), F.lit("bad_dt"))
    )


def outcome(p: Column) -> Column:
    """The single outcome of a payload (null payload = unparsable)."""
    return (
        F.when(p.isNull(), F.lit(UNPARSABLE))
        .when(~is_new(p), F.lit(FILTERED))
        .otherwise(F.coalesce(reject_reason(p), F.lit(ACCEPTED)))
    )


def user_type(bot: Column) -> Column:
    """True → `bot`, false → `human`; null stays null."""
    return F.when(bot, F.lit("bot")).when(~bot, F.lit("human"))


def with_outcome(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    return df.withColumn("outcome", outcome(F.col(payload_col)))


def compact_pages(df: DataFrame, namespaces: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Accepted page creations → the input's other columns plus the 8
    compact fields (payload dropped)."""
    p = F.col(payload_col)
    accepted = with_outcome(df, payload_col).where(F.col("outcome") == ACCEPTED).drop("outcome")
    shaped = accepted.select(
        "*",
        p["id"].alias("_c_id"),
        p["meta"]["domain"].alias("_c_domain"),
        p["namespace"].alias("_c_code"),
        p["title"].alias("_c_title"),
        strict_dt_text(p["meta"]["dt"]).alias("_c_timestamp"),
        p["user"].alias("_c_user_name"),
        user_type(p["bot"]).alias("_c_user_type"),
        p["length"]["new"].alias("_c_new_length"),
    ).drop(payload_col)
    named = name_namespaces(shaped, "_c_code", namespaces, out="_c_namespace")
    keep = [c for c in shaped.columns if not c.startswith("_c_")]
    return named.select(
        *keep,
        F.col("_c_id").alias("id"),
        F.col("_c_domain").alias("domain"),
        F.col("_c_namespace").alias("namespace"),
        F.col("_c_title").alias("title"),
        F.col("_c_timestamp").alias("timestamp"),
        F.col("_c_user_name").alias("user_name"),
        F.col("_c_user_type").alias("user_type"),
        F.col("_c_new_length").alias("new_length"),
    )

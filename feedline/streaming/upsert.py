"""Keyed tables kept current by a stream: each micro-batch is reduced to
per-key partial rows and merged into the rows of the same buckets.

Version `v=<batch id>` of a table is computed from the version before it and
the micro-batch only, so a replayed micro-batch leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions.times import utc_trunc
from feedline.functions.users import is_anonymous
from feedline.operators.changes import valid_changes
from feedline.sinks.buckets import BucketedTable


class UpsertedTable(BucketedTable):
    """foreachBatch target: partial(batch) merged into the table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: list[str],
        partial: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root, schema, keys)
        self.partial = partial
        self.merge = merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.replace(self.partial(batch), lambda old, new: self.merge(old.unionByName(new)), batch_id)


# Page current state ---------------------------------------------------------

PAGE_STATE = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("revision", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("last_user", T.StringType()),
        T.StructField("last_change", T.TimestampType()),
        T.StructField("changes", T.LongType()),
        T.StructField("created_seen", T.BooleanType()),
        T.StructField(
            "_order",
            T.StructType(
                [
                    T.StructField("revision_new", T.LongType()),
                    T.StructField("timestamp", T.TimestampType()),
                    T.StructField("partition", T.IntegerType()),
                    T.StructField("offset", T.LongType()),
                ]
            ),
        ),
    ]
)


def _page_rows(events: DataFrame) -> DataFrame:
    df = events.where(
        F.col("type").isin("edit", "new")
        & F.col("domain").isNotNull()
        & F.col("title").isNotNull()
        & F.col("revision_new").isNotNull()
    )
    return df.select(
        "domain", "title", F.col("revision_new").alias("revision"), F.col("length_new").alias("length"),
        F.col("user").alias("last_user"), F.col("change_timestamp").alias("last_change"),
        F.lit(1).cast("long").alias("changes"), (F.col("type") == "new").alias("created_seen"),
        F.struct("revision_new", "timestamp", "partition", "offset").alias("_order"),
    )


def merge_page_state(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("revision", "length", "last_user", "last_change", "_order"), F.col("_order"))
    agg = rows.groupBy("domain", "title").agg(
        latest.alias("_l"), F.sum("changes").alias("changes"), F.max("created_seen").alias("created_seen")
    )
    return agg.select(
        "domain", "title", "_l.revision", "_l.length", "_l.last_user", "_l.last_change",
        F.col("changes").cast("long").alias("changes"), "created_seen", "_l._order",
    )


def page_state_table(spark: SparkSession, root: str) -> UpsertedTable:
    """Current state per page, fed by de-duplicated change records."""
    return UpsertedTable(spark, root, PAGE_STATE, ["domain", "title"], lambda b: _page_rows(valid_changes(b)), merge_page_state)


# First sightings ------------------------------------------------------------

FIRST_SEEN = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("first_domain", T.StringType()),
        T.StructField("first_type", T.StringType()),
        T.StructField("first_meta_id", T.StringType()),
        T.StructField(
            "_order",
            T.StructType(
                [
                    T.StructField("untimed", T.BooleanType()),
                    T.StructField("change_timestamp", T.TimestampType()),
                    T.StructField("timestamp", T.TimestampType()),
                    T.StructField("partition", T.IntegerType()),
                    T.StructField("offset", T.LongType()),
                ]
            ),
        ),
    ]
)


def _first_rows(events: DataFrame) -> DataFrame:
    df = events.where(F.col("user").isNotNull() & F.col("meta_id").isNotNull())
    order = F.struct(
        F.col("change_timestamp").isNull().alias("untimed"), "change_timestamp", "timestamp", "partition", "offset"
    )
    return df.select(
        "user", F.col("change_timestamp").alias("first_seen"), F.col("domain").alias("first_domain"),
        F.col("type").alias("first_type"), F.col("meta_id").alias("first_meta_id"), order.alias("_order"),
    )


def merge_first_seen(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("first_seen", "first_domain", "first_type", "first_meta_id", "_order"), F.col("_order"))
    return rows.groupBy("user").agg(first.alias("_f")).select("user", "_f.*")


def first_seen_table(spark: SparkSession, root: str) -> UpsertedTable:
    return UpsertedTable(spark, root, FIRST_SEEN, ["user"], lambda b: _first_rows(valid_changes(b)), merge_first_seen)


# Per-minute site counts -----------------------------------------------------

MINUTE_COUNTS = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("changes", T.LongType()),
        T.StructField("bot_changes", T.LongType()),
        T.StructField("anon_changes", T.LongType()),
    ]
)


def _minute_rows(events: DataFrame) -> DataFrame:
    df = events.where(F.col("meta_id").isNotNull() & F.col("change_timestamp").isNotNull())
    start = utc_trunc(F.col("change_timestamp"), 60)
    return df.groupBy("domain", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("bot"), 1)).alias("bot_changes"),
        F.count(F.when(is_anonymous(F.col("user")), 1)).alias("anon_changes"),
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))


def merge_minute_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("domain", "window_start", "window_end").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["changes", "bot_changes", "anon_changes"]]
    )


def minute_counts_table(spark: SparkSession, root: str) -> UpsertedTable:
    """Per-minute site counts that stay open for late events of any age."""
    return UpsertedTable(spark, root, MINUTE_COUNTS, ["domain", "window_start"], lambda b: _minute_rows(valid_changes(b)), merge_minute_counts)

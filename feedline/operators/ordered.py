"""Order-dependent steps (previous value, last value so far) over keys that
may be very hot, without sending one key's rows to one task.

Rows are split by (key, bucket) where the bucket follows the order (an hour of
event time, a range of offsets). Each bucket is scanned on its own; what a
bucket needs from earlier buckets comes from a small per-bucket summary
table, scanned per key, and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_value_before(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    value: Column,
    out: str,
    include_current: bool = False,
) -> DataFrame:
    """Add `out` = the last non-null `value` among earlier rows (and the
    current row when include_current) of the same group in `order`.

    `bucket` must be monotone in `order` within a group.
    """
    df = df.withColumn("_bk", bucket).withColumn("_val", value)
    end = 0 if include_current else -1
    within = Window.partitionBy(*group, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = F.last("_val", ignorenulls=True).over(within)
    # One row per bucket: max_by skips null orderings, so a bucket whose
    # values are all null still appears, with a null last value.
    last_order = F.when(F.col("_val").isNotNull(), F.struct(*order))
    buckets = df.groupBy(*group, "_bk").agg(F.max_by("_val", last_order).alias("_bucket_last"))
    earlier = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*group, "_bk", F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = df.withColumn("_local", local).join(carried, [*group, "_bk"])
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_bk", "_val", "_local", "_carry"
    )


def sessionize(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, bucket_seconds: int = 3600, out: str = "session_start"
) -> DataFrame:
    """Add `out`: the start time of the row's session, where a session is a
    run of a key's rows with no gap longer than gap_seconds."""
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000))
    with_prev = last_value_before(df, [key], [time_col], bucket, F.col(time_col), "_prev_time")
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("_prev_time"))
    starts = F.when(F.col("_prev_time").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col(time_col))
    marked = with_prev.withColumn("_start", starts)
    return last_value_before(marked, [key], [time_col], bucket, F.col("_start"), out, include_current=True).drop(
        "_prev_time", "_start"
    )

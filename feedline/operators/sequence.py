"""Dense positions in a total order without sending every row to one task.

Rows are cut into buckets of bounded size along the order. Bucket totals (one
row per bucket) are summed into bucket start positions, joined back, and each
bucket numbers its own rows. The result equals a global `row_number`, but the
only unpartitioned step runs over the small table of bucket totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_position(
    df: DataFrame,
    order: list[str | Column],
    bucket: Column,
    group: list[str] | None = None,
    weight: Column | None = None,
    out: str = "n",
) -> DataFrame:
    """Add `out` = sum of `weight` (default 1) over the rows before this one
    in `order` within `group`, i.e. a 0-based position.

    `bucket` must be monotone in `order` within the group and should hold a
    bounded number of rows (e.g. the order key divided by a constant).
    """
    group = group or []
    w = weight if weight is not None else F.lit(1)
    df = df.withColumn("_bucket", bucket).withColumn("_w", w.cast("long"))
    totals = df.groupBy(*group, "_bucket").agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_bucket", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_bs"))
    joined = df.join(starts, [*group, "_bucket"])
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pos = F.col("_bs") + F.coalesce(F.sum("_w").over(inner), F.lit(0))
    return joined.withColumn(out, pos.cast("long")).drop("_bucket", "_w", "_bs")


def batch_columns(n: Column, size: int = 10) -> list[Column]:
    """batch_no = n div size, pos = n mod size."""
    return [F.floor(n / size).cast("long").alias("batch_no"), (n % size).cast("int").alias("pos")]

"""Joining intervals that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_SECONDS = 3600


def overlapping_pairs(intervals: DataFrame, group: list[str], start: str, end: str, pair: Column, bin_seconds: int = BIN_SECONDS) -> DataFrame:
    """Pairs of intervals (structs `a` and `b`) of the same group that share a
    moment and for which `pair` holds; each pair comes in both orders.

    Intervals are cut into bins of time, so that only those of one bin meet. A
    pair that shares several bins is reported in the first of them.
    """

    def bin_of(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (bin_seconds * 1_000_000))

    held = intervals.select(F.struct("*").alias("i"))
    bins = F.explode(F.sequence(bin_of(F.col(f"i.{start}")), bin_of(F.col(f"i.{end}")))).alias("bin")
    binned = held.select(*[F.col(f"i.{c}").alias(f"_{c}") for c in group], bins, "i")
    keys = [*[f"_{c}" for c in group], "bin"]
    met = binned.withColumnRenamed("i", "a").join(binned.withColumnRenamed("i", "b"), keys)
    overlap = (F.col(f"a.{start}") <= F.col(f"b.{end}")) & (F.col(f"b.{start}") <= F.col(f"a.{end}"))
    first = F.col("bin") == bin_of(F.greatest(f"a.{start}", f"b.{start}"))
    return met.where(overlap & first & pair).select("a", "b")

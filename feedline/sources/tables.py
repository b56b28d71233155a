"""Reading the landed tables of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, balance: bool = True) -> DataFrame:
    """One landed table, `<folder>/<name>.parquet`.

    A table landed as a few large row groups reads in as few tasks, which
    would leave most cores idle while payloads are parsed. With `balance`,
    such an input is spread round-robin over the default parallelism; an
    input that already has that many splits (any large table) is left as it
    is, so no extra shuffle is added at scale. Filters and column pruning
    still reach the Parquet scan below the spread.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if balance:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df

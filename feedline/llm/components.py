"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sinks.workspace import staged


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return row[0], row[1] or 0


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root): root is the smallest node that `node` reaches.

    Only nodes that have an edge to another node appear. Null ends, loops and
    repeated edges are ignored. Alternates large-star and small-star steps, so
    the number of rounds grows with the logarithm of the component size, not
    with its diameter. Each round is written to the shared checkpoint folder,
    which ends its lineage; only a count and a checksum reach the driver.
    """
    u, v = F.col(a).cast("long"), F.col(b).cast("long")
    graph = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"), (u != v).alias("_apart"))
    graph = staged(graph.where("_apart").select("u", "v").distinct(), "components")
    before = _signature(graph)
    while before[0]:
        both = graph.union(graph.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        graph = staged(moved.union(lowest).distinct(), "components")
        after = _signature(graph)
        if after == before:
            break
        before = after
    stars = graph.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(graph.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

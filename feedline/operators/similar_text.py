"""Pairs of names that a few typing errors turn into one another."""

from __future__ import annotations

from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CELL = 20_000  # names of one group and length that are compared in one task


def segments(length: int, errors: int) -> list[tuple[int, int]]:
    """(begin, size) of the errors + 1 segments of a name; the last may be one longer."""
    size, longer = length // (errors + 1), errors + 1 - length % (errors + 1)
    return [(i * size + max(0, i - longer), size + (i >= longer)) for i in range(errors + 1)]


def sharing_segments(long: list[tuple[int, str]], others: list[tuple[int, int, str]], part: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the names in `long` (cell, name) and in `others` (cell, length
    of the longer name, name) that share a segment close to its place."""
    index, cuts = defaultdict(list), {}
    for a, (cell, name) in enumerate(long):
        cut = cuts.setdefault(len(name), segments(len(name), len(name) // part))
        for i, (begin, size) in enumerate(cut):
            index[cell, i, name[begin : begin + size]].append(a)
    left, right = array("q"), array("q")
    for b, (cell, length, name) in enumerate(others):
        if length not in cuts:
            continue
        met, errors, less = set(), length // part, length - len(name)
        for i, (begin, size) in enumerate(cuts[length]):
            first = max(0, begin - i, begin - less - (errors - i))
            last = min(len(name) - size, begin + i, begin - less + (errors - i))
            for at in range(first, last + 1):
                met.update(index.get((cell, i, name[at : at + size]), ()))
        found = [a for a in met if less or long[a][1] < name]
        left.extend(found)
        right.extend([b] * len(found))
    return np.array(left, np.int64), np.array(right, np.int64)


def similar_pairs(names: DataFrame, group: list[str], name: str, part: int = 10) -> DataFrame:
    """Pairs (structs `a` and `b`, and their `distance`) of different rows of a
    group whose names are at most a part-th of the longer name's length apart.

    Distance counts single characters put in, taken out or replaced. Each pair
    comes once. Rows must be distinct.

    A name that may be d errors away is cut into d + 1 segments. One of them is
    whole in the other name, close to its place: with i segments before it, it
    moved by at most i from the left, and by at most d - i from the right. So
    only names that share a segment are compared.

    Names travel once for each length that the longer name may have, not once
    a segment. Where a group has many names of a length, they are dealt out.
    """
    rows = names.select(*group, F.struct(*names.columns).alias("row"), F.col(name).alias("_name"))
    known = rows.select(*group, "_name", F.char_length("_name").alias("_length")).distinct()
    lengths = known.groupBy(*group, F.col("_length").alias("_long")).agg(F.count(F.lit(1)).alias("_count"))
    many = F.broadcast(lengths.where(F.col("_count") > CELL).withColumn("_deals", F.ceil(F.col("_count") / CELL)).drop("_count"))
    buckets = max(1, known.count() // CELL * 4)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        deals = df.join(many, [*group, "_long"], "left").withColumn("_deals", F.coalesce("_deals", F.lit(1).cast("long")))
        placed = deals.withColumn(own, F.pmod(F.xxhash64("_name"), "_deals")).withColumn(other, F.explode(F.expr("sequence(0L, _deals - 1)")))
        cell = placed.withColumn("_cell", F.xxhash64(*group, F.col("_long").cast("int"), "_one", "_two"))
        return cell.withColumn("_bucket", F.pmod("_cell", F.lit(buckets)))

    reach = F.expr(f"sequence(_length, int(_length + _length div {part - 1} + 1))")
    others = known.withColumn("_long", F.explode(reach)).where(f"_long >= {part} and _long - _length <= _long div {part}")
    kept = dealt(known.where(f"_length >= {part}").withColumn("_long", F.col("_length")), "_one", "_two").select(F.col("_bucket").alias("_bucket"), F.col("_cell").alias("_cell"), *group, F.col("_name").alias("_a"))
    sought = dealt(others, "_two", "_one").select(F.col("_bucket").alias("_bucket"), F.col("_cell").alias("_cell"), "_long", F.col("_name").alias("_b"))

    def compared(long: pa.Table, short: pa.Table) -> pa.Table:
        a, b = sharing_segments(
            [*zip(*(long[c].to_pylist() for c in ("_cell", "_a")), strict=True)],
            [*zip(*(short[c].to_pylist() for c in ("_cell", "_long", "_b")), strict=True)], part,
        )
        return pa.table([*(long[c].take(pa.array(a)) for c in (*group, "_a")), short["_b"].take(pa.array(b))], [*group, "_a", "_b"])

    schema = StructType([*(names.schema[c] for c in group), StructField("_a", StringType()), StructField("_b", StringType())])
    met = kept.repartition(buckets, "_bucket").groupBy("_bucket").cogroup(sought.repartition(buckets, "_bucket").groupBy("_bucket")).applyInArrow(compared, schema)
    distance = F.expr(f"levenshtein(_a, _b, int(char_length(_a) div {part}))")  # -1 if it is more
    near = met.withColumn("distance", distance).where("distance >= 0").distinct()

    one = rows.select(*group, F.col("row").alias("a"), F.col("_name").alias("_a"))
    other = rows.select(*group, F.col("row").alias("b"), F.col("_name").alias("_b"))
    equal = one.select(*group, "a", F.col("_a").alias("_b"), F.lit(0).alias("distance"))
    pairs = near.join(one, [*group, "_a"]).select(*group, "a", "_b", "distance").union(equal).join(other, [*group, "_b"])
    return pairs.where((F.col("distance") > 0) | (F.col("a") < F.col("b"))).select("a", "b", "distance")

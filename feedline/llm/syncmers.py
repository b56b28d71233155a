"""Document fingerprints from closed syncmers.

A text is read as units of up to four characters that begin at word starts. A
run of five units is an anchor if, of the four pairs of neighbouring units in
it, one at either end has the smallest hash. Whether a run is an anchor
depends on nothing outside it, so an edit changes only the anchors it touches
and all others can still be matched. The fingerprint keeps every anchor with a hash
below a fixed bound, so that any long passage two texts share is seen however
long they are, and the smallest ones where those are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"\S{1,4}"
UNITS = 5  # units in a run; its inner pairs start at the first four
SIZE = 64  # anchors kept at least; the standard error of a likeness is at most 1 / 16
BOUND = 1 << 29  # anchors below it, one in eight, are all kept


def _smallest(anchors: Column) -> Column:
    """Of sorted anchors, those below `BOUND`, or the first `SIZE` if that is more."""
    return F.slice(anchors, 1, F.greatest(F.lit(SIZE), F.size(F.filter(anchors, lambda a: a < BOUND))))


def add_fingerprint(docs: DataFrame, text: str, out: str) -> DataFrame:
    """`docs` with `out`: the sorted anchors kept for the column `text`.

    Texts in which no run is an anchor, such as those with fewer than five
    units, have one: the whole text without white space. Null, empty and blank
    texts have none.
    """
    units, pairs = F.col("_units"), F.col("_pairs")

    def anchor(pair: Column, i: Column) -> Column:
        second, third, last = F.get(pairs, i + 1), F.get(pairs, i + 2), F.get(pairs, i + 3)
        at_edge = F.least(pair, last) <= F.least(second, third)
        return F.when((i <= F.size(units) - UNITS) & at_edge, F.xxhash64(pair, third, last).bitwiseAND(0xFFFFFFFF))

    whole = F.array(F.xxhash64(F.array_join(units, "")).bitwiseAND(0xFFFFFFFF))
    few = F.when(F.size(units) > 0, whole).otherwise(F.array().cast("array<long>"))
    found = docs.withColumn("_units", F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(UNIT), F.lit(0)))
    found = found.withColumn("_pairs", F.transform(units, lambda u, i: F.xxhash64(u, F.get(units, i + 1))))
    found = found.withColumn("_anchors", F.sort_array(F.array_distinct(F.array_compact(F.transform(pairs, anchor)))))
    found = found.withColumn(out, F.when(F.size("_anchors") == 0, few).otherwise(_smallest(F.col("_anchors"))))
    return found.drop("_units", "_pairs", "_anchors")


def as_text(fingerprint: Column) -> Column:
    """Eight hex digits for each anchor of a fingerprint."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lower(F.lpad(F.hex(a), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of anchors, 0 to 1, that two fingerprints say their texts
    have in common. Two texts without anchors are alike."""
    smallest = _smallest(F.sort_array(F.array_union(a, b)))
    shared = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(shared / F.size(smallest))

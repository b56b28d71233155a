"""What document filters remove, in every order in which they can run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.sinks.workspace import staged

FILTERS = "ABCDE"
RANGE = 1 << 14  # ids in a range; the lists of a range are merged together
_STEP = 512  # ids that a list sends at a time
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INSIDE = bytes(range(0x80, 0xC0))  # bytes that go on with a character
_SIGNS = b"#$%&*|"


def judge(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text fails for its length (under 100 words), repetition (under
    80 % of its words differ), capitals (over 10 % of its characters) and signs."""
    words = text.split()
    characters = len(text.translate(None, _INSIDE))
    return (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > 10 * characters,
        len(text.translate(None, _SIGNS)) < len(text),
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """part (the language, or empty), doc_id and, for each filter, whether the
    document fails it. The last filter is failed by any text that a smaller
    doc_id has too, whatever other filters say. A null text is an empty one.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids, texts = batch.columns
            held = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
            failed = np.array([judge(t) for t in held], bool).reshape(-1, 4)
            same = pa.array([xxhash.xxh3_128_digest(t) for t in held], pa.binary())
            yield pa.RecordBatch.from_arrays([part, ids, same, *map(pa.array, failed.T)], names=["part", "doc_id", "same", *FILTERS[:4]])

    narrow = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    found = staged(narrow.mapInArrow(judged, "part string, doc_id long, same binary, A boolean, B boolean, C boolean, D boolean"), "filters")
    # Copies are counted down to their first before they are matched by id as well, so no group of copies meets in one task.
    first = found.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return found.join(first, ["same", "doc_id"], "left").withColumn("E", F.col("first").isNull()).drop("same", "first")


def gallop(ids: np.ndarray, at: int, bound: int) -> int:
    """The first place from `at` on whose id is over `bound`: steps that double
    find a stretch around it, and a binary search the place."""
    step = 1
    while at + step < len(ids) and ids[at + step] <= bound:
        at, step = at + step, 2 * step
    return at + int(np.searchsorted(ids[at : at + step + 1], bound, "right"))


def union_sizes(lists: list[np.ndarray]) -> np.ndarray:
    """How many ids are in the union of each choice of sorted lists. Bit i of a
    place in the result stands for list i.

    The lists are merged a range of ids at a time: the range ends where the
    first of them has sent its next ids, and the others gallop to that end.
    """
    sizes = np.zeros(1 << len(lists), np.int64)
    places = [0] * len(lists)
    while open_lists := [(x, a) for x, a in zip(lists, places, strict=True) if a < len(x)]:
        bound = min(x[min(a + _STEP, len(x)) - 1] for x, a in open_lists)
        ends = [gallop(x, a, bound) if a < len(x) else a for x, a in zip(lists, places, strict=True)]
        sent = [x[a:b] for x, a, b in zip(lists, places, ends, strict=True)]
        unions = [sent[0][:0]]
        for choice in range(1, len(sizes)):
            last = choice.bit_length() - 1
            unions.append(np.union1d(unions[choice ^ (1 << last)], sent[last]))
        sizes += [len(u) for u in unions]
        places = ends
    return sizes


def posting_lists(failed: DataFrame, marks: list[str]) -> DataFrame:
    """For each part and range of ids: the sorted ids that fail each filter,
    the ids with each mark, and how many ids there are."""
    ranges = failed.groupBy("part", F.floor(F.col("doc_id") / RANGE).alias("range"))
    ids = {c: F.sort_array(F.collect_set(F.when(F.col(c), F.col("doc_id")))).alias(c) for c in [*FILTERS, *marks]}
    return ranges.agg(F.size(F.collect_set("doc_id")).cast("long").alias("ids"), *ids.values())


def removal_sizes(lists: DataFrame, marks: list[str]) -> DataFrame:
    """For each part: ids, and `unions`, which holds, for all ids and then for
    those with each mark, the sizes that union_sizes gives."""
    kinds, choices = 1 + len(marks), 1 << len(FILTERS)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            sizes = []
            for row in range(len(batch)):
                held = {c: columns[c][row].values.to_numpy() for c in [*FILTERS, *marks]}
                fails = [held[c] for c in FILTERS]
                sizes.append(union_sizes(fails))
                sizes += [union_sizes([np.intersect1d(x, held[m], assume_unique=True) for x in fails]) for m in marks]
            places = np.tile(np.arange(kinds * choices), len(batch))
            parts = columns["part"].take(pa.array(np.repeat(np.arange(len(batch)), kinds * choices)))
            yield pa.RecordBatch.from_arrays([parts, pa.array(places), pa.array(np.concatenate([*sizes, places[:0]]))], names=["part", "place", "size"])

    found = lists.mapInArrow(merged, "part string, place long, size long")
    summed = found.groupBy("part", "place").agg(F.sum("size").alias("size"))
    unions = summed.groupBy("part").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "size"))), lambda x: x["size"]).alias("unions"))
    return lists.groupBy("part").agg(F.sum("ids").alias("ids")).join(unions, "part")


def _orders() -> Column:
    """filter_order, step, own and before: a row for each step of each order,
    with its filter and those that ran earlier as bits."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, 1):
            rows.append(f"('{''.join(FILTERS[i] for i in order)}', {step}, {1 << own}, {before})")
            before |= 1 << own
    return F.expr(f"inline(array({', '.join(rows)}))").alias("filter_order", "step", "own", "before")


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every part.

    Columns: part, filter_order, step (from 1), and how many documents of the
    part are kept after the step, removed in it (`removed`), fail its filter but
    went earlier (`redundant`), fail only it (`unique_fails`), were removed
    though labelled good (`good_lost`) or toxic (`toxic_lost`); `shapley` sums
    `removed` for the filter over all orders.

    Documents are told apart by doc_id: rows that share one and a part count
    once and fail what any of them fails. Those without an id don't count.
    A document is good or toxic if any of its labels says so.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = failed.where(F.col("doc_id").isNotNull()).join(marked, "doc_id", "left")
    lists = posting_lists(known, ["good", "toxic"])
    sizes = removal_sizes(lists, ["good", "toxic"])
    steps = sizes.select("*", _orders())
    choices = 1 << len(FILTERS)

    def union(of: Column, kind: int = 0) -> Column:
        return F.get("unions", of + kind * choices)

    own, before = F.col("own"), F.col("before")
    after, every = own.bitwiseOR(before), F.lit(choices - 1)
    removed = union(after) - union(before)
    counted = steps.select(
        "part", "filter_order", "step", "own", (F.col("ids") - union(after)).alias("kept"), removed.alias("removed"), (union(own) - removed).alias("redundant"),
        (union(every) - union(every - own)).alias("unique_fails"), (union(after, 1) - union(before, 1)).alias("good_lost"), (union(after, 2) - union(before, 2)).alias("toxic_lost"),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters overlap on the `documents` table, by language."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return filter_interactions(failed_filters(docs), labels)

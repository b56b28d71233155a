"""Benchmark passages in documents, found by the rarest shingle of each passage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.sinks.workspace import staged

WINDOW = 10  # words of a passage that must stand together
SHINGLE = 5  # words of a shingle
SALTS = 16  # parts over which the finds of one shingle are dealt
_FILTER_BITS = 26  # a filter of wanted shingles has 2^26 bits (8 MB), whatever their number
_BUCKET_BITS = 15  # 2^15 bits are in one bitmap of Spark's aggregate
_GROUP = 1 << 22  # bytes of texts held at a time, or one text
_PIECE = 1 << 20  # bytes whose words get their keys at a time
_SPACE = ord(" ")
#: Words are runs of ASCII letters, digits and characters beyond ASCII, in small letters; any other byte is a space.
_NORMAL = bytes(ord(chr(b).lower()) if chr(b).isalnum() else _SPACE for b in range(128)) + bytes(range(128, 256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(1 << 12, _MULTIPLIER))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


class Words:
    """The words of some texts: `text` holds them with spaces between, word i
    stands at starts[i] to ends[i], and `first` has the first word of each text."""

    def __init__(self, texts: list[bytes]):
        self.text = b" ".join(texts).translate(_NORMAL)
        found, at = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)], 0
        while at < len(self.text):
            end = self.text.find(b" ", at + _PIECE) % (len(self.text) + 1)  # -1 stands for the end
            found.append(self._keys(at, end))
            at = end
        self.starts, self.ends, self.keys = map(np.concatenate, zip(*found, strict=True))
        begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, begin)

    def _keys(self, at: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and 64-bit keys of the words of one piece: the key sums
        up a word's bytes, each times a power for its place."""
        data = np.frombuffer(self.text, np.uint8, end - at, at)
        inside = np.concatenate([[False], data != _SPACE, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return starts, ends, np.zeros(0, np.uint64)
        data = data[starts[0] :]
        place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts, starts[0] + len(data))))
        values = np.where(data == _SPACE, 0, data).astype(np.uint64) * _POWERS[np.minimum(place, len(_POWERS) - 1)]
        return at + starts, at + ends, _mixed(np.add.reduceat(values, starts - starts[0]))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words and keys of all shingles that end within their text."""
        n = len(self.keys) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        keys = np.full(n, size, np.uint64)
        for i in range(size):
            keys = keys * _MULTIPLIER + self.keys[i : i + n]
        last = np.repeat(self.first[1:], np.diff(self.first))[:n]
        whole = np.flatnonzero(np.arange(n) + size <= last)
        return whole, _mixed(keys[whole])

    def between(self, a: int, b: int) -> list[bytes]:
        return self.text[self.starts[a] : self.ends[b - 1]].split()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[slice, Words]]:
    """The words of a batch's texts (its last column), some rows at a time."""
    texts = batch.column(batch.num_columns - 1).cast(pa.binary())
    held, size, begin = [], 0, 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= _GROUP or row == len(texts) - 1:
            yield slice(begin, row + 1), Words(held)
            held, size, begin = [], 0, row + 1


def benchmark_windows(items: DataFrame) -> DataFrame:
    """words, items (all that hold them) and shingles (key, at) of each
    different window: ten words that follow each other, or all of a shorter item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = Words([batch.column(1)[row].cast(pa.binary()).as_py() or b""])
                n = len(own.keys)
                if not n:
                    continue
                _, keys = own.shingles(min(SHINGLE, n))
                keys = keys.view(np.int64).tolist()
                size = min(WINDOW, n)
                starts = range(n - size + 1)
                inside = size - min(SHINGLE, n) + 1
                yield pa.RecordBatch.from_pydict({
                    "item": pa.array([batch.column(0)[row].as_py()] * len(starts), pa.string()),
                    "words": pa.array([own.between(i, i + size) for i in starts], pa.list_(pa.binary())),
                    "shingles": pa.array([[{"key": keys[i + at], "at": at} for at in range(inside)] for i in starts], pa.list_(pa.struct({"key": pa.int64(), "at": pa.int32()}))),
                })

    narrow = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    found = narrow.mapInArrow(cut, "item string, words array<binary>, shingles array<struct<key: long, at: int>>")
    return found.groupBy("words").agg(F.collect_set("item").alias("items"), F.first("shingles").alias("shingles"))


def _filter(keys: DataFrame) -> Broadcast[np.ndarray]:
    """A bitmap of fixed size with a bit for each key's first bits. A key whose
    bit isn't set is not wanted; any other goes on to the join, which decides."""
    place = F.shiftrightunsigned("key", 64 - _FILTER_BITS) + 1  # the aggregate counts buckets and bits from 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    held = np.zeros((1 << _FILTER_BITS - _BUCKET_BITS, 1 << _BUCKET_BITS - 3), np.uint8)
    for row in maps.toLocalIterator():
        held[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(held.ravel())


def _wanted(words: Words, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a size that the filter lets through."""
    first, keys = words.shingles(size)
    place = keys >> np.uint64(64 - _FILTER_BITS)
    kept = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
    return first[kept], keys[kept].view(np.int64)


def shingle_counts(docs: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    """key and n: how often each shingle stands in the documents. Others that
    pass the filter are counted too."""
    wanted = _filter(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _texts(batch):
                found = [_wanted(words, s, wanted.value)[1] for s in sizes]
                keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def find_shingles(docs: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    """row, doc_id, n_words and `near`: each wanted shingle with its first word's
    place in the text, and the words around it that a window could take up."""
    wanted = _filter(keys)
    near = pa.struct({"key": pa.int64(), "place": pa.int64(), "before": pa.int32(), "words": pa.list_(pa.binary())})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in _texts(batch):
                found: list[list[dict]] = [[] for _ in range(rows.stop - rows.start)]
                for size in sizes:
                    reach = WINDOW if size == SHINGLE else size
                    first, keys = _wanted(words, size, wanted.value)
                    texts = np.searchsorted(words.first, first, "right") - 1
                    begin = np.maximum(words.first[texts], first + size - reach)
                    end = np.minimum(words.first[texts + 1], first + reach)
                    for t, key, place, a, b in zip(texts.tolist(), keys.tolist(), first.tolist(), begin.tolist(), end.tolist(), strict=True):
                        found[t].append({"key": key, "place": place - int(words.first[t]), "before": place - a, "words": words.between(a, b)})
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(rows.start, rows.stop - rows.start) for c in batch.columns[:2]), pa.array(np.diff(words.first)), pa.array(found, pa.list_(near))],
                    names=["row", "doc_id", "n_words", "near"],
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return numbered.mapInArrow(find, "row long, doc_id long, n_words long, near array<struct<key: long, place: long, before: int, words: array<binary>>>")


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in a benchmark.

    Columns: doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items and items_sha256 (the items that such windows belong to; ids sorted
    as strings and joined by commas), contaminated (n_hit > 0).

    One row for each input row, also where they share a doc_id. Null texts have
    no words and items without words no windows. Rows of one item_id are one
    item; one without an id marks words but isn't counted.

    A document can hold a window only if it holds each of its shingles. So of
    each window only the shingle that is rarest in the documents is looked up,
    and where it is found, the window must fit into the text there and equal it
    word for word.
    """
    windows = staged(benchmark_windows(items), "benchmark-windows")
    shingles = windows.select("words", "items", F.inline("shingles"))
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())
    counted = shingles.join(shingle_counts(docs, shingles, sizes), "key")
    rarest = counted.groupBy("words").agg(F.min(F.struct("n", "key", "at")).alias("rarest"), F.first("items").alias("items"))
    rarest = staged(rarest.select("rarest.key", "rarest.at", F.col("words").alias("window"), "items"), "benchmark-shingles")
    texts = staged(find_shingles(docs, rarest, sizes), "benchmark-finds")

    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    near = texts.select("row", F.inline("near")).withColumn("salt", F.pmod(F.xxhash64("row", "place"), F.lit(SALTS)).cast("int"))
    met = near.join(rarest.select("*", salts), ["key", "salt"])
    begin, length = F.col("before") - F.col("at"), F.size("window")
    fits = (begin >= 0) & (begin + length <= F.size("words"))
    same = F.when(fits, F.slice("words", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window"))
    spans = met.where(same).select("row", F.struct((F.col("place") - F.col("at")).alias("a"), (F.col("place") - F.col("at") + length).alias("b")).alias("span"), "items")
    hits = spans.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate("spans", start, lambda x, s: F.struct((x["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], x["end"]))).alias("n"), F.greatest(x["end"], s["b"]).alias("end")))
    found = hits.select("row", covered["n"].alias("n_hit"), "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of the `benchmark` table in the `documents` table."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, items)

"""Packing documents into fixed-length token sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tokens import END, encoder, shared_vocabulary
from feedline.sinks.workspace import staged

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000  # pieces packed together on average; each group wastes less than about one sequence


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's pieces.

    A document is its ids and an end id. One longer than `capacity` is cut
    into pieces of that length, of which the first holds what is left over.
    The checksum lets a reader of the token files verify the ids it places.
    """
    spec = shared_vocabulary(docs.sparkSession, vocabulary)
    kind = "array<struct<piece int, start long, length long, ids_crc32 long>>"

    def cut(ids: np.ndarray) -> list[tuple[int, int, int, int]]:
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        starts = [0, *ends[:-1]]
        return [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(starts, ends, strict=True))]

    @F.pandas_udf(kind)
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(np.append(ids, np.uint32(END)).astype("<u4")) for ids in encoder(spec.value).encode(texts)], dtype=object)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), pieces(F.col("text").cast("string")).alias("pieces"))
    return found.select("doc_id", F.inline_outer("pieces"))  # none is empty; `inline` would test that by encoding twice


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin of each item, free room of each bin): largest items first, each
    into the bin that it fills most."""
    bins = np.zeros(len(sizes), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    levels = 0  # bit r is set if a bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        above = levels >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                levels ^= 1 << room
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        bins[item] = at
        free[at] = room - size
        with_room[free[at]].append(at)
        levels |= 1 << free[at]
    return bins, np.array(free, np.int64)


class _OpenBins:
    """Bins with room, found by the sizes they hold.

    Items of one size are alike, so a bin is the number of items it has of
    each size. Size 0 stands for no item at all, and every bin has it.
    """

    def __init__(self, held: list[dict[int, int]], free: list[int], capacity: int) -> None:
        self.held, self.free, self.width = held, free, capacity + 1
        self.having: dict[int, set[int]] = {}  # size * width + room: bins
        self.rooms = [0] * self.width  # of each size: bit r is set if a bin with room r has it
        self.sizes = np.arange(self.width)
        self.reach = self.sizes.copy()  # of each size: itself and the most room, up to `limit`, of a bin that has it
        self.limit = capacity
        for at in range(len(free)):
            self.add(at)

    def add(self, at: int) -> None:
        room = self.free[at]
        if not 0 < room < self.width - 1:
            return
        for size in (0, *self.held[at]):
            self.having.setdefault(size * self.width + room, set()).add(at)
            self.rooms[size] |= 1 << room
            if room <= self.limit and size + room > self.reach[size]:
                self.reach[size] = size + room

    def remove(self, at: int) -> None:
        room = self.free[at]
        if not 0 < room < self.width - 1:
            return
        for size in (0, *self.held[at]):
            bins = self.having[size * self.width + room]
            bins.remove(at)
            if not bins:
                self.rooms[size] ^= 1 << room
                if self.reach[size] == size + room:
                    self._look_up(size)

    def _look_up(self, size: int) -> None:
        self.reach[size] = size + max((self.rooms[size] & (2 << self.limit) - 1).bit_length() - 1, 0)

    def limit_room(self, limit: int) -> None:
        """From now on only bins with at most this room take part."""
        if limit == self.limit:
            return
        changed = np.flatnonzero(self.reach - self.sizes > limit).tolist() if limit < self.limit else range(self.width)
        self.limit = limit
        for size in changed:
            self._look_up(size)

    def exchange(self, source: int) -> bool:
        """Shift as much as one exchange can from `source`, which is not among
        the bins, into one of them.

        An exchange moves one or two items, or swaps them for a smaller one.
        """
        mine = self.held[source]
        singles = np.fromiter(mine, np.int64, len(mine))
        pairs = (singles[:, None] + singles)[~np.diag([n < 2 for n in mine.values()])]
        below = np.zeros(self.width, np.int64)  # the largest load that can leave, up to each size
        below[singles] = singles
        below[pairs] = pairs
        np.maximum.accumulate(below, out=below)
        gains = below[self.reach] - self.sizes
        back = int(gains.argmax())
        gain = int(gains[back])
        if gain <= 0:
            return False
        load = gain + back
        out = [load] if load in mine else next([x, load - x] for x in mine if mine.get(load - x, 0) > (2 * x == load))
        target = next(iter(self.having[back * self.width + int(self.reach[back]) - back]))
        self.remove(target)
        for giver, taker, items in ((source, target, out), (target, source, [back] if back else [])):
            for size in items:
                self.held[taker][size] = self.held[taker].get(size, 0) + 1
                self.held[giver][size] -= 1
                if not self.held[giver][size]:
                    del self.held[giver][size]
        self.free[source] += gain
        self.free[target] -= gain
        self.add(target)
        return True


def pack_sizes(sizes: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The bin of each item: best fit, then a local search that empties bins.

    The search goes over all bins with room, emptiest first, and shifts what
    it can from each into bins that are as full or fuller. Every shift raises
    the sum of squared fills, so the search comes to an end: when no fewer
    bins could hold the items, or a whole pass has found no exchange.
    """
    bins, room = best_fit(sizes, capacity)
    least = -(-int(sizes.sum()) // capacity)
    used = len(room)
    if used <= least:
        return bins
    held: list[dict[int, int]] = [{} for _ in range(used)]
    for at, size in zip(bins.tolist(), sizes.tolist(), strict=True):
        held[at][size] = held[at].get(size, 0) + 1
    free = room.tolist()
    found = _OpenBins(held, free, capacity)
    shifts, before = 0, -1
    while used > least and shifts > before:
        before = shifts
        stuck: dict[frozenset[tuple[int, int]], int] = {}  # contents that no exchange helped, after how many shifts
        for level, source in sorted((-free[b], b) for b in range(len(free)) if 0 < free[b] < capacity):
            if used <= least:
                break
            contents = frozenset(held[source].items())
            if free[source] != -level or stuck.get(contents) == shifts:  # one that was shifted into waits for the next pass
                continue
            found.limit_room(free[source])
            found.remove(source)
            while free[source] < capacity and found.exchange(source):
                shifts += 1
            used -= free[source] == capacity
            found.add(source)
            stuck[frozenset(held[source].items())] = shifts
    slots = [(size, at) for at, items in enumerate(held) for size, n in items.items() for _ in range(n)]
    bins[np.argsort(sizes, kind="stable")] = [at for _, at in sorted(slots)]
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` (doc_id, piece, length and any others) with sequence_id and offset.

    Pieces are dealt by hash into groups of about `GROUP_PIECES`, each packed
    by one task. Only lengths and ids travel, never text, and a document of
    any length or a group of copies is spread over all groups.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    placed = dealt.withColumn("offset", F.lit(0).cast("long"))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sizes = rows["length"].to_numpy()
        bins = pack_sizes(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.zeros(len(sizes), np.int64)
        offset[order] = before - np.repeat(before[first], np.diff(first, append=len(order)))
        at = rows.schema.get_field_index("sequence_id")
        ids = (rows["sequence_id"][0].as_py() << 32) + bins
        return rows.set_column(at, "sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    return dealt.groupBy("sequence_id").applyInArrow(pack, placed.schema)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of at most
    `capacity` tokens: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is one piece that holds the end id. Repeated rows
    are packed as often as they occur.
    """
    return pack_pieces(staged(token_pieces(docs, capacity, vocabulary), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))

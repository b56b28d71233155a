"""Exact top-k inner products by the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.vector_blocks import BLOCK, exact, matrix, searched

K = 5
QUERY_EVERY = 50
_DEPTH = 16  # entries read from each list before the bound is first tested
_SCORES = 1 << 22  # scores that are held at a time


class SortedLists:
    """The vectors of one block, with a list per dimension in order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        n = len(ids)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        ends = np.minimum(np.arange(n), np.arange(n)[::-1])
        depth = np.full(n, n)  # at which a vector is met first, from either end of any list
        for rows in order.T:
            depth[rows] = np.minimum(depth[rows], ends)
        met = np.argsort(depth, kind="stable")
        self.depth, self.ids, self.vectors = depth[met], ids[met], vectors[met]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places of queries, ids, scores) of the k best vectors of each query
        but those with its own id.

        All lists are read from both ends at once, for many queries together.
        Every vector met is scored in full. No vector that was not met can
        score more than the sum of what the lists show at this depth, so the
        search of a query ends once its k-th score is above it. An equal bound
        goes on, as an unseen vector may tie with a smaller id.
        """
        step = max(1, _SCORES // len(self.ids))
        found = [self._search(own[i : i + step], queries[i : i + step], k, i) for i in range(0, len(own), step)]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def _search(self, own: np.ndarray, queries: np.ndarray, k: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(self.ids)
        lowest = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf
        least = np.full(len(own), lowest, queries.dtype)  # the k-th score so far
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        open_, read, depth = np.arange(len(own)), 0, _DEPTH
        asked, rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        while True:
            depth = min(depth, n)
            met = int(np.searchsorted(self.depth, depth))
            new = queries[open_] @ self.vectors[read:met].T
            twins = np.flatnonzero(np.isin(self.ids[read:met], own))
            new[:, twins] = np.where(self.ids[read:met][twins] == own[open_, None], lowest, new[:, twins])
            if not read and met > k:
                least[open_] = np.partition(new, met - k, axis=1)[:, met - k]
            q, r = np.nonzero((new >= least[open_, None]) & (new > lowest))
            asked, rows, scores = np.append(asked, open_[q]), np.append(rows, r + read), np.append(scores, new[q, r])
            best = first_of_each(asked, scores, self.ids[rows], k)
            asked, rows, scores = asked[best], rows[best], scores[best]
            full = np.flatnonzero(np.bincount(asked, minlength=len(own)) == k)
            least[full] = scores[np.searchsorted(asked, full, side="right") - 1]
            bound = up[open_] @ self.values[n - depth] + down[open_] @ self.values[depth - 1]
            open_ = open_[~(np.isin(open_, full) & (least[open_] > bound))]
            if depth == n or not len(open_):
                return asked + first, self.ids[rows], scores
            read, depth = met, depth * 4


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the first k of each group by score, then id, in order of group."""
    order = np.lexsort((ids, -scores, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def whole_vectors(rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, the columns to keep, and v, the components as floor(256 x);
    vectors that are null, empty or hold a null or non-finite component are
    left out."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("long"))
    return rows.where(x.isNotNull() & (F.size(x) > 0) & ~bad).select(F.col("vec_id").cast("long").alias("vec_id"), *keep, whole.alias("v"))


def top_scores(vectors: DataFrame, is_query: Column, k: int = K, block: int = BLOCK) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    `vectors` has vec_id and v, an array of whole numbers. `is_query` picks
    the queries; all other rows, and all other queries, are candidates. Ties
    go to the smaller vec_id. Only vectors of equal length meet. Each group of
    queries meets each block of candidates once and sends on k rows a query.
    """

    def search(asked: pa.Table, held: pa.Table) -> dict[str, np.ndarray]:
        own, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        queries, candidates = exact(matrix(asked["v"], len(own)), matrix(held["v"], len(ids)))
        places, found, scores = SortedLists(ids, candidates).search(own, queries, k)
        return {"query_id": own[places], "vec_id": found, "score": scores.astype(np.int64)}

    rows = vectors.select("vec_id", "v")
    found = searched(vectors.where(is_query).select("vec_id", "v"), rows, search, ["query_id", "vec_id", "score"], block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of `embeddings`."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_scores(vectors, F.col("vec_id") % QUERY_EVERY == 0)

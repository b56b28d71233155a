"""Hard negatives: vectors of other labels that score almost as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm import vector_blocks
from feedline.llm.top_scores import SortedLists, first_of_each
from feedline.llm.vector_blocks import exact, matrix, searched
from feedline.sinks.workspace import staged

POSITIVES = 5
NEGATIVES = 5
FLOOR = 80  # a negative has at least so many hundredths of the positive's score
BLOCK = vector_blocks.BLOCK  # most vectors that are searched together
_SCORES = 1 << 21  # scores that are held at a time


class NormIndex:
    """Finds all vectors whose inner product with a query reaches a bound.

    Vectors stand in order of their norms. The product of two norms is the
    most that two vectors can score, so those too short to reach the bound are
    never read.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norms = np.sqrt(np.square(vectors.astype(float)).sum(axis=1))
        order = np.argsort(-norms, kind="stable")
        self.ids, self.labels, self.vectors, self.norms = ids[order], labels[order], vectors[order], norms[order]

    def reaching(self, queries: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places of queries, places of vectors, scores) of all pairs that
        reach the query's bound, for some queries at a time."""
        step = max(1, _SCORES // len(self.ids))
        for i in range(0, len(queries), step):
            some, least = queries[i : i + step], bounds[i : i + step, None].astype(queries.dtype)
            longest = np.sqrt(np.square(some.astype(float)).sum(axis=1).max())
            read = int(np.searchsorted(-self.norms * longest, -least.min() * (1 - 1e-9), side="right"))
            scores = some @ self.vectors[:read].T
            q, rows = np.nonzero(scores >= least)
            yield q + i, rows, scores[q, rows].astype(np.int64)


def best_positives(own: np.ndarray, labels: np.ndarray, queries: np.ndarray, index: NormIndex, k: int) -> Iterator[tuple]:
    """(ids of queries, ids, scores) of the k best others of each query's label."""
    for label in np.unique(labels):
        asked, rows = np.flatnonzero(labels == label), np.flatnonzero(index.labels == label)
        if len(rows):
            places, found, scores = SortedLists(index.ids[rows], index.vectors[rows]).search(own[asked], queries[asked], k)
            yield own[asked][places], found, scores.astype(np.int64)


def best_negatives(own: np.ndarray, labels: np.ndarray, queries: np.ndarray, positives: np.ndarray, index: NormIndex, k: int, floor: int) -> Iterator[tuple]:
    """(ids of queries, positive scores, ids, scores): for each positive score
    of a query the k best of other labels that lie between `floor` hundredths
    of it and itself. A row of `positives` is filled up with -1."""
    real = np.where(positives >= 0, positives, np.iinfo(np.int64).max // 100)
    for places, rows, scores in index.reaching(queries, -(-floor * real.min(axis=1) // 100)):
        others = index.labels[rows] != labels[places]
        places, rows, scores = places[others], rows[others], scores[others]
        for positive in positives.T:
            most = positive[places]
            inside = np.flatnonzero((most >= 0) & (scores <= most) & (100 * scores >= floor * most))
            best = inside[first_of_each(places[inside], scores[inside], index.ids[rows[inside]], k)]
            yield own[places[best]], most[best], index.ids[rows[best]], scores[best]


def _columns(parts: Iterator[tuple], names: list[str]) -> dict[str, np.ndarray]:
    found = [*parts]
    return {name: np.concatenate(c) for name, c in zip(names, zip(*found, strict=True), strict=True)} if found else {}


def _sides(asked: pa.Table, held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, NormIndex]:
    """Ids, labels and vectors of the anchors, and an index of the others."""
    anchors, vectors = exact(matrix(asked["v"], asked.num_rows), matrix(held["v"], held.num_rows))
    return asked["vec_id"].to_numpy(), asked["label"].to_numpy(), anchors, NormIndex(held["vec_id"].to_numpy(), held["label"].to_numpy(), vectors)


def _first(rows: DataFrame, group: list[str], score: str, order: str, k: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc(score), order)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, floor: int = FLOOR) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, all whole numbers.

    `vectors` has vec_id, label and v, an array of whole numbers; `is_anchor`
    picks the anchors by these. An anchor's positives are the best-scoring
    others of its label, by inner product. Each positive gets the best
    `negatives` of other labels that score at most as much and at least
    `floor` hundredths of it. Ties go to the smaller vec_id.

    Only vectors of equal length meet. Rows without a label take no part, and
    of rows that share a vec_id the one with the smallest label and vector does.
    """
    own = vectors.where(F.col("label").isNotNull()).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "v")).alias("x"))
    held = staged(own.select("vec_id", "x.label", "x.v"), "labelled-vectors")
    anchors = held.where(is_anchor)

    def find_positives(asked: pa.Table, held: pa.Table) -> dict[str, np.ndarray]:
        return _columns(best_positives(*_sides(asked, held), positives), ["vec_id", "positive_id", "positive_score"])

    scored = searched(anchors, held, find_positives, ["vec_id", "positive_id", "positive_score"], BLOCK)
    best = staged(_first(scored, ["vec_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")

    def find_negatives(asked: pa.Table, held: pa.Table) -> dict[str, np.ndarray]:
        own, labels, queries, index = _sides(asked, held)
        found = best_negatives(own, labels, queries, matrix(asked["scores"], len(own)), index, negatives, floor)
        return _columns(found, ["vec_id", "positive_score", "negative_id", "negative_score"])

    # no score lies between a negative one and a part of it
    reachable = F.array_distinct(F.collect_list(F.greatest("positive_score", F.lit(-1))))
    filled = F.concat("scores", F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("scores")))
    scores = best.groupBy("vec_id").agg(reachable.alias("scores")).select("vec_id", filled.alias("scores"))
    found = searched(anchors.join(scores, "vec_id"), held, find_negatives, ["vec_id", "positive_score", "negative_id", "negative_score"], BLOCK)
    mined = _first(found, ["vec_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.join(mined, ["vec_id", "positive_score"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

"""Hard negatives against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from feedline.llm import hard_negatives as hn
from feedline.llm.top_scores import whole_vectors
from tests.llm.rows import broadcasts_copies


def plain_negatives(vectors):
    """By scoring every anchor with every vector."""
    rows = []
    for a, label, q in vectors:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v, strict=True)), i, other) for i, other, v in vectors if i != a and len(v) == len(q))
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and -80 * minus <= -100 * s <= -100 * minus]
            rows += [(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(near[:5], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block", [30, 4096])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.1) for _ in range(20)] for _ in range(5)]
    floats = [(i, rng.randrange(4), [c + rng.gauss(0, 0.05) for c in centres[i % 5]]) for i in range(300)]
    floats += [(300 + i, i % 4, floats[7][2]) for i in range(40)]  # copies of one vector
    floats += [(400, 9, floats[3][2]), (410, 0, [0.0] * 20), (420, 1, [0.5, 0.25]), (421, 1, [0.5, 0.5]), (422, 2, [0.5, 0.375])]
    odd = [(430, None, [0.1] * 20), (440, 1, None), (450, 1, []), (460, 1, [None] * 20), (470, 1, [float("nan")] * 20), (480, 1, [float("inf")] * 20)]
    table = spark.createDataFrame([*floats, *odd, floats[0]], "vec_id long, label int, embedding array<double>").selectExpr("*", "'kept' AS block", "1 AS n")
    found = hn.hard_negatives(whole_vectors(table, keep=("label", "block")), F.col("vec_id") % 10 == 0).collect()
    whole = [(i, label, [int(256 * x // 1) for x in v]) for i, label, v in floats]
    expected = plain_negatives(whole)
    assert sorted(map(tuple, found)) == expected and len({r[0] for r in expected}) > 20


def test_an_empty_table_has_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(whole_vectors(table, keep=("label",)), F.lit(True)).count() == 0


def test_copied_anchors_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 40)
    table = spark.range(400).selectExpr("id AS vec_id", "id % 3 AS label", "cast(array(id % 7, id % 11, 1) AS array<long>) AS v")
    assert not broadcasts_copies(hn.hard_negatives(table, F.col("vec_id") % 100 == 0))

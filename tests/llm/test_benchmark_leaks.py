"""Benchmark passages in documents against a search at every word."""

import hashlib
import random
import re

import pytest

from feedline.llm.benchmark_leaks import benchmark_leaks
from tests.llm.rows import documents, odd_texts


def words_of(text):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def plain_leaks(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= set() if item is None else {str(item)}
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(4)
    some = ["stone", "River", "café", "it's", "12.5", "日本", "a"]
    long = [" ".join(rng.choices(some, k=n)) for n in (40, 12, 11, 10, 9)]
    return [(100 - i, t) for i, t in enumerate([*long, "stone river stone", "x", "", None, " ?! ", long[0]])] + [(None, "river river"), (100, "end stone café")]


def test_every_occurrence_is_found(spark, items):
    rng = random.Random(5)
    cuts = [words_of(t)[a : a + n] for _, t in items[:5] for a in (0, 1) for n in (8, 9, 10, 12, 40)]
    made = [" ".join(rng.choices(["stone", "other", "river"], k=30)) + ", ".join(["", *c]).upper() + "; " + " ".join(rng.choices(["end", "b"], k=9)) for c in cuts]
    texts = [*odd_texts(), *made, made[0] * 40, " ".join(cuts[0]), "q" * 3_000_000 + " stone river stone", *made]
    docs = documents(spark, texts).selectExpr("*", "0 AS row", "'x' AS words")
    table = spark.createDataFrame([(*i, "kept") for i in items], "item_id long, text string, key string")
    found = sorted(benchmark_leaks(docs.union(docs.where("doc_id = 50")), table).collect())
    expected = [(i, *plain_leaks(t, items)) for i, t in enumerate(texts)]
    assert [tuple(r) for r in found] == sorted([*expected, expected[50]])
    assert 10 < sum(r.contaminated for r in found) < len(found)


def test_empty_tables(spark, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, ["stone river stone", None])
    assert benchmark_leaks(documents(spark, []), table).count() == 0
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted(tuple(r) for r in benchmark_leaks(docs, table.limit(0)).collect()) == [(0, 3, 0, 0, nothing, False), (1, 0, 0, 0, nothing, False)]

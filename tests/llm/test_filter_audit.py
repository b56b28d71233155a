"""The overlap of filters against sets of ids, filter by filter."""

import random
from itertools import permutations

import numpy as np

from feedline.llm.filter_audit import failed_filters, filter_interactions, gallop, union_sizes
from tests.llm.rows import SCHEMA, odd_texts


def fails(docs):
    """The ids that fail each filter, by plain counting."""
    out = {f: set() for f in "ABCDE"}
    for i, text, *_ in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        out["A"] |= {i} if len(words) < 100 else set()
        out["B"] |= {i} if 100 * len(set(words)) < 80 * len(words) else set()
        out["C"] |= {i} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
        out["D"] |= {i} if any(c in "#$%&*|" for c in text) else set()
        out["E"] |= {i} if any(j < i and (t or "") == text for j, t, *_ in docs) else set()
    return out


def test_counts_equal_those_of_plain_sets(spark):
    rng = random.Random(3)
    words = ["stone", "RIVER", "café", "50%", "a|b", "x y", *[f"w{i}" for i in range(200)]]
    made = [" ".join(rng.choices(words[rng.randrange(7) :], k=rng.randrange(90, 200))) for _ in range(60)]
    texts = [*odd_texts(), *made, *made[:20], *made[:5], "A" * 3_000_000]
    docs = [(i * 7919, t, rng.choice(["en", "de", None, ""]), None, None) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in docs if rng.random() < 0.7] + [(docs[0][0], 1, 0), (None, 1, 1), (-5, 1, 1)]
    table = spark.createDataFrame([*docs, docs[3], docs[50]], SCHEMA).selectExpr("*", "true AS A", "'kept' AS part", "1 AS same")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").selectExpr("*", "'x' AS part")
    found = {(r.part, r.filter_order, r.step): r for r in filter_interactions(failed_filters(table), marks).collect()}
    failed = fails(docs)
    good, toxic = ({i for i, *m in labels if m[k] == 1} for k in (0, 1))
    expected = 0
    for part in {lang or "" for _, _, lang, *_ in docs}:
        ids = {i for i, _, lang, *_ in docs if (lang or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            gone = set()
            for step, f in enumerate(order):
                own, others = failed[f] & ids, set().union(*(failed[g] for g in "ABCDE" if g != f))
                removed = own - gone
                row = found[part, "".join(order), step + 1]
                assert (row.removed, row.redundant, row.unique_fails) == (len(removed), len(own & gone), len(own - others))
                gone |= own
                assert (row.kept, row.good_lost, row.toxic_lost) == (len(ids - gone), len(removed & good), len(removed & toxic))
                shapley[f] += len(removed)
                expected += 1
        assert all(r.shapley == shapley[o[s - 1]] for (p, o, s), r in found.items() if p == part)
    assert len(found) == expected


def test_empty_tables_have_no_parts(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(failed_filters(none), labels).count() == 0
    clean = [(7, " ".join(f"w{i}" for i in range(100)), None, None, None)]
    rows = filter_interactions(failed_filters(spark.createDataFrame(clean, SCHEMA)), labels).collect()
    assert len(rows) == 600 and {(r.part, r.kept, r.removed, r.shapley) for r in rows} == {("", 1, 0, 0)}


def test_unions_of_lists_of_uneven_length():
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 20_000, n)) for n in (0, 3, 9000, 700)]
    sets = [set(x.tolist()) for x in lists]
    assert union_sizes(lists).tolist() == [len(set().union(*(s for i, s in enumerate(sets) if c >> i & 1))) for c in range(16)]
    assert all(gallop(lists[2], 5, b) == max(5, int((lists[2] <= b).sum())) for b in range(0, 21_000, 97))

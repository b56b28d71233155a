"""Edit wars and pages made twice, against plain loops."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from feedline.operators import similar_text
from feedline.operators.similar_text import similar_pairs
from feedline.plans import patrolling

START = datetime(2024, 1, 1)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def records(spark, payloads):
    rows = [(None, bytearray(json.dumps(p).encode()), "changes", 0, i, START + timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD)


def plain_wars(users):
    """(first seq, last seq, users, turns) of each war, by extending every start."""
    turns, seq = [], 1
    for user, run in groupby(users):
        size = len(list(run))
        turns.append((user, seq, seq + size - 1))
        seq += size
    found = []
    for i in range(len(turns) - 2):
        pair = (turns[i][0], turns[i + 1][0])
        j = i
        while j < len(turns) and None not in pair and turns[j][0] == pair[(j - i) % 2]:
            j += 1
        if j - i >= 3 and not (found and found[-1][1] >= turns[j - 1][2]):
            found.append((turns[i][1], turns[j - 1][2], *pair, j - i))
    return found


def test_wars_equal_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(patrolling, "ROWS_PER_BUCKET", 7)
    rng = random.Random(3)
    pages = {f"page {n}": [rng.choice(["ann", "bob", "ann", "bob", "cy", None]) for _ in range(rng.randrange(60))] for n in range(25)}
    events = [
        {"meta": {"id": f"{title}/{i}", "domain": "a.example"}, "type": "edit", "title": title, "user": user, "revision": {"new": i}, "timestamp": 1_700_000_000 + i}
        for title, users in pages.items()
        for i, user in enumerate(users, 1)
    ]
    rng.shuffle(events)
    found = patrolling.edit_wars(records(spark, events)).collect()
    expected = {(title, *war) for title, users in pages.items() for war in plain_wars(users)}
    assert {(r.title, r.first_seq, r.last_seq, r.first_user, r.second_user, r.turns) for r in found} == expected
    assert len(found) == len(expected) > 20
    for r in found:
        assert r.edits == r.last_seq - r.first_seq + 1
        assert (r.ended_at - r.started_at).total_seconds() == r.last_seq - r.first_seq
    assert patrolling.edit_wars(records(spark, events).limit(0)).count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(4)
    names = ["", "a", "ab"]
    for size in (5, 9, 10, 19, 20, 21, 30, 39, 40, 55):
        for _ in range(3):
            name = "".join(rng.choices("abé日", k=size))
            names.append(name)
            for errors in (1, 1, 2, 3, 4, 5):
                changed = list(name)
                for _ in range(errors):
                    at = rng.randrange(len(changed) + 1)
                    changed[at : at + rng.randrange(2)] = rng.choice(["", "a", "é"])
                names.append("".join(changed))
    rows = [(n % 2, n, name) for n, name in enumerate(names)]
    found = similar_pairs(spark.createDataFrame(rows, "g int, n int, name string"), ["g"], "name").collect()
    expected = {
        (n, m, d) for g, n, a in rows for h, m, b in rows if g == h and n < m and 10 * (d := plain_distance(a, b)) <= max(len(a), len(b))
    }
    assert {(min(r.a.n, r.b.n), max(r.a.n, r.b.n), r.distance) for r in found} == expected
    assert len(found) == len(expected) > 40


def test_new_pages_like_others_are_found(spark):
    titles = defaultdict(list)
    for domain, namespace, title, kind in [
        ("a", 0, "History of Rome", "new"), ("a", 0, "history of rome", "edit"), ("a", 0, "Histori of Rome", "new"), ("b", 0, "History of Rome", "new"),
        ("a", 4, "Help:Old bridges", "new"), ("a", 4, "Hilfe:old bridges", "edit"), ("a", 0, "A:x", "new"), ("a", 0, "B:x", "new"), ("a", None, "A:x", "new"),
    ]:
        titles[kind].append({"meta": {"domain": domain}, "type": kind, "title": title, "namespace": namespace})
    found = patrolling.duplicate_new_pages(records(spark, [*titles["new"], *titles["edit"], *titles["new"]])).collect()
    assert sorted(map(tuple, found)) == [
        ("a", 0, "Histori of Rome", "History of Rome", True, 1),
        ("a", 0, "Histori of Rome", "history of rome", False, 1),
        ("a", 0, "History of Rome", "Histori of Rome", True, 1),
        ("a", 0, "History of Rome", "history of rome", False, 0),
        ("a", 4, "Help:Old bridges", "Hilfe:old bridges", False, 0),
    ]


def shuffled_bytes(plan):
    """Bytes that the shuffles of an executed plan wrote, before compression."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_long_names_are_not_shuffled_once_a_segment(spark):
    rng = random.Random(4)
    rows = [("site", n, "".join(rng.choices("abcdefgh ", k=60))) for n in range(1000)]
    rows.append(("site", 1000, rows[0][2][1:]))
    found = similar_pairs(spark.createDataFrame(rows, "g string, n int, name string"), ["g"], "name")
    assert [r.distance for r in found.collect()] == [1]
    assert shuffled_bytes(found._jdf.queryExecution().executedPlan()) < 3_000_000


def test_many_names_of_one_length_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(similar_text, "CELL", 7)
    names = [f"{n:05}{n * 7919 % 100000:05}" for n in range(60)]
    names += [n[:9] + "x" for n in names[:20]]
    found = similar_pairs(spark.createDataFrame([*enumerate(names)], "n int, name string").selectExpr("1 AS g", "*"), ["g"], "name").collect()
    expected = {(n, m) for n, a in enumerate(names) for m, b in enumerate(names[n + 1 :], n + 1) if plain_distance(a, b) <= 1}
    assert sorted(tuple(sorted((r.a.n, r.b.n))) for r in found) == sorted(expected) and len(expected) >= 20

"""Near duplicates, fingerprints and nearest vectors against brute force."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from feedline.llm.simhash import fingerprint, near_duplicates
from feedline.llm.syncmers import add_fingerprint, likeness
from feedline.llm.top_scores import top_scores, whole_vectors
from tests.llm.rows import broadcasts_copies, documents, odd_texts


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    long = " ".join(f"w{random.Random(i).randrange(900)}" for i in range(3000))
    texts = [*odd_texts(), long, long + " one more", long.replace("w1 ", "w2 ", 1), long, None]
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t) % (1 << 64) for t in texts] == prints
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = sorted(near_duplicates(documents(spark, texts)).collect())
    assert [tuple(r) for r in rows] == [(i, f"{p:016x}", root[i]) for i, p in enumerate(prints)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_an_edit_changes_only_the_anchors_near_it(spark):
    words = [f"{random.Random(i).randrange(10**6)}" for i in range(2000)]
    texts = [" ".join(words), " ".join([*words[:1700], *map(str, range(300))]), " ".join(reversed(words)), None, "", "ab"]
    rows = add_fingerprint(documents(spark, texts), "text", "fp")
    first = rows.where("doc_id = 0").select(F.col("fp").alias("first"))
    like = {r.doc_id: r.like for r in rows.join(first).select("doc_id", likeness(F.col("first"), F.col("fp")).alias("like")).collect()}
    assert like[0] == 1 and 0.5 < like[1] < 0.95 and like[3] == like[4] == 0
    assert like[2] < like[1]


def test_long_texts_that_share_a_passage_are_a_little_alike(spark):
    rng = random.Random(9)
    shared, *own = [[f"{rng.randrange(10**6)}" for _ in range(n)] for n in (250, *[10_000] * 8)]
    rows = add_fingerprint(documents(spark, [" ".join([*words[:5000], *shared, *words[5000:]]) for words in own]), "text", "fp")
    pairs = rows.select("doc_id", "fp").join(rows.select(F.col("doc_id").alias("other"), F.col("fp").alias("fp2")), F.col("doc_id") < F.col("other"))
    assert all(0 < r.like < 0.1 for r in pairs.select(likeness(F.col("fp"), F.col("fp2")).alias("like")).collect())


def test_every_text_with_words_has_a_fingerprint_of_its_own(spark):
    texts = [" ".join(f"{random.Random(n * 100 + i).randrange(1000, 9999)}" for i in range(n)) for n in range(1, 9)]
    texts += [" ".join(f"{random.Random(i * 7 + k).randrange(1000, 9999)}" for k in range(5)) for i in range(200, 240)]
    prints = [tuple(r.fp) for r in add_fingerprint(documents(spark, texts), "text", "fp").select("fp").collect()]
    assert all(prints) and len(set(prints)) == len(texts)


@pytest.mark.parametrize("block", [7, 4096])
def test_top_scores_equal_those_of_all_pairs(spark, block):
    rng = random.Random(8)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)], "kept") for i in range(120)]
    odd = [(500, None, ""), (550, [], ""), (600, [float("nan")] * 6, ""), (650, [None] * 6, ""), (700, [float("inf")] * 6, "")]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>, block string")
    found = sorted(tuple(r) for r in top_scores(whole_vectors(table), F.col("vec_id") % 50 == 0, block=block).collect())
    whole = {i: [int(256 * x // 1) for x in v] for i, v, _ in vectors}
    expected = []
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert found == expected
    assert top_scores(whole_vectors(table.limit(0)), F.lit(True)).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    table = spark.range(400).selectExpr("id AS vec_id", "array(id % 7, id % 11, 1.0) AS v").selectExpr("vec_id", "cast(v AS array<long>) AS v")
    assert not broadcasts_copies(top_scores(table, F.col("vec_id") % 50 == 0, block=40))

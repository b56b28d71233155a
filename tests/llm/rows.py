"""Small made-up documents with odd rows."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["stone", "river", "café", "it's", "12.5", "x", "日本", "\n", "  ", "end.", "<|endoftext|>"]
    return [None, "", " ", "\n\n", "a", "a" * 5000, *[" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(40)], "river stone " * 3000]


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = None) -> DataFrame:
    """One document a text, with a column whose name clashes with many."""
    rows = [(i, t, lang, "made-up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'kept' AS word", "0 AS id")


def broadcasts_copies(rows):
    """Whether the plan that produced the rows copied (exploded) some of them and then broadcast the copies."""
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    for at, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = next((n for n in range(at + 1, len(plan)) if depth[n] <= depth[at]), len(plan))
            if any("Generate explode" in inner for inner in plan[at:below]):
                return True
    return False

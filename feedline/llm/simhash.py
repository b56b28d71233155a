"""Near-duplicate groups by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.components import connected_components
from feedline.sinks.workspace import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
_WINDOW = 1 << 16  # shingles hashed at a time, so that a very long text needs little memory


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is set if over half of the shingle hashes (XXH64, seed 42) have it.
    A text of fewer words is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _WINDOW):
        part = tokens[at : at + _WINDOW + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)), strict=False)) if len(part) >= words else [b" ".join(part)]
        hashes = np.array([digest(s, 42) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), prints(F.col("text").cast("string")).alias("fp"))


def ball_masks(radius: int) -> list[int]:
    """Signed 64-bit masks with at most `radius` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, other): links whose components are those of all pairs of distinct
    fingerprints that differ in at most `max_bits` bits.

    Each distinct fingerprint is sent to every value within half the distance
    of it. Two that are close enough meet at some value, and all that meet at
    one value are within `max_bits` of each other, so linking each of them to
    the smallest there loses nothing and makes no pairs within a group. A
    value receives at most as many fingerprints as the ball has points.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: the ball's radius is half of it")
    masks = F.lit(ball_masks(max_bits // 2))
    sent = nodes.select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    met = sent.select("fp", F.min("fp").over(Window.partitionBy("variant")).alias("other"))
    verified = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    return met.where((F.col("fp") != F.col("other")) & verified).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id: the smallest doc_id
    reachable over links of at most `max_bits` differing bits.

    One row per input row. Null and empty texts have fingerprint zero and are
    linked like any other. Copies share a fingerprint and are one node of the
    graph, so a large group of copies costs no more than a single text.
    """
    prints = staged(fingerprints(docs, words), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(nodes, max_bits), "fp", "other")
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

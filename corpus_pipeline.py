"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so a lost executor repeats one stage at
most. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.language import UNDETERMINED, identify, learn_languages
from feedline.llm.packing import pack_documents
from feedline.llm.secret_scan import find_secrets, redact
from feedline.llm.simhash import near_duplicates
from feedline.sinks.workspace import staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    Where no document has a label to learn from, all with a letter stay.
    """
    model = learn_languages(docs.where(F.col("lang") != UNDETERMINED))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, prefix="_")
    return found.where(F.col("_lang_pred") != UNDETERMINED).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest
    doc_id, and one row of it."""
    groups = near_duplicates(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the credentials in their texts replaced."""
    clean = redact(docs, staged(find_secrets(docs, path="source"), "secrets"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

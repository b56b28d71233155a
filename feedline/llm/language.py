"""Language identification by cross-parsing against labelled text.

A text is cut greedily into the longest phrases that occur in a language's
sample. The fewer phrases it takes, the closer the text is to that language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_DOCS = 48  # labelled documents read for each language
SAMPLE_CHARS = 20_000  # characters of them kept for each language
_GAP, _UNSEEN, _PAD = 0, 1, 2  # classes: between words, a letter no sample has, after the end
_CHUNK = 1024  # characters parsed in one lane
_LANES = 4096  # lanes parsed side by side


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class LanguageModel:
    """One automaton of all substrings for each language, in a single table.

    `steps[state + class]` is the next state; it is negative where the phrase
    ends and the character begins a new one.
    """

    languages: list[str]
    alphabet: np.ndarray
    steps: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    def classes(self, text: str) -> np.ndarray:
        """Character classes of a text, with runs of non-letters as one gap."""
        codes = _codes(text)
        letter = _letters()[codes]
        at = np.searchsorted(self.alphabet, codes).clip(max=max(len(self.alphabet) - 1, 0))
        known = self.alphabet[at] == codes if len(self.alphabet) else np.zeros(len(codes), bool)
        out = np.where(letter, np.where(known, at + 3, _UNSEEN), _GAP).astype(np.uint16)
        return out[letter | np.append(True, letter[:-1])[: len(letter)]]

    def phrase_rates(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised phrases per character: one row per text, one column per language."""
        sizes = np.array([len(t) for t in texts], np.int64)
        lanes = -(-sizes // _CHUNK)
        owner = np.repeat(np.arange(len(texts)), lanes)
        table = np.full((len(owner), _CHUNK), _PAD, np.uint16)
        row = 0
        for t, n in zip(texts, lanes, strict=True):
            table[row : row + n].reshape(-1)[: len(t)] = t
            row += n
        phrases = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(owner), _LANES):
            part = np.ascontiguousarray(table[at : at + _LANES].T)
            state = np.repeat(self.roots[:, None], part.shape[1], axis=1)
            count = np.ones(state.shape, np.int32)
            for classes in part:
                state = self.steps.take(state + classes)
                count += state < 0
                np.abs(state, out=state)
            np.add.at(phrases, owner[at : at + _LANES], count.T)
        return phrases * self.weights / np.maximum(sizes, 1)[:, None]

    def predict(self, text: pd.Series) -> pd.DataFrame:
        """lang_pred, score and phrase_rate of each text."""
        classes = [self.classes(t) if isinstance(t, str) else np.zeros(0, np.uint16) for t in text]
        rates = np.zeros((len(classes), len(self.languages)))
        start, held = 0, 0
        for i, c in enumerate(classes):  # a bounded number of characters at a time
            held += len(c)
            if held >= _LANES * _CHUNK or i + 1 == len(classes):
                rates[start : i + 1] = self.phrase_rates(classes[start : i + 1])
                start, held = i + 1, 0
        none = np.array([not (c != _GAP).any() for c in classes], bool)
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(none), "score": 0.0, "phrase_rate": np.nan})
        order = np.sort(rates, axis=1)
        second = order[:, 1] if order.shape[1] > 1 else np.full(len(none), math.inf)
        score = np.where(none, 0.0, 1 - order[:, 0] / np.where(second > 0, second, 1))
        best = np.array(self.languages, object)[rates.argmin(axis=1)]
        return pd.DataFrame({"lang_pred": np.where(none, UNDETERMINED, best), "score": score, "phrase_rate": np.where(none, np.nan, order[:, 0])})


def substring_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in follow[p]:
            follow[p][s] = new
            p = link[p]
        if p >= 0:
            q = follow[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                split = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = split
                while p >= 0 and follow[p].get(s) == q:
                    follow[p][s] = split
                    p = link[p]
        last = new
    return follow


def build_model(samples: dict[str, str], letters: int = 500) -> LanguageModel:
    """A model of labelled text; `letters` bounds the alphabet's size.

    Rarer letters count as unseen, so a sample that holds only those teaches
    nothing about them.
    """
    seen = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    alphabet = np.array(sorted(ord(c) for c, _ in seen.most_common(letters)), np.uint32)
    width = len(alphabet) + 3
    shell = LanguageModel(sorted(samples), alphabet, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    tables, roots, weights, first = [], [], [], 1
    for language in shell.languages:
        symbols = shell.classes(samples[language])
        follow = substring_automaton([int(s) if s != _UNSEEN else -1 for s in symbols])
        table = np.zeros((len(follow), width), np.int64)
        for state, steps in enumerate(follow):
            for s, to in steps.items():
                if s >= 0:
                    table[state, s] = (to + first) * width
        start = np.where(table[0] > 0, table[0], first * width)
        table = np.where(table > 0, table, -start)
        table[:, _PAD] = (np.arange(len(follow)) + first) * width
        tables.append(table)
        roots.append(first * width)
        weights.append(math.log2(len(symbols) + 2))
        first += len(follow)
    steps = np.concatenate([np.zeros((1, width), np.int64), *tables]).reshape(-1)
    return LanguageModel(shell.languages, alphabet, steps.astype(np.int32), np.array(roots, np.int32), np.array(weights))


def learn_languages(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model from rows with doc_id, text and lang.

    Reads `docs` documents of each language, chosen by a hash of doc_id, and
    keeps `chars` characters of them, so the driver holds a bounded sample.
    Rows whose text or lang is null teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    share = 2 * chars // docs + 1  # no single long document fills a sample
    rows = usable.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", F.substring("text", 1, share).alias("text"))
    samples: dict[str, str] = {}
    for r in sorted(rows.collect(), key=lambda r: (r.lang, r.doc_id)):
        samples[r.lang] = (samples.get(r.lang, "") + "\n" + r.text)[:chars]
    return build_model(samples)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "") -> DataFrame:
    """`docs` with lang_pred, score (0 to 1: how far ahead the language is of
    the second) and phrase_rate; `prefix` goes before the new names.

    Every text is parsed whole. One that is null or has no letter is
    undetermined, with score 0 and no rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, phrase_rate double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker have left
        return shared.value.predict(texts)

    named = docs.withColumn("_guess", guess(F.col(text)))
    return named.withColumns({prefix + c: F.col(f"_guess.{c}") for c in ("lang_pred", "score", "phrase_rate")}).drop("_guess")


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are
    not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

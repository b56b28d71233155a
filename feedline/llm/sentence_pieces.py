"""SentencePiece encoding and decoding by a relational lattice.

The words of a corpus are few beside its text. Each distinct word is exploded
into its substrings, which are joined to the piece table: the matches are the
edges of the word's lattice. A fold over them picks the pieces. Unigram models
take the path of the highest score (Viterbi). Models trained by merging take
the edges in the order in which their pieces were merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import isqrt
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_PARTS = 1 << 17  # parts of texts cut into words at a time
_TEXTS = 2000  # texts sent and encoded together
LONGEST = 61  # characters of a word that a lattice is built for: its cuts fit one integer
#: Ways to cut a text into words, finest first. No piece may span two words.
_WORDS = (rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}\n]+|{SPACE}+|\n", rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NORMAL, _BYTE = 1, 6  # kinds of piece that text can become


@dataclass
class Pieces:
    """What a model file says: pieces with ids and scores, how it was trained,
    and the finest pattern for words that none of its pieces crosses."""

    rows: list[tuple[str, int, float]]
    merged: bool
    first_byte: int
    words: str
    file: bytes


def read_pieces(path: str | None = None) -> Pieces:
    """The pieces of a model file that keeps text as it is and falls back to bytes."""
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_bytes()
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(file)
    if model.normalizer_spec.name != "identity" or not model.trainer_spec.byte_fallback:
        raise ValueError("the model must leave text unchanged and fall back to bytes")
    rows = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == _NORMAL]
    first_byte = next(i for i, p in enumerate(model.pieces) if p.type == _BYTE)
    words = next(w for w in _WORDS if all(_python_pattern(w).fullmatch(p) for p, _, _ in rows))
    return Pieces(rows, model.trainer_spec.model_type == 2, first_byte, words, file)


@lru_cache
def _python_pattern(words: str) -> regex.Pattern:
    return regex.compile(words)


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))


def merged_path(edges: Column, length: Column) -> Column:
    """The pieces that merging makes of a word.

    Cuts are the bits of an integer, at first one before and after every
    character. Edges come in the order of merging. One takes effect if it
    joins exactly two neighbours: both its ends are cuts, with one between.
    """
    def inner(e: Column) -> Column:
        return _bit(e.stop) - _bit(e.start) * 2

    def joined(cuts: Column, e: Column) -> Column:
        ends = _bit(e.start).bitwiseOR(_bit(e.stop))
        apply = (cuts.bitwiseAND(ends) == ends) & (F.bit_count(cuts.bitwiseAND(inner(e))) == 1)
        return F.when(apply, cuts.bitwiseAND(F.bitwise_not(inner(e)))).otherwise(cuts)

    merges = F.sort_array(F.filter(edges, lambda e: e.stop - e.start > 1))
    cuts = F.aggregate(merges, _bit(length + 1) - 1, joined)

    def on_path(e: Column, cuts: Column) -> Column:
        ends = _bit(e.start).bitwiseOR(_bit(e.stop))
        return cuts.bitwiseAND(ends.bitwiseOR(inner(e))) == ends

    return F.transform(F.array(cuts), lambda c: F.filter(edges, lambda e: on_path(e, c)))[0]


def best_path(edges: Column, length: Column) -> Column:
    """The pieces on the path of the highest total score (Viterbi); of equal
    paths, the one whose last pieces are longer."""
    kind = "array<struct<total double, start int, path array<struct<cost double, start int, stop int, id int>>>>"
    begin = F.array(F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("start"), F.array().alias("path"))).cast(kind)

    def extend(best: Column, stop: Column) -> Column:
        ending = F.filter(edges, lambda e: e.stop == stop)
        paths = F.transform(ending, lambda e: F.struct((F.get(best, e.start).total - e.cost).alias("total"), (-e.start).alias("start"), F.concat(F.get(best, e.start).path, F.array(e)).alias("path")))
        return F.concat(best, F.array(F.array_max(paths))).cast(kind)

    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), begin, extend), -1).path


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """`words`, distinct words of up to 61 characters in a column `word`, with ids.

    Other columns stay. If `words` is dealt out by one of them, nothing is shuffled.
    """
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame(pieces.rows, "piece string, id int, score double"))  # one row per piece of the model
    longest = max(len(p) for p, _, _ in pieces.rows)
    starts = words.select("*", F.char_length("word").alias("length"), F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.expr(f"sequence(start + 1, least(length, start + {longest}))")).alias("stop"))
    parts = spans.withColumn("part", F.expr("substring(word, start + 1, stop - start)"))
    known = F.col("id").isNotNull()
    worst = min(s for _, _, s in pieces.rows) - 10  # a character that is no piece is the last resort
    edge = F.struct(F.when(known, -F.col("score")).otherwise(-worst).alias("cost"), "start", "stop", "id")
    matched = parts.join(table, parts.part == table.piece, "left").where(known | (F.col("stop") == F.col("start") + 1))
    lattice = matched.groupBy(*words.columns, "length").agg(F.collect_list(edge).alias("edges"))
    path = (merged_path if pieces.merged else best_path)(F.col("edges"), F.col("length"))

    def in_bytes(start: Column) -> Column:
        digits = F.hex(F.encode(F.substring("word", start + 1, F.lit(1)), "UTF-8"))
        return F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda i: F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("int") + pieces.first_byte)

    in_order = F.sort_array(F.transform(path, lambda e: F.struct(e.start.alias("start"), e.id.alias("id"))))
    return lattice.select(*words.columns, F.flatten(F.transform(in_order, lambda e: F.when(e.id.isNull(), in_bytes(e.start)).otherwise(F.array(e.id)))).alias("ids"))


@lru_cache(maxsize=1)
def _processor(file: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=file)


def _spellings(pieces: Pieces) -> pa.BinaryArray:
    table = {pieces.first_byte + b: bytes([b]) for b in range(256)} | {i: p.replace(SPACE, " ").encode() for p, i, _ in pieces.rows}
    return pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.binary())


def decode(ids: pa.ListArray, spellings: pa.BinaryArray) -> pa.BinaryArray:
    """The texts of lists of ids, in UTF-8; the space that encoding puts in front goes."""
    spelled = pa.ListArray.from_arrays(ids.offsets, spellings.take(ids.values))
    return pc.binary_replace_slice(pc.binary_join(spelled, b""), 0, 1, b"")


def _pack(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpack(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def cut_at_spaces(texts: pa.StringArray | list[str]) -> pa.ListArray:
    """Texts as parts that each begin with their spaces. No word spans two parts."""
    cut = pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", f" {SPACE}"), "")
    while pc.any(pc.match_substring(cut, f"{SPACE} {SPACE}")).as_py():  # a run of spaces stays whole
        cut = pc.replace_substring(cut, f"{SPACE} {SPACE}", SPACE * 2)
    return pc.split_pattern(pc.if_else(pc.equal(texts, ""), "", cut), " ")


def _cut_parts(parts: pa.StringArray, words: regex.Pattern) -> list[str]:
    """The words of all parts, in order. Parts are searched as one string,
    which ends only where the next one's spaces would join those before."""
    ends = np.unique([0, *(np.flatnonzero(pc.ends_with(parts, SPACE)) + 1), len(parts)])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), "")
    return list(chain.from_iterable(map(words.findall, joined.to_pylist())))


def distinct_words(texts: pa.StringArray | list[str], words: regex.Pattern) -> set[str]:
    """The words of texts. What stands between two spaces is cut once."""
    parts = pc.unique(cut_at_spaces(texts).flatten())
    return set().union(*(_cut_parts(parts[i : i + _PARTS], words) for i in range(0, len(parts), _PARTS)))


def send_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with `homes` and `ids` as one compressed row for each home."""
    held = list(batches)
    if not sum(b.num_rows for b in held):
        return
    lexicon = pa.Table.from_batches(held).sort_by("word").combine_chunks()
    homes = lexicon["homes"].combine_chunks()
    home, word = homes.flatten().to_numpy(), np.repeat(np.arange(len(homes)), homes.value_lengths().to_numpy())
    order = np.argsort(home, kind="stable")
    for mine in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        rows = lexicon.take(word[mine])
        ids = rows["ids"].combine_chunks()
        packed = [[" ".join(rows["word"].to_pylist())], pa.array([ids.value_lengths().to_numpy()]), pa.array([ids.flatten().to_numpy()])]
        yield pa.RecordBatch.from_arrays([pa.array(home[mine[:1]]), pa.array([_pack(pa.record_batch(packed, names=["words", "sizes", "ids"]))], pa.binary())], names=["home", "lexicon"])


def _ends(strings: pa.StringArray) -> np.ndarray:
    return np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64)


class Lexicon:
    """Words and their ids as Arrow arrays, which take a small part of the
    memory of as many Python strings."""

    def __init__(self, shares: Iterable[pa.Table], pieces: Pieces):
        """`shares` as `send_home` packs them."""
        words, sizes, ids = [pa.array([], pa.string())], [np.zeros(1, np.int32)], [pa.array([], pa.int32())]
        for share in shares:
            words.append(pc.split_pattern(share["words"].combine_chunks(), " ").flatten())
            sizes.append(share["sizes"].combine_chunks().flatten().to_numpy())
            ids.append(share["ids"].combine_chunks().flatten())
        self.words = pa.concat_arrays(words)
        self.ids = pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes), dtype=np.int32), pa.concat_arrays(ids))
        self.pieces, self.spellings = pieces, _spellings(pieces)

    def _learn_long(self, words: pa.StringArray) -> None:
        """Words that are too long for a lattice are encoded by the library."""
        new = pc.unique(words).to_pylist()
        if missing := [w for w in new if len(w) <= LONGEST]:
            raise KeyError(f"no ids for {missing[:5]}")
        # Nothing merges over a line end: two ids, then the word's own.
        ids = [_processor(self.pieces.file).encode("\n" + w)[2:] for w in new]
        self.words = pa.concat_arrays([self.words, pa.array(new, pa.string())])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.list_(pa.int32()))])

    def _ids_of_parts(self, parts: pa.StringArray) -> pa.ListArray:
        words = pa.array(_cut_parts(parts, _python_pattern(self.pieces.words)), pa.string())
        ends = np.searchsorted(_ends(words), _ends(parts), "right")
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            self._learn_long(words.filter(at.is_null()))
            at = pc.index_in(words, value_set=self.words)
        ids = self.ids.take(at)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array([0, *ends])), ids.values)

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.BooleanArray]:
        """The ids of texts, and whether they give the text back."""
        cut = cut_at_spaces(texts)
        parts = cut.flatten().dictionary_encode()
        known = [self._ids_of_parts(parts.dictionary[i : i + _PARTS]) for i in range(0, len(parts.dictionary), _PARTS)]
        found = pa.chunked_array(known, pa.list_(pa.int32())).combine_chunks().take(parts.indices)
        ids = pa.ListArray.from_arrays(found.offsets.take(cut.offsets), found.values)
        return ids, pc.equal(decode(ids, self.spellings), texts.cast(pa.binary()))


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id, ids, n_tokens and `restored` (whether decoding gives the text
    back) of every document.

    A null or empty text has no ids. A text that itself holds the character
    for spaces comes back with spaces. `docs` is a table as it is read: the
    distinct words of each of its partitions travel to the lexicon and come
    back with their ids to where the partition's texts have gone. Texts and
    ids travel compressed. Words that are too long for a lattice are encoded
    by the library where they stand.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.spark_partition_id().alias("part"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    tasks = 64 * (1 + isqrt(docs.rdd.getNumPartitions()))  # distinct words grow about as the root of the text

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[str] = set()
        home = None
        for rows in batches:
            if rows.num_rows:
                home = rows["part"][0].as_py()
                for i in range(0, rows.num_rows, _TEXTS):
                    found |= distinct_words(rows["text"][i : i + _TEXTS], _python_pattern(shared.value.words))
        dealt: dict[int, list[str]] = {}
        for w in sorted(found):
            if len(w) <= LONGEST:
                dealt.setdefault(crc32(w.encode()) % tasks, []).append(w)
        words = [" ".join(ws) for ws in dealt.values()]  # no word holds a space
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_arrays([pa.array([home] * len(dealt), pa.int32()), pa.array(dealt, pa.int32()), pa.array(words, pa.string())], names=["home", "share", "words"])

    used = rows.select("part", "text").mapInArrow(words_of, "home int, share int, words string").repartition(tasks, "share")
    words = used.select("share", "home", F.explode(F.split("words", " ")).alias("word")).groupBy("share", "word").agg(F.collect_list("home").alias("homes"))
    looked_up = encode_words(words, pieces).select("homes", "word", "ids").mapInArrow(send_home, "home int, lexicon binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(0, rows.num_rows, _TEXTS):
                some = rows.slice(i, _TEXTS)
                yield pa.RecordBatch.from_arrays([some["part"][:1], pa.array([_pack(some)], pa.binary())], names=["home", "rows"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches)
        known = Lexicon(map(_unpack, held["lexicon"].drop_null()), shared.value)
        for value in held["rows"].drop_null():
            rows = _unpack(value)
            ids, same = known.encode(rows["text"].combine_chunks())
            sizes = ids.value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks(), ids, sizes, same], names=["doc_id", "ids", "n_tokens", "restored"])
        pa.default_memory_pool().release_unused()

    texts = rows.mapInArrow(pack, "home int, rows binary")
    homes = texts.unionByName(looked_up, allowMissingColumns=True).groupBy("home")
    return homes.applyInArrow(assemble, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table as SentencePiece ids."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_pieces())

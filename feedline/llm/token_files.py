"""Token files: a corpus as packed token ids, in document order.

A token file is a Parquet file of blocks. Each block holds whole documents as
Simple-8b words, with the offset of every document in it, so that a reader
decodes one block at a time with array operations. `shard` and `block` order
the blocks; `n_ids` is a column of its own, so that the position of any block
in the corpus is found without reading ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import simple8b
from feedline.llm.tokens import END, encoder, shared_vocabulary
from feedline.operators.sequence import running_position
from feedline.sinks.workspace import scratch

BLOCK_IDS = 1 << 16
BLOCKS = "shard int, block int, n_ids long, doc_ids array<long>, offsets array<long>, words binary, escaped binary"
_ARROW = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("offsets", pa.list_(pa.int64())), ("words", pa.binary()), ("escaped", pa.binary())]
)


def _block(shard: int, block: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    sizes = [len(x) for x in ids]
    words, escaped = simple8b.pack(np.concatenate(ids).astype(np.uint64))
    offsets = [0, *np.cumsum(sizes).tolist()]
    row = [shard, block, offsets[-1], doc_ids, offsets, words.astype("<u8").tobytes(), escaped.astype("<u8").tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW, strict=True)], schema=_ARROW)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write every document's ids, each ended by id 0, in ascending doc_id order.

    A null text is an empty one: its end id alone is written. `path` must not
    exist yet. A block is full at 65,536 ids, and longer only where one
    document is.
    """
    spec = shared_vocabulary(docs.sparkSession, vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0
        for rows in batches:
            texts = (t.as_py() for t in rows.column(1))
            for doc_id, ids in zip(rows.column(0).to_pylist(), encoder(spec.value).encode(texts), strict=True):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(END)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield _block(shard, block, doc_ids, held)
                    block, doc_ids, held, size = block + 1, [], [], 0
        if held:
            yield _block(shard, block, doc_ids, held)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (of its ids as little-endian unsigned 32-bit integers), from the files."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    starts = running_position(stored.select("shard", "block", "n_ids"), ["block"], F.col("shard"), weight=F.col("n_ids"), out="before")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for r in rows.to_pylist():
                ids = simple8b.unpack(np.frombuffer(r["words"], "<u8"), np.frombuffer(r["escaped"], "<u8")).astype("<u4")
                spans = list(zip(r["offsets"], r["offsets"][1:], strict=False))
                n = len(spans)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["shard"]] * n, pa.int32()), pa.array([r["block"]] * n, pa.int32()), pa.array(r["doc_ids"], pa.int64()),
                     pa.array([a for a, _ in spans], pa.int64()), pa.array([b - a for a, b in spans], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in spans], pa.int64())],
                    names=["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    decoded = stored.mapInArrow(documents, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    placed = decoded.join(starts.select("shard", "block", "before"), ["shard", "block"])
    return placed.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the `documents` table as token files and read them back."""
    path = scratch(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path)

"""Queries and vectors side by side, in groups that a task can hold."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 17  # most vectors that are searched together
_LEAST = 1 << 13  # vectors that are worth a task
_NUMBERS = 1 << 23  # most components of a block, on average
_CELL = ["n", "part", "block"]


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """The vectors of a column, all of one length, as rows."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(rows, -1)


def exact(*sides: np.ndarray) -> list[np.ndarray]:
    """Matrices of whole numbers in the fastest type that adds up the products
    of their rows without rounding."""
    most = sides[0].shape[1] * math.prod(max(int(s.max(initial=0)), -int(s.min(initial=0))) for s in sides)
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return [s.astype(kind) for s in sides]


def searched(queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], names: list[str], block: int = BLOCK) -> DataFrame:
    """The columns of whole numbers that `search` finds for the queries in the vectors.

    Both sides have vec_id and v, an array of whole numbers; only vectors of
    equal length meet. Each group of queries meets each block of vectors in a
    task of its own. A block has about as many vectors as there are queries,
    so that the copies of the queries add up to the vectors once.
    """
    largest = F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v")))
    count, numbers, most = vectors.agg(F.count(F.lit(1)), F.sum(F.size("v")), F.max(largest)).first()
    asked = queries.count()
    fit = min(block, max(1, _NUMBERS * count // max(1, numbers or 0)))
    blocks, parts = max(1, -(-count // min(fit, max(_LEAST, asked)))), max(1, -(-asked // fit))
    kind = "smallint" if (most or 0) < 1 << 15 else "int" if most < 1 << 31 else "bigint"

    def dealt(df: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        columns = {c: F.col(c) for c in df.columns} | {"v": F.col("v").cast(f"array<{kind}>"), "n": F.size("v"), own: F.pmod(F.xxhash64("vec_id"), F.lit(groups))}
        kept = df.select(*(value.alias(name) for name, value in columns.items()))  # new columns, as both sides may come from one table
        return kept.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).repartition(blocks * parts, *_CELL)

    def found(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns = search(asked, held) if asked.num_rows and held.num_rows else {}
        return pa.table({name: pa.array(columns.get(name, []), pa.int64()) for name in names})

    asks, holds = dealt(queries, "part", parts, "block", blocks), dealt(vectors, "block", blocks, "part", parts)
    return asks.groupBy(*_CELL).cogroup(holds.groupBy(*_CELL)).applyInArrow(found, ", ".join(f"{n} long" for n in names))

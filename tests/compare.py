"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v, digits=3):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duckdb_rows(sql: str, folder: str, tables: list[str], columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def plain_rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"

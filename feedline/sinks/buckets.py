"""Tables that changes keep current, cut into buckets by a hash of the key, so
that a change reads and writes only the buckets it touches.

The rows of a version lie in `<root>/v=<n>/key_bucket=<b>`. `<root>/commits/v=<n>`
says which folders make up each bucket at that version, and is written last.
Readers follow the newest commit, so they see the table before a change or
after it. Folders are never written again: a version that has been committed
is not applied a second time, and buckets without changes keep their files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.sinks.workspace import children, staged

BUCKETS = 64
FOLDERS = 16  # folders a bucket may have before they are written as one
FEW = 16  # rows for each bucket; more of them hardly leave a bucket out
_BUCKET = "key_bucket"


class BucketedTable:
    """A table with rows of `schema`, found by `keys`."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root.rstrip("/"), schema, keys, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias(_BUCKET)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        commits = children(self.spark, f"{self.root}/commits")
        return sorted(int(n[2:]) for n in commits if "_SUCCESS" in children(self.spark, f"{self.root}/commits/{n}"))

    def _folders(self, before: int | None) -> dict[int, list[int]]:
        """For each bucket the versions whose folders hold its rows."""
        done = [v for v in self.versions() if before is None or v < before]
        if not done:
            return {}
        return {r.bucket: list(r.held) for r in self.spark.read.parquet(f"{self.root}/commits/v={done[-1]}").collect()}

    def _read(self, folders: dict[int, list[int]]) -> DataFrame:
        paths = [f"{self.root}/v={v}/{_BUCKET}={b}" for b, held in folders.items() for v in held]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The rows of the newest version."""
        return self._read(self._folders(None))

    def _touched(self, keyed: DataFrame) -> set[int]:
        return {r[0] for r in keyed.select(self._bucket()).distinct().collect()}

    def beside(self, keyed: DataFrame, before: int | None = None) -> DataFrame:
        """The rows of the buckets that the keys of `keyed` fall into, or of all
        buckets where it has many rows: these are not read just to find that out."""
        if folders := self._folders(before):
            some = keyed.select(self._bucket()).take(FEW * self.buckets)
            if len(some) < FEW * self.buckets:
                folders = {b: folders[b] for b in {r[0] for r in some} & folders.keys()}
        return self._read(folders)

    def replace(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Write merge(old rows, changes) for the buckets of the changes."""
        if version in (done := self.versions()):
            return
        version = max(done, default=-1) + 1 if version is None else version
        changes = staged(changes, "changes")
        folders, touched = self._folders(version), self._touched(changes)
        old = self._read({b: held for b, held in folders.items() if b in touched})
        self._write(merge(old, changes), version, {b: held for b, held in folders.items() if b not in touched})

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Add rows beside those of their buckets. A bucket of many folders is
        written anew as one."""
        if version in (done := self.versions()):
            return
        version = max(done, default=-1) + 1 if version is None else version
        folders = self._folders(version)
        full = {b: held for b, held in folders.items() if len(held) >= FOLDERS}
        rows = rows.select(self.schema.names)
        self._write(rows.union(self._read(full)) if full else rows, version, {b: held for b, held in folders.items() if b not in full})

    def _write(self, rows: DataFrame, version: int, kept: dict[int, list[int]]) -> None:
        path = f"{self.root}/v={version}"
        named = rows.select(*self.schema.names, self._bucket())
        named.hint("rebalance", _BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(path)
        written = {int(n.split("=")[1]) for n in children(self.spark, path) if "=" in n}
        held = [(b, [*kept.get(b, []), *([version] if b in written else [])]) for b in sorted(kept.keys() | written)]
        self.spark.createDataFrame(held, "bucket int, held array<long>").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/v={version}")

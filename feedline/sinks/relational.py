"""Relational table sink (JDBC): page rows appended in commits of a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10) -> None:
    """Append rows to a relational table. Statements go out `batch_size` rows
    at a time; Spark commits once for each partition."""
    props = dict(properties or {})
    rows.write.option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED").jdbc(
        url, table, mode="append", properties=props
    )

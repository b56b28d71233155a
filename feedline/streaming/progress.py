"""Progress of streaming queries, kept as a table with one row per trigger."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from feedline.sinks.workspace import children
from feedline.streaming.archiver import INGEST_METRICS

PROGRESS = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("trigger_time", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_archived", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("input_rows_per_second", T.DoubleType()),
        T.StructField("processed_rows_per_second", T.DoubleType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)
ROWS_PER_FILE = 100


def progress_row(progress: dict) -> tuple:
    """One trigger's report as a row of PROGRESS."""
    observed = (progress.get("observedMetrics") or {}).get(INGEST_METRICS) or {}
    rejected = observed.get("rows_rejected")
    read = observed.get("rows_read", progress.get("numInputRows"))
    written = (progress.get("sink") or {}).get("numOutputRows")
    return (
        progress["id"], progress["runId"], progress.get("name"), progress["batchId"], progress["timestamp"],
        read, read if written in (None, -1) and observed else written, rejected,
        float(progress.get("inputRowsPerSecond") or 0.0), float(progress.get("processedRowsPerSecond") or 0.0),
        (progress.get("durationMs") or {}).get("triggerExecution"),
    )


class ProgressLog(StreamingQueryListener):
    """Appends every trigger of the session's queries (or of those named) to a
    table. Reports wait in memory until a file's worth has come or a query ends.
    """

    def __init__(self, spark: SparkSession, path: str, names: tuple[str, ...] = ()):
        self.spark, self.path, self.names = spark, path, names
        self.waiting: list[tuple] = []
        self.running: set[str] = set()
        self.ended = Condition()

    def onQueryStarted(self, event) -> None:
        if not self.names or event.name in self.names:
            self.running.add(str(event.runId))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = json.loads(event.progress.json)
        if not self.names or progress.get("name") in self.names:
            self.waiting.append(progress_row(progress))
        if len(self.waiting) >= ROWS_PER_FILE:
            self.write()

    def onQueryTerminated(self, event) -> None:
        self.write()
        with self.ended:
            self.running.discard(str(event.runId))
            self.ended.notify_all()

    def wait_for_reports(self, seconds: float = 60) -> None:
        """Return once the last reports of all queries that have stopped are in."""
        stopped = self.running - {str(q.runId) for q in self.spark.streams.active}
        with self.ended:
            self.ended.wait_for(lambda: not stopped & self.running, seconds)

    def write(self) -> None:
        rows, self.waiting = self.waiting, []
        if rows:
            self.spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        if not children(self.spark, self.path):
            return self.spark.createDataFrame([], PROGRESS)
        return self.spark.read.schema(PROGRESS).parquet(self.path)


@contextmanager
def recorded_progress(spark: SparkSession, path: str, names: tuple[str, ...] = ()) -> Iterator[ProgressLog]:
    """A log of all triggers that end within the block."""
    log = ProgressLog(spark, path, names)
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        log.wait_for_reports()
        spark.streams.removeListener(log)
        log.write()

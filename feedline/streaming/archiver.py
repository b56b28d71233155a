"""The archiver and its running count as Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from feedline.operators.changes import archive_rows
from feedline.sinks.archive import read_archive, start_archive_stream

INGEST_METRICS = "ingest"


def observed_archive_rows(records: DataFrame) -> DataFrame:
    """Archive rows with per-trigger metrics: rows read and rows whose
    payload could not be used (all payload columns null)."""
    rows = archive_rows(records)
    unusable = F.col("meta_id").isNull() & F.col("type").isNull() & F.col("schema").isNull() & F.col("id").isNull()
    return rows.observe(
        INGEST_METRICS,
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(unusable, 1)).alias("rows_rejected"),
    )


def start_archiver(
    records: DataFrame, archive_path: str, checkpoint: str, name: str = "change_archive", available_now: bool = True
) -> StreamingQuery:
    """Topic stream → 32-column rows → partitioned Parquet, checkpointed."""
    return start_archive_stream(observed_archive_rows(records), archive_path, checkpoint, name, available_now)


def start_running_count(
    spark: SparkSession, archive_path: str, name: str = "archive_row_count", processing_time: str = "5 seconds"
) -> StreamingQuery:
    """Tail the archive and keep its row count as a one-row live table
    named `name`. The folder may still be empty when the count starts."""
    tail = read_archive(spark, archive_path, stream=True)
    counts = tail.agg(F.count(F.lit(1)).alias("qty"))
    return (
        counts.writeStream.format("memory")
        .queryName(name)
        .outputMode("complete")
        .trigger(processingTime=processing_time)
        .start()
    )


def live_count(spark: SparkSession, name: str = "archive_row_count") -> DataFrame:
    """The live count by name: 0 before the first trigger has output."""
    return spark.sql(f"SELECT coalesce(max(qty), 0) AS qty FROM {name}")


def stop_queries(spark: SparkSession, names: list[str]) -> list[tuple[str, str]]:
    """Stop the named queries in that order (the count before ingestion, say)
    and leave all others running. Returns (id, name) of those stopped."""
    running = {q.name: q for q in spark.streams.active}
    stopped = [running[name] for name in names if name in running]
    for query in stopped:
        query.stop()
    return [(query.id, query.name) for query in stopped]


class CountReporter(StreamingQueryListener):
    """Reports the archive's live row count whenever a trigger of the count
    query ends, and when that query is gone."""

    def __init__(self, spark: SparkSession, name: str, report: Callable[[str], None] = print):
        self.spark, self.name, self.report = spark, name, report
        self.run: str | None = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = str(event.runId)

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name:
            self.report(f"archived rows: {live_count(self.spark, self.name).first()['qty']}")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run:
            self.report(f"query {self.name} is not running")


def run_until_interrupted(spark: SparkSession, names: list[str], report: Callable[[str], None] = print) -> list[tuple[str, str]]:
    """Report the count kept by the first of the named queries until one of
    the session's queries ends or the program is interrupted; then stop the
    named ones in order and say so."""
    reporter = CountReporter(spark, names[0], report)
    spark.streams.addListener(reporter)
    spark.streams.resetTerminated()  # those that ended earlier don't count
    try:
        if set(names) <= {q.name for q in spark.streams.active}:
            spark.streams.awaitAnyTermination()
    except KeyboardInterrupt:
        pass
    finally:
        stopped = stop_queries(spark, names)
        spark.streams.removeListener(reporter)
        for query_id, name in stopped:
            report(f"stopped {name} ({query_id})")
    return stopped

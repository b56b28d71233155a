"""The new-page publisher as a stream over landed capture frames.

Each micro-batch numbers its kept pages in arrival order with the same
distributed numbering as the batch job, continuing from the count carried in
the publisher's state. Full batches of ten are written out (rows and one
JSON-array message per batch); the partial batch is kept in the state and
completed by the next micro-batch. State and output are stored per
micro-batch id, so a replayed micro-batch rewrites the same files and
restarts neither lose nor repeat pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.plans.captures import batch_messages, kept_pages, number_in_arrival_order, payload_rejects
from feedline.schemas import COMPACT, COMPACT_COLUMNS, NEW_PAGE_TOPIC
from feedline.sinks.topics import write_kafka
from feedline.sinks.workspace import children

_FLUSHED = "flushed"  # kept beside a state whose pending pages have been published
_PENDING = T.StructType([T.StructField("n", T.LongType())] + list(COMPACT.fields))


class PagePublisher:
    """foreachBatch function with the publisher's carried state.

    Folders under `root`: state/batch=<id> (pending rows with their numbers,
    and the count so far), pages/batch=<id> (published rows), messages/
    batch=<id> (JSON-array records for the new-page topic) and
    rejects/batch=<id> (quarantined frames with a reason).
    """

    def __init__(
        self, spark: SparkSession, namespaces: DataFrame, root: str, size: int = 10,
        bootstrap_servers: str | None = None, topic: str = NEW_PAGE_TOPIC,
    ):
        self.spark = spark
        self.namespaces = namespaces
        self.root = root.rstrip("/")
        self.size = size
        self.bootstrap_servers = bootstrap_servers
        self.topic = topic

    def _state(self, batch_id: int) -> tuple[DataFrame, int]:
        """Pages that wait for their batch to fill, and how many places are taken."""
        if batch_id < 0:
            return self.spark.createDataFrame([], _PENDING), 0
        base = f"{self.root}/state/batch={batch_id}"
        if _FLUSHED in children(self.spark, base):
            return self.spark.createDataFrame([], _PENDING), self.spark.read.parquet(f"{base}/{_FLUSHED}").first()["total"]
        total = self.spark.read.parquet(f"{base}/count").first()["total"]
        return self.spark.read.schema(_PENDING).parquet(f"{base}/pending"), total

    def _last_batch(self) -> int:
        return max((int(n.split("=")[1]) for n in children(self.spark, f"{self.root}/state")), default=-1)

    def _emit(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.select(
            F.floor(F.col("n") / self.size).cast("long").alias("batch_no"),
            (F.col("n") % self.size).cast("int").alias("pos"),
            *COMPACT_COLUMNS,
        ).cache()
        out.write.mode("overwrite").parquet(f"{self.root}/pages/batch={batch_id}")
        messages = batch_messages(out).select(
            F.lit(None).cast("binary").alias("key"), F.encode("message", "UTF-8").alias("value"),
            F.lit(NEW_PAGE_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("batch_no").alias("offset"),
        )
        messages.write.mode("overwrite").parquet(f"{self.root}/messages/batch={batch_id}")
        if self.bootstrap_servers:
            # Keyless JSON-array records in batch order (at-least-once).
            landed = self.spark.read.parquet(f"{self.root}/messages/batch={batch_id}").orderBy("offset")
            write_kafka(landed.select("key", "value"), self.bootstrap_servers, self.topic)
        out.unpersist()

    def __call__(self, frames: DataFrame, batch_id: int) -> None:
        pending, start = self._state(batch_id - 1)
        payload_rejects(frames).write.mode("overwrite").parquet(f"{self.root}/rejects/batch={batch_id}")
        fresh = number_in_arrival_order(kept_pages(frames, self.namespaces)).cache()
        added = fresh.count()
        fresh_rows = fresh.select((F.col("n") + F.lit(start)).alias("n"), *COMPACT_COLUMNS)
        rows = pending.unionByName(fresh_rows)
        total = start + added
        cut = (total // self.size) * self.size
        self._emit(rows.where(F.col("n") < cut), batch_id)
        base = f"{self.root}/state/batch={batch_id}"
        rows.where(F.col("n") >= cut).write.mode("overwrite").parquet(f"{base}/pending")
        self.spark.createDataFrame([(total,)], "total long").write.mode("overwrite").parquet(f"{base}/count")
        fresh.unpersist()

    def flush(self) -> None:
        """End of input: publish the pending partial batch. If input resumes,
        its pages begin the batch after that one."""
        last = self._last_batch()
        pending, total = self._state(last)
        if pending.isEmpty():
            return
        self._emit(pending, f"{last}-final")
        taken = -(-total // self.size) * self.size
        self.spark.createDataFrame([(taken,)], "total long").write.mode("overwrite").parquet(f"{self.root}/state/batch={last}/{_FLUSHED}")

    def published(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/pages/*")

    def messages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/messages/*")

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rejects/*")


def start_publisher(frames: DataFrame, publisher: PagePublisher, checkpoint: str, name: str = "new_page_publisher") -> StreamingQuery:
    """Run the publisher over a frame stream until the available input is done."""
    return (
        frames.writeStream.queryName(name)
        .foreachBatch(publisher)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""New pages of the change topic in numbered batches, as they arrive.

Each topic partition fills its own batches, in offset order. The pages of a
batch that isn't full wait in the query's state, which outlives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from feedline.plans.new_pages import new_pages_from_topic
from feedline.schemas import COMPACT, COMPACT_COLUMNS

_PLACE = [T.StructField("partition", T.IntegerType()), T.StructField("batch_no", T.LongType()), T.StructField("pos", T.IntegerType())]
PUBLISHED = T.StructType([*_PLACE, *COMPACT.fields])
#: Pages pass through the state as JSON text, which keeps missing values and large numbers as they are.
_PAGE = T.StructField("page", T.StringType())
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class PageBatches(StatefulProcessor):
    """Puts out full batches of `size` pages. Once no page has come for
    `idle_ms`, those that wait go out as a short batch, and the next page
    begins another one."""

    def __init__(self, size: int, idle_ms: int):
        self.size, self.idle_ms = size, idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", T.StructType([_PAGE]))
        self.batch_no = handle.getValueState("batch_no", T.StructType([T.StructField("n", T.LongType())]))

    def _number(self, partition: int, new: list[str], full_only: bool) -> pd.DataFrame:
        """Take the pages that go out, keep the others waiting."""
        pages = [row[0] for row in self.waiting.get()] + new if self.waiting.exists() else new
        first = self.batch_no.get()[0] if self.batch_no.exists() else 0
        batches = len(pages) // self.size if full_only else -(-len(pages) // self.size)
        out, rest = pages[: batches * self.size], pages[batches * self.size :]
        self.batch_no.update((first + batches,))
        self.waiting.clear()
        if rest:
            self.waiting.put([(page,) for page in rest])
        places = [divmod(i, self.size) for i in range(len(out))]
        return pd.DataFrame({"partition": partition, "batch_no": [first + b for b, _ in places], "pos": [p for _, p in places], "page": pd.Series(out, dtype=object)})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values("offset", kind="stable")
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        yield self._number(key[0], new["page"].tolist(), full_only=True)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.idle_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._number(key[0], [], full_only=False)

    def close(self) -> None:
        pass


def start_page_batches(
    records: DataFrame, namespaces: DataFrame, path: str, checkpoint: str, size: int = 10, idle_seconds: float = 60,
    name: str = "page_batches", processing_time: str = "5 seconds",
) -> StreamingQuery:
    """Append the numbered pages of the change topic to Parquet files at `path`."""
    spark: SparkSession = records.sparkSession
    pages = new_pages_from_topic(records, namespaces).select("partition", "offset", F.to_json(F.struct(*COMPACT_COLUMNS)).alias("page"))
    numbered = pages.groupBy("partition").transformWithStateInPandas(
        PageBatches(size, int(idle_seconds * 1000)), T.StructType([*_PLACE, _PAGE]), "append", "processingTime"
    )
    numbered = numbered.select("partition", "batch_no", "pos", F.explode(F.array(F.from_json("page", COMPACT))).alias("page"))
    numbered = numbered.select("partition", "batch_no", "pos", "page.*")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)  # lists and timers need it; the query keeps the setting it starts with
    try:
        return (
            numbered.writeStream.queryName(name).format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time)
            .start()
        )
    finally:
        spark.conf.set(provider, before)

"""De-duplication of the change topic by meta.id, however late a copy comes.

The ids that have been passed on are kept in a table of hash buckets. A
micro-batch looks its ids up in those buckets and adds the new ones, so neither
an id nor an event is ever given up for its age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.operators.changes import archive_rows, first_deliveries, with_meta_id
from feedline.schemas import ARCHIVE_PARTITIONS
from feedline.sinks.archive import stored
from feedline.sinks.buckets import BucketedTable
from feedline.sinks.workspace import staged

SEEN = T.StructType([T.StructField("meta_id", T.StringType())])
FORWARDED = ["partition", "offset", "meta_id", "timestamp", "value"]

Writer = Callable[[DataFrame, int], None]


def _event(meta_id: Column) -> Column:
    """What tells events apart. A record without a meta.id is an event of its
    own, so any number of them is kept and spread over all tasks."""
    return F.coalesce(F.concat(F.lit("id:"), meta_id), F.concat(F.lit("record:"), F.monotonically_increasing_id())).alias("event")


class FirstDeliveries:
    """foreachBatch function that hands `write` each event once.

    Of the records that share a meta.id the first is passed on: that of the
    earliest micro-batch, and within it by broker time, partition and offset.
    Records without a meta.id all pass; those that hold no JSON object pass
    with `keep_unusable` and are dropped without it.

    `write` gets the rows (topic columns and meta_id) and the micro-batch's id,
    and must replace what it wrote under the same id. Ids are noted after it,
    so a micro-batch that broke off is judged and written the same way again.
    """

    def __init__(self, spark: SparkSession, index_path: str, write: Writer, keep_unusable: bool = False):
        self.seen = BucketedTable(spark, index_path, SEEN, ["meta_id"])
        self.write, self.keep_unusable = write, keep_unusable

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        keyed = with_meta_id(records, self.keep_unusable)
        seen = self.seen.beside(keyed.where(F.col("meta_id").isNotNull()), before=batch_id)
        first = first_deliveries(keyed.select("*", _event(F.col("meta_id"))), "event")
        passed = staged(first.join(seen.select(_event(F.col("meta_id"))), "event", "left_anti").drop("event"), "first-deliveries")
        self.write(passed, batch_id)
        self.seen.append(passed.where(F.col("meta_id").isNotNull()), batch_id)


def to_folder(path: str) -> Writer:
    """Each micro-batch in a folder of its own, `<path>/batch=<id>`."""
    return lambda rows, batch_id: rows.select(*FORWARDED).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def to_archive(path: str) -> Writer:
    """Archive rows by day, then site, then micro-batch: a replayed one
    replaces its own files and no others."""

    def write(rows: DataFrame, batch_id: int) -> None:
        named = stored(archive_rows(rows)).withColumn("batch", F.lit(batch_id))
        writer = named.hint("rebalance", *ARCHIVE_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*ARCHIVE_PARTITIONS, "batch").parquet(path)

    return write


def start_dedup(records: DataFrame, target: FirstDeliveries, checkpoint: str, name: str = "first_deliveries") -> StreamingQuery:
    """Run over the change topic until the available input is done."""
    return (
        records.writeStream.queryName(name)
        .foreachBatch(target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""The page loader as a stream: messages of the new-page topic are unpacked,
validated and merged into the page table, with rejects quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedline.plans.page_table import load_pages
from feedline.sinks.buckets import BucketedTable
from feedline.sinks.relational import append_jdbc


def start_page_loader(
    messages: DataFrame, table: BucketedTable, rejects_path: str, checkpoint: str, name: str = "page_loader",
    jdbc: dict | None = None,
) -> StreamingQuery:
    """Run the loader over a new-page topic stream until the available input is done.

    A micro-batch that is run again adds nothing to the table. `jdbc` (url,
    table, properties) also appends the added rows to a relational table, at
    least once.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        added = load_pages(table, batch, rejects_path, batch_id)
        if jdbc:
            append_jdbc(added, **jdbc)

    return (
        messages.writeStream.queryName(name)
        .foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Console output of decoded topic lines, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def show_lines(lines: DataFrame) -> None:
    """Print the `text` column of a batch, one line per record. All records
    are printed; the driver holds one partition of them at a time."""
    for row in lines.select("text").toLocalIterator():
        print(row.text)


def start_console(lines: DataFrame, checkpoint: str, name: str = "topic_inspect") -> StreamingQuery:
    """Print each micro-batch's lines as they arrive."""
    return (
        lines.select("text").writeStream.foreachBatch(lambda batch, _: show_lines(batch)).queryName(name)
        .option("checkpointLocation", checkpoint).start()
    )

"""Server-Sent-Events captures: frames of `event:`, `id:` and `data:` lines.

A capture file is a sequence of frames separated by blank lines. Raw files are
read line by line, in parallel splits, in batch or as a stream, and put back
into numbered frames. Landed frames are parsed with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.operators.sequence import running_position
from feedline.schemas import FRAME
from feedline.sinks.workspace import staged

# A `data:` field runs up to the next line that starts a field (`data:`,
# `event:`, `id:`, `retry:`) or a comment (`:`), so unprefixed continuation
# lines of a pretty-printed payload stay part of it.
_DATA = r"(?dms)^data: ?(.*?)(?=\n(?:data|event|id|retry)?:|\z)"
_EVENT = r"(?dm)^event: ?(.*)$"
_ID = r"(?dm)^id: ?(.*)$"

ARRIVAL_ORDER = ["landed_at", "capture_file", "frame_no"]


def normalise_lines(frame_text: Column) -> Column:
    """CRLF as LF, without the blank line that ends the frame."""
    return F.regexp_replace(F.regexp_replace(frame_text, "\r\n", "\n"), "\n+$", "")


def event_name(text: Column) -> Column:
    return F.when(text.rlike(r"(?dm)^event:"), F.regexp_extract(text, _EVENT, 1)).otherwise(F.lit("message"))


def cursor_text(text: Column) -> Column:
    return F.when(text.rlike(r"(?dm)^id:"), F.regexp_extract(text, _ID, 1))


def data_text(text: Column) -> Column:
    return F.array_join(F.regexp_extract_all(text, F.lit(_DATA), 1), "\n")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Landed frames → capture_file, frame_no, landed_at, event, id, data.

    One row per input row; pings, comment-only frames and broken payloads
    stay, as do repeated frames.
    """
    text = normalise_lines(F.col("frame_text"))
    return frames.select(
        "capture_file",
        "frame_no",
        "landed_at",
        event_name(text).alias("event"),
        cursor_text(text).alias("id"),
        data_text(text).alias("data"),
        F.col("frame_text"),
    )


def read_capture_lines(spark: SparkSession, path: str, stream: bool = False, name: str | None = None) -> DataFrame:
    """Raw capture files line by line: capture_file, split_start and value.

    Large files are read in several splits. Files must land whole. Each is
    called by its file name, or by the folder column `name` (`<path>/<name>=<value>/...`).
    """
    reader = (spark.readStream if stream else spark.read).option("lineSep", "\n")
    lines = reader.schema(f"value string, {name} string" if name else "value string").text(path)
    called = F.col(name) if name else F.col("_metadata.file_name")
    return lines.select(called.alias("capture_file"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"), "value")


def _frame_fields(lines: Column) -> Column:
    """event, id and data of a frame's lines. A line that is no field continues
    the `id` or `data` begun last, as in pretty-printed payloads."""
    text = T.StringType()
    start = F.struct(F.lit("message").alias("event"), F.lit(None).cast(text).alias("id"), F.lit(None).cast(text).alias("data"), F.lit("").alias("open"))

    def read(held: Column, line: Column) -> Column:
        field = F.regexp_extract(line, r"^(event|id|data|retry|):", 1)
        skipped = line.startswith(":") | (field == "retry")
        value = F.regexp_replace(line, r"^(event|id|data): ?", "")
        more = (field == "") & ~skipped
        event = F.when(field == "event", value).otherwise(held["event"])
        cursor = F.when(field == "id", value).when(more & (held["open"] == "id"), F.concat(held["id"], F.lit("\n"), line)).otherwise(held["id"])
        longer = F.concat_ws("\n", held["data"], value)  # leaves out a null
        data = F.when((field == "data") | (more & (held["open"] == "data")), longer).otherwise(held["data"])
        begun = F.when(field.isin("id", "data"), field).otherwise(held["open"])
        return F.struct(event.alias("event"), cursor.alias("id"), data.alias("data"), begun.alias("open"))

    return F.aggregate(lines, start, read)


def capture_frames(lines: DataFrame) -> DataFrame:
    """Lines of capture files → capture_file, frame_no (from 0 in each file),
    event, id and data.

    A frame is a run of lines that aren't empty, wherever the file was split.
    Lines are numbered as they are read. What a split needs to know of those
    before it, its last line and how many frames began, comes from one row per
    split.
    """
    numbered = staged(lines.select("*", F.monotonically_increasing_id().alias("line_no")), "capture-lines")
    text = F.regexp_replace("value", r"\r\z", "")  # CRLF ends a line too
    split = Window.partitionBy("path", "split_start").orderBy("line_no")
    marked = numbered.select("*", text.alias("line"), F.lag(text != "").over(split).alias("goes_on"))
    last = numbered.groupBy("path", "split_start").agg(F.max_by(text != "", "line_no").alias("filled"))
    before = last.select("path", "split_start", F.lag("filled", 1, False).over(Window.partitionBy("path").orderBy("split_start")).alias("before"))
    filled = marked.join(before, ["path", "split_start"]).where("line != ''")
    begins = (~F.coalesce("goes_on", "before")).cast("long")
    place = running_position(filled, ["line_no"], F.col("split_start"), group=["path"], weight=begins, out="begun")
    frame_no = F.col("begun") + begins - 1
    frames = place.groupBy("capture_file", "path", frame_no.alias("frame_no")).agg(F.sort_array(F.collect_list(F.struct("split_start", "line_no", "line"))).alias("lines"))
    fields = _frame_fields(F.transform("lines", lambda x: x["line"]))
    read = frames.select("capture_file", "frame_no", F.explode(F.array(fields)).alias("f"))
    return read.select("capture_file", "frame_no", "f.event", "f.id", F.coalesce("f.data", F.lit("")).alias("data"))


def start_capture_import(lines: DataFrame, path: str, checkpoint: str, name: str = "capture_import") -> StreamingQuery:
    """Frames of capture files as they arrive, each micro-batch in a folder of
    its own (`<path>/batch=<id>`), until the available files are done."""

    def write(batch: DataFrame, batch_id: int) -> None:
        capture_frames(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return lines.writeStream.queryName(name).foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def frames_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed frame rows (Parquet, FRAME schema) as a stream, oldest file first."""
    reader = spark.readStream.schema(FRAME)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)

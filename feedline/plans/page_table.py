"""The new-page topic and the relational page table: unpack batch messages,
validate elements, load, merge idempotently, rebatch, reconcile and dedup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.payload import array_objects, json_value, utf8_text, with_parsed_object
from feedline.functions.times import sql_datetime, utc_wall_clock
from feedline.operators.changes import distinct_changes, first_deliveries, valid_changes
from feedline.operators.sequence import running_position
from feedline.schemas import COMPACT, COMPACT_COLUMNS, PAGE_ROW
from feedline.sinks.buckets import BucketedTable
from feedline.sinks.workspace import staged

OFFSETS_PER_BUCKET = 1 << 16
KEY = ["domain", "id"]


def _messages(page_batches: DataFrame) -> DataFrame:
    """partition, offset, whether there are bytes, the text if they are UTF-8,
    and `json`, the text if it is one JSON value. The reading is fenced by an
    explode, so later steps don't repeat it."""
    text = page_batches.select("partition", "offset", F.col("value").isNotNull().alias("filled"), utf8_text(F.col("value")).alias("text"))
    read = text.select("partition", "offset", "filled", F.explode(F.array(F.struct("text", json_value(F.col("text")).alias("json")))).alias("m"))
    return read.select("partition", "offset", "filled", "m.text", "m.json")


def _pages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each element of array messages: `keep`, pos and element
    (null unless it is an object)."""
    arrays = messages.where(F.col("json").startswith("[") & F.col("text").rlike(r"^[ \t\r\n]*\["))
    items = arrays.select(*keep, F.posexplode(array_objects(F.col("json"))).alias("pos", "item"))
    return with_parsed_object(items, F.col("item"), COMPACT, out="element", drop=("item",))


def message_elements(page_batches: DataFrame) -> DataFrame:
    """Batch messages → message rejects (pos null) and array elements.

    Columns: source_partition, source_offset, pos, element (struct of the 8
    fields, null when the element is not an object), reason (null when the
    element loads). Lone objects, scalars and empty arrays give no rows.
    """
    place = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")]
    msgs = _messages(page_batches)
    msg_reason = F.when(F.col("filled") & F.col("text").isNull(), F.lit("not_utf8")).when(
        F.col("text").isNotNull() & F.col("json").isNull(), F.lit("unparsable")
    )
    rejected = msgs.where(msg_reason.isNotNull()).select(
        *place, F.lit(None).cast("int").alias("pos"), F.lit(None).cast(COMPACT).alias("element"), msg_reason.alias("reason")
    )
    items = _pages(msgs, ["partition", "offset"]).select(*place, F.col("pos").cast("int"), "element")
    e = F.col("element")
    reason = (
        F.when(e.isNull(), F.lit("unparsable"))
        .when(e["id"].isNull(), F.lit("missing_id"))
        .when(e["domain"].isNull(), F.lit("missing_domain"))
        .when(sql_datetime(e["timestamp"]).isNull(), F.lit("missing_timestamp"))
        .when(e["user_type"].isNull(), F.lit("missing_user_type"))
    )
    items = items.withColumn("reason", reason)
    return rejected.unionByName(items)


def _page_row(e: Column) -> list[Column]:
    return [
        e["id"].alias("id"), e["domain"].alias("domain"), e["namespace"].alias("namespace"),
        e["title"].alias("title"), sql_datetime(e["timestamp"]).alias("timestamp"),
        e["user_name"].alias("user_name"), e["user_type"].alias("user_type"), e["new_length"].alias("new_length"),
    ]


def accepted(elements: DataFrame) -> DataFrame:
    """Elements that load: source position and the 8 page-table columns."""
    good = elements.where(F.col("reason").isNull())
    return good.select("source_partition", "source_offset", "pos", *_page_row(F.col("element")))


def rejected(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("reason").isNotNull()).select("source_partition", "source_offset", "pos", "reason")


def loaded_pages(page_batches: DataFrame) -> DataFrame:
    """Rows that the loader takes from batch messages, with their source position."""
    return accepted(message_elements(page_batches))


def page_message_rejects(page_batches: DataFrame) -> DataFrame:
    """Quarantine of messages and elements the loader cannot insert."""
    return rejected(message_elements(page_batches))


def page_store(spark: SparkSession, root: str) -> BucketedTable:
    """The page table, in buckets of (domain, id)."""
    return BucketedTable(spark, root, PAGE_ROW, KEY)


def load_pages(table: BucketedTable, messages: DataFrame, rejects_path: str, version: int | None = None) -> DataFrame:
    """Add the pages of batch messages to the page table; returns the rows added.

    A page is added if its (domain, id) is neither in the table nor in an
    earlier element of these messages. Existing rows stay as they are, so
    messages that come again add nothing. What can't be loaded goes to
    `rejects_path` with a reason, in a folder of its own for each run.
    """
    elements = staged(message_elements(messages), "page-elements")
    run = "run" if version is None else f"batch={version}"
    rejected(elements).write.mode("append" if version is None else "overwrite").parquet(f"{rejects_path}/{run}")
    first = first_deliveries(accepted(elements), KEY, ["source_partition", "source_offset", "pos"])
    known = table.beside(first, before=version).select(KEY)
    added = staged(first.join(known, KEY, "left_anti").select(COMPACT_COLUMNS), "page-additions")
    table.append(added, version)
    return added


def page_rebatch(page_batches: DataFrame, size: int = 10) -> DataFrame:
    """Elements of array messages regrouped per partition into chunks of ten,
    remainders carried across messages; no validation."""
    items = _pages(_messages(page_batches), ["partition", "offset"])
    numbered = running_position(
        items, ["offset", "pos"], F.floor(F.col("offset") / OFFSETS_PER_BUCKET), group=["partition"]
    )
    n = F.col("n")
    return numbered.select(
        "partition", F.floor(n / size).cast("long").alias("chunk_no"), (n % size).cast("int").alias("chunk_pos"),
        *[F.col("element")[c].alias(c) for c in COMPACT_COLUMNS],
    )


def page_table_reconcile(page_batches: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Per (domain, id) in either the table or the loaded topic: copies on
    each side and whether it is in both, the table only or the topic only."""
    table = page_rows.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("table_copies"))
    topic = loaded_pages(page_batches).groupBy("domain", "id").agg(F.count(F.lit(1)).alias("topic_copies"))
    cond = table["domain"].eqNullSafe(topic["domain"]) & table["id"].eqNullSafe(topic["id"])
    both = table.join(topic, cond, "full")
    tc = F.coalesce(F.col("table_copies"), F.lit(0))
    pc = F.coalesce(F.col("topic_copies"), F.lit(0))
    status = F.when((tc > 0) & (pc > 0), "both").when(tc > 0, "table_only").otherwise("topic_only")
    return both.select(
        F.coalesce(table["domain"], topic["domain"]).alias("domain"),
        F.coalesce(table["id"], topic["id"]).alias("id"),
        tc.cast("long").alias("table_copies"), pc.cast("long").alias("topic_copies"), status.alias("status"),
    )


def page_table_dedup(page_rows: DataFrame) -> DataFrame:
    """One row per (domain, id); rows with a null key part stay as they are."""
    keyed = page_rows.where(F.col("domain").isNotNull() & F.col("id").isNotNull())
    loose = page_rows.where(F.col("domain").isNull() | F.col("id").isNull())
    return keyed.dropDuplicates(["domain", "id"]).unionByName(loose)


def page_deletions(page_rows: DataFrame, records: DataFrame) -> DataFrame:
    """The page table with deleted_at: when the page was deleted after the row's
    own time, or null if it still exists. A restored page exists again; the
    deletion of single revisions or log entries doesn't count."""
    log = distinct_changes(records).where(
        (F.col("type") == "log") & (F.col("log_type") == "delete") & F.col("domain").isNotNull() & F.col("title").isNotNull()
        & F.col("change_timestamp").isNotNull() & ~F.coalesce(F.col("log_action").isin("revision", "event"), F.lit(False))
    )
    deleted = F.when(F.coalesce(F.col("log_action") != "restore", F.lit(True)), F.col("change_timestamp"))
    # If any event is later than a row, the page's last event is, and decides.
    last = F.max(F.struct("change_timestamp", "timestamp", "partition", "offset", deleted.alias("deleted_at")))
    pages = log.groupBy("domain", "title").agg(last.alias("_last"))
    later = utc_wall_clock(F.col("_last.change_timestamp")) > F.col("timestamp")
    joined = page_rows.join(pages, ["domain", "title"], "left")
    return joined.select(*page_rows.columns, F.when(later, F.col("_last.deleted_at")).alias("deleted_at"))


def page_rows_enrich(page_rows: DataFrame, records: DataFrame) -> DataFrame:
    """The page table with each page's creation details from the change topic."""
    created = valid_changes(records).where(
        (F.col("type") == "new") & F.col("id").isNotNull() & F.col("domain").isNotNull()
    )
    first = first_deliveries(created, ["domain", "id"]).select(
        F.col("domain").alias("_d"), F.col("id").alias("_i"), F.col("revision_new").alias("revision"),
        "comment", F.col("timestamp").alias("arrived_at"),
    )
    joined = page_rows.join(first, (page_rows["domain"] == first["_d"]) & (page_rows["id"] == first["_i"]), "left")
    return joined.select(*page_rows.columns, "revision", "comment", "arrived_at")

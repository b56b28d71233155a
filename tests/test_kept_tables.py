"""Tables in buckets, and what keeps them current: loads, late and repeated
deliveries, restarts. All rows are made up."""

import json
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from feedline import jobs
from feedline.plans import page_table, topics
from feedline.schemas import PAGE_ROW
from feedline.sinks.buckets import FEW, FOLDERS, BucketedTable
from feedline.sinks.workspace import scratch, staged
from feedline.streaming import dedup
from feedline.streaming.dedup import FirstDeliveries, to_folder
from tests import brute

START = datetime(2026, 3, 1, 12)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def messages(spark, pages, offset=0):
    """Batch messages of two pages each."""
    rows = []
    for i in range(0, len(pages), 2):
        elements = [{"id": n, "domain": "a.example", "timestamp": "2026-03-01 00:00:00", "user_type": "bot"} for n in pages[i : i + 2]]
        rows.append((None, bytearray(json.dumps(elements).encode()), "new-pages", 0, offset + i // 2, START))
    return spark.createDataFrame(rows, RECORD)


def events(spark, sent, first_offset=0):
    """Change records of (meta.id, hours after the start)."""
    rows = [
        (None, bytearray(json.dumps({"meta": {"id": m}, "server_name": "", "type": "edit"}).encode() if m else b"junk"), "change-feed", 0, first_offset + i, START + timedelta(hours=h))
        for i, (m, h) in enumerate(sent)
    ]
    return spark.createDataFrame(rows, RECORD)


def test_a_change_writes_only_its_own_buckets(spark):
    table = BucketedTable(spark, scratch(spark, "table"), PAGE_ROW, ["domain", "id"], buckets=8)
    rows = spark.range(100).select("id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in PAGE_ROW.fields[1:]])
    table.append(rows)
    before = set(table.current().inputFiles())
    table.replace(rows.where("id = 7"), lambda old, new: old.where("id != 7"))
    after = set(table.current().inputFiles())
    assert sorted(r.id for r in table.current().collect()) == [i for i in range(100) if i != 7]
    assert len(before - after) == 1 and len(after - before) == 1
    table.replace(rows, lambda old, new: old.limit(0), version=1)  # was committed before, so it isn't applied again
    assert table.current().count() == 99
    for i in range(FOLDERS + 2):
        table.append(rows.where(F.col("id") == i))
    assert table.current().count() == 99 + FOLDERS + 2
    assert max(Counter(f.split("key_bucket=")[1].split("/")[0] for f in table.current().inputFiles()).values()) <= FOLDERS


def test_few_keys_are_looked_up_in_their_own_buckets(spark):
    table = BucketedTable(spark, scratch(spark, "table"), dedup.SEEN, ["meta_id"], buckets=8)
    ids = spark.range(8 * FEW).select(F.col("id").cast("string").alias("meta_id"))
    assert table.beside(ids).count() == 0
    table.append(ids)
    found = table.beside(ids.where("meta_id IN ('7', 'unknown')"))
    assert found.where("meta_id = '7'").count() == 1 and len(found.inputFiles()) <= 2
    assert table.beside(ids.limit(0)).count() == 0
    assert table.beside(ids).count() == 8 * FEW


def test_messages_that_come_again_add_no_page(spark):
    table, rejects = page_table.page_store(spark, scratch(spark, "pages")), scratch(spark, "rejects")
    assert page_table.load_pages(table, messages(spark, [1, 2, 2, 3]), rejects).count() == 3
    files = set(table.current().inputFiles())
    assert page_table.load_pages(table, messages(spark, [3, 2, 1]), rejects).count() == 0
    assert set(table.current().inputFiles()) == files


def test_offsets_are_committed_after_processing(spark):
    log = scratch(spark, "offsets")
    spark.createDataFrame([("g", "new-pages", 0, 1, START), ("other", "new-pages", 0, 9, START)], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp").write.parquet(log)
    sent = messages(spark, [1, 2, 3, 4, 5, 6])
    try:
        topics.consume(sent, log, "g", lambda new: 1 / 0)
    except ZeroDivisionError:
        pass
    assert sorted(r.offset for r in topics.consume(sent, log, "g", lambda new: new).collect()) == [1, 2]
    assert topics.consume(sent, log, "g", lambda new: new).count() == 0
    assert topics.consume(sent, log, "new group", lambda new: new).count() == 3


def test_a_micro_batch_is_scanned_and_written_once_to_find_its_new_events(spark, monkeypatch):
    scans = []

    def counted(df, name):
        scans.append(df._jdf.queryExecution().executedPlan().toString().count("Scan parquet"))
        return staged(df, name)

    monkeypatch.setattr(dedup, "staged", counted)
    records = staged(events(spark, [("a", 0), ("a", 1), (None, 2)]), "records")
    FirstDeliveries(spark, scratch(spark, "seen"), to_folder(scratch(spark, "first")), True)(records, 0)
    assert scans == [1]


def test_records_without_an_id_are_never_copies(spark):
    folder = scratch(spark, "first")
    first = FirstDeliveries(spark, scratch(spark, "seen"), to_folder(folder), True)
    sent = events(spark, [(None, 0), (None, 0), ("record:0", 1), ("id:", 1)])
    for i, batch in enumerate([sent.union(sent), events(spark, []), sent]):
        first(batch, i)
    assert Counter(r.meta_id for r in spark.read.parquet(f"{folder}/batch=*").collect()) == {None: 6, "record:0": 1, "id:": 1}


def test_synced_table_equals_a_plain_merge(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        table = {tuple(r.values()) for r in brute.table(folder, "page_rows")}
        keys = {(r[1], r[0]) for r in table}
        commits = [r for r in brute.table(folder, "group_offsets") if (r["group_id"], r["topic"]) == ("sql-loader", "new-pages")]
        start = {r["partition"]: r["committed_offset"] for r in sorted(commits, key=lambda r: (r["committed_at"], r["committed_offset"]))}
        loaded = jobs.page_table_load(spark, folder).orderBy("source_partition", "source_offset", "pos").collect()
        for r in loaded:
            if r.source_offset >= start.get(r.source_partition, 0) and (r.domain, r.id) not in keys:
                keys.add((r.domain, r.id))
                table.add(tuple(r)[3:])
        assert Counter(map(tuple, jobs.page_table_sync(spark, folder).collect())) == Counter(table)


def test_deleted_pages_equal_a_plain_search(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        log = []
        for r, e in brute.distinct_changes(folder):
            at, domain = brute.event_time(e.get("timestamp")), brute.meta(e, "domain")
            page = e.get("type") == "log" and e.get("log_type") == "delete" and None not in (domain, e.get("title"), at)
            if page and e.get("log_action") not in ("revision", "event"):
                log.append((domain, e["title"], at, r["timestamp"], r["partition"], r["offset"], e.get("log_action") != "restore"))
        expected = Counter()
        for row in brute.table(folder, "page_rows"):
            later = [x[2:] for x in log if x[:2] == (row["domain"], row["title"]) and x[2] > row["timestamp"]]
            last = max(later, default=None)
            expected[(*row.values(), last[0] if last and last[-1] else None)] += 1
        assert Counter(map(tuple, jobs.page_table_deletions(spark, folder).collect())) == expected

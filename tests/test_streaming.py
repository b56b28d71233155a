"""Streams that flush, report and stop. All rows are made up."""

import json
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from feedline.plans.page_table import page_store
from feedline.schemas import ENVELOPE
from feedline.sinks.workspace import make_dirs, scratch
from feedline.sources.topics import topic_stream
from feedline.streaming.archiver import run_until_interrupted, start_archiver, stop_queries
from feedline.streaming.batching import PUBLISHED, start_page_batches
from feedline.streaming.loader import start_page_loader
from feedline.streaming.progress import recorded_progress
from feedline.streaming.publisher import PagePublisher

START = datetime(2026, 3, 1)


@pytest.fixture
def landing(spark):
    path = scratch(spark, "landing")
    make_dirs(spark, path)
    return path


@pytest.fixture(scope="module")
def namespaces(spark):
    return spark.createDataFrame([(0, "Article")], "code int, name string")


def creation(i):
    length = {"new": 2**53 + 1 if i % 3 else None}
    return json.dumps({"meta": {"id": f"m{i}", "domain": "a.example", "dt": "2026-03-01T00:00:00Z"}, "id": i, "type": "new", "bot": False, "namespace": 0, "length": length})


def wait_for(found, seconds=60):
    end = time.monotonic() + seconds
    while not found() and time.monotonic() < end:
        time.sleep(0.3)
    assert found()


def test_pages_that_come_after_a_flush_begin_another_batch(spark, landing, namespaces):
    out = scratch(spark, "out")

    def send(ids):
        rows = [(None, bytearray(creation(i).encode()), "change-feed", i % 2, i, START, 0) for i in reversed(ids)]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(landing)

    def published():
        return sorted((r.partition, r.batch_no, r.pos, r.id, r.new_length) for r in spark.read.schema(PUBLISHED).parquet(out).collect())

    def expected(places):
        return sorted((i % 2, *place, i, 2**53 + 1 if i % 3 else None) for i, place in places.items())

    make_dirs(spark, out)
    send(range(7))
    query = start_page_batches(topic_stream(spark, "change-feed", landing_dir=landing), namespaces, out, scratch(spark, "ckpt"), size=3, idle_seconds=2, processing_time="1 second")
    try:
        first = {0: (0, 0), 2: (0, 1), 4: (0, 2), 6: (1, 0), 1: (0, 0), 3: (0, 1), 5: (0, 2)}
        wait_for(lambda: published() == expected(first))
        send(range(8, 11))
        wait_for(lambda: published() == expected(first | {8: (2, 0), 10: (2, 1), 9: (1, 0)}))
    finally:
        query.stop()


def test_a_flushed_publisher_repeats_nothing(spark, namespaces):
    publisher = PagePublisher(spark, namespaces, scratch(spark, "publisher"), size=3)
    publisher.flush()

    def frames(ids):
        rows = [("f", i, f"event: message\ndata: {creation(i)}\n\n", START + timedelta(seconds=i)) for i in ids]
        return spark.createDataFrame(rows, "capture_file string, frame_no long, frame_text string, landed_at timestamp")

    publisher(frames(range(4)), 0)
    publisher.flush()
    publisher.flush()
    publisher(frames(range(4, 6)), 1)
    publisher.flush()
    found = sorted((r.batch_no, r.pos, r.id) for r in publisher.published().collect())
    assert found == [(0, 0, 0), (0, 1, 1), (0, 2, 2), (1, 0, 3), (2, 0, 4), (2, 1, 5)]


def test_every_trigger_is_logged_and_other_streams_run_on(spark):
    def start(name, rate):
        rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rate).load()
        return rows.writeStream.format("noop").queryName(name).trigger(processingTime="0 seconds").start()

    other = start("other", 1)
    try:
        with recorded_progress(spark, scratch(spark, "progress"), names=("counted",)) as log:
            counted = start("counted", 5)
            wait_for(lambda: (counted.lastProgress or {"batchId": 0})["batchId"] >= 150, 120)
            assert stop_queries(spark, ["missing", "counted"]) == [(counted.id, "counted")]
        last = counted.lastProgress["batchId"]
        logged = log.table().where("rows_read > 0").agg(F.count("*"), F.count_distinct("batch_id"), F.max("batch_id")).first()
        assert tuple(logged) == (last + 1, last + 1, last)
        assert other.isActive
    finally:
        other.stop()


def test_the_count_is_reported_until_a_query_ends(spark):
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 3).load()
    ingest = rows.writeStream.format("noop").queryName("ingest").trigger(processingTime="0 seconds").start()
    counts = rows.agg(F.count("*").alias("qty")).writeStream.format("memory").queryName("row_count").outputMode("complete")
    counting = counts.trigger(processingTime="0 seconds").start()
    said = []

    def report(line):
        said.append(line)
        if len(said) == 3:
            ingest.stop()

    assert run_until_interrupted(spark, ["row_count", "ingest"], report) == [(counting.id, "row_count")]
    assert all(line.startswith("archived rows: ") for line in said[:3]) and said[-1] == f"stopped row_count ({counting.id})"


def test_the_page_loader_runs_as_a_stream(spark, landing):
    page = {"id": 5, "domain": "a.example", "timestamp": "2026-03-01 00:00:00", "user_type": "bot"}
    for offset, elements in enumerate([[page, 7], [page, page | {"id": 6}]]):
        row = (None, bytearray(json.dumps(elements).encode()), "new-pages", 0, offset, START, 0)
        spark.createDataFrame([row], ENVELOPE).write.mode("append").parquet(landing)
    table, rejects, ckpt = page_store(spark, scratch(spark, "pages")), scratch(spark, "rejects"), scratch(spark, "ckpt")
    for _ in range(2):
        start_page_loader(topic_stream(spark, "new-pages", landing_dir=landing, max_per_trigger=1), table, rejects, ckpt).awaitTermination()
    assert sorted(r.id for r in table.current().collect()) == [5, 6]
    assert [(r.source_offset, r.pos, r.reason) for r in spark.read.parquet(f"{rejects}/batch=*").collect()] == [(0, 1, "unparsable")]

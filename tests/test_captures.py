"""Capture frames and the new-page publisher."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from feedline import jobs
from feedline.sources.sse import capture_frames, read_capture_lines, start_capture_import
from feedline.schemas import FRAME
from tests import brute
from tests.compare import assert_same, plain_rows, spark_rows

LANDED = dt.datetime(2026, 3, 2, 0, 0)


def _frames(spark, texts, name="capture-test.sse"):
    rows = [(name, i, t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FRAME)


def _brute_frame(text):
    lines = text.replace("\r\n", "\n").rstrip("\n").split("\n")
    event, cid, data, in_data = "message", None, [], False
    for line in lines:
        m = re.match(r"(data|event|id|retry)?:(.*)", line)
        if m:
            field, val = m.group(1), m.group(2)
            val = val[1:] if val.startswith(" ") else val
            in_data = field == "data"
            if field == "data":
                data.append(val)
            elif field == "event":
                event = val
            elif field == "id":
                cid = val
        elif in_data:
            data.append(line)
    return event, cid, "\n".join(data)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_new_page_publish_batches(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    names = {r["code"]: r["name"] for r in brute.table(folder, "wiki_namespaces")}
    frames = sorted(brute.table(folder, "feed_frames"), key=lambda r: (r["landed_at"], r["capture_file"], r["frame_no"]))
    kept = []
    for f in frames:
        event, _, data = _brute_frame(f["frame_text"])
        if event != "message":
            continue
        p = brute.payload(data.encode())
        if p is None or p.get("type") != "new":
            continue
        dt_text = brute.strict_dt(brute.meta(p, "dt"))
        if p.get("id") is None or brute.meta(p, "domain") is None or p.get("bot") is None or dt_text is None:
            continue
        kept.append({
            "id": p["id"], "domain": brute.meta(p, "domain"), "namespace": names.get(p.get("namespace"), "unknown"),
            "title": p.get("title"), "timestamp": dt_text, "user_name": p.get("user"),
            "user_type": "bot" if p["bot"] else "human", "new_length": brute.sub(p, "length", "new"),
        })
    expected = [dict(batch_no=n // 10, pos=n % 10, **k) for n, k in enumerate(kept)]
    df = jobs.new_page_publish(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))
    messages = jobs.new_page_messages(spark, folder).collect()
    assert sum(m["size"] for m in messages) == len(kept)
    for m in messages:
        arr = json.loads(m["message"])
        assert len(arr) == m["size"] and all(set(e) == set(kept[0]) for e in arr)
        assert arr == [{k: v for k, v in e.items()} for e in kept[m["batch_no"] * 10: m["batch_no"] * 10 + m["size"]]]


def test_outcomes_sum_to_frames(spark, data_root):
    folder = f"{data_root}/odd"
    counts = jobs.rejects_by_reason(spark, folder).collect()
    assert sum(r["frames"] for r in counts) == len(brute.table(folder, "feed_frames"))


def test_first_n_is_a_prefix_of_the_batches(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = jobs.first_n_new_pages(spark, folder, 15).drop("capture_file", "frame_no")
    batches = jobs.new_page_publish(spark, folder).where(F.col("batch_no") * 10 + F.col("pos") < 15)
    assert_same(spark_rows(first), spark_rows(batches.drop("batch_no", "pos")))


def test_raw_files_give_the_same_frames_wherever_they_are_split(spark, tmp_path):
    # made-up capture with CRLF ends, a pretty-printed payload, comments and repeated fields
    text = (
        ":ok\n\n\n\nevent: message\nid: [1,\n 2]\ndata: {\n  \"a\": 1\n:note\n}\nretry: 5\n\nevent: a\nevent: ping\n\n"
        "stray\ndata:one\ndata:  two\nid: x\nid:y\nmore\n\n" + "data: {}\n\n" * 30 + "data: last"
    )
    expected = [("message", None, ""), ("message", "[1,\n 2]", '{\n  "a": 1\n}'), ("ping", None, ""), ("message", "y\nmore", "one\n two"), *[("message", None, "{}")] * 30, ("message", None, "last")]
    (tmp_path / "in").mkdir()
    for name, ends in (("lf.sse", "\n"), ("crlf.sse", "\r\n")):
        (tmp_path / "in" / name).write_bytes(text.replace("\n", ends).encode())
    (tmp_path / "in" / "empty.sse").write_bytes(b"")
    path = str(tmp_path / "in")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        found = capture_frames(read_capture_lines(spark, path)).collect()
        start_capture_import(read_capture_lines(spark, path, stream=True), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = sorted(map(tuple, found))
    assert rows == sorted((name, i, *f) for name in ("lf.sse", "crlf.sse") for i, f in enumerate(expected))
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/batch=*").collect())) == rows

"""New-page topic loading, quarantine, rebatching and reconciliation."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from feedline import jobs
from tests import brute
from tests.compare import assert_same, plain_rows, spark_rows

FIELDS = ["id", "domain", "namespace", "title", "timestamp", "user_name", "user_type", "new_length"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _strict(text):
    try:
        return True, json.loads(text, parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
    except ValueError:
        return False, None


def _elements(folder):
    loaded, rejects = [], []
    for m in sorted(brute.table(folder, "page_batches"), key=lambda r: (r["partition"], r["offset"])):
        v = m["value"]
        if v is None:
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            rejects.append((m["partition"], m["offset"], None, "not_utf8"))
            continue
        ok, arr = _strict(text)
        if not ok:
            rejects.append((m["partition"], m["offset"], None, "unparsable"))
            continue
        if not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            if not isinstance(e, dict):
                rejects.append((m["partition"], m["offset"], pos, "unparsable"))
                continue
            ts = e.get("timestamp")
            good_ts = isinstance(ts, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts)
            reason = ("missing_id" if e.get("id") is None else "missing_domain" if e.get("domain") is None
                      else "missing_timestamp" if not good_ts else "missing_user_type" if e.get("user_type") is None
                      else None)
            if reason:
                rejects.append((m["partition"], m["offset"], pos, reason))
                continue
            row = {f: e.get(f) for f in FIELDS}
            row["timestamp"] = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            loaded.append({"source_partition": m["partition"], "source_offset": m["offset"], "pos": pos, **row})
    return loaded, rejects


def test_load_and_rejects(spark, folder):
    loaded, rejects = _elements(folder)
    df = jobs.page_table_load(spark, folder)
    assert_same(spark_rows(df), plain_rows(loaded, df.columns))
    got = Counter(tuple(r) for r in jobs.page_message_rejects(spark, folder).collect())
    assert got == Counter(rejects)


def test_idempotent_merge_and_reconcile(spark, folder):
    loaded, _ = _elements(folder)
    table = brute.table(folder, "page_rows")
    seen = {(r["domain"], r["id"]) for r in table}
    added = []
    for row in loaded:
        key = (row["domain"], row["id"])
        if key not in seen:
            seen.add(key)
            added.append(row)
    df = jobs.page_table_load_idempotent(spark, folder)
    assert_same(spark_rows(df), plain_rows(added, df.columns))
    tc = Counter((r["domain"], r["id"]) for r in table)
    pc = Counter((r["domain"], r["id"]) for r in loaded)
    expected = [{"domain": k[0], "id": k[1], "table_copies": tc[k], "topic_copies": pc[k],
                 "status": "both" if tc[k] and pc[k] else "table_only" if tc[k] else "topic_only"}
                for k in set(tc) | set(pc)]
    df = jobs.page_table_reconcile(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_rebatch(spark, folder):
    expected, n = [], Counter()
    for m in sorted(brute.table(folder, "page_batches"), key=lambda r: (r["partition"], r["offset"])):
        try:
            ok, arr = _strict(bytes(m["value"]).decode("utf-8"))
        except (UnicodeDecodeError, TypeError):
            continue
        if not ok or not isinstance(arr, list):
            continue
        for e in arr:
            k = n[m["partition"]]
            n[m["partition"]] += 1
            e = e if isinstance(e, dict) else {}
            expected.append({"partition": m["partition"], "chunk_no": k // 10, "chunk_pos": k % 10,
                             **{f: e.get(f) for f in FIELDS}})
    df = jobs.page_rebatch(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_dedup_keeps_one_row_per_key(spark, folder):
    table = brute.table(folder, "page_rows")
    got = jobs.page_table_dedup(spark, folder).collect()
    keys = Counter((r["domain"], r["id"]) for r in got)
    assert set(keys) == {(r["domain"], r["id"]) for r in table} and max(keys.values()) == 1
    originals = {tuple(r.values()) for r in table}
    assert all(tuple(r) in originals for r in got)

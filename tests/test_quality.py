"""Quality, dimension and text jobs checked against plain-Python versions."""

import json
import re
from collections import Counter, defaultdict

import pytest

from feedline import jobs
from feedline.schemas import DECLARED_FIELDS, DECLARED_META_FIELDS
from tests import brute
from tests.compare import assert_same, plain_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_undeclared_fields(spark, folder):
    counts, example = Counter(), {}
    for r, p in brute.valid_changes(folder):
        fields = {k for k in p if k not in DECLARED_FIELDS}
        if isinstance(p.get("meta"), dict):
            fields |= {"meta." + k for k in p["meta"] if k not in DECLARED_META_FIELDS}
        mid = brute.meta(p, "id")
        for f in fields:
            key = (p.get("type"), f)
            counts[key] += 1
            if mid is not None and (key not in example or mid.encode() < example[key].encode()):
                example[key] = mid
    expected = [{"type": t, "field": f, "records": c, "example_meta_id": example.get((t, f))} for (t, f), c in counts.items()]
    df = jobs.undeclared_fields(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_site_dimension(spark, folder):
    per = defaultdict(list)
    for r, p in brute.valid_changes(folder):
        if brute.meta(p, "domain") is not None:
            per[brute.meta(p, "domain")].append((r, p))
    expected = []
    for d, items in per.items():
        def mode(field):
            c = Counter(p.get(field) for _, p in items if p.get(field) is not None)
            if not c:
                return None
            best = max(c.values())
            return min((v for v, n in c.items() if n == best), key=lambda s: s.encode())
        tuples = {(p.get("server_url"), p.get("wiki"), p.get("server_script_path"), p.get("server_name"))
                  for _, p in items}
        expected.append({
            "domain": d, "server_url": mode("server_url"), "wiki": mode("wiki"),
            "server_script_path": mode("server_script_path"),
            "variants": len({t for t in tuples if None not in t}),
            "name_mismatch": sum(1 for _, p in items if p.get("server_name") is not None and p["server_name"] != d),
            "records": len(items), "first_arrival": min(r["timestamp"] for r, _ in items),
            "last_arrival": max(r["timestamp"] for r, _ in items),
        })
    df = jobs.site_dimension(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_comment_top_terms(spark, folder):
    counts = defaultdict(Counter)
    for r, p in brute.distinct_changes(folder):
        d, c = brute.meta(p, "domain"), p.get("comment")
        if d is None or c is None:
            continue
        for term in re.split(r"[^\w]|_", c.lower()):
            if len(term) >= 2:
                counts[d][term] += 1
    expected = []
    for d, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        expected += [{"domain": d, "term": t, "occurrences": n, "rank": i + 1} for i, (t, n) in enumerate(ranked)]
    df = jobs.comment_top_terms(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_site_editor_overlap(spark, folder):
    editors = defaultdict(set)
    for r, p in brute.valid_changes(folder):
        if brute.meta(p, "domain") is not None and p.get("user") is not None:
            editors[brute.meta(p, "domain")].add(p["user"])
    expected = []
    sites = sorted(editors, key=lambda s: s.encode())
    for i, a in enumerate(sites):
        for b in sites[i + 1:]:
            shared = len(editors[a] & editors[b])
            if shared:
                ea, eb = len(editors[a]), len(editors[b])
                expected.append({"site_a": a, "site_b": b, "shared": shared, "editors_a": ea, "editors_b": eb,
                                 "jaccard": shared / (ea + eb - shared)})
    df = jobs.site_editor_overlap(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_dedup_and_late(spark, folder):
    first, copies = {}, Counter()
    late = []
    for r, p in brute.valid_changes(folder):
        mid = brute.meta(p, "id")
        ts = brute.event_time(p.get("timestamp"))
        if ts is not None:
            arrived = r["timestamp"].replace(tzinfo=None)
            delay = (arrived - ts).total_seconds()
            if delay > 60:
                late.append({"partition": r["partition"], "offset": r["offset"], "meta_id": mid,
                             "change_timestamp": ts, "arrived_at": arrived, "delay_seconds": int(delay // 1)})
        if mid is None:
            continue
        copies[mid] += 1
        key = (r["timestamp"], r["partition"], r["offset"])
        if mid not in first or key < first[mid]:
            first[mid] = key
    expected = [{"meta_id": m, "partition": k[1], "offset": k[2], "copies": copies[m]} for m, k in first.items()]
    df = jobs.change_dedup(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))
    df = jobs.late_changes(spark, folder)
    assert_same(spark_rows(df), plain_rows(late, df.columns))


def test_cursor_and_integrity(spark, folder):
    frames = sorted(brute.table(folder, "feed_frames"), key=lambda r: (r["landed_at"], r["capture_file"], r["frame_no"]))
    last = None
    for f in frames:
        text = f["frame_text"].replace("\r\n", "\n")
        ev = re.search(r"(?m)^event: ?(.*)$", text)
        cid = re.search(r"(?m)^id: ?(.*)$", text)
        if (ev.group(1) if ev else "message") != "message" or not cid:
            continue
        try:
            arr = json.loads(cid.group(1))
        except ValueError:
            continue
        if isinstance(arr, list) and all(isinstance(e, dict) for e in arr):
            last = arr
    expected = [{"topic": e.get("topic"), "partition": e.get("partition"), "timestamp_ms": e.get("timestamp"),
                 "offset": e.get("offset")} for e in (last or [])]
    df = jobs.feed_cursor_positions(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))
    per_file = defaultdict(list)
    for f in frames:
        per_file[f["capture_file"]].append(f)
    got = {r["capture_file"]: r for r in jobs.capture_integrity(spark, folder).collect()}
    assert set(got) == set(per_file)
    for name, fs in per_file.items():
        nos = {f["frame_no"] for f in fs}
        assert got[name]["frames"] == len(fs)
        assert got[name]["missing_frames"] == max(nos) + 1 - len(nos)
        assert got[name]["crlf_frames"] == sum("\r\n" in f["frame_text"] for f in fs)

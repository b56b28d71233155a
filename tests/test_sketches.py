"""Approximate jobs stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from feedline import jobs
from tests import brute

SCALES = ["sf0.01", "odd"]


def _rank_ok(values, reported, q, tolerance=0.01):
    """`reported` is a value of the group whose rank is near ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, tolerance * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_editors_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    users, titles, ids = defaultdict(set), defaultdict(set), defaultdict(set)
    for r, p in brute.valid_changes(folder):
        ts = brute.event_time(p.get("timestamp"))
        if ts is None:
            continue
        key = (brute.meta(p, "domain"), ts.date())
        if p.get("user") is not None:
            users[key].add(p["user"])
        if p.get("title") is not None:
            titles[key].add(p["title"])
        if brute.meta(p, "id") is not None:
            ids[key].add(brute.meta(p, "id"))
    got = {(r["domain"], r["day"]): r for r in jobs.distinct_editors_approx(spark, folder).collect()}
    assert set(got) == set(users) | set(titles) | set(ids)
    for key, r in got.items():
        for est, exact in ((r["editors"], len(users[key])), (r["pages"], len(titles[key]))):
            assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact
        assert r["changes"] == len(ids[key])


@pytest.mark.parametrize("scale", SCALES)
def test_edit_size_quantiles_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sizes = defaultdict(list)
    for r, p in brute.distinct_changes(folder):
        new, old = brute.sub(p, "length", "new"), brute.sub(p, "length", "old")
        if p.get("type") == "edit" and new is not None and old is not None:
            sizes[brute.meta(p, "domain")].append(abs(new - old))
    got = {r["domain"]: r for r in jobs.edit_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for d, r in got.items():
        assert r["edits"] == len(sizes[d])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(sizes[d], r[col], q), (d, col)


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_latency_quantiles_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    delays = defaultdict(list)
    for r, p in brute.valid_changes(folder):
        ts = brute.event_time(p.get("timestamp"))
        if ts is None:
            continue
        arrived = r["timestamp"].replace(tzinfo=None)
        delays[(brute.meta(p, "domain"), ts.date())].append(round((arrived - ts).total_seconds(), 6))
    got = {(r["domain"], r["day"]): r for r in jobs.arrival_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(delays)
    for k, r in got.items():
        assert r["records"] == len(delays[k])
        assert abs(r["max_delay"] - max(delays[k])) < 1e-3
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(delays[k], round(r[col], 6), q), (k, col)


def test_heavy_hitters_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = defaultdict(int)
    for r, p in brute.distinct_changes(folder):
        if brute.meta(p, "domain") is not None and p.get("title") is not None:
            counts[(brute.meta(p, "domain"), p["title"])] += 1
    n = sum(counts.values())
    got = {(r["domain"], r["title"]): r["estimated_changes"] for r in jobs.heavy_hitter_pages(spark, folder, 0.002).collect()}
    assert got == {k: c for k, c in counts.items() if c > 0.002 * n}


def test_stratified_sample_covers_every_site(spark, data_root):
    folder = f"{data_root}/sf0.01"
    per_site = defaultdict(int)
    for r, p in brute.distinct_changes(folder):
        if brute.meta(p, "domain") is not None:
            per_site[brute.meta(p, "domain")] += 1
    first = jobs.stratified_change_sample(spark, folder, 0.05, 3).collect()
    again = jobs.stratified_change_sample(spark, folder, 0.05, 3).collect()
    assert sorted(r["meta_id"] for r in first) == sorted(r["meta_id"] for r in again)
    got = defaultdict(int)
    for r in first:
        got[r["domain"]] += 1
    assert set(got) == set(per_site)
    for d, n in per_site.items():
        mean = 0.05 * n
        assert got[d] <= mean + 4 * math.sqrt(mean) + 1

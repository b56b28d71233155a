"""Who edits together, who stays and what the feed lost, against plain loops."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from feedline import jobs
from feedline.plans import timelines
from tests import brute

GAP = timedelta(minutes=30)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def changes(folder):
    """(domain, title, user, time, type, bot) of each distinct change with a time."""
    rows = [(brute.meta(p, "domain"), p.get("title"), p.get("user"), brute.event_time(p.get("timestamp")), p.get("type"), p.get("bot")) for _, p in brute.distinct_changes(folder)]
    return [r for r in rows if r[3] is not None]


def plain_overlaps(changes):
    """Each session that overlaps one of another user, by comparing all pairs."""
    times = defaultdict(list)
    for domain, title, user, at, kind, _ in changes:
        if kind in ("edit", "new") and None not in (domain, title, user):
            times[domain, title, user].append(at)
    sessions = defaultdict(list)
    for (*page, user), found in times.items():
        run = []
        for at in [*sorted(found), None]:
            if run and (at is None or at - run[-1] > GAP):
                sessions[tuple(page)].append((user, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    expected = Counter()
    for page, own in sessions.items():
        for a in own:
            others = [b for b in own if b[0] != a[0] and b[1] <= a[2] + GAP and a[1] <= b[2] + GAP]
            if others:
                expected[(*page, *a, len({b[0] for b in others}), sum(b[3] for b in others))] += 1
    return expected


def test_sessions_that_overlap(spark, folder, changes):
    assert Counter(map(tuple, jobs.simultaneous_editing(spark, folder).collect())) == plain_overlaps(changes)


def test_sessions_that_overlap_on_busy_pages(spark):
    rng = random.Random(7)  # made-up changes
    start = datetime(2026, 3, 1)
    changes = [("a.example", f"page {rng.randrange(4)}", f"user {rng.randrange(9)}", start + timedelta(minutes=rng.randrange(6000)), "edit", None) for _ in range(1500)]
    rows = [
        (0, i, start, bytearray(json.dumps({"meta": {"id": str(i), "domain": d}, "title": t, "user": u, "timestamp": int((at - datetime(1970, 1, 1)).total_seconds()), "type": k}).encode()))
        for i, (d, t, u, at, k, _) in enumerate(changes)
    ]
    found = timelines.simultaneous_editing(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary"))
    expected = plain_overlaps(changes)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) > 100


@pytest.mark.parametrize("days", [1, 7])
def test_editors_of_the_last_days(spark, folder, changes, days):
    sites = defaultdict(lambda: defaultdict(set))
    for domain, _, user, at, _, bot in changes:
        if None not in (domain, user):
            sites[domain][at.date()].add((user, bot is True))
    expected = {}
    for domain, active in sites.items():
        day = min(active)
        while day <= max(active):
            seen = set().union(*(active.get(day - timedelta(i), set()) for i in range(days)))
            if seen:
                users = {u for u, _ in seen}
                expected[domain, day] = (len(users), sum(map(brute.is_anonymous, users)), len({u for u, bot in seen if bot}))
            day += timedelta(1)
    found = jobs.site_active_editors(spark, folder, days).collect()
    assert {(r.domain, r.day): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_newcomers_who_stay(spark, folder, changes):
    active = defaultdict(set)
    for domain, _, user, at, *_ in changes:
        if None not in (domain, user) and not brute.is_anonymous(user):
            active[domain, user].add(at.date())
    counts = Counter((domain, min(days), (d - min(days)).days) for (domain, _), days in active.items() for d in days)
    expected = {key: (counts[(*key[:2], 0)], n, n / counts[(*key[:2], 0)]) for key, n in counts.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.newcomer_retention(spark, folder).collect()} == expected


def test_gaps_of_the_feed(spark, folder):
    sent = defaultdict(lambda: defaultdict(list))
    for _, p in brute.valid_changes(folder):
        place = [brute.meta(p, f) for f in ("topic", "partition", "offset")]
        if None not in place:
            sent[tuple(place[:2])][place[2]].append(brute.event_time(p.get("timestamp")))
    expected = set()
    for partition, offsets in sent.items():
        order = sorted(offsets)
        for a, b in zip(order, order[1:], strict=False):
            if b > a + 1:
                before, after = ([t for t in offsets[x] if t] for x in (a, b))
                expected.add((*partition, a + 1, b - 1, b - a - 1, max(before, default=None), min(after, default=None)))
    found = list(map(tuple, jobs.upstream_feed_gaps(spark, folder).collect()))
    assert set(found) == expected and len(found) == len(expected)

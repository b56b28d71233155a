"""Timeline, graph and rollup jobs checked against plain-Python versions."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from feedline import jobs
from tests import brute
from tests.compare import assert_same, plain_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _events(folder):
    for r, p in brute.distinct_changes(folder):
        yield r, p, brute.event_time(p.get("timestamp"))


def test_page_edit_history(spark, folder):
    pages = defaultdict(list)
    for r, p, ts in _events(folder):
        d, t, rev = brute.meta(p, "domain"), p.get("title"), brute.sub(p, "revision", "new")
        if p.get("type") in ("edit", "new") and d is not None and t is not None and rev is not None:
            pages[(d, t)].append((rev, r["offset"], r["partition"], r, p, ts))
    expected = []
    for (d, t), evs in pages.items():
        evs.sort(key=lambda e: e[:3])
        prev = None
        for i, (rev, _, _, r, p, ts) in enumerate(evs, start=1):
            old_rev = brute.sub(p, "revision", "old")
            new_len, old_len = brute.sub(p, "length", "new"), brute.sub(p, "length", "old")
            if p["type"] == "new" and old_len is None:
                old_len = 0
            delta = new_len - old_len if new_len is not None and old_len is not None else None
            missing = None if i == 1 or old_rev is None else old_rev != prev
            expected.append({"domain": d, "title": t, "revision": rev, "old_revision": old_rev,
                             "change_timestamp": ts, "user": p.get("user"), "bytes_delta": delta,
                             "seq": i, "missing_before": missing})
            prev = rev
    df = jobs.page_edit_history(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_user_activity_streaks(spark, folder):
    days = defaultdict(Counter)
    for r, p, ts in _events(folder):
        if ts is not None and p.get("user") is not None:
            days[p["user"]][ts.date()] += 1
    expected = []
    for u, c in days.items():
        ds = sorted(c)
        run = [ds[0]]
        for d in ds[1:] + [None]:
            if d is not None and d - run[-1] == dt.timedelta(days=1):
                run.append(d)
                continue
            expected.append({"user": u, "streak_start": run[0], "streak_end": run[-1], "days": len(run),
                             "changes": sum(c[x] for x in run)})
            run = [d]
    df = jobs.user_activity_streaks(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_site_rate_anomalies(spark, folder):
    hours = defaultdict(Counter)
    for r, p, ts in _events(folder):
        if ts is not None and brute.meta(p, "domain") is not None:
            hours[brute.meta(p, "domain")][ts.replace(minute=0, second=0, microsecond=0)] += 1
    expected = []
    for d, c in hours.items():
        h, end, series = min(c), max(c), []
        while h <= end:
            series.append((h, c[h]))
            h += dt.timedelta(hours=1)
        for i, (h, n) in enumerate(series):
            window = [x for _, x in series[max(0, i - 24):i]]
            mean = std = z = None
            if len(window) >= 24:
                mean, std = statistics.fmean(window), statistics.pstdev(window)
                z = (n - mean) / std if std > 0 else None
            expected.append({"domain": d, "hour": h, "changes": n, "trailing_mean": mean, "trailing_stddev": std,
                             "z": z, "anomaly": z is not None and z > 3})
    df = jobs.site_rate_anomalies(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_new_page_followups(spark, folder):
    evs = [(r, p, ts) for r, p, ts in _events(folder)
           if ts is not None and brute.meta(p, "domain") is not None and p.get("title") is not None]
    edits = defaultdict(list)
    for r, p, ts in evs:
        if p.get("type") == "edit":
            edits[(brute.meta(p, "domain"), p["title"])].append((ts, p.get("user")))
    expected = []
    for r, p, ts in evs:
        if p.get("type") != "new":
            continue
        key = (brute.meta(p, "domain"), p["title"])
        f = [(t, u) for t, u in edits[key] if ts < t <= ts + dt.timedelta(hours=24)]
        creator = p.get("user")
        expected.append({"meta_id": brute.meta(p, "id"), "domain": key[0], "title": key[1], "created_at": ts,
                         "creator": creator, "followup_edits": len(f),
                         "first_followup_at": min((t for t, _ in f), default=None),
                         "other_editors": len({u for _, u in f if u is not None and u != creator})})
    df = jobs.new_page_followups(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_page_state_and_first_seen(spark, folder):
    pages, firsts = {}, {}
    counts, created = Counter(), defaultdict(bool)
    for r, p, ts in _events(folder):
        d, t, rev = brute.meta(p, "domain"), p.get("title"), brute.sub(p, "revision", "new")
        if p.get("type") in ("edit", "new") and d is not None and t is not None and rev is not None:
            key = (rev, r["timestamp"], r["partition"], r["offset"])
            counts[(d, t)] += 1
            created[(d, t)] |= p["type"] == "new"
            if (d, t) not in pages or key > pages[(d, t)][0]:
                pages[(d, t)] = (key, {"revision": rev, "length": brute.sub(p, "length", "new"),
                                       "last_user": p.get("user"), "last_change": ts})
        u = p.get("user")
        if u is not None:
            order = (ts is None, ts or dt.datetime.min, r["timestamp"], r["partition"], r["offset"])
            if u not in firsts or order < firsts[u][0]:
                firsts[u] = (order, {"first_seen": ts, "first_domain": brute.meta(p, "domain"),
                                     "first_type": p.get("type"), "first_meta_id": brute.meta(p, "id")})
    expected = [{"domain": d, "title": t, **v, "changes": counts[(d, t)], "created_seen": created[(d, t)]}
                for (d, t), (_, v) in pages.items()]
    df = jobs.page_state_merge(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))
    expected = [{"user": u, **v} for u, (_, v) in firsts.items()]
    df = jobs.user_first_seen(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_coedit_components(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_page = defaultdict(set)
    for r, p in brute.valid_changes(folder):
        d, u = brute.meta(p, "domain"), p.get("user")
        if d is None or u is None:
            continue
        parent.setdefault((d, u), (d, u))
        if p.get("title") is not None:
            by_page[(d, p["title"])].add((d, u))
    for members in by_page.values():
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = []
    for nodes in groups.values():
        label = min((u for _, u in nodes), key=lambda s: s.encode("utf-8"))
        expected += [{"domain": d, "user": u, "component": label, "component_size": len(nodes)} for d, u in nodes]
    df = jobs.coedit_clusters(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_namespace_rollup_and_cube(spark, folder):
    names = {r["code"]: r["name"] for r in brute.table(folder, "wiki_namespaces")}
    lvl0, lvl1 = Counter(), Counter()
    cube = Counter()
    for r, p, ts in _events(folder):
        d = brute.meta(p, "domain")
        lvl0[(d, names.get(p.get("namespace"), "unknown"))] += 1
        lvl1[d] += 1
        if ts is None:
            continue
        bot, user = p.get("bot"), p.get("user")
        kind = "bot" if bot is True else "anonymous" if brute.is_anonymous(user) else "human" if bot is False else "unknown"
        dims = (p.get("type"), kind, ts.date())
        for mask in range(8):
            rolled = "".join("1" if mask >> (2 - i) & 1 else "0" for i in range(3))
            key = tuple(None if rolled[i] == "1" else dims[i] for i in range(3))
            cube[(rolled, *key)] += 1
    total = sum(lvl1.values())
    expected = [{"level": 0, "domain": d, "namespace_name": n, "changes": c, "share": c / lvl1[d]} for (d, n), c in lvl0.items()]
    expected += [{"level": 1, "domain": d, "namespace_name": None, "changes": c, "share": c / total} for d, c in lvl1.items()]
    expected.append({"level": 2, "domain": None, "namespace_name": None, "changes": total, "share": 1.0})
    df = jobs.namespace_rollup(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))
    expected = [{"rolled": k[0], "type": k[1], "user_kind": k[2], "day": k[3], "changes": c} for k, c in cube.items()]
    df = jobs.type_user_kind_cube(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))

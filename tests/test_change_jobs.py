"""Change-topic jobs checked against plain-Python versions of their rules."""

from collections import Counter, defaultdict

import pytest

from feedline import jobs
from tests import brute
from tests.compare import assert_same, plain_rows, spark_rows

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_new_pages_from_topic(spark, folder):
    names = {r["code"]: r["name"] for r in brute.table(folder, "wiki_namespaces")}
    expected = []
    for r in brute.table(folder, "change_records"):
        p = brute.payload(r["value"])
        if p is None or p.get("type") != "new":
            continue
        dt_text = brute.strict_dt(brute.meta(p, "dt"))
        if p.get("id") is None or brute.meta(p, "domain") is None or p.get("bot") is None or dt_text is None:
            continue
        expected.append({
            "partition": r["partition"], "offset": r["offset"], "id": p["id"], "domain": brute.meta(p, "domain"),
            "namespace": names.get(p.get("namespace"), "unknown"), "title": p.get("title"),
            "timestamp": dt_text, "user_name": p.get("user"), "user_type": "bot" if p["bot"] else "human",
            "new_length": brute.sub(p, "length", "new"),
        })
    df = jobs.new_pages_from_topic(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_archive_rows_match_payloads(spark, folder):
    expected = []
    for r in brute.table(folder, "change_records"):
        p = brute.payload(r["value"]) or {}
        ts = brute.event_time(p.get("timestamp"))
        expected.append({
            "event_topic": r["topic"], "id": p.get("id"), "revision_new": brute.sub(p, "revision", "new"),
            "length_old": brute.sub(p, "length", "old"), "change_timestamp": ts,
            "change_timestamp_date": ts.date() if ts else None, "meta_id": brute.meta(p, "id"),
            "server_name": p.get("server_name"),
        })
    df = jobs.change_archive_rows(spark, folder)
    cols = list(expected[0].keys())
    assert df.columns[:3] == ["event_key", "event_topic", "schema"] and len(df.columns) == 32
    assert_same(spark_rows(df, cols), plain_rows(expected, cols))


def test_site_daily_summary(spark, folder):
    groups = defaultdict(lambda: Counter())
    editors = defaultdict(set)
    for r, p in brute.distinct_changes(folder):
        ts = brute.event_time(p.get("timestamp"))
        if ts is None:
            continue
        key = (brute.meta(p, "domain"), ts.date())
        g = groups[key]
        g["changes"] += 1
        t = p.get("type")
        kinds = {"edit": "edits", "new": "new_pages", "log": "logs", "categorize": "categorizations"}
        g[kinds.get(t, "other_types")] += 1
        if p.get("user") is not None:
            editors[key].add(p["user"])
        new, old = brute.sub(p, "length", "new"), brute.sub(p, "length", "old")
        if new is not None:
            d = new - (old or 0)
            g["bytes_added"] += max(d, 0)
            g["bytes_removed"] += max(-d, 0)
    expected = [
        {"domain": k[0], "day": k[1], "editors": len(editors[k]),
         **{c: g[c] for c in ["changes", "edits", "new_pages", "logs", "categorizations", "other_types",
                              "bytes_added", "bytes_removed"]}}
        for k, g in groups.items()
    ]
    df = jobs.site_daily_summary(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_top_editors_ranks_with_ties(spark, folder):
    counts = Counter()
    bots = defaultdict(list)
    for r, p in brute.distinct_changes(folder):
        d, u = brute.meta(p, "domain"), p.get("user")
        if d is None or u is None:
            continue
        counts[(d, u)] += 1
        if p.get("bot") is not None:
            bots[(d, u)].append(p["bot"])
    expected = []
    for (d, u), c in counts.items():
        rank = 1 + sum(1 for (d2, _), c2 in counts.items() if d2 == d and c2 > c)
        if rank <= 20:
            b = bots[(d, u)]
            expected.append({"domain": d, "user": u, "changes": c, "rank": rank, "bot": (True in b) if b else None})
    df = jobs.top_editors(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_user_sessions(spark, folder):
    per_user = defaultdict(list)
    for r, p in brute.distinct_changes(folder):
        ts = brute.event_time(p.get("timestamp"))
        if ts is None or p.get("user") is None:
            continue
        per_user[p["user"]].append((ts, brute.meta(p, "domain"), p.get("title"), p.get("bot")))
    expected = []
    for user, evs in per_user.items():
        evs.sort(key=lambda e: e[0])
        sessions = []
        for e in evs:
            if sessions and (e[0] - sessions[-1][-1][0]).total_seconds() <= 1800:
                sessions[-1].append(e)
            else:
                sessions.append([e])
        for s in sessions:
            bots = [e[3] for e in s if e[3] is not None]
            expected.append({
                "user": user, "session_start": s[0][0], "session_end": s[-1][0], "changes": len(s),
                "sites": len({e[1] for e in s if e[1] is not None}),
                "pages": len({(e[1], e[2]) for e in s if e[2] is not None and e[1] is not None}),
                "bot": (True in bots) if bots else None,
            })
    df = jobs.user_sessions(spark, folder)
    assert_same(spark_rows(df), plain_rows(expected, df.columns))


def test_anonymous_blocks(spark, folder):
    import ipaddress
    groups = defaultdict(lambda: {"changes": 0, "addresses": set()})
    for r, p in brute.distinct_changes(folder):
        u = p.get("user")
        if not brute.is_anonymous(u):
            continue
        ip = ipaddress.ip_address(u)
        if ip.version == 4:
            prefix = ".".join(str(int(o)) for o in u.split(".")[:3]) + ".0/24"
        else:
            groups_hex = ip.exploded.split(":")[:3]
            prefix = ":".join(format(int(g, 16), "x") for g in groups_hex) + "::/48"
        g = groups[(brute.meta(p, "domain"), prefix)]
        g["changes"] += 1
        g["addresses"].add(str(ip))
    expected = [{"domain": d, "prefix": pf, "changes": g["changes"], "addresses": len(g["addresses"])}
                for (d, pf), g in groups.items()]
    df = jobs.anonymous_edits_by_prefix(spark, folder)
    cols = ["domain", "prefix", "changes", "addresses"]
    assert_same(spark_rows(df, cols), plain_rows(expected, cols))

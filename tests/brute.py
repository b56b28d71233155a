"""Plain-Python versions of the jobs' rules, used to check the Spark jobs on
small tables. They read rows one by one and share no code with the library."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _no_single_quotes(s):
    raise ValueError("not strict JSON")


def payload(value):
    """The value as a dict when it is UTF-8 text holding one JSON object."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=_no_single_quotes)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def event_time(raw):
    if raw is None:
        return None
    if isinstance(raw, bool):
        return None
    if isinstance(raw, int) or (isinstance(raw, str) and re.fullmatch(r"-?[0-9]+", raw)):
        n = int(raw)
        if -62135596800 <= n <= 253402300799:
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)
        return None
    if isinstance(raw, str) and "T" in raw:
        try:
            t = dt.datetime.fromisoformat(raw.replace("Z", "+00:00"))
        except ValueError:
            return None
        if t.tzinfo is None:
            return None
        return t.astimezone(UTC).replace(tzinfo=None)
    return None


def strict_dt(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z", text):
        return None
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return text[:10] + " " + text[11:19]


def valid_changes(folder):
    out = []
    for r in table(folder, "change_records"):
        p = payload(r["value"])
        if p is not None:
            out.append((r, p))
    return out


def distinct_changes(folder):
    best = {}
    for r, p in valid_changes(folder):
        meta = p.get("meta") if isinstance(p.get("meta"), dict) else {}
        mid = meta.get("id")
        if mid is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        if mid not in best or key < best[mid][0]:
            best[mid] = (key, r, p)
    return [(r, p) for _, r, p in best.values()]


def meta(p, field):
    m = p.get("meta")
    return m.get(field) if isinstance(m, dict) else None


def sub(p, outer, inner):
    m = p.get(outer)
    return m.get(inner) if isinstance(m, dict) else None


def is_anonymous(user):
    if not isinstance(user, str):
        return False
    try:
        ipaddress.ip_address(user)
        return True
    except ValueError:
        return False

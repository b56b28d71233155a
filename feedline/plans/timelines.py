"""Per-user and per-page timelines: sessions, day streaks, revision
histories, follow-up edits, current page state, first sightings and hourly
rate anomalies.

Orderings within a user or page go through feedline.operators.ordered, which
splits hot keys by time or revision buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.times import utc_date, utc_trunc
from feedline.functions.users import is_anonymous
from feedline.operators.changes import distinct_changes, timed_changes
from feedline.operators.intervals import overlapping_pairs
from feedline.operators.ordered import last_value_before, sessionize
from feedline.operators.sequence import running_position
from feedline.sinks.workspace import staged

SESSION_GAP_SECONDS = 30 * 60
# Revision numbers per ordering bucket of a page's history.
REVISIONS_PER_BUCKET = 1 << 24


def _bot_any(col: str = "bot") -> F.Column:
    """True if any is true, else false if any is false, else null."""
    return F.max(col)


def user_sessions(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Editing sessions: a user's changes with no gap over gap_seconds."""
    df = timed_changes(records).where(F.col("user").isNotNull())
    df = staged(df.select("user", "event_time", "domain", "title", "bot"), "sessions-input")
    df = sessionize(df, "user", "event_time", gap_seconds)
    page = F.when(F.col("title").isNotNull(), F.struct("domain", "title"))
    return df.groupBy("user", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("domain").alias("sites"),
        F.count_distinct(page).alias("pages"),
        _bot_any().alias("bot"),
    )


def simultaneous_editing(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of users on one page that overlap a session of somebody else.

    A session is a user's run of changes to the page without a gap over
    gap_seconds. Two overlap if each starts at most that long after the
    other's last change. Counts the other users and all their changes in the
    sessions that overlap this one.
    """
    df = timed_changes(records).where(
        F.col("type").isin("edit", "new") & F.col("domain").isNotNull() & F.col("title").isNotNull() & F.col("user").isNotNull()
    )
    df = staged(df.select(F.struct("domain", "title", "user").alias("editor"), "event_time"), "page-sessions-input")
    sessions = sessionize(df, "editor", "event_time", gap_seconds).groupBy("editor", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("changes")
    )
    open_for = F.timestamp_micros(F.unix_micros("session_end") + F.lit(gap_seconds * 1_000_000))
    sessions = staged(sessions.select("editor.*", "session_start", "session_end", "changes", open_for.alias("open_until")), "page-sessions")
    pairs = overlapping_pairs(sessions, ["domain", "title"], "session_start", "open_until", F.col("a.user") != F.col("b.user"))
    own = [F.col(f"a.{c}").alias(c) for c in ["domain", "title", "user", "session_start", "session_end", "changes"]]
    return pairs.groupBy(*own).agg(F.count_distinct("b.user").alias("other_editors"), F.sum("b.changes").alias("other_changes"))


def site_active_editors(records: DataFrame, days: int = 7) -> DataFrame:
    """Distinct editors of each site in the `days` days up to each day, and how
    many of them are addresses, and bots (by any change in these days).

    An editor counts from a day of activity until its window ends or the next
    active day takes over. These stretches don't overlap, so plain counts of
    them are exact and no set of users is ever kept.
    """
    active = timed_changes(records).where(F.col("user").isNotNull() & F.col("domain").isNotNull())
    by_day = staged(active.groupBy("domain", "user", "day").agg(F.coalesce(_bot_any(), F.lit(False)).alias("bot")), "active-days")

    def counted(rows: DataFrame, **counts: Column) -> DataFrame:
        following = F.lead("day").over(Window.partitionBy("domain", "user").orderBy("day"))
        last = F.least(F.date_add("day", days - 1), F.date_sub(following, 1))
        covered = rows.withColumn("last", last).select("domain", "user", F.explode(F.sequence("day", "last")).alias("day"))
        return covered.groupBy("domain", "day").agg(*[F.count(c).alias(n) for n, c in counts.items()])

    editors = counted(by_day, editors=F.lit(1), anonymous=F.when(is_anonymous(F.col("user")), 1))
    bots = counted(by_day.where("bot"), bots=F.lit(1))
    ends = by_day.groupBy("domain").agg(F.max("day").alias("_last"))
    joined = editors.join(bots, ["domain", "day"], "left").join(ends, "domain").where(F.col("day") <= F.col("_last"))
    return joined.select("domain", "day", "editors", "anonymous", F.coalesce("bots", F.lit(0)).alias("bots"))


def newcomer_retention(records: DataFrame) -> DataFrame:
    """Of the editors who started on a site on one day: how many were active so
    many days later. Addresses don't count."""
    active = timed_changes(records).where(F.col("user").isNotNull() & F.col("domain").isNotNull() & ~is_anonymous(F.col("user")))
    days = active.select("domain", "user", "day").distinct()
    first = F.min("day").over(Window.partitionBy("domain", "user"))
    counts = days.withColumn("cohort_day", first).groupBy("domain", "cohort_day", F.datediff("day", "cohort_day").alias("days_since")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("active"))).over(Window.partitionBy("domain", "cohort_day"))
    return counts.select("domain", "cohort_day", "days_since", size.alias("cohort_size"), "active", (F.col("active") / size).alias("retention"))


def user_activity_streaks(records: DataFrame) -> DataFrame:
    """Runs of consecutive UTC days on which a user changed something."""
    days = timed_changes(records).where(F.col("user").isNotNull()).groupBy("user", "day").agg(
        F.count(F.lit(1)).alias("changes")
    )
    # Days per user are bounded by the calendar, so one window per user is small.
    w = Window.partitionBy("user").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    streaks = days.withColumn("_island", island).groupBy("user", "_island").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.sum("changes").alias("changes")
    )
    return streaks.select(
        "user", "streak_start", "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
        F.col("changes").cast("long").alias("changes"),
    )


def page_edit_history(records: DataFrame) -> DataFrame:
    """Each page's feed entries in revision order with size change and
    whether revisions are missing between consecutive entries."""
    df = distinct_changes(records).where(
        F.col("type").isin("edit", "new")
        & F.col("domain").isNotNull()
        & F.col("title").isNotNull()
        & F.col("revision_new").isNotNull()
    )
    old = F.when(F.col("type") == "new", F.coalesce("length_old", F.lit(0))).otherwise(F.col("length_old"))
    df = df.select(
        "domain", "title", "revision_new", "revision_old", "offset", "partition", "change_timestamp", "user",
        (F.col("length_new") - old).alias("bytes_delta"),
    )
    df = staged(df, "history-input")
    order = ["revision_new", "offset", "partition"]
    bucket = F.floor(F.col("revision_new") / REVISIONS_PER_BUCKET)
    df = running_position(df, order, bucket, group=["domain", "title"], out="_n")
    df = last_value_before(df, ["domain", "title"], order, bucket, F.col("revision_new"), "_prev_rev")
    seq = F.col("_n") + 1
    missing = F.when((seq > 1) & F.col("revision_old").isNotNull(), F.col("revision_old") != F.col("_prev_rev"))
    return df.select(
        "domain", "title", F.col("revision_new").alias("revision"), F.col("revision_old").alias("old_revision"),
        "change_timestamp", "user", "bytes_delta", seq.cast("long").alias("seq"), missing.alias("missing_before"),
    )


def site_rate_anomalies(records: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Site-hours far above the site's trailing 24 hours (z-score)."""
    df = timed_changes(records).where(F.col("domain").isNotNull())
    hourly = df.groupBy("domain", utc_trunc(F.col("event_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes")
    )
    span = hourly.groupBy("domain").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select("domain", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, ["domain", "hour"], "left").withColumn("changes", F.coalesce("changes", F.lit(0)))
    # Hours per site are bounded by the calendar, so the trailing window is small.
    # Integer sums keep the statistics exact until the final division, so a
    # z-score that is exactly the threshold is not pushed over it by rounding.
    w = Window.partitionBy("domain").orderBy("hour").rowsBetween(-24, -1)
    n = F.count(F.lit(1)).over(w)
    s1 = F.sum("changes").over(w)
    s2 = F.sum(F.col("changes") * F.col("changes")).over(w)
    out = filled.select(
        "domain", "hour", F.col("changes").cast("long").alias("changes"),
        n.alias("_n"), s1.cast("long").alias("_s1"), s2.cast("long").alias("_s2"),
    )
    full = F.col("_n") >= 24
    spread = F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")
    out = out.select(
        "domain", "hour", "changes",
        F.when(full, F.col("_s1") / F.col("_n")).alias("trailing_mean"),
        F.when(full, F.sqrt(spread) / F.col("_n")).alias("trailing_stddev"),
        F.when(full & (spread > 0), (F.col("changes") * F.col("_n") - F.col("_s1")) / F.sqrt(spread)).alias("z"),
    )
    return out.withColumn("anomaly", F.coalesce(F.col("z") > z_threshold, F.lit(False)))


def new_page_followups(records: DataFrame, within_hours: int = 24) -> DataFrame:
    """Edits to each created page within a day of its creation.

    Creations are joined to edits on (domain, title, day), each creation
    listed under the days its window touches, so a popular page's edits are
    split by day and the inner join can be split further on skew.
    """
    df = timed_changes(records).where(
        F.col("domain").isNotNull() & F.col("title").isNotNull() & F.col("type").isin("new", "edit")
    )
    df = staged(df.select("meta_id", "domain", "title", "event_time", "user", "day", "type"), "followups-input")
    created = df.where(F.col("type") == "new").select(
        "meta_id", "domain", "title", F.col("event_time").alias("created_at"), F.col("user").alias("creator")
    )
    edits = df.where(F.col("type") == "edit").select(
        "domain", "title", F.col("event_time").alias("edit_time"), F.col("user").alias("editor"), F.col("day")
    )
    span_days = (within_hours + 23) // 24
    keyed = created.withColumn(
        "day",
        F.explode(F.sequence(utc_date(F.col("created_at")), F.date_add(utc_date(F.col("created_at")), span_days))),
    )
    limit = F.col("created_at") + F.expr(f"INTERVAL {within_hours} HOURS")
    matched = keyed.join(edits, ["domain", "title", "day"]).where(
        (F.col("edit_time") > F.col("created_at")) & (F.col("edit_time") <= limit)
    )
    other = F.when(
        F.col("editor").isNotNull() & (F.col("creator").isNull() | (F.col("editor") != F.col("creator"))),
        F.col("editor"),
    )
    agg = matched.groupBy("meta_id").agg(
        F.count(F.lit(1)).alias("followup_edits"),
        F.min("edit_time").alias("first_followup_at"),
        F.count_distinct(other).alias("other_editors"),
    )
    out = created.join(agg, "meta_id", "left")
    return out.select(
        "meta_id", "domain", "title", "created_at", "creator",
        F.coalesce("followup_edits", F.lit(0)).alias("followup_edits"),
        "first_followup_at",
        F.coalesce("other_editors", F.lit(0)).alias("other_editors"),
    )


def page_state(events: DataFrame) -> DataFrame:
    """Current state per page from distinct edit/new events (batch form).

    The latest event has the greatest revision, then later broker time,
    partition and offset.
    """
    df = events.where(
        F.col("type").isin("edit", "new")
        & F.col("domain").isNotNull()
        & F.col("title").isNotNull()
        & F.col("revision_new").isNotNull()
    )
    latest = F.max_by(
        F.struct(
            F.col("revision_new").alias("revision"), F.col("length_new").alias("length"),
            F.col("user").alias("last_user"), F.col("change_timestamp").alias("last_change"),
        ),
        F.struct("revision_new", "timestamp", "partition", "offset"),
    )
    agg = df.groupBy("domain", "title").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("changes"), F.max(F.col("type") == "new").alias("created_seen")
    )
    return agg.select("domain", "title", "_l.*", "changes", "created_seen")


def page_state_merge(records: DataFrame) -> DataFrame:
    return page_state(distinct_changes(records))


def user_first_seen(records: DataFrame) -> DataFrame:
    """When and where each user was first seen (untimed events come last)."""
    df = distinct_changes(records).where(F.col("user").isNotNull())
    order = F.struct(
        F.col("change_timestamp").isNull(), F.col("change_timestamp"), F.col("timestamp"), F.col("partition"),
        F.col("offset"),
    )
    first = F.min_by(F.struct("change_timestamp", "domain", "type", "meta_id"), order)
    agg = df.groupBy("user").agg(first.alias("_f"))
    return agg.select(
        "user", F.col("_f.change_timestamp").alias("first_seen"), F.col("_f.domain").alias("first_domain"),
        F.col("_f.type").alias("first_type"), F.col("_f.meta_id").alias("first_meta_id"),
    )

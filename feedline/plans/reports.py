"""Activity reports over the change topic: per site and day, per hour and
minute window, per namespace, per page and per editor.

Each report counts every event once (first delivery per meta.id) unless its
docstring says otherwise. All are hash aggregations with map-side partial
aggregation; ranked reports keep their top rows with a window whose rank
filter Spark applies before the shuffle as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.times import utc_trunc
from feedline.functions.users import address_block, address_family, canonical_address, is_anonymous
from feedline.operators.changes import distinct_changes, timed_changes
from feedline.operators.lookup import name_namespaces

MAIN_TYPES = ["edit", "new", "log", "categorize"]


def bytes_delta(df: DataFrame) -> DataFrame:
    """length.new − length.old, with old taken as 0 when only new is present."""
    delta = F.when(F.col("length_new").isNotNull(), F.col("length_new") - F.coalesce("length_old", F.lit(0)))
    return df.withColumn("bytes_delta", delta)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def site_daily_summary(records: DataFrame) -> DataFrame:
    """Per site and UTC day: changes by type, editors, bytes added/removed."""
    df = bytes_delta(timed_changes(records))
    t = F.col("type")
    d = F.col("bytes_delta")
    return df.groupBy("domain", "day").agg(
        F.count(F.lit(1)).alias("changes"),
        _count_if(t == "edit").alias("edits"),
        _count_if(t == "new").alias("new_pages"),
        _count_if(t == "log").alias("logs"),
        _count_if(t == "categorize").alias("categorizations"),
        _count_if(t.isNull() | ~t.isin(*MAIN_TYPES)).alias("other_types"),
        F.count_distinct("user").alias("editors"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("long").alias("bytes_added"),
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("long").alias("bytes_removed"),
    )


def namespace_rollup(records: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Changes per site and namespace name, with site subtotals (level 1) and
    a grand total (level 2); share is of the next level up."""
    named = name_namespaces(distinct_changes(records), "namespace", namespaces)
    rolled = named.rollup("domain", "namespace_name").agg(
        F.count(F.lit(1)).alias("changes"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    rolled = rolled.withColumn("level", level.cast("int"))
    by_domain = Window.partitionBy("level", "domain")
    by_level = Window.partitionBy("level")
    share = (
        F.when(F.col("level") == 0, F.col("changes") / F.sum("changes").over(by_domain))
        .when(F.col("level") == 1, F.col("changes") / F.sum("changes").over(by_level))
        .otherwise(F.lit(1.0))
    )
    return rolled.select("level", "domain", "namespace_name", "changes", share.cast("double").alias("share"))


def user_kind(bot, user) -> F.Column:
    return (
        F.when(bot, F.lit("bot"))
        .when(is_anonymous(user), F.lit("anonymous"))
        .when(~bot, F.lit("human"))
        .otherwise(F.lit("unknown"))
    )


def type_user_kind_cube(records: DataFrame) -> DataFrame:
    """All 8 roll-ups of (type, user kind, UTC day) with their change counts."""
    df = timed_changes(records).withColumn("user_kind", user_kind(F.col("bot"), F.col("user")))
    cube = df.cube("type", "user_kind", "day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.grouping("type").alias("_gt"),
        F.grouping("user_kind").alias("_gu"),
        F.grouping("day").alias("_gd"),
    )
    rolled = F.concat(*[F.col(c).cast("string") for c in ["_gt", "_gu", "_gd"]])
    return cube.select("type", "user_kind", "day", rolled.alias("rolled"), "changes")


def top_pages_daily(records: DataFrame, top: int = 10) -> DataFrame:
    """The most-changed pages per site and day, ties at the cut kept."""
    df = timed_changes(records).where(F.col("domain").isNotNull() & F.col("title").isNotNull())
    pages = df.groupBy("domain", "day", "title").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user").alias("editors")
    )
    w = Window.partitionBy("domain", "day").orderBy(F.col("edits").desc())
    ranked = pages.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)


def top_editors(records: DataFrame, top: int = 20) -> DataFrame:
    """The most active editors of each site, ties kept, with their bot flag."""
    df = distinct_changes(records).where(F.col("domain").isNotNull() & F.col("user").isNotNull())
    editors = df.groupBy("domain", "user").agg(F.count(F.lit(1)).alias("changes"), F.max("bot").alias("bot"))
    w = Window.partitionBy("domain").orderBy(F.col("changes").desc())
    ranked = editors.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("domain", "user", "changes", "rank", "bot")


def user_contributions(records: DataFrame) -> DataFrame:
    """One profile per contributor across all sites."""
    df = bytes_delta(distinct_changes(records)).where(F.col("user").isNotNull())
    d = F.col("bytes_delta")
    page = F.when(F.col("domain").isNotNull() & F.col("title").isNotNull(), F.struct("domain", "title"))
    return df.groupBy("user").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("domain").alias("sites"),
        F.count_distinct(page).alias("pages"),
        _count_if(F.col("type") == "new").alias("new_pages"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("long").alias("bytes_added"),
        F.min("change_timestamp").alias("first_seen"),
        F.max("change_timestamp").alias("last_seen"),
    ).withColumn("anonymous", is_anonymous(F.col("user")))


def anonymous_edits_by_prefix(records: DataFrame) -> DataFrame:
    """Anonymous activity per site and address block (/24 or /48)."""
    user = F.col("user")
    df = distinct_changes(records).where(is_anonymous(user))
    df = df.select(
        "domain",
        address_family(user).alias("family"),
        address_block(user).alias("prefix"),
        canonical_address(user).alias("address"),
        "change_timestamp",
    )
    return df.groupBy("domain", "family", "prefix").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("address").alias("addresses"),
        F.min("change_timestamp").alias("first_seen"),
        F.max("change_timestamp").alias("last_seen"),
    )


def large_edits(records: DataFrame, min_bytes: int = 10000) -> DataFrame:
    """Edits and creations that add or remove at least min_bytes."""
    df = bytes_delta(distinct_changes(records))
    keep = F.col("type").isin("edit", "new") & (F.abs(F.col("bytes_delta")) >= min_bytes)
    return df.where(keep).select(
        "meta_id", "domain", "title", "user", F.col("revision_new").alias("revision"),
        "change_timestamp", "bytes_delta", "bot",
    )


def patrol_backlog(records: DataFrame) -> DataFrame:
    """Patrol status of edits and creations per site and day."""
    df = timed_changes(records).where(F.col("type").isin("edit", "new"))
    p = F.col("patrolled")
    return df.groupBy("domain", "day").agg(
        _count_if(p).alias("patrolled"),
        _count_if(~p).alias("unpatrolled"),
        _count_if(p.isNull()).alias("no_status"),
        _count_if(~p & is_anonymous(F.col("user"))).alias("unpatrolled_by_anonymous"),
    )


def log_actions_summary(records: DataFrame) -> DataFrame:
    """Log events per site, log type, action and day, with distinct actors."""
    df = timed_changes(records).where(F.col("type") == "log")
    return df.groupBy("domain", "log_type", "log_action", "day").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("user").alias("actors")
    )


def comment_top_terms(records: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent words of edit summaries per site."""
    df = distinct_changes(records).where(F.col("domain").isNotNull() & F.col("comment").isNotNull())
    words = df.select("domain", F.explode(F.split(F.lower("comment"), r"[^\p{L}\p{Nd}]+")).alias("term"))
    counts = words.where(F.length("term") >= 2).groupBy("domain", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("domain").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)


def hourly_bot_share(records: DataFrame) -> DataFrame:
    """Bot and human changes per site and UTC hour, and the bot share."""
    df = timed_changes(records).withColumn("hour", utc_trunc(F.col("event_time"), 3600))
    agg = df.groupBy("domain", "hour").agg(
        F.count(F.lit(1)).alias("changes"),
        _count_if(F.col("bot")).alias("bot_changes"),
        _count_if(~F.col("bot")).alias("human_changes"),
    )
    flagged = F.col("bot_changes") + F.col("human_changes")
    return agg.withColumn("bot_share", F.when(flagged > 0, F.col("bot_changes") / flagged).cast("double"))


def minute_counts(events: DataFrame) -> DataFrame:
    """Tumbling one-minute event-time windows per site (batch or stream)."""
    agg = events.groupBy("domain", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("changes"),
        _count_if(F.col("bot")).alias("bot_changes"),
        _count_if(is_anonymous(F.col("user"))).alias("anon_changes"),
    )
    return agg.select(
        "domain", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "changes", "bot_changes", "anon_changes",
    )


def site_changes_per_minute(records: DataFrame) -> DataFrame:
    return minute_counts(timed_changes(records))


def site_activity_sliding(records: DataFrame) -> DataFrame:
    """One-hour windows every ten minutes per site: changes, editors, pages."""
    df = timed_changes(records)
    agg = df.groupBy("domain", F.window("event_time", "1 hour", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("user").alias("editors"),
        F.count_distinct("title").alias("pages"),
    )
    return agg.select(
        "domain", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "changes", "editors", "pages",
    )

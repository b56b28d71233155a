"""Topic jobs: inspection, resume from a group's commits, tailing, time-range
replay, consumer lag, offset audits and commit latency.

A topic is any DataFrame with the envelope columns (partition, offset,
timestamp, key, value): Spark's Kafka source, or topic records landed in
Parquet. Per-partition offset tables are small (one row per partition) and
are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.payload import utf8_text
from feedline.functions.times import seconds_between, utc_date
from feedline.operators.changes import valid_changes
from feedline.operators.ordered import last_value_before
from feedline.schemas import CHANGE_TOPIC, NEW_PAGE_TOPIC
from feedline.sinks.workspace import staged

PREFIX = "Received message: "
OFFSETS_PER_BUCKET = 1 << 16


def topic_inspect(records: DataFrame, topic: str = CHANGE_TOPIC) -> DataFrame:
    """Records as decoded text lines prefixed `Received message: `."""
    text = F.concat(F.lit(PREFIX), utf8_text(F.col("value")))
    return records.where(F.col("topic") == topic).select("topic", "partition", "offset", text.alias("text"))


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s latest commit (ties: largest offset)."""
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return offsets.groupBy("group_id", "topic", "partition").agg(latest.alias("committed_offset"))


def unread(records: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Records of any topic from the group's last commit on (0 without one)."""
    starts = latest_commits(offsets.where(F.col("group_id") == group)).select("topic", "partition", "committed_offset")
    joined = records.join(starts, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce("committed_offset", F.lit(0))).select(records.columns)


def next_commits(processed: DataFrame, group: str) -> DataFrame:
    """Commit rows for a group after processing: the next offset to read in
    each topic partition."""
    ends = processed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    return ends.select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset", F.current_timestamp().alias("committed_at"))


def consume(records: DataFrame, offsets_path: str, group: str, process: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hand the group's unread records to `process`, then commit their offsets.

    The records are fixed before they are processed, so what arrives meanwhile
    isn't committed unread. If `process` fails nothing is committed, and the
    next run gets the same records again. Returns what `process` returns.
    """
    spark = records.sparkSession
    new = staged(unread(records, spark.read.parquet(offsets_path), group), "unread")
    result = process(new)
    next_commits(new, group).write.mode("append").parquet(offsets_path)
    return result


def topic_tail_latest(records: DataFrame, start_time) -> DataFrame:
    """Records that arrive after a consumer starts at start_time."""
    start = F.lit(start_time).cast("timestamp")
    ends = records.groupBy("partition").agg(
        F.coalesce(F.max(F.when(F.col("timestamp") <= start, F.col("offset"))) + 1, F.lit(0)).alias("end")
    )
    joined = records.join(ends, "partition")
    return joined.where(F.col("offset") >= F.col("end")).select("partition", "offset", "value")


def topic_time_range_replay(records: DataFrame, start, end) -> DataFrame:
    """Records with start <= broker time < end, bytes as received. The
    filter reaches the Parquet scan, so row groups outside it are skipped."""
    ts = F.col("timestamp")
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return records.where((ts >= lo) & (ts < hi)).select("partition", "offset", "timestamp", "key", "value")


def _both_topics(change_records: DataFrame, page_batches: DataFrame) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    return change_records.select(*cols).unionByName(page_batches.select(*cols))


def consumer_lag(change_records: DataFrame, page_batches: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records each group still has to process, per partition of its topic."""
    change_ends = change_records.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")).withColumn(
        "topic", F.lit(CHANGE_TOPIC)
    )
    page_ends = page_batches.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")).withColumn(
        "topic", F.lit(NEW_PAGE_TOPIC)
    )
    ends = change_ends.unionByName(page_ends)
    groups = offsets.select("group_id", "topic").distinct()
    per_partition = groups.join(ends, "topic")
    lag = per_partition.join(latest_commits(offsets), ["group_id", "topic", "partition"], "left")
    return lag.select(
        "group_id", "topic", "partition", "end_offset", "committed_offset",
        (F.col("end_offset") - F.coalesce("committed_offset", F.lit(0))).alias("lag"),
    )


def topic_offset_audit(change_records: DataFrame, page_batches: DataFrame) -> DataFrame:
    """Per topic partition: offset range, gaps, repeats, null values and
    records whose broker time goes backwards against the previous offset."""
    df = _both_topics(change_records, page_batches)
    summary = df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )
    per_offset = df.groupBy("topic", "partition", "offset").agg(
        F.min("timestamp").alias("_min_ts"), F.collect_list("timestamp").alias("_times")
    )
    bucket = F.floor(F.col("offset") / OFFSETS_PER_BUCKET)
    prev = last_value_before(per_offset, ["topic", "partition"], ["offset"], bucket, F.col("_min_ts"), "_prev_ts")
    reversals = prev.select(
        "topic", "partition",
        F.size(F.filter("_times", lambda t: t < F.col("_prev_ts"))).alias("_rev"),
    ).groupBy("topic", "partition").agg(F.sum("_rev").alias("time_reversals"))
    out = summary.join(reversals, ["topic", "partition"], "left")
    return out.select(
        "topic", "partition", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        (F.col("records") - F.col("_distinct")).alias("repeated"),
        "null_values",
        F.coalesce(F.col("time_reversals"), F.lit(0)).cast("long").alias("time_reversals"),
    )


def upstream_feed_gaps(records: DataFrame) -> DataFrame:
    """Runs of upstream offsets that no record carries, with the event times
    around them: what to fetch again after an outage."""
    sent = valid_changes(records).select("meta_topic", "meta_partition", "meta_offset", "change_timestamp").dropna(subset=["meta_topic", "meta_partition", "meta_offset"])
    group = ["meta_topic", "meta_partition"]
    offsets = staged(sent.groupBy(*group, "meta_offset").agg(F.min("change_timestamp").alias("first"), F.max("change_timestamp").alias("last")), "upstream-offsets")
    before = last_value_before(offsets, group, ["meta_offset"], F.floor(F.col("meta_offset") / OFFSETS_PER_BUCKET), F.struct("meta_offset", "last"), "before")
    lost = F.col("meta_offset") - F.col("before.meta_offset") - 1
    return before.where(lost > 0).select(
        F.col("meta_topic").alias("upstream_topic"), F.col("meta_partition").alias("upstream_partition"),
        (F.col("before.meta_offset") + 1).alias("first_missing"), (F.col("meta_offset") - 1).alias("last_missing"),
        lost.alias("missing"), F.col("before.last").alias("last_before"), F.col("first").alias("first_after"),
    )


def commit_intervals(offsets: DataFrame) -> DataFrame:
    """The offsets each commit is the first to cover: [lo, hi), where lo is
    the greatest offset committed earlier (by time, then offset)."""
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lo = F.coalesce(F.max("committed_offset").over(w), F.lit(0))
    return offsets.select(
        "group_id", "topic", "partition", "committed_at", lo.alias("lo"), F.col("committed_offset").alias("hi")
    ).where(F.col("hi") > F.col("lo"))


def commit_latency(change_records: DataFrame, page_batches: DataFrame, offsets: DataFrame) -> DataFrame:
    """Seconds from a record's arrival to the first commit covering it, per
    group, topic, partition and UTC day of arrival.

    Records are matched to commit intervals by a range join bucketed on
    offset ranges, so each record meets only the intervals of its bucket.
    """
    df = _both_topics(change_records, page_batches).withColumn("_b", F.floor(F.col("offset") / OFFSETS_PER_BUCKET))
    iv = commit_intervals(offsets)
    iv = iv.withColumn(
        "_b",
        F.explode(F.sequence(F.floor(F.col("lo") / OFFSETS_PER_BUCKET), F.floor((F.col("hi") - 1) / OFFSETS_PER_BUCKET))),
    )
    matched = df.join(iv, ["topic", "partition", "_b"]).where((F.col("offset") >= F.col("lo")) & (F.col("offset") < F.col("hi")))
    latency = seconds_between(F.col("committed_at"), F.col("timestamp"))
    return matched.groupBy("group_id", "topic", "partition", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.avg(latency).alias("mean_latency_s"), F.max(latency).alias("max_latency_s")
    )


# Reference SQL (DuckDB dialect, tables as views under their names) used by
# the test suite to check the jobs above on landed tables.
CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT 'change-feed' AS topic, "partition", max("offset") + 1 AS end_offset FROM change_records GROUP BY 2
  UNION ALL
  SELECT 'new-pages', "partition", max("offset") + 1 FROM page_batches GROUP BY 2
), latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM group_offsets GROUP BY 1, 2, 3
), groups AS (SELECT DISTINCT group_id, topic FROM group_offsets)
SELECT g.group_id, g.topic, e."partition", e.end_offset, l.committed_offset,
       e.end_offset - coalesce(l.committed_offset, 0) AS lag
FROM groups g JOIN ends e USING (topic)
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l."partition" = e."partition"
"""

TOPIC_RESUME_SQL = """
WITH starts AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
  FROM group_offsets WHERE group_id = 'archiver' AND topic = 'change-feed' GROUP BY 1
)
SELECT r."partition", r."offset", r.value
FROM change_records r LEFT JOIN starts s USING ("partition")
WHERE r."offset" >= coalesce(s.start, 0)
"""

TOPIC_OFFSET_AUDIT_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM change_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM page_batches
), per_offset AS (
  SELECT topic, "partition", "offset", min("timestamp") AS min_ts FROM recs GROUP BY 1, 2, 3
), prev AS (
  SELECT topic, "partition", "offset",
         lag(min_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts
  FROM per_offset
), rev AS (
  SELECT r.topic, r."partition", count(*) FILTER (WHERE r."timestamp" < p.prev_ts) AS time_reversals
  FROM recs r JOIN prev p USING (topic, "partition", "offset") GROUP BY 1, 2
)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       any_value(rev.time_reversals) AS time_reversals
FROM recs JOIN rev USING (topic, "partition")
GROUP BY 1, 2
"""

COMMIT_LATENCY_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", "timestamp" FROM change_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM page_batches
), covered AS (
  SELECT g.group_id, r.topic, r."partition", r."timestamp",
         arg_min(g.committed_at, (g.committed_at, g.committed_offset)) AS committed_at
  FROM recs r JOIN group_offsets g
    ON g.topic = r.topic AND g."partition" = r."partition" AND g.committed_offset > r."offset"
  GROUP BY g.group_id, r.topic, r."partition", r."offset", r."timestamp"
)
SELECT group_id, topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       avg(epoch_us(committed_at) - epoch_us("timestamp")) / 1e6 AS mean_latency_s,
       max(epoch_us(committed_at) - epoch_us("timestamp")) / 1e6 AS max_latency_s
FROM covered GROUP BY 1, 2, 3, 4
"""

TOPIC_INSPECT_SQL = """
SELECT topic, "partition", "offset", 'Received message: ' || try(decode(value)) AS text
FROM change_records WHERE topic = 'change-feed'
"""

"""Editing sessions and new-page follow-ups as event-time streams over the
change topic.

Both forward each event once by meta.id within the lateness allowance, then
keep only event-time state that the watermark (latest event time minus the
allowance) retires:

* sessions are Spark session windows per user, emitted once the watermark
  passes a session's end plus the gap;
* follow-ups are a time-bounded stream-stream left join of creations to
  edits of the same page, so a creation leaves state once its window is
  closed, and an edit once no creation could still match it.

Results are appended, so a row is final when written; sessions and
follow-up windows still open at the end of the input stay in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.changes import valid_changes
from feedline.plans.timelines import SESSION_GAP_SECONDS

# Relative standard error of the per-session page count sketch: a few
# hundred bytes of state per open session, however many pages it touches.
PAGES_RSD = 0.05


def timed_events(records: DataFrame, lateness: str) -> DataFrame:
    """Valid changes with an event time and a meta.id, watermarked on
    `event_time` and de-duplicated by meta.id within the allowance."""
    events = valid_changes(records).where(F.col("meta_id").isNotNull() & F.col("change_timestamp").isNotNull())
    events = events.withColumn("event_time", F.col("change_timestamp")).withWatermark("event_time", lateness)
    return events.dropDuplicatesWithinWatermark(["meta_id"])


def user_sessions_stream(
    records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, lateness: str = "24 hours"
) -> DataFrame:
    """Editing sessions per user (no gap over gap_seconds), appended once
    closed. Sites are counted exactly (a bounded set); pages with a
    mergeable sketch, so a bot's endless session keeps small state."""
    events = timed_events(records, lateness).where(F.col("user").isNotNull())
    page = F.when(F.col("title").isNotNull(), F.concat_ws("\u0000", "domain", "title"))
    sessions = events.groupBy("user", F.session_window("event_time", f"{gap_seconds} seconds")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
        F.size(F.collect_set("domain")).alias("sites"),
        F.approx_count_distinct(page, PAGES_RSD).alias("pages"),
        F.max("bot").alias("bot"),
    )
    return sessions.select("user", "session_start", "session_end", "changes", "sites", "pages", "bot")


def followup_pairs_stream(records: DataFrame, within_hours: int = 24, lateness: str = "24 hours") -> DataFrame:
    """Each creation with every edit of the same page within within_hours
    after it; a creation with none is emitted once with null edit columns,
    after the watermark closes its window."""
    events = timed_events(records, lateness).where(F.col("domain").isNotNull() & F.col("title").isNotNull())
    created = events.where(F.col("type") == "new").select(
        "meta_id", "domain", "title", F.col("event_time").alias("created_at"), F.col("user").alias("creator")
    )
    edits = events.where(F.col("type") == "edit").select(
        F.col("domain").alias("edit_domain"), F.col("title").alias("edit_title"),
        F.col("event_time").alias("edit_time"), F.col("user").alias("editor"),
    )
    on = (
        (F.col("domain") == F.col("edit_domain"))
        & (F.col("title") == F.col("edit_title"))
        & (F.col("edit_time") > F.col("created_at"))
        & (F.col("edit_time") <= F.col("created_at") + F.expr(f"INTERVAL {within_hours} HOURS"))
    )
    pairs = created.join(edits, on, "leftOuter")
    return pairs.select("meta_id", "domain", "title", "created_at", "creator", "edit_time", "editor")


def summarize_followups(pairs: DataFrame) -> DataFrame:
    """Per creation: follow-up edits, the first of them, and how many
    editors other than the creator made them (the new_page_followups form)."""
    other = F.when(
        F.col("editor").isNotNull() & (F.col("creator").isNull() | (F.col("editor") != F.col("creator"))),
        F.col("editor"),
    )
    return pairs.groupBy("meta_id", "domain", "title", "created_at", "creator").agg(
        F.count("edit_time").alias("followup_edits"),
        F.min("edit_time").alias("first_followup_at"),
        F.count_distinct(other).alias("other_editors"),
    )

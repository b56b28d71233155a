"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
landed tables (`<folder>/<table>.parquet`) and returns its result DataFrame.

These are thin bindings of the plans to the landed table names; the plans
themselves take DataFrames, so the same code runs on Kafka or file sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.operators.changes import archive_rows
from feedline.plans import (
    archives,
    captures,
    graphs,
    models,
    new_pages,
    page_table,
    patrolling,
    quality,
    reports,
    sketches,
    timelines,
    topics,
)
from feedline.sinks import archive
from feedline.sinks.workspace import publish, published, scratch, staged
from feedline.sources.tables import read_table


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


def _namespaces(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_namespaces")


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_frames")


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_batches")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_rows")


def _offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "group_offsets")


# Change topic → new pages
def new_pages_from_topic(spark, folder):
    return new_pages.new_pages_from_topic(_changes(spark, folder), _namespaces(spark, folder))


def new_pages_by_site_day(spark, folder):
    return new_pages.new_pages_by_site_day(_changes(spark, folder), _namespaces(spark, folder))


def topic_new_page_publish(spark, folder):
    return new_pages.topic_new_page_batches(_changes(spark, folder), _namespaces(spark, folder))


# Archive rows (batch)
def change_archive_rows(spark, folder):
    return archive_rows(_changes(spark, folder))


# Captures
def sse_frames(spark, folder):
    return captures.sse_frames(_frames(spark, folder))


def raw_relay(spark, folder):
    return captures.raw_relay_records(_frames(spark, folder))


def new_page_publish(spark, folder):
    return captures.new_page_batches(_frames(spark, folder), _namespaces(spark, folder))


def new_page_messages(spark, folder):
    return captures.new_page_messages(_frames(spark, folder), _namespaces(spark, folder))


def first_n_new_pages(spark, folder, n: int = 1000):
    return captures.first_n_new_pages(_frames(spark, folder), _namespaces(spark, folder), n)


def payload_rejects(spark, folder):
    return captures.payload_rejects(_frames(spark, folder))


def rejects_by_reason(spark, folder):
    return captures.rejects_by_reason(_frames(spark, folder))


def feed_cursor_positions(spark, folder):
    return captures.feed_cursor_positions(_frames(spark, folder))


def capture_integrity(spark, folder):
    return captures.capture_integrity(_frames(spark, folder))


# Reports
def site_daily_summary(spark, folder):
    return reports.site_daily_summary(_changes(spark, folder))


def namespace_rollup(spark, folder):
    return reports.namespace_rollup(_changes(spark, folder), _namespaces(spark, folder))


def type_user_kind_cube(spark, folder):
    return reports.type_user_kind_cube(_changes(spark, folder))


def top_pages_daily(spark, folder):
    return reports.top_pages_daily(_changes(spark, folder))


def top_editors(spark, folder):
    return reports.top_editors(_changes(spark, folder))


def user_contributions(spark, folder):
    return reports.user_contributions(_changes(spark, folder))


def anonymous_edits_by_prefix(spark, folder):
    return reports.anonymous_edits_by_prefix(_changes(spark, folder))


def large_edits(spark, folder, min_bytes: int = 10000):
    return reports.large_edits(_changes(spark, folder), min_bytes)


def patrol_backlog(spark, folder):
    return reports.patrol_backlog(_changes(spark, folder))


def log_actions_summary(spark, folder):
    return reports.log_actions_summary(_changes(spark, folder))


def comment_top_terms(spark, folder):
    return reports.comment_top_terms(_changes(spark, folder))


def hourly_bot_share(spark, folder):
    return reports.hourly_bot_share(_changes(spark, folder))


def site_changes_per_minute(spark, folder):
    return reports.site_changes_per_minute(_changes(spark, folder))


def site_activity_sliding(spark, folder):
    return reports.site_activity_sliding(_changes(spark, folder))


# Quality
def change_record_quality(spark, folder):
    return quality.change_record_quality(_changes(spark, folder))


def change_dedup(spark, folder):
    return quality.change_dedup(_changes(spark, folder))


def late_changes(spark, folder, lag_seconds: int = 60):
    return quality.late_changes(_changes(spark, folder), lag_seconds)


def namespace_lookup(spark, folder):
    return quality.namespace_lookup(_changes(spark, folder), _namespaces(spark, folder))


def unknown_namespaces(spark, folder):
    return quality.unknown_namespaces(_changes(spark, folder), _namespaces(spark, folder))


def undeclared_fields(spark, folder):
    return quality.undeclared_fields(_changes(spark, folder))


def site_dimension(spark, folder):
    return quality.site_dimension(_changes(spark, folder))


# Sketches and samples
def distinct_editors_approx(spark, folder):
    return sketches.distinct_editors_approx(_changes(spark, folder))


def edit_size_quantiles(spark, folder):
    return sketches.edit_size_quantiles(_changes(spark, folder))


def arrival_latency_quantiles(spark, folder):
    return sketches.arrival_latency_quantiles(_changes(spark, folder))


def heavy_hitter_pages(spark, folder, share: float = 0.001):
    return sketches.heavy_hitter_pages(_changes(spark, folder), share)


def stratified_change_sample(spark, folder, fraction: float = 0.01, seed: int = 42):
    return sketches.stratified_change_sample(_changes(spark, folder), fraction, seed)


# Timelines
def user_sessions(spark, folder):
    return timelines.user_sessions(_changes(spark, folder))


def simultaneous_editing(spark, folder):
    return timelines.simultaneous_editing(_changes(spark, folder))


def edit_wars(spark, folder, min_turns: int = 3):
    return patrolling.edit_wars(_changes(spark, folder), min_turns)


def duplicate_new_pages(spark, folder):
    return patrolling.duplicate_new_pages(_changes(spark, folder))


def site_active_editors(spark, folder, days: int = 7):
    return timelines.site_active_editors(_changes(spark, folder), days)


def newcomer_retention(spark, folder):
    return timelines.newcomer_retention(_changes(spark, folder))


def user_activity_streaks(spark, folder):
    return timelines.user_activity_streaks(_changes(spark, folder))


def page_edit_history(spark, folder):
    return timelines.page_edit_history(_changes(spark, folder))


def site_rate_anomalies(spark, folder):
    return timelines.site_rate_anomalies(_changes(spark, folder))


def new_page_followups(spark, folder):
    return timelines.new_page_followups(_changes(spark, folder))


def page_state_merge(spark, folder):
    return timelines.page_state_merge(_changes(spark, folder))


def user_first_seen(spark, folder):
    return timelines.user_first_seen(_changes(spark, folder))


# Graphs and models
def site_editor_overlap(spark, folder):
    return graphs.site_editor_overlap(_changes(spark, folder))


def coedit_clusters(spark, folder):
    return graphs.coedit_clusters(_changes(spark, folder))


def page_importance_rank(spark, folder):
    return graphs.page_importance_rank(_changes(spark, folder))


def bot_account_classifier(spark, folder):
    return models.bot_account_classifier(_changes(spark, folder))


def change_volume_forecast(spark, folder):
    return models.change_volume_forecast(_changes(spark, folder))


def user_behaviour_clusters(spark, folder):
    return models.user_behaviour_clusters(_changes(spark, folder), _namespaces(spark, folder))


# Topics
def topic_inspect(spark, folder):
    return topics.topic_inspect(_changes(spark, folder))


def _offsets_log(spark, folder) -> str:
    """A copy of the consumer groups' commits that jobs can add to."""
    path = scratch(spark, "offsets")
    _offsets(spark, folder).write.parquet(path)
    return path


def topic_resume(spark, folder, group: str = "archiver"):
    """The records of the change topic that the group hasn't read, committed as read."""
    read = topics.consume(_changes(spark, folder), _offsets_log(spark, folder), group, lambda new: new)
    return read.select("partition", "offset", "value")


def consumer_lag(spark, folder):
    return topics.consumer_lag(_changes(spark, folder), _batches(spark, folder), _offsets(spark, folder))


def topic_offset_audit(spark, folder):
    return topics.topic_offset_audit(_changes(spark, folder), _batches(spark, folder))


def upstream_feed_gaps(spark, folder):
    return topics.upstream_feed_gaps(_changes(spark, folder))


def commit_latency(spark, folder):
    return topics.commit_latency(_changes(spark, folder), _batches(spark, folder), _offsets(spark, folder))


# Page table
def page_table_load(spark, folder):
    return page_table.loaded_pages(_batches(spark, folder))


def _page_store(spark, folder, distinct: bool = False):
    """The landed page table as a table that jobs can change."""
    store = page_table.page_store(spark, scratch(spark, "page-table"))
    rows = _rows(spark, folder)
    store.append(rows.distinct() if distinct else rows)
    return store


def page_table_load_idempotent(spark, folder):
    """Load the new-page topic into the page table; returns the rows added."""
    return page_table.load_pages(_page_store(spark, folder), _batches(spark, folder), scratch(spark, "page-rejects"))


def page_table_sync(spark, folder, group: str = "sql-loader"):
    """Load the messages that the group hasn't read, then commit its offsets;
    returns the whole page table."""
    store, rejects = _page_store(spark, folder, distinct=True), scratch(spark, "page-rejects")
    topics.consume(_batches(spark, folder), _offsets_log(spark, folder), group, lambda new: page_table.load_pages(store, new, rejects))
    return store.current()


def page_table_deletions(spark, folder):
    """When the page of each row was deleted; deleted pages leave the table."""
    store, records = _page_store(spark, folder), _changes(spark, folder)
    rows = staged(page_table.page_deletions(store.current(), records), "page-deletions")
    gone = rows.where("deleted_at IS NOT NULL")
    store.replace(gone, lambda old, _: page_table.page_deletions(old, records).where("deleted_at IS NULL").drop("deleted_at"))
    return rows


def page_message_rejects(spark, folder):
    return page_table.page_message_rejects(_batches(spark, folder))


def page_rebatch(spark, folder):
    return page_table.page_rebatch(_batches(spark, folder))


def page_table_reconcile(spark, folder):
    return page_table.page_table_reconcile(_batches(spark, folder), _rows(spark, folder))


def page_table_dedup(spark, folder):
    """Leave one row of each (domain, id) in the page table; returns the table."""
    store = _page_store(spark, folder)
    store.replace(store.current(), lambda old, _: page_table.page_table_dedup(old))
    return store.current()


def page_rows_enrich(spark, folder):
    return page_table.page_rows_enrich(_rows(spark, folder), _changes(spark, folder))


# Archive (batch writes into a fresh folder under the checkpoint folder)
def written_archive(spark, folder) -> str:
    """Archive the change topic as partitioned Parquet; returns the archive's path."""
    path = scratch(spark, "archive")
    archive.write_archive(archive_rows(_changes(spark, folder)), path)
    return path


def change_archive(spark, folder):
    """Archive the change topic and read it back."""
    return archive.read_archive(spark, written_archive(spark, folder))


def archive_partition_counts(spark, folder):
    return archive.partition_counts(archive.read_archive(spark, written_archive(spark, folder)))


def archive_slice(spark, folder, from_date: str = "2026-03-03", to_date: str = "2026-03-05", sites=()):
    return archive.archive_slice(spark, written_archive(spark, folder), from_date, to_date, sites)


def archive_backfill(spark, folder):
    """Archive the change topic, then add the captured events it lacks; returns those."""
    return archives.backfill_archive(spark, written_archive(spark, folder), _frames(spark, folder))


def archive_rebuild(spark, folder):
    """Write the archive anew without repeats and with the events that only
    captures have, and send readers there; returns the rows that changed."""
    root, new = scratch(spark, "archives"), scratch(spark, "archive")
    old = written_archive(spark, folder)
    publish(spark, root, old)
    archive.write_archive(archives.events_once(_changes(spark, folder)), new)
    archives.backfill_archive(spark, new, _frames(spark, folder))
    changed = staged(archives.archive_difference(spark, old, new), "archive-difference")
    publish(spark, root, new)
    return changed


def archive_lookup_layout(spark, folder, files: int = 64):
    """The archive laid out for lookups by user, event and time; returns all its rows."""
    root, path = scratch(spark, "archives"), scratch(spark, "archive-lookup")
    archives.write_lookup_layout(archive.read_archive(spark, written_archive(spark, folder)), path, files)
    publish(spark, root, path)
    return archives.look_up(spark, published(spark, root))


def frames_to_archive(spark, folder):
    """Relay every captured frame into a change topic, then archive it."""
    from feedline.plans.relay import relay_to_archive

    return relay_to_archive(spark, _frames(spark, folder))


def frames_to_page_table(spark, folder):
    """Publish captures in batches, unbatch them as the loader and return
    the rows appended to the page table."""
    from feedline.plans.relay import publish_and_load

    return publish_and_load(_frames(spark, folder), _namespaces(spark, folder))


def topic_tail_latest(spark, folder, start_time: str = "2026-03-08T00:00:00Z"):
    return topics.topic_tail_latest(_changes(spark, folder), start_time)


def topic_time_range_replay(spark, folder, start: str = "2026-03-05T00:00:00Z", end: str = "2026-03-06T00:00:00Z"):
    return topics.topic_time_range_replay(_changes(spark, folder), start, end)

"""Physical plans: pruning and pushdown reach the scan, no Python on batch paths."""

import pytest

from feedline import jobs
from feedline.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_replay_pushes_filter_to_scan(spark, small):
    df = jobs.topic_time_range_replay(spark, small)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_column_pruning_reaches_scan(spark, small):
    text = plan(jobs.topic_inspect(spark, small))
    read_schema = text.split("ReadSchema: ")[1].split(">")[0]
    assert "key" not in read_schema and "timestampType" not in read_schema


@pytest.mark.parametrize(
    "name",
    ["new_pages_from_topic", "new_page_publish", "site_daily_summary", "user_sessions", "page_edit_history",
     "comment_top_terms", "anonymous_edits_by_prefix", "page_table_load", "topic_offset_audit", "capture_integrity"],
)
def test_no_python_udfs_on_batch_paths(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text

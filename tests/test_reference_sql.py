"""Jobs checked against their reference SQL, run by DuckDB on the same tables."""

import pytest

from feedline import jobs
from feedline.plans import quality, topics
from tests.compare import assert_same, duckdb_rows, spark_rows

TABLES = ["change_records", "page_batches", "page_rows", "feed_frames", "group_offsets", "wiki_namespaces"]

CASES = [
    (jobs.consumer_lag, topics.CONSUMER_LAG_SQL),
    (jobs.topic_resume, topics.TOPIC_RESUME_SQL),
    (jobs.topic_offset_audit, topics.TOPIC_OFFSET_AUDIT_SQL),
    (jobs.commit_latency, topics.COMMIT_LATENCY_SQL),
    (jobs.topic_inspect, topics.TOPIC_INSPECT_SQL),
    (jobs.change_record_quality, quality.CHANGE_RECORD_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    df = job(spark, folder)
    assert_same(spark_rows(df), duckdb_rows(sql, folder, TABLES, df.columns))

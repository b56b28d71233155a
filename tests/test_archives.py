"""Filling, comparing, rebuilding and looking up archives."""

from collections import Counter

import pytest

from feedline import jobs
from feedline.sinks.workspace import publish, published, scratch
from tests import brute


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def archive(spark, data_root):
    return jobs.written_archive(spark, f"{data_root}/odd")


def test_a_rebuilt_archive_lacks_only_copies(spark, small):
    found = jobs.archive_rebuild(spark, small).collect()
    copies = Counter(brute.meta(p, "id") for _, p in brute.valid_changes(small))
    again = sum(r.old_copies - r.new_copies for r in found if r.old_copies > r.new_copies)
    assert again == sum(n - 1 for i, n in copies.items() if i is not None)
    assert all(r.meta_id is not None and r.old_copies != r.new_copies for r in found)


def scanned(df):
    """Rows that the scan hands on after skipping what its statistics rule out."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_readers_are_sent_to_what_was_published_last(spark):
    root = scratch(spark, "root")
    for i in range(11):
        publish(spark, root, f"folder {i}")
    assert published(spark, root) == "folder 10"

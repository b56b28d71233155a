"""Bucketed positions equal a global row number, whatever the buckets."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedline.operators.sequence import running_position


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 500), st.integers(1, 4)), min_size=0, max_size=60),
    width=st.integers(1, 50),
)
def test_running_position_matches_sorted_order(spark, keys, width):
    rows = [(g, o, w, i) for i, (g, o, w) in enumerate(keys)]
    df = spark.createDataFrame(rows, "g int, o int, w int, i int")
    got = running_position(df, ["o", "i"], F.floor(F.col("o") / width), group=["g"], weight=F.col("w"))
    actual = {r["i"]: r["n"] for r in got.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[3])):
            expected[r[3]] = total
            total += r[2]
    assert actual == expected

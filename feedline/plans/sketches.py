"""Approximate and sampled summaries that stay cheap on the whole feed:
mergeable distinct-count sketches, quantile sketches, heavy hitters and a
stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.times import seconds_between
from feedline.operators.changes import distinct_changes, valid_changes

# HLL sketch size: 2^14 buckets, about 0.8 % standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_editors_approx(records: DataFrame) -> DataFrame:
    """Approximate distinct editors and pages per site and UTC day.

    Per-group HLL sketches are built map-side and merged, so memory per group
    is fixed whatever the feed size. Sketches pass over empty strings, so
    values carry a prefix.
    """
    df = valid_changes(records).where(F.col("change_timestamp").isNotNull())
    agg = df.groupBy("domain", F.col("change_timestamp_date").alias("day")).agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "user"), HLL_LG_K).alias("_u"),
        F.hll_sketch_agg(F.concat(F.lit("="), "title"), HLL_LG_K).alias("_t"),
        F.count_distinct("meta_id").alias("changes"),
    )
    return agg.select(
        "domain", "day",
        F.hll_sketch_estimate("_u").alias("editors"),
        F.hll_sketch_estimate("_t").alias("pages"),
        "changes",
    )


def edit_size_quantiles(records: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of |bytes changed| by edits per site."""
    df = distinct_changes(records).where(
        (F.col("type") == "edit") & F.col("length_new").isNotNull() & F.col("length_old").isNotNull()
    )
    size = F.abs(F.col("length_new") - F.col("length_old"))
    agg = df.groupBy("domain").agg(
        F.count(F.lit(1)).alias("edits"),
        F.percentile_approx(size, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("domain", "edits", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def arrival_latency_quantiles(records: DataFrame) -> DataFrame:
    """How long after event time records reach the topic, per site and day."""
    df = valid_changes(records).where(F.col("change_timestamp").isNotNull())
    delay = seconds_between(F.col("timestamp"), F.col("change_timestamp"))
    agg = df.groupBy("domain", F.col("change_timestamp_date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.max(delay).alias("max_delay"),
    )
    return agg.select(
        "domain", "day", "records",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])],
        "max_delay",
    )


def heavy_hitter_pages(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Pages drawing more than `share` of all changes.

    Counting is a distributed aggregation with map-side combining, so no task
    holds more than its own partition's pages; the total is one scalar.
    """
    df = distinct_changes(records).where(F.col("domain").isNotNull() & F.col("title").isNotNull())
    pages = df.groupBy("domain", "title").agg(F.count(F.lit(1)).alias("estimated_changes"))
    total = pages.agg(F.sum("estimated_changes").alias("n")).first()["n"] or 0
    return pages.where(F.col("estimated_changes") > F.lit(share * total))


def uniform(seed: int, key: F.Column) -> F.Column:
    """A reproducible uniform number in [0, 1) from a seed and a key."""
    bits = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1))
    return bits / F.lit(float(1 << 53))


def stratified_change_sample(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each event with a site is drawn with probability `fraction`; a site
    with no drawn event contributes the event with the smallest draw.

    The fallback comes from a per-site aggregate (map-side combined), so no
    site's events are gathered in one place.
    """
    cols = ["meta_id", "domain", "type", "title", "user", "change_timestamp"]
    df = distinct_changes(records).where(F.col("domain").isNotNull()).select(*cols)
    df = df.withColumn("_u", uniform(seed, F.col("meta_id")))
    chosen = df.where(F.col("_u") < fraction).select(*cols)
    per_site = df.groupBy("domain").agg(
        F.min("_u").alias("_min_u"), F.min_by(F.struct(*cols), F.col("_u")).alias("_ev")
    )
    fallback = per_site.where(F.col("_min_u") >= fraction).select("_ev.*")
    return chosen.unionByName(fallback)

"""Graph jobs over editors and pages: site overlap, co-edit components by
label spreading, and an iterated editor–page importance rank.

Iterations are plain DataFrame joins and aggregations; lineage is cut with
`checkpoint()` into the cluster's checkpoint folder so long runs stay cheap
and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.changes import distinct_changes, valid_changes
from feedline.operators.sequence import running_position

# Cut lineage every this many iterations.
CHECKPOINT_EVERY = 2


def site_editor_overlap(records: DataFrame) -> DataFrame:
    """For each pair of sites sharing editors: shared editors and Jaccard.

    Pairs are formed per editor over that editor's sites, which are bounded
    by the number of sites, not by the size of the feed.
    """
    editors = (
        valid_changes(records)
        .where(F.col("domain").isNotNull() & F.col("user").isNotNull())
        .select("domain", "user")
        .distinct()
    )
    sizes = editors.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    a = editors.select(F.col("domain").alias("site_a"), "user")
    b = editors.select(F.col("domain").alias("site_b"), "user")
    shared = a.join(b, "user").where(F.col("site_a") < F.col("site_b")).groupBy("site_a", "site_b").agg(
        F.count(F.lit(1)).alias("shared")
    )
    sa = sizes.select(F.col("domain").alias("site_a"), F.col("n").alias("editors_a"))
    sb = sizes.select(F.col("domain").alias("site_b"), F.col("n").alias("editors_b"))
    out = shared.join(sa, "site_a").join(sb, "site_b")
    jac = F.col("shared") / (F.col("editors_a") + F.col("editors_b") - F.col("shared"))
    return out.select("site_a", "site_b", "shared", "editors_a", "editors_b", jac.cast("double").alias("jaccard"))


def _cut(df: DataFrame, step: int) -> DataFrame:
    """Materialise an iteration's result; every CHECKPOINT_EVERY steps also
    cut its lineage into the checkpoint folder."""
    if step % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    out = df.cache()
    out.count()
    return out


def coedit_clusters(records: DataFrame) -> DataFrame:
    """Connected groups of editors linked through pages they both changed.

    Labels spread over the editor–page bipartite graph (editor → page takes
    the least editor label, page → editor takes the least page label) until
    no label changes, so no page's editors are ever paired up.
    """
    df = valid_changes(records).where(F.col("domain").isNotNull() & F.col("user").isNotNull())
    editors = df.select("domain", "user").distinct()
    edges = df.where(F.col("title").isNotNull()).select("domain", "title", "user").distinct().cache()
    labels = editors.withColumn("label", F.col("user")).cache()
    step = 0
    while True:
        step += 1
        page_labels = edges.join(labels, ["domain", "user"]).groupBy("domain", "title").agg(
            F.min("label").alias("plabel")
        )
        proposed = edges.join(page_labels, ["domain", "title"]).groupBy("domain", "user").agg(
            F.min("plabel").alias("proposed")
        )
        new_labels = labels.join(proposed, ["domain", "user"], "left").select(
            "domain", "user", F.least("label", F.coalesce("proposed", "label")).alias("label"),
            (F.col("proposed") < F.col("label")).alias("_changed"),
        )
        new_labels = _cut(new_labels, step)
        changed = new_labels.where(F.col("_changed")).limit(1).count()
        labels.unpersist()
        labels = new_labels.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("domain", "label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, ["domain", "label"])
    return out.select("domain", "user", F.col("label").alias("component"), "component_size")


def _share(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """`out` = col / sum(col) within keys, via a grouped total joined back
    (no window, so a hot key is never one task)."""
    totals = df.groupBy(*keys).agg(F.sum(col).alias("_total"))
    return df.join(totals, keys).withColumn(out, F.col(col) / F.col("_total")).drop("_total")


def page_importance_rank(records: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank pages per site by iterated attention between editors and pages.

    A page's weight is the editor weight flowing to it in proportion to each
    editor's edits on it; an editor's weight is the page weight flowing back
    in proportion to the editor's share of each page's edits; both are
    damped towards uniform. Flows conserve each site's total weight of 1, so
    no renormalisation is needed between steps.
    """
    df = distinct_changes(records).where(
        F.col("domain").isNotNull() & F.col("title").isNotNull() & F.col("user").isNotNull()
    )
    edges = df.groupBy("domain", "title", "user").agg(F.count(F.lit(1)).alias("w"))
    edges = _share(_share(edges, ["domain", "user"], "w", "to_page"), ["domain", "title"], "w", "to_user")
    sizes = edges.groupBy("domain").agg(
        F.count_distinct("title").alias("np"), F.count_distinct("user").alias("ne")
    )
    edges = edges.join(sizes, "domain").cache()
    weights = edges.groupBy("domain", "user").agg((F.lit(1.0) / F.first("ne")).alias("uw"))

    def page_weights(editor_w: DataFrame) -> DataFrame:
        return edges.join(editor_w, ["domain", "user"]).groupBy("domain", "title").agg(
            ((1 - damping) / F.first("np") + damping * F.sum(F.col("uw") * F.col("to_page"))).alias("pw")
        )

    for _ in range(iterations):
        back = edges.join(page_weights(weights), ["domain", "title"]).groupBy("domain", "user").agg(
            ((1 - damping) / F.first("ne") + damping * F.sum(F.col("pw") * F.col("to_user"))).alias("uw")
        )
        # One action per iteration: the editor weights are cached and
        # checkpointed, which also cuts the lineage of the loop.
        weights = back.cache().checkpoint(eager=True)
    page_w = page_weights(weights)
    # Rank by score within each site without sorting a whole site in one
    # task: buckets of log-score are numbered separately and offset.
    bucket = F.floor(-F.log(F.col("pw")) * 16)
    ranked = running_position(page_w, [F.col("pw").desc(), F.col("title")], bucket, group=["domain"], out="_r")
    return ranked.select("domain", "title", F.col("pw").alias("score"), (F.col("_r") + 1).cast("int").alias("rank"))

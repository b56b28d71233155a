"""What patrollers of a site should look at: edit wars and pages made twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.changes import valid_changes
from feedline.operators.ordered import last_value_before
from feedline.operators.similar_text import similar_pairs
from feedline.plans.timelines import page_edit_history
from feedline.sinks.workspace import staged

PAGE = ["domain", "title"]
ROWS_PER_BUCKET = 1 << 16  # rows of one page that a task scans in order


def edit_wars(records: DataFrame, min_turns: int = 3) -> DataFrame:
    """Stretches of a page's history in which two users change it in turn.

    A turn is a run of rows of one user; a row without a user ends it. A war
    has at least min_turns turns (three or more) and is as long as it can be.
    """
    if min_turns < 3:
        raise ValueError("two users alternate from three turns on")
    rows = staged(page_edit_history(records).select(*PAGE, "seq", "user", "change_timestamp"), "war-history")

    def before(df: DataFrame, value, out: str, **more) -> DataFrame:
        return last_value_before(df, PAGE, ["seq"], F.floor(F.col("seq") / ROWS_PER_BUCKET), value, out, **more)

    rows = before(rows, F.struct("user"), "_before")
    starts = F.col("_before").isNull() | ~F.col("user").eqNullSafe(F.col("_before.user"))
    rows = before(rows.withColumn("_starts", starts), F.when(F.col("_starts"), F.col("seq")), "first", include_current=True)
    turns = rows.groupBy(*PAGE, F.col("first").alias("seq")).agg(
        F.max("user").alias("user"), F.max("seq").alias("last"), F.min("change_timestamp").alias("begun"), F.max("change_timestamp").alias("ended")
    )
    turns = before(staged(turns, "turns"), F.struct("seq", "user", "begun", "ended"), "one")
    turns = before(turns, F.col("one"), "two")  # the turn before the last one
    goes_on = F.coalesce((F.col("user") == F.col("two.user")) & F.col("one.user").isNotNull(), F.lit(False))
    turns = before(turns.withColumn("_goes_on", goes_on), F.col("_goes_on"), "_went_on")
    begins = F.col("_goes_on") & ~F.coalesce("_went_on", F.lit(False))
    turns = before(turns, F.when(begins, F.struct(F.col("two.seq").alias("seq"), F.col("two.user").alias("first"), F.col("one.user").alias("second"))), "war", include_current=True)
    wars = turns.where("_goes_on").groupBy(*PAGE, "war").agg(
        F.max("last").alias("last_seq"),
        (F.count(F.lit(1)) + 2).alias("turns"),
        F.min(F.least("begun", "one.begun", "two.begun")).alias("started_at"),
        F.max(F.greatest("ended", "one.ended", "two.ended")).alias("ended_at"),
    )
    return wars.where(F.col("turns") >= min_turns).select(
        *PAGE, F.col("war.seq").alias("first_seq"), "last_seq", F.col("war.first").alias("first_user"), F.col("war.second").alias("second_user"),
        "turns", (F.col("last_seq") - F.col("war.seq") + 1).alias("edits"), "started_at", "ended_at",
    )


def duplicate_new_pages(records: DataFrame) -> DataFrame:
    """New pages whose title nearly equals that of another page of the same
    site and namespace: at most one character in ten differs.

    Upper and lower case are alike, and what stands before the first colon
    doesn't count outside the main namespace.
    """
    changes = valid_changes(records).where(F.col("type").isin("edit", "new"))
    known = changes.where(F.col("domain").isNotNull() & F.col("namespace").isNotNull() & F.col("title").isNotNull())
    pages = known.groupBy("domain", "namespace", "title").agg(F.max(F.col("type") == "new").alias("is_new"))
    name = F.expr("lower(if(namespace != 0 and instr(title, ':') > 0, substring(title, instr(title, ':') + 1), title))")
    pairs = similar_pairs(staged(pages.withColumn("name", name), "page-names"), ["domain", "namespace"], "name")
    both = F.explode(F.array(F.struct(F.col("a").alias("page"), F.col("b").alias("other")), F.struct(F.col("b").alias("page"), F.col("a").alias("other"))))
    return pairs.select(both.alias("pair"), "distance").where("pair.page.is_new").select(
        "pair.page.domain", "pair.page.namespace", "pair.page.title",
        F.col("pair.other.title").alias("similar_title"), F.col("pair.other.is_new").alias("similar_is_new"), "distance",
    )

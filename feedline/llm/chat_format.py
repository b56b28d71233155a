"""Conversations of typed content parts as training text with a loss mask.

A turn's content is a list of parts: text, images, audio and documents. Text
is kept; any other part becomes a placeholder, and what it refers to is
recorded in the same order, with the number of tokens it expands to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"
PATCH = 28  # pixels along each side of the image patch behind one token
AUDIO_TOKENS = 25  # for each second
PAGE_TOKENS = 600  # for each page of a document

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What control strings look like, of this template and of other common ones.
_TAIL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left: a backslash goes behind its
    first character, before any that are there."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAIL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_TAIL}", "$1$2$3")


def _kind(part: Column) -> Column:
    """Parts of no or an unknown kind are text if they have text, else documents."""
    return F.when(part.kind.isin("text", "image", "audio", "document"), part.kind).when(part.text.isNotNull(), "text").otherwise("document")


def _flat(parts: Column) -> Column:
    """The text of all parts with placeholders between. Neighbouring texts are
    joined before control strings are looked for, as one may be spread over them."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(held: Column, part: Column) -> Column:
        is_text = _kind(part) == "text"
        placeholder = F.concat(held["done"], escape(held["open"]), F.lit("<|"), _kind(part), F.lit("|>"))
        longer = F.concat(held["open"], F.coalesce(part.text, F.lit("")))
        return F.struct(F.when(is_text, held["done"]).otherwise(placeholder).alias("done"), F.when(is_text, longer).otherwise("").alias("open"))

    return F.aggregate(parts, start, add, lambda held: F.concat(held["done"], escape(held["open"])))


def _tokens(part: Column) -> Column:
    image = F.ceil(part.width / PATCH) * F.ceil(part.height / PATCH)
    sizes = F.when(_kind(part) == "image", image).when(_kind(part) == "audio", F.ceil(part.seconds * AUDIO_TOKENS)).otherwise(part.pages * PAGE_TOKENS)
    return F.greatest(F.coalesce(sizes, F.lit(1)), F.lit(1)).cast("long")


def text_part(text: Column) -> Column:
    """A list of parts that holds a text alone."""
    nulls = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), *[F.lit(None).cast(t).alias(n) for n, t in nulls.items()]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id from rows of conv_id, turn, role and parts.

    `segments` is the formatted conversation in order, each with whether the
    loss counts there: in what an assistant says, and nowhere else.
    `attachments` has turn, kind, ref and tokens of every placeholder, in
    order. Turns without parts are empty. Turns with equal numbers go by role,
    then by content; a null role is an empty one.
    """
    role, parts = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    attached = F.transform(
        F.filter(parts, lambda p: _kind(p) != "text"),
        lambda p: F.struct(F.col("turn").alias("turn"), _kind(p).alias("kind"), p.ref.alias("ref"), _tokens(p).alias("tokens")),
    )
    flat = turns.select("conv_id", F.struct("turn", role.alias("role"), _flat(parts).alias("body"), attached.alias("attached")).alias("said"))
    ordered = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def laid_out(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(TURN), escape(t.role), F.lit(SAYS)), F.lit(False)),
            segment(t.body, t.role == "assistant"),
            segment(F.lit(END), F.lit(False)),
        )

    return ordered.select(
        "conv_id", F.flatten(F.transform("said", laid_out)).alias("segments"), F.flatten(F.transform("said", lambda t: t.attached)).alias("attachments")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def loss_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def read_turns(text: Column) -> Column:
    """Role and text of each turn, from a formatted conversation. Placeholders
    stay in the text."""
    def read(turn: Column) -> Column:
        said = F.split(turn, r"<\|says\|>|<\|end\|>")
        return F.struct(unescape(said[0]).alias("role"), unescape(said[1]).alias("text"))

    turns = F.split(text, r"<\|turn\|>")
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), read)

"""Finding credentials in texts, with a random forest against false alarms.

A pattern finds every string that could be a credential. A forest then judges
each from its length, how its characters change, how much of it is words, where
it was found and the words beside it.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.secret_examples import example_findings
from feedline.sinks.workspace import staged

MARK = "[SECRET]"
_NAMES = "password|passwd|passphrase|passcode|pwd|secret|token|key|login"
#: A whole private key, the password in an address, a value in quotation marks or behind = that is assigned to a word
#: for credentials, a string with the prefix of a known kind of credential, a long string with a digit in it, any value of
#: 8 characters and more that is assigned to a name, or one of 4 and more that follows a word for credentials.
CANDIDATE = (
    r"-----BEGIN (?:[A-Z]{1,20} ){0,4}PRIVATE KEY-----(?:[^-]++|-(?!----)){1,200}+-----END (?:[A-Z]{1,20} ){0,4}PRIVATE KEY-----"
    r"""|(?<=:)(?<=://[^\s:/@"'<>]{0,64}:)[^\s/@"'<>]{3,}(?=@)"""
    rf"""|(?<=")(?<=(?i:{_NAMES})["']? ?[=:] ?")[^"\n]{{4,256}}(?=")|(?<=')(?<=(?i:{_NAMES})["']? ?[=:] ?')[^'\n]{{4,256}}(?=')"""
    rf"""|(?<==)(?<=(?i:{_NAMES})=)[^\s"'<>,;:&]{{3,}}[^\s"'<>,;:&.?!)}}\]]"""
    r"|(?<![A-Za-z0-9_+/.~-])(?:(?:AKIA|ASIA|AGPA|AIDA|AROA|ANPA|ANVA|AIPA)[A-Z2-7]{16}(?![A-Za-z0-9_+/~-])"
    r"|(?:gh[oprsu]_|github_pat_|[rs]k_(?:live|test)_|xox[abeprs]-|glpat-|npm_|AIza)[A-Za-z0-9_-]{16,})"
    r"|(?<![A-Za-z0-9_+/.~-])(?=[A-Za-z_+/.~-]{0,64}[0-9])[A-Za-z0-9_+/.~-]{16,}={0,2}"
    r"""|(?<=[A-Za-z_][=:]|[=:] |=["']|: ["']|= ["'])[^\s"'<>(){},;=:]{8,}"""
    rf"""|(?<=[\s=:"'])(?<=(?i:{_NAMES})["']?(?: is| was)?[ =:]{{1,3}}["']?)"""
    r"""[^\s"'<>(){},;=:]{3,}[^\s"'<>(){},;=:.?]"""
)
_NEAR = 40  # characters looked at on either side
_CREDENTIAL_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api|auth\w*|credentials?|key|bearer|private|login)[^\n]{0,16}$"
_HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|hash|checksum|digest|uuid|guid|version|build|isbn|order|invoice|phone|tel|card|account|serial|https?|www|file|path|image|example|sample)[^\n]{0,16}$"
_TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|fixtures?|samples?|docs?|mocks?|locks?)([/_.-]|$)"
FEATURES = ["length", "changes", "digits", "capitals", "distinct", "marks", "hex", "words", "credential_word", "harmless_word", "assigned", "in_address", "test_path"]
TREES, DEPTH, SEED = 40, 8, 7


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, text_key, start (from 0), value, before, after and path of every
    string in the texts that could be a credential. Rows repeated in full
    count once; `path` names a column that says where a text comes from."""
    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), where.alias("path"))
    hits = texts.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "path", "text", F.xxhash64("text").alias("text_key"))
    cut = hits.select("doc_id", "path", "text_key", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("gaps"))
    ordered = cut.select("*", F.posexplode("values").alias("n", "value"))
    found = ordered.select(
        "doc_id", "path", "text_key", "n", "value", F.right(F.get("gaps", F.col("n")), F.lit(_NEAR)).alias("before"),
        F.left(F.get("gaps", F.col("n") + 1), F.lit(_NEAR)).alias("after"), F.char_length(F.get("gaps", F.col("n"))).alias("gap"),
    )
    up_to = Window.partitionBy("doc_id", "text_key").orderBy("n")
    placed = found.dropDuplicates(["doc_id", "text_key", "n"]).withColumn("start", F.sum(F.col("gap") + F.char_length("value")).over(up_to) - F.char_length("value"))
    return placed.select("doc_id", "text_key", "start", "value", "before", "after", "path")


def dictionary(spark: SparkSession, vocabulary: str | None = None) -> DataFrame:
    """Words of four letters and more in a tokenizer's vocabulary (at most its size)."""
    file = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known = {t.lstrip("Ġ").lower() for t in json.loads(file.read_text("utf-8"))["model"]["vocab"]}
    return spark.createDataFrame([(w,) for w in sorted(known) if len(w) > 3 and w.isascii() and w.isalpha()], "word string")


def describe(findings: DataFrame, words: DataFrame) -> DataFrame:
    """`findings` (value, before, after, path) with the columns of `FEATURES`."""
    value, length = F.col("value"), F.char_length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    runs = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all("value", F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}"), F.lit(0))).alias("run"))
    covered = runs.join(F.broadcast(words), F.lower("run") == F.col("word"))  # no longer than a vocabulary
    coverage = covered.groupBy("value").agg(F.sum(F.char_length("run")).alias("covered"))
    features = {
        "length": length,
        "changes": share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / length,
        "marks": share("[^A-Za-z0-9]"),
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "words": F.coalesce("covered", F.lit(0)) / length,
        "credential_word": F.coalesce("before", F.lit("")).rlike(_CREDENTIAL_WORDS),
        "harmless_word": F.coalesce("before", F.lit("")).rlike(_HARMLESS_WORDS),
        "assigned": F.coalesce("before", F.lit("")).rlike("""[=:] ?["']?$"""),
        "in_address": F.concat_ws(" ", F.right("before", F.lit(1)), F.left("after", F.lit(1))).rlike("[@/]"),
        "test_path": F.coalesce("path", F.lit("")).rlike(_TEST_PATH),
    }
    return findings.join(coverage, "value", "left").withColumns({k: v.cast("double") for k, v in features.items()}).drop("covered")


def _assembled(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)


def train_forest(findings: DataFrame, words: DataFrame) -> RandomForestClassificationModel:
    """A forest from labelled findings: value, before, after, path, is_secret."""
    rows = _assembled(describe(findings, words)).select("features", F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows)


def judge(findings: DataFrame, forest: RandomForestClassificationModel, words: DataFrame) -> DataFrame:
    """`findings` with the probability, 0 to 1, that each is a credential."""
    scored = forest.transform(_assembled(describe(findings, words)))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "prediction", *FEATURES)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """doc_id, text_key, start, length, value and probability of every
    credential in the texts. Null and empty texts have none. Without labelled
    findings the forest learns from made-up ones."""
    spark = docs.sparkSession
    words = dictionary(spark)
    forest = train_forest(labelled if labelled is not None else example_findings(spark), words)
    judged = judge(staged(find_candidates(docs, path), "secret-candidates"), forest, words)
    return judged.where("probability > 0.5").select("doc_id", "text_key", "start", F.char_length("value").alias("length"), "value", "probability")


def redact(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """`docs` with every credential that was found in a text replaced, wherever
    that text has it. All rows and all other columns stay as they are."""
    values = secrets.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("value").alias("_values"))
    text = F.col("text").cast("string")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key"))
    found = docs.join(values, same, "left")
    shown = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda v: F.when(F.array_contains("_values", v), MARK).otherwise(v))
    rebuilt = F.array_join(F.zip_with(F.split(text, CANDIDATE, -1), shown, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    return found.withColumn("text", F.when(F.col("_values").isNull(), text).otherwise(rebuilt)).drop("_id", "_key", "_values")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the `documents` table."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), path="source").drop("text_key")

"""Column expressions that decode and validate topic payloads.

A payload is usable when its bytes are valid UTF-8 and the text is one strict
JSON object: single quotes, truncated text, scalars, arrays and JSON `null`
are not. Everything stays inside Spark's JSON reader and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict reading: no single quotes, no NaN. Text that is not JSON gives nulls.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def utf8_text(value: Column) -> Column:
    """The bytes as text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _sealed(text: Column, seal: Column, kind: T.DataType) -> Column:
    """Parse text, which must be one JSON value and nothing more, into the
    first of two elements of an array of `kind`.

    The text is read with `seal` behind it. Text that breaks off gives no
    array, text with more values a longer one, and text that closes the array
    early loses the seal. As the seal holds the text's hash, no text can bring
    its own. A field of the wrong type inside the value is null by itself.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")), T.ArrayType(kind), STRICT_JSON)


def with_parsed_object(
    df: DataFrame, text: Column, schema: T.StructType, out: str = "payload", drop: tuple[str, ...] = ()
) -> DataFrame:
    """df's columns (less `drop`) plus `out`: text parsed as one strict JSON
    object, null unless it is one, parsed exactly once per row. Of a repeated
    key the last value counts.

    The text and the parse are computed in projections of their own, and the
    checks read them from a one-element explode above. So the parse is not
    repeated for each check, and a filter on `out` is not inlined below the
    explode, where it would parse again.
    """
    own_hash = F.xxhash64("_parse_text")
    seal = F.concat(F.lit('{"_seal":'), own_hash.cast("string"), F.lit("}"))
    sealed = T.StructType([*schema.fields, T.StructField("_seal", T.LongType())])
    staged = df.select("*", text.alias("_parse_text"))
    staged = staged.select("*", _sealed(F.col("_parse_text"), seal, sealed).alias("_parsed"), own_hash.alias("_hash"))
    keep = [c for c in df.columns if c not in drop]
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))["_seal"] == F.col("_hash"))
    return staged.select(*keep, F.explode(F.array(F.when(whole, F.get("_parsed", F.lit(0)).dropFields("_seal")))).alias(out))


def json_value(text: Column) -> Column:
    """The text of exactly one JSON value (strict syntax) without white space
    around its parts, or null. A string comes without its quotes."""
    own_hash = F.xxhash64(text).cast("string")
    parsed = _sealed(text, F.concat(F.lit('"'), own_hash, F.lit('"')), T.StringType())
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == own_hash)
    return F.when(whole, F.coalesce(F.get(parsed, F.lit(0)), F.lit("null")))


def is_strict_json(text: Column) -> Column:
    """True when text is exactly one valid JSON value (strict syntax)."""
    return json_value(text).isNotNull()


def is_json_array(text: Column) -> Column:
    """True when text is one JSON array (any elements)."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\["), F.lit(False)) & is_strict_json(text)


def array_objects(array: Column) -> Column:
    """The elements of a JSON array, given as json_value returns it: the text
    of each object, and null for any other element.

    A string may hold the text of an object. Only where some string begins like
    one are the elements' types looked up, in a second reading of the array.
    """
    texts = F.from_json(array, T.ArrayType(T.StringType()), STRICT_JSON)
    elements = F.try_variant_get(F.try_parse_json(array), "$", "array<variant>")
    types = F.when(array.rlike(r'[\[,]"\{'), F.transform(elements, lambda v: F.schema_of_variant(v)))
    return F.transform(texts, lambda text, i: F.when(text.startswith("{") & F.coalesce(F.get(types, i).startswith("OBJECT"), F.lit(True)), text))

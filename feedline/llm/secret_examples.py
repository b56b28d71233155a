"""Labelled findings to train a secret scanner on where there are none yet.

All are made up: random strings in the forms of credentials, and in the forms
of harmless strings that look like them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EACH = 200  # findings of each kind

#: Random strings, as SQL over a, b (64 hex digits each), r (86 letters and digits) and n (a number).
_FORMS = {
    "access_id": "concat(element_at(array('AKIA', 'ASIA', 'AGPA'), 1 + n % 3), left(regexp_replace(upper(concat(r, a, b, r)), '[^A-Z2-7]', ''), 16))",
    "access_id_letters": "concat('AKIA', left(regexp_replace(upper(concat(r, a, b, r)), '[^A-Z]', ''), 16))",
    "prefixed_letters": "concat(element_at(array('ghp_', 'sk_live_', 'xoxb-', 'glpat-', 'npm_'), 1 + n % 5), left(regexp_replace(concat(r, r), '[^A-Za-z]', ''), 32))",
    "weak_password": "concat(element_at(array('hunter', 'dragon', 'blue', 'monkey', 'sun', 'qwe'), 1 + n % 6), n % 100, left(a, n % 3))",
    "hex_18": "left(a, 18)",
    "hex_32": "left(a, 32)",
    "hex_40": "left(a, 40)",
    "hex_64": "a",
    "mixed_20": "left(r, 20)",
    "mixed_40": "left(r, 40)",
    "prefixed": "concat(element_at(array('ghp_', 'sk_live_', 'xoxb-', 'glpat-', 'npm_'), 1 + n % 5), left(r, 32))",
    "short_password": "concat(left(r, 9), '!', n % 100)",
    "marked_password": "concat(left(r, 2 + n % 3), element_at(array('@', '(', '$', '#'), 1 + n % 4), substring(r, 9, 3 + n % 4), element_at(array(')', '!', '%', ']'), 1 + n % 4), n % 100)",
    "key_block": "concat('-----BEGIN PRIVATE KEY-----\n', repeat(concat(left(r, 64), '\n'), 1 + n % 25), left(b, n % 60), '==\n-----END PRIVATE KEY-----')",
    "phrase": "concat_ws(' ', element_at(array('your', 'the', 'a new', 'enter'), 1 + n % 4), element_at(array('password', 'name', 'secret word', 'main point'), 1 + n % 4), element_at(array('here', 'of this page', 'again', 'for all'), 1 + n % 4))",
    "uuid": "concat_ws('-', left(a, 8), substring(a, 9, 4), substring(a, 13, 4), substring(a, 17, 4), substring(a, 21, 12))",
    "number_16": "left(translate(concat(a, b), 'abcdef', '274916'), 16)",
    "phone": "concat('+', n % 90 + 10, '-', left(translate(a, 'abcdef', '274916'), 3), '-555-', left(translate(b, 'abcdef', '274916'), 6))",
    "host": "concat('mail', n % 10, '.', element_at(array('example', 'sample', 'anywhere'), 1 + n % 3), '.com')",
    "address": "concat('/', element_at(array('articles', 'images', 'products'), 1 + n % 3), '/', n, '/some-', element_at(array('ordinary', 'summer', 'garden'), 1 + n % 3), '-title')",
    "file": "concat(element_at(array('holiday', 'report', 'screenshot'), 1 + n % 3), '_2024-0', 1 + n % 9, '-1', n % 9, '_final.', element_at(array('jpeg', 'pdf', 'docx'), 1 + n % 3))",
    "name": "concat(element_at(array('maximum', 'default', 'current'), 1 + n % 3), element_at(array('Connection', 'Customer', 'Window'), 1 + n % 3), 'Count', n % 100)",
    "time": "concat('2024-0', 1 + n % 9, '-1', n % 10, 'T0', n % 10, ':', 10 + n % 50, ':00.000')",
    "word": "element_at(array('changeme', 'undefined', 'required', 'localhost', 'production', 'information', 'something', 'your-password-here', 'xxxxxxxxxxxx'), 1 + n % 9)",
    "plain_word": "element_at(array('required', 'correct', 'wrong', 'stored', 'never', 'sent', 'long', 'manager', 'reset', 'that', 'with', 'ingredient', 'question', 'valid', 'page', 'from'), 1 + n % 16)",
    "long_word": "concat(element_at(array('verantwort', 'interoper', 'constitu'), 1 + n % 3), element_at(array('lichkeiten', 'ability', 'tionally'), 1 + n % 3), n % 100)",
    "dashes": "concat(repeat(element_at(array('-', '=', '.', '_'), 1 + n % 4), 20), n % 10)",
}
#: Whether it is a credential, the text before it, its form, the text after it.
_KINDS = [
    (True, "was in the ", "access_id", " and then"),
    (True, "aws_access_key_id = ", "access_id", "\n"),
    (True, "was in the ", "access_id_letters", " and then"),
    (True, "with ", "prefixed", " as before"),
    (True, "with ", "prefixed_letters", " as before"),
    (True, "the password is ", "weak_password", " for"),
    (True, "my password ", "weak_password", " and"),
    (True, "pwd=", "weak_password", "\n"),
    (True, 'password="', "marked_password", '"'),
    (True, "pwd=", "marked_password", " and"),
    (True, "postgres://admin:", "weak_password", "@db.example.com/main"),
    (True, "https://someone:", "short_password", "@files.example.com/"),
    (True, "text\n", "key_block", "\n"),
    (True, 'token = "', "hex_40", '" in the'),
    (True, "api_key: ", "hex_32", "\n"),
    (True, "secret=", "hex_64", "&next"),
    (True, "of the password=", "hex_18", " on the"),
    (True, "password: ", "short_password", " for"),
    (True, 'pwd="', "mixed_20", '"'),
    (True, "Authorization: Bearer ", "mixed_40", "\n"),
    (True, "the private key is ", "mixed_40", "\n"),
    (True, "and so it is ", "mixed_40", " in a"),
    (False, "fixed in commit ", "hex_40", " by the"),
    (False, "sha256: ", "hex_64", "\n"),
    (False, "md5 checksum ", "hex_32", " of the file"),
    (False, "uuid=", "uuid", " of the"),
    (False, "the record ", "uuid", " was"),
    (False, "card ", "number_16", " until"),
    (False, "and of the ", "number_16", " in an"),
    (False, "call ", "phone", " or"),
    (False, "write to someone.42@", "host", " for"),
    (False, "https://www.example.com", "address", " and"),
    (False, "https://", "host", "/index"),
    (False, "see ", "file", " for"),
    (False, "value of ", "name", " is"),
    (False, "setting = ", "name", ";"),
    (False, "date: ", "time", "\n"),
    (False, "password=", "word", " and"),
    (False, "status: ", "word", "\n"),
    (False, 'key: "', "phrase", '"'),
    (False, "the password is ", "plain_word", " and"),
    (False, "a secret ", "plain_word", " of"),
    (False, "the key ", "plain_word", " in"),
    (False, "login: ", "plain_word", "\n"),
    (False, "one: ", "long_word", " and"),
    (False, "in the ", "long_word", " of"),
    (False, "text\n", "dashes", "\n"),
]


def example_findings(spark: SparkSession, each: int = EACH) -> DataFrame:
    """value, before, after, path and is_secret: `each` findings of every kind."""
    kinds = spark.createDataFrame([(i, *k) for i, k in enumerate(_KINDS)], "kind int, is_secret boolean, before string, form string, after string")
    rows = kinds.select("*", F.explode(F.sequence(F.lit(1), F.lit(each))).alias("n"))
    seeded = rows.withColumns({"a": F.sha2(F.concat_ws("a", "kind", "n"), 256), "b": F.sha2(F.concat_ws("b", "kind", "n"), 256)})
    letters = F.regexp_replace(F.base64(F.unhex(F.concat("a", "b"))), "[^A-Za-z0-9]", "")
    value = F.coalesce(*[F.when(F.col("form") == name, F.expr(sql)) for name, sql in _FORMS.items()])
    path = F.when(F.col("n") % 10 == 0, F.when(F.col("is_secret"), "src/settings").otherwise("tests/fixtures"))
    return seeded.withColumn("r", letters).select(value.alias("value"), "before", "after", path.alias("path"), "is_secret")

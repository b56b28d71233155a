"""Edge cases of payload, time and address expressions, on made-up values."""

import ipaddress

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions.payload import is_json_array, is_strict_json, with_parsed_object
from feedline.functions.times import event_time, strict_dt_text
from feedline.functions.users import canonical_address, is_anonymous
from feedline.plans.page_table import message_elements, page_rebatch
from feedline.sinks.console import show_lines

SCHEMA = T.StructType().add("id", "long").add("minor", "boolean").add("meta", T.StructType().add("dt", "string"))


def column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "text string")


def test_only_one_whole_object_is_a_payload(spark):
    texts = {
        '{"id":1}': (1, None), ' {"id":7}\n': (7, None), '{"id":2,"minor":"no"}': (2, None), '{"minor":true,"meta":5}': (None, True),
        '{"id":1}{"id":2}': None, '{"id":1} x': None, '{"id":NaN}': None, '{"id":1': None, "{'id':1}": None,
        '{"id":1},"x":2': None, '{"id":1},"value":{"id":9}': None, '{"id":1},"end":1} junk': None, '{"id":1},{"id":2}': None, '{"id":1}] junk': None,
        '{"id":1},{"_seal":5}] junk': None, '{"id":1},': None, '{"id":1,"id":3,"_seal":4}': (3, None),
        "[1]": None, "5": None, "null": None, "": None,
    }
    rows = with_parsed_object(column(spark, texts), F.col("text"), SCHEMA).collect()
    assert {r.text: r.payload and (r.payload.id, r.payload.minor) for r in rows} == texts


def test_arrays_and_values_have_nothing_behind_them(spark):
    rows = column(spark, ["[1]", "[]", "[1] x", '{"a":1}', '"a"', '"[1"', "[1", "'a'", '[1],"a":2', '1,"a":2', "[1],[2]", "1,2", "[1]]", "null", None]).select(
        "text", is_json_array(F.col("text")).alias("array"), is_strict_json(F.col("text")).alias("json")
    )
    found = {r.text: (r.array, r.json) for r in rows.collect()}
    assert found == {
        "[1]": (True, True), "[]": (True, True), "[1] x": (False, False), '{"a":1}': (False, True), '"a"': (False, True),
        "[1": (False, False), "'a'": (False, False), None: (False, False), '"[1"': (False, True), "null": (False, True),
        **dict.fromkeys(['[1],"a":2', '1,"a":2', "[1],[2]", "1,2", "[1]]"], (False, False)),
    }


def test_a_string_that_holds_an_object_is_no_page(spark):
    page = '{"id":9007199254740993,"domain":"a.example","title":"é","timestamp":"2026-03-01 00:00:00","user_type":"bot"}'
    value = f'[{page}, "{page.replace(chr(34), chr(92) + chr(34))}", 5, null]'
    batches = spark.createDataFrame([(0, 0, bytearray(value.encode()))], "partition int, offset long, value binary")
    rows = sorted((r.pos, r.reason, r.element and r.element.id) for r in message_elements(batches).collect())
    assert rows == [(0, None, 9007199254740993), (1, "unparsable", None), (2, "unparsable", None), (3, "unparsable", None)]


def test_pages_with_repeated_keys_are_kept(spark):
    page = '{"id":8,"id":9,"domain":"a.example","timestamp":"2026-03-01 00:00:00","user_type":"bot"}'
    batches = spark.createDataFrame([(0, 0, bytearray(f"[{page}, 5]".encode()))], "partition int, offset long, value binary")
    assert [(r.pos, r.reason, r.element and r.element.id) for r in message_elements(batches).collect()] == [(0, None, 9), (1, "unparsable", None)]
    text = page.replace('"', '\\"')
    batches = spark.createDataFrame([(0, 0, bytearray(f'["{text}", {{"id":1}}]'.encode()))], "partition int, offset long, value binary")
    assert sorted((r.chunk_pos, r.id) for r in page_rebatch(batches).collect()) == [(0, None), (1, 1)]


def test_times_keep_to_their_form(spark):
    texts = ["2026-03-01T00:00:00.123456789Z", "2026-03-01T00:00Z", "2026-03-01T00:00:00Z\n", "1772323200", "1772323200\n", "junk"]
    rows = column(spark, texts).select(F.unix_seconds(event_time(F.col("text"))), strict_dt_text(F.col("text"))).collect()
    day = 1772323200
    assert [r[0] for r in rows] == [day, day, None, day, None, None]
    assert [r[1] for r in rows] == ["2026-03-01 00:00:00", None, None, None, None, None]


def test_addresses_equal_those_of_the_standard_library(spark):
    users = ["192.0.2.1", "192.0.2.1\n", "::ffff:192.0.2.1", "2001:db8::192.0.2.255", "2001:DB8::1", "::", "1::2::3", "::1.2.3", "256.1.1.1", "User:1.2.3.4", ""]

    def known(user):
        try:
            ipaddress.ip_address(user)
        except ValueError:
            return False
        return True

    rows = column(spark, users).select("text", is_anonymous(F.col("text")), canonical_address(F.col("text"))).collect()
    assert [r[1] for r in rows] == [known(u) for u in users]
    assert all(ipaddress.ip_address(r[2]) == ipaddress.ip_address(r[0]) for r in rows if r[1])


def test_every_line_is_printed(spark, capsys):
    show_lines(column(spark, [f"line {i}" for i in range(25)]))
    assert capsys.readouterr().out.splitlines() == [f"line {i}" for i in range(25)]

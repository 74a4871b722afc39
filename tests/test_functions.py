"""Column functions on hand-made values, with ANSI mode on and off."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from readership.functions import (
    array_dedup,
    array_range_sum,
    array_to_strings,
    array_to_structs,
    case_recode,
    epoch_month_start,
    holds_token,
    month_key,
    month_offset,
    null_default,
    parse_int,
    parse_report_date,
    remove_chars,
    str_remove,
)


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_int_accepts_padded_signed_digits(spark, ansi):
    got = _values(spark, [(" 12 ",), ("+5",), ("-3",), ("007",)], "s string", parse_int("s", 0))
    assert got == [12, 5, -3, 7]


def test_parse_int_defaults_on_bad_text(spark, ansi):
    rows = [("1.5",), ("1e3",), ("2147483648",), ("",), (None,), ("n/a",), ("１２",)]
    assert _values(spark, rows, "s string", parse_int("s", 0)) == [0] * 7
    assert _values(spark, rows, "s string", parse_int("s", 9999)) == [9999] * 7
    assert _values(spark, rows, "s string", parse_int("s", None)) == [None] * 7


def test_parse_report_date_clamps_to_month_end(spark, ansi):
    rows = [("2023-02-30",), ("2024-02-30",), ("2023-04-31",), ("2023-08-01",)]
    got = _values(spark, rows, "s string", parse_report_date("s"))
    assert got == [
        datetime.date(2023, 2, 28),
        datetime.date(2024, 2, 29),
        datetime.date(2023, 4, 30),
        datetime.date(2023, 8, 1),
    ]


def test_parse_report_date_rejects_other_shapes(spark, ansi):
    rows = [("2023-02-32",), ("2023-2-3",), ("2023-08",), (None,), (" 2023-08-01",), ("2023/08/01",), ("2023-13-01",)]
    assert _values(spark, rows, "s string", parse_report_date("s")) == [None] * len(rows)


def test_month_key(spark, ansi):
    rows = [("2023-08-01",), ("202308",), ("2023-08",), (" 2023-08-01 ",), ("2023/08/01",), ("2023",), ("",), (None,)]
    got = _values(spark, rows, "s string", month_key("s"))
    assert got == [202308, 202308, 202308, 202308, None, None, None, None]


def test_month_offset_counts_from_month_after_as_of(spark):
    rows = [(202308,), (202303,), (202302,), (202311,), (202009,)]
    got = _values(spark, rows, "k int", month_offset("k", 2023, 8))
    assert got == [1, 6, 7, -2, 36]


def test_epoch_month_start_is_utc(spark, ansi):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = [("1675209599",), ("1675209600",), ("1675209600.999",), ("-",), ("abc",), (None,)]
        got = _values(spark, rows, "s string", epoch_month_start("s"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.date(2023, 1, 1), datetime.date(2023, 2, 1), datetime.date(2023, 2, 1), None, None, None]


def test_holds_token_is_case_insensitive_but_not_trimmed(spark):
    rows = [("x,prod",), ("x, prod",), ("{PROD,y}",), (None,), ("",)]
    plain = _values(spark, rows, "s string", holds_token("s", "PROD"))
    braced = _values(spark, rows, "s string", holds_token("s", "PROD", strip="{}"))
    assert plain == [True, False, False, None, False]
    assert braced == [True, False, True, None, False]


def test_case_recode_and_null_default(spark):
    rows = [(None,), ("None",), ("Full",), ("Repository",), ("full",)]
    codes = {"None": "0", "Full": "1", "Repository": "2"}
    assert _values(spark, rows, "s string", case_recode("s", codes, "")) == ["", "0", "1", "2", None]
    assert _values(spark, rows, "s string", null_default("s")) == ["", "None", "Full", "Repository", "full"]


def test_remove_chars(spark):
    assert _values(spark, [("1234-567X",), (None,)], "s string", remove_chars("s", "-")) == ["1234567X", None]


def test_array_conversions_keep_order_repeats_and_nulls(spark):
    df = spark.createDataFrame([([3, 1, 3, None],), (None,)], "a array<bigint>")
    structs = [r[0] for r in df.select(array_to_structs("a")).collect()]
    strings = [r[0] for r in df.select(array_to_strings("a")).collect()]
    assert [[s["eid"] for s in row] for row in structs] == [[3, 1, 3, None], []]
    assert strings == [["3", "1", "3", None], []]


def test_array_dedup_keeps_first_occurrences_and_one_null(spark):
    df = spark.createDataFrame([(["b", None, "a", "b", None],), (None,)], "a array<string>")
    assert [r[0] for r in df.select(array_dedup("a")).collect()] == [["b", None, "a"], None]


def test_array_range_sum(spark):
    df = spark.createDataFrame([(["1:3", "-2:4", "7:20", "nocolon", "13:40"],), (None,)], "a array<string>")
    got = [r[0] for r in df.select(array_range_sum("a", 0, 6)).collect()]
    assert got == [7, 0]
    assert [r[0] for r in df.select(array_range_sum(F.col("a"), 0, 12)).collect()] == [27, 0]


def test_str_remove_by_pattern(spark):
    got = _values(spark, [("Platform  Name One",), (None,)], "s string", str_remove("s", r"\s"))
    assert got == ["PlatformNameOne", None]

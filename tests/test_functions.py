"""Edge cases of the column parsers, hashing and matching rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlake.functions.columns import (
    clock_seconds,
    is_valid_clock,
    key_hash,
    parse_decimal_text,
    parse_integer_text,
    parse_service_date,
    trim_spaces,
    upper_text,
)
from transitlake.operators.core import sanitize_names, where_matches


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_text(spark):
    got = _one(spark, ["x", "1.7", " 1 ", "4.0", "-3", "+8", "", None, "99999999999", " 4", "1e3"], parse_integer_text)
    assert got == [None, 1, 1, 4, -3, 8, None, None, None, 4, None]


def test_integer_text_to_bigint(spark):
    got = _one(spark, ["99999999999", "12"], lambda c: parse_integer_text(c, "bigint"))
    assert got == [99999999999, 12]


def test_decimal_text(spark):
    got = _one(spark, ["50.5", " 4.25 ", "1e2", "NaN", "", "50,5", None, "abc", ".5", "-7"], parse_decimal_text)
    assert got[0] == 50.5 and got[1] == 4.25 and got[2] == 100.0
    assert got[3] != got[3]  # NaN
    assert got[4:8] == [None, None, None, None]
    assert got[8] == 0.5 and got[9] == -7.0


def test_service_dates(spark):
    got = _one(spark, ["20270115", "20250230", "2025011", "2027-01-15", None, " 20270115"], parse_service_date)
    assert [str(d) if d else None for d in got] == ["2027-01-15", None, None, None, None, None]


def test_clock_texts(spark):
    texts = ["8:05:00", "25:10:00", "99:59:59", None, "100:00:00", "08:60:00", "08:05", " 8:05:00",
             "noon", "24:60:00", "08:05:00\n"]
    assert _one(spark, texts, is_valid_clock) == [True, True, True, True, False, False, False, False,
                                                   False, False, False]
    assert _one(spark, ["8:05:00", "25:10:00", "bad"], clock_seconds) == [29100, 90600, None]


def test_trim_only_spaces(spark):
    got = _one(spark, ["  a  ", "\ta\t", " a "], trim_spaces)
    assert got == ["a", "\ta\t", " a "]


def test_upper_full_case_mapping(spark):
    assert _one(spark, ["straße", "liège"], upper_text) == ["STRASSE", "LIÈGE"]


def test_key_hash_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    ids = [r[0] for r in df.select(key_hash("x", "y", "z")).collect()]
    assert ids == ["6783a31eabf68ccc0660f935c0826282bdd2241f3a80a9f2d10d59aea9ebb5d8"] * 2


def test_unicode_case_insensitive_search(spark):
    df = spark.createDataFrame([("LIÈGE",), ("LIEGE NORD",)], "stop_name string")

    def found(pattern):
        return sorted(r[0] for r in where_matches(df, "stop_name", pattern).collect())

    assert found("liège") == ["LIÈGE"]
    assert found("^li.ge$") == ["LIÈGE"]
    assert found("liege") == ["LIEGE NORD"]


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1,)], "`$$a.b` int")
    assert sanitize_names(df).columns == ["a_b"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    try:
        sanitize_names(clash)
    except ValueError:
        pass
    else:
        raise AssertionError("colliding names must raise")

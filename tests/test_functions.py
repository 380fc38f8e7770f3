"""Column functions and label parsing on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import math


from portolan.functions.dates import format_iso_date, parse_mmddyyyy, parse_yyyymmdd, sas_days_to_date
from portolan.functions.labels import label_code, label_text, split_city_state
from portolan.functions.numbers import parse_decimal, parse_integer


def test_sas_days_to_date(spark):
    values = [0.0, 59.0, 3653.0, 20545.0, 20545.9, -0.5, None, math.nan, 1e12, -1e12]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(sas_days_to_date("d")).collect()]
    assert got == [
        dt.date(1960, 1, 1), dt.date(1960, 2, 29), dt.date(1970, 1, 1), dt.date(2016, 4, 1),
        dt.date(2016, 4, 1), dt.date(1959, 12, 31), None, None, None, None,
    ]


def test_format_iso_date(spark):
    df = spark.createDataFrame([(20545.0,), (-715509.0,), (2936549.0,), (2936550.0,)], "d double")
    got = [r[0] for r in df.select(format_iso_date("d")).collect()]
    assert got == ["2016-04-01", "0001-01-01", "9999-12-31", None]


def test_text_dates(spark):
    df = spark.createDataFrame(
        [("20160401", "04012016"), ("20160230", "02302016"), ("2016041", "D/S"), (None, None), ("abcdefgh", "1231201x")],
        "a string, b string",
    )
    got = [tuple(r) for r in df.select(parse_yyyymmdd("a"), parse_mmddyyyy("b")).collect()]
    assert got == [(dt.date(2016, 4, 1), dt.date(2016, 4, 1)), (None, None), (None, None), (None, None), (None, None)]


def test_number_parsing(spark):
    values = ["42", " 42 ", "42.00", "-7", "+3", "4.5", ".5", "n/a", "", "1e5", "12 000", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [tuple(r) for r in df.select(parse_integer("t"), parse_decimal("t")).collect()]
    assert got == [
        (42, 42.0), (42, 42.0), (42, 42.0), (-7, -7.0), (3, 3.0), (None, 4.5), (None, 0.5),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, 1e20),
    ]


def test_label_lines(spark):
    lines = [
        "   101 =  'WINDCUTH'",
        "   102 = 'D''OR'",
        "   103 = 'X=Y'",
        "   104 = 'END' ;",
        "\t'AAA'\t=\t'TOWN, AK   '\r",
        "   105 =  unquoted label  ",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in df.select(label_code("line"), label_text("line"), label_text("line", clean=False)).collect()]
    assert got == [
        ("101", "WINDCUTH", "WINDCUTH"),
        ("102", "D'OR", "D''OR"),
        ("103", "X=Y", "X"),
        ("104", "END", "END' ;"),
        ("AAA", "TOWN, AK", "TOWN, AK   "),
        ("105", "unquoted label", "unquoted label"),
    ]


def test_split_city_state(spark):
    df = spark.createDataFrame([("TOWN, AK",), ("A, B, C",), ("UNKNOWN",), (None,)], "label string")
    got = [tuple(r) for r in df.select(
        split_city_state("label", 0), split_city_state("label", 1), split_city_state("label", 1, clean=False)
    ).collect()]
    assert got == [("TOWN", "AK", " AK"), ("A", "B", " B"), ("UNKNOWN", None, None), (None, None, None)]


def test_label_code_keeps_quotes_on_request(spark):
    df = spark.createDataFrame([("\t'AAA'\t=\t'TOWN, AK'",)], "line string")
    got = df.select(label_code("line"), label_code("line", strip_quotes=False)).collect()[0]
    assert tuple(got) == ("AAA", "'AAA'")

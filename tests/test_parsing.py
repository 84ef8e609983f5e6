"""Parsing of raw text fields, case by case and against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymart.functions import parsing

# Pickup texts made up for the test, most of them deliberately malformed.
TIMESTAMP_CASES = [
    ("2020-03-08 02:30:00", dt.datetime(2020, 3, 8, 2, 30)),  # inside the spring-forward gap
    ("  2020-03-01 12:00:00  ", dt.datetime(2020, 3, 1, 12)),
    ("2020-03-01 12:00:00.25", dt.datetime(2020, 3, 1, 12, 0, 0, 250000)),
    ("2088-01-01 00:00:00", dt.datetime(2088, 1, 1)),
    ("2020-03-01T23:30:00-05:00", None),
    ("2020-03-14 08:00:00 EST", None),
    ("2020-03-01 25:00:00", None),
    ("2020-03-01 24:00:00", None),
    ("2020-02-30 01:00:00", None),
    ("2020-04-31 12:10:00", None),
    ("2020-05-12 10:61:00", None),
    ("0000-00-00 00:00:00", None),
    ("2020/03/14 08:00:00", None),
    ("14-03-2020 08:00", None),
    ("2020-03-01", None),
    ("2020-3-1 1:02:03", None),
    ("not-a-time", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("2020-03-15 09:05:55" + "0x7f3a" * 60, None),
]


@pytest.mark.parametrize("text, expected", TIMESTAMP_CASES)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parsing.parse_timestamp("t").alias("ts"), parsing.pickup_day("t").alias("d")).first()
    assert row["ts"] == expected
    assert row["d"] == (expected.date() if expected else None)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/05/2020", dt.date(2020, 3, 5)),
        ("3/5/2020", dt.date(2020, 3, 5)),
        (" 4/6/2020 ", dt.date(2020, 4, 6)),
        ("12/31/2020", dt.date(2020, 12, 31)),
        ("03/05/20", None),
        ("07/15/20", None),
        ("02/30/2020", None),
        ("13/01/2020", None),
        ("03/05/2020x", None),
        ("03/05/02020", None),
        ("2020-03-05", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_month_day_year(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.parse_month_day_year("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12),
        ("12.7", 12),
        ("-12.7", -12),
        ("-3", -3),
        ("+5", 5),
        (" 16 ", 16),
        ("12.", 12),
        ("0", 0),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        ("3000000000", None),
        ("1,200", None),
        ("1e3", None),
        (".5", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_integer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.parse_integer("t")).first()[0] == expected


def python_integer(text):
    """Plain-Python statement of the count rule, for comparison."""
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


count_texts = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789+-.,e\tx", max_size=14),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=2, min_value=-10**6, max_value=10**6).map(str),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(count_texts, min_size=1, max_size=40))
def test_parse_integer_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.parse_integer("t")).collect()]
    assert got == [python_integer(t) for t in texts]


def test_epoch_round_trip_in_any_zone(spark):
    df = spark.createDataFrame([("03/05/2020",), ("02/30/2020",)], "t string")
    out = df.select(parsing.day_to_epoch_seconds(parsing.parse_month_day_year("t")).alias("s")).select(
        "s", parsing.format_epoch_seconds("s").alias("text")
    )
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in out.collect()] == [(1583366400, "2020-03-05 00:00:00"), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_format_day_and_file_month(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 5), "yellow_tripdata_2020-03.csv"), (None, "odd.txt")], "d date, f string")
    rows = df.select(parsing.format_day("d"), parsing.file_month("f")).collect()
    assert [tuple(r) for r in rows] == [("2020-03-05", "2020-03"), (None, "")]


def test_pickup_problem(spark):
    df = spark.createDataFrame([(None,), ("  ",), ("junk",), ("2020-03-01 00:00:00",)], "t string")
    assert [r[0] for r in df.select(parsing.pickup_problem("t")).collect()] == ["null", "blank", "unparseable", None]


def test_no_failure_with_ansi_off_or_on(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    original = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(df.select(parsing.pickup_day("t"), parsing.parse_integer("t")).collect())
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)

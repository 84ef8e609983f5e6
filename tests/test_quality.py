"""The check operators on small made-up tables with NULLs, repeats and multibyte names."""

from __future__ import annotations

import datetime as dt

from daymart.operators import quality
from daymart.operators.model import ECONOMIC_ITEM, FACT

D1 = dt.date(2020, 3, 1)


def test_primary_key_counts_repeats_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)], "k string, v int")
    rows = {r["k"]: r["rows"] for r in quality.check_primary_key(df, ["k"]).collect()}
    assert rows == {"a": 2, None: 2}


def test_not_null_counts_each_column(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("c", 1)], "x string, y int")
    assert {r["column_name"]: r["null_rows"] for r in quality.check_not_null(df, ["x", "y"]).collect()} == {
        "x": 1,
        "y": 2,
    }


def test_orphans_leave_nulls_to_the_not_null_check(spark):
    fact = spark.createDataFrame(
        [("Yellow taxi", D1, "COVID-19", 1, 1), ("Bus", D1, "COVID-19", 1, 1), (None, D1, "COVID-19", 1, 1)],
        FACT.schema,
    )
    items = spark.createDataFrame([("Yellow taxi", None), ("Yellow taxi", "again")], ECONOMIC_ITEM.schema)
    days = spark.createDataFrame([(D1, None)], "day date, comment string")
    events = spark.createDataFrame([("COVID-19", None)], ECONOMIC_ITEM.schema)
    parents = {"economic_item": items, "day_of_interest": days, "event": events}
    rows = {r["fact_column"]: r["orphan_rows"] for r in quality.check_foreign_keys(fact, FACT, parents).collect()}
    assert rows == {"name_economic_item": 1, "day_of_interest": 0, "name_event": 0}


def test_name_length_counts_characters_not_bytes(spark):
    names = [("é" * 100, None), ("ü" * 101, None), (None, None)]
    items = spark.createDataFrame(names, ECONOMIC_ITEM.schema)
    rows = quality.check_column_types({"economic_item": items}, [ECONOMIC_ITEM]).collect()
    assert [(r["column_name"], r["violations"]) for r in rows] == [("name", 1)]


def test_sizes_keep_empty_series_and_flag_inequality(spark):
    series = spark.createDataFrame([("A", D1, 1), ("A", D1, 2), ("B", D1, 3)], "label string, day date, count bigint")
    sizes = quality.series_sizes(spark, series, ["A", "B", "C"])
    equal = {r["series"]: (r["days"], r["equal"]) for r in quality.check_equal_counts(sizes).collect()}
    assert equal == {"A": (2, False), "B": (1, False), "C": (0, False)}
    passed = {r["series"]: r["passed"] for r in quality.check_not_empty(sizes).collect()}
    assert passed == {"A": True, "B": True, "C": False}

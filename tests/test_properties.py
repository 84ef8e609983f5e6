"""Properties of the daily counts that must hold on any data and any session settings."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from daymart.config import HAIL, TAXI_COVID, YELLOW
from daymart.functions.parsing import pickup_day
from daymart.operators.series import count_by_category_day, count_by_day, daily_activity
from daymart.plans import exploration, study
from daymart.plans.study import load_inputs
from tests.compare import rows_of


def with_conf(spark, key, value, action):
    original = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return action()
    finally:
        spark.conf.set(key, original)


def test_fact_does_not_depend_on_session_zone(spark, odd):
    def run():
        return rows_of(study.taxi_covid_fact(spark, odd).collect())

    utc = with_conf(spark, "spark.sql.session.timeZone", "UTC", run)
    ny = with_conf(spark, "spark.sql.session.timeZone", "America/New_York", run)
    tokyo = with_conf(spark, "spark.sql.session.timeZone", "Asia/Tokyo", run)
    assert utc == ny == tokyo


def test_fact_does_not_depend_on_ansi_mode(spark, odd):
    def run():
        return rows_of(study.taxi_covid_fact(spark, odd).collect())

    assert with_conf(spark, "spark.sql.ansi.enabled", "false", run) == with_conf(
        spark, "spark.sql.ansi.enabled", "true", run
    )


def test_fact_does_not_depend_on_file_splits(spark, odd):
    def run():
        return rows_of(study.taxi_covid_fact(spark, odd).collect())

    whole = run()
    split = with_conf(spark, "spark.sql.files.maxPartitionBytes", "16k", run)
    assert whole == split


def test_one_pass_split_equals_separate_filters(spark, odd):
    tables = load_inputs(spark, odd)
    together = rows_of(count_by_category_day(tables, HAIL).collect())
    separate = []
    for code, label in HAIL.code_labels:
        rows = tables["hail_trips"].where(F.col(HAIL.code_column) == code)
        counted = count_by_day(rows, pickup_day(HAIL.time_column)).select(F.lit(label), "day", "trips")
        separate.extend(counted.collect())
    assert together == rows_of(separate)


def test_daily_counts_add_up_to_usable_window_rows(spark, odd):
    tables = load_inputs(spark, odd)
    series = daily_activity(tables, TAXI_COVID.activities, TAXI_COVID.window)
    totals = {r["economic_item"]: r["n"] for r in series.groupBy("economic_item").agg(F.sum("trips").alias("n")).collect()}
    accounts = {r["economic_item"]: r for r in exploration.out_of_window_trips(spark, odd).collect()}
    for item, total in totals.items():
        assert accounts[item]["in_window"] == total


def test_accounts_cover_every_row(spark, odd):
    tables = load_inputs(spark, odd)
    accounts = {r["economic_item"]: r for r in exploration.out_of_window_trips(spark, odd).collect()}
    yellow_rows = tables[YELLOW.table].count()
    a = accounts["Yellow taxi"]
    assert a["before_window"] + a["in_window"] + a["after_window"] + a["unusable"] == yellow_rows
    hail = tables["hail_trips"]
    for code, label in HAIL.code_labels:
        a = accounts[label]
        expected = hail.where(F.col(HAIL.code_column) == code).count()
        assert a["before_window"] + a["in_window"] + a["after_window"] + a["unusable"] == expected


def test_configured_fifth_service_keeps_the_four(spark, odd):
    four = rows_of(study.taxi_covid_fact(spark, odd).collect())
    five = study.configured_activity_fact(spark, odd)
    kept = rows_of(five.where(F.col("name_economic_item") != "Via taxi").collect())
    assert kept == four
    assert five.where(F.col("name_economic_item") == "Via taxi").count() > 0


def test_duplicate_rows_against_python(spark, odd):
    # Brute force on the Spark driver is fine for the small odd copy; the query itself never collects.
    got = {r["table_name"]: (r["rows"], r["distinct_rows"]) for r in exploration.duplicate_trip_rows(spark, odd).collect()}
    for name in ("yellow_trips", "green_trips", "hail_trips"):
        rows = [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").collect()]
        assert got[name] == (len(rows), len(set(rows)))


def test_duplicate_rows_tell_apart_texts_that_only_look_alike(spark, scratch):
    pairs = [("a", "b,c"), ("a,b", "c"), (None, "a"), ("a", None), ("", "a"), (None, None), ("", ""), (",", None), ("A", "a"), ("a", "a "), ("-1", "a")]
    hail = spark.createDataFrame([*pairs, *pairs, pairs[2]], "dispatching_base_num string, source_file string")
    hail.write.parquet(f"{scratch}/hail_trips.parquet")
    for name in ("yellow_trips", "green_trips"):
        hail.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    found = exploration.duplicate_trip_rows(spark, scratch)
    assert sorted(tuple(r) for r in found.collect()) == [("green_trips", 0, 0, 0), ("hail_trips", 23, 11, 12), ("yellow_trips", 0, 0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[(.+?)\], ", plan)
    assert len(keys) == 3 and not any("dispatching_base_num" in k or "," in k for k in keys), "rows are held whole"

"""Fares, travel times, hours, peaks, silent bases, and the stored tables, on made-up trips with
results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal
from statistics import median

import pytest

from daymart.operators.medians import exact_medians
from daymart.plans import archive, movement
from daymart.sinks.count_history import CountHistory
from daymart.sinks.trip_archive import read_trip_archive

TAXI = "pickup string, dropoff string, trip_distance string, total_amount string, pu_location_id string, do_location_id string, source_file string"
HAIL = "hvfhs_license_num string, dispatching_base_num string, pickup_datetime string, dropoff_datetime string, pu_location_id string, do_location_id string, source_file string"
D = dt.date


def at(day: int, time: str, month: int = 3) -> str:
    return f"2020-{month:02d}-{day:02d} {time}"


MARCH, APRIL = "yellow_tripdata_2020-03.csv", "yellow_tripdata_2020-04.csv"
YELLOW_TRIPS = [
    (at(2, "08:00:00"), at(2, "08:10:00"), "2.0", "10.50", "1", "2", MARCH),
    (at(2, "08:05:00"), at(2, "08:25:00"), "2.0", "-3", " 7 ", "x", MARCH),
    (at(2, "08:10:00"), at(2, "08:40:00"), "0", "12,5", "99999999999", None, APRIL),
    (at(2, "23:50:00"), at(3, "00:10:00"), None, None, "1", "2", MARCH),
    (at(3, "09:00:00"), at(3, "09:00:00"), "1.0", "1.00", "1", "2", MARCH),  # takes no time
    (at(3, "25:00:00"), at(3, "09:00:00"), "1.0", "1.00", "1", "2", MARCH),
]
HAIL_TRIPS = [
    ("HV0003", "b00001", at(1, "08:00:00", 2), at(1, "08:10:00", 2), "1", "2", "fhvhv_tripdata_2020-02.csv"),
    ("HV0004", " B00001", at(29, "08:00:00", 6), at(29, "07:00:00", 6), "1", "2", "fhvhv_tripdata_2020-06.csv"),
    ("HV0003", None, at(5, "08:00:00"), at(6, "08:00:00"), "1", "2", "fhvhv_tripdata_2020-03.csv"),
    ("HV0003", " ", "unknown", None, "1", "2", "fhvhv_tripdata_2020-03.csv"),
]


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("trips"))
    for name, prefix, rows in (("yellow_trips", "tpep", YELLOW_TRIPS), ("green_trips", "lpep", [])):
        renamed = {"pickup": f"{prefix}_pickup_datetime", "dropoff": f"{prefix}_dropoff_datetime"}
        spark.createDataFrame(rows, TAXI).withColumnsRenamed(renamed).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(HAIL_TRIPS, HAIL).write.parquet(f"{folder}/hail_trips.parquet")
    cases = [("3/2/2020", "5"), ("03/02/2020", "6"), ("03/03/2020", "7")]
    spark.createDataFrame(cases, "date_of_interest string, case_count string").write.parquet(f"{folder}/case_days.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_revenue_counts_refunds_and_unpriced_trips(spark, logs):
    found = rows(movement.taxi_revenue_fact(spark, logs))
    day = ("Yellow taxi", D(2020, 3, 2), "COVID-19", 4)
    assert found == [
        (*day, 5, Decimal("7.50"), 2),
        (*day, 6, Decimal("7.50"), 2),
        ("Yellow taxi", D(2020, 3, 3), "COVID-19", 1, 7, Decimal("1.00"), 0),
    ]


def test_travel_times_are_medians_of_timed_trips(spark, logs):
    assert rows(movement.trip_travel_times(spark, logs)) == [
        ("Uber taxi", D(2020, 3, 5), 1, 1440.0, None),
        ("Yellow taxi", D(2020, 3, 2), 4, 20.0, pytest.approx(9.0)),  # 12 and 6 miles an hour
    ]


def test_trips_that_meet_do_not_overlap(spark, logs):
    assert rows(movement.peak_trips_under_way(spark, logs)) == [
        ("Yellow taxi", D(2020, 3, 2), 2, dt.datetime(2020, 3, 2, 8, 5)),
        ("Yellow taxi", D(2020, 3, 3), 1, dt.datetime(2020, 3, 3)),
    ]


def test_hours_of_weekdays_and_weekends(spark, logs):
    assert rows(movement.trip_hour_pattern(spark, logs)) == [
        ("Uber taxi", "2020-02", True, 8, 1, 1.0),
        ("Uber taxi", "2020-03", False, 8, 1, 1.0),
        ("Yellow taxi", "2020-03", False, 23, 1, 0.2),
        ("Yellow taxi", "2020-03", False, 8, 3, 0.6),
        ("Yellow taxi", "2020-03", False, 9, 1, 0.2),
    ]


def test_silence_between_two_spellings_of_a_base(spark, logs):
    assert rows(movement.dispatch_base_silences(spark, logs)) == [
        ("B00001", 2, 2, D(2020, 2, 1), D(2020, 6, 29), 148, D(2020, 2, 2))
    ]


def test_archive_reads_one_day_alone_and_keeps_rejects(spark, logs, scratch):
    path = f"{scratch}/archive"
    found = rows(archive.typed_trip_archive(spark, logs, path))
    assert len(found) == 8
    assert ("Yellow taxi", None, D(2020, 3, 2), dt.datetime(2020, 3, 2, 8, 5), dt.datetime(2020, 3, 2, 8, 25), 7, None, MARCH) in found
    assert sum(r[0] is None and r[1] == "HV0004" for r in found) == 1
    day = read_trip_archive(spark, path).where("pickup_day = date'2020-03-03'")
    assert day.count() == 1 and all("pickup_day=2020-03-03" in f for f in day.select("_metadata.file_path").toPandas()["file_path"])
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan
    rejected = {t: spark.read.parquet(f"{path}/rejected/{t}") for t in os.listdir(f"{path}/rejected")}
    assert {t: df.count() for t, df in rejected.items()} == {"yellow_trips": 1, "green_trips": 0, "hail_trips": 1}
    assert rejected["yellow_trips"].first()["tpep_pickup_datetime"] == at(3, "25:00:00")


def test_history_keeps_replaced_counts(spark, logs, scratch):
    path = f"{scratch}/history"
    expected = [
        ("Uber taxi", D(2020, 3, 5), 1, "2020-03", None),
        ("Yellow taxi", D(2020, 3, 2), 3, "2020-03", "2020-04"),
        ("Yellow taxi", D(2020, 3, 2), 4, "2020-04", None),
        ("Yellow taxi", D(2020, 3, 3), 1, "2020-03", None),
    ]
    assert rows(archive.trip_count_history(spark, logs, path)) == expected
    assert rows(archive.trip_count_history(spark, logs, path)) == expected  # repeated deliveries change nothing
    late = spark.createDataFrame([("Uber taxi", D(2020, 3, 5), 2)], "economic_item string, day date, trips long")
    CountHistory(spark, path).add(late, "2020-05")
    assert ("Uber taxi", D(2020, 3, 5), 3, "2020-05", None) in rows(CountHistory(spark, path).read())


def test_profile_tells_missing_from_different(spark, logs):
    found = {r[:3]: r[3:] for r in rows(archive.trip_column_profile(spark, logs))}
    assert found["yellow_trips", MARCH, "trip_distance"] == (5, 1, 2, "1.0", "2.0")
    assert found["hail_trips", "fhvhv_tripdata_2020-03.csv", "dispatching_base_num"] == (2, 2, 0, None, None)


def test_profile_counts_each_time_column_apart(spark, logs):
    plan = archive.trip_column_profile(spark, logs)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<(\S*)", plan)
    assert sorted(s.count("_datetime:") for s in scans) == [0, 0, 0, 1, 1, 1, 1, 1, 1]


def test_profile_of_odd_texts_and_an_empty_table(spark, scratch):
    flags = [None, "", "  ", "1", "1", " 1", "1.0", "é", "Z"]
    hail = spark.createDataFrame([(f, "a.csv") for f in flags] + [(None, "b.csv")] * 2, "sr_flag string, source_file string")
    hail.write.parquet(f"{scratch}/hail_trips.parquet")
    for name in ("yellow_trips", "green_trips"):
        spark.createDataFrame([], "vendor_id string, source_file string").write.parquet(f"{scratch}/{name}.parquet")
    assert rows(archive.trip_column_profile(spark, scratch)) == [
        ("hail_trips", "a.csv", "sr_flag", 9, 3, 5, " 1", "é"),
        ("hail_trips", "b.csv", "sr_flag", 2, 2, 0, None, None),
    ]


def test_medians_equal_sorted_lists(spark):
    rng = random.Random(4)
    groups = {g: [rng.choice([None, *range(5)]) if g % 2 else rng.random() for _ in range(rng.randint(1, 60))] for g in range(12)}
    data = spark.createDataFrame([(g, None if v is None else float(v)) for g, vs in groups.items() for v in vs], "g int, v double")
    found = {r["g"]: (r["rows"], r["median"]) for r in exact_medians(data, ["g"], "v").collect()}
    known = {g: [v for v in vs if v is not None] for g, vs in groups.items()}
    assert found == {g: (len(vs), pytest.approx(median(vs))) for g, vs in known.items() if vs}

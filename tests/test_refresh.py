"""Month-by-month refresh of a stored star on made-up rows: a late file moves an earlier
day's count, a new month adds days, and untouched days keep their stored files."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest

from daymart.config import TAXI_COVID, YELLOW, DateWindow
from daymart.operators.model import FACT
from daymart.plans.star_load import StarCheckError, load_star, publish_star, restate_star
from daymart.sinks.editions import Editions
from daymart.sinks.star_store import StarStore, open_store

TRIPS = "tpep_pickup_datetime string, source_file string"
CASES = "date_of_interest string, case_count string, hospitalized_count string, death_count string"
CONFIG = replace(TAXI_COVID, activities=(YELLOW,))

# Made-up trips and case counts for the test.
MARCH_FILE = [
    ("2020-03-01 08:00:00", "yellow_tripdata_2020-03.csv"),
    ("2020-03-02 09:00:00", "yellow_tripdata_2020-03.csv"),
    ("2020-03-02 10:00:00", "yellow_tripdata_2020-03.csv"),
]
APRIL_FILE = [
    ("2020-04-01 08:00:00", "yellow_tripdata_2020-04.csv"),
    ("2020-03-02 23:00:00", "yellow_tripdata_2020-04.csv"),  # filed a month late
]
CASE_ROWS = [
    ("03/01/2020", "5", None, None),
    ("03/02/2020", "6", None, None),
    ("04/01/2020", "7", None, None),
]


def partition_files(store, day):
    folder = store.path(FACT.name).removeprefix("file:") + f"/day_of_interest={day.isoformat()}"
    return sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))


def test_refresh_restates_only_touched_days(spark, scratch):
    cases = spark.createDataFrame(CASE_ROWS, CASES)
    store = open_store(spark, scratch)
    march_only = replace(CONFIG, window=DateWindow(dt.date(2020, 2, 29), dt.date(2020, 4, 1)))
    load_star(spark, {"yellow_trips": spark.createDataFrame(MARCH_FILE, TRIPS), "case_days": cases}, march_only, store)
    first_day_files = partition_files(store, dt.date(2020, 3, 1))
    second_day_files = partition_files(store, dt.date(2020, 3, 2))

    april = {"yellow_trips": spark.createDataFrame(APRIL_FILE, TRIPS), "case_days": cases}
    full = replace(CONFIG, window=DateWindow(dt.date(2020, 2, 29), dt.date(2020, 4, 2)))
    fact = restate_star(spark, april, full, store, new_files=april)

    rows = {(r["day_of_interest"], r["count_economic_item"], r["count_event"]) for r in fact.collect()}
    assert rows == {
        (dt.date(2020, 3, 1), 1, 5),
        (dt.date(2020, 3, 2), 3, 6),
        (dt.date(2020, 4, 1), 1, 7),
    }
    assert partition_files(store, dt.date(2020, 3, 1)) == first_day_files
    assert partition_files(store, dt.date(2020, 3, 2)) != second_day_files
    assert {r["day"] for r in store.read("day_of_interest").collect()} == {
        dt.date(2020, 3, 1),
        dt.date(2020, 3, 2),
        dt.date(2020, 4, 1),
    }


def test_corrected_file_replaces_its_counts_and_a_dropped_day_goes(spark, scratch):
    cases = spark.createDataFrame(CASE_ROWS[:2], CASES)
    march = {"yellow_trips": spark.createDataFrame(MARCH_FILE, TRIPS), "case_days": cases}
    config = replace(CONFIG, window=DateWindow(dt.date(2020, 2, 29), dt.date(2020, 4, 1)))
    store = open_store(spark, scratch)
    load_star(spark, march, config, store)
    counts = sorted(store.read("activity_file_day").collect())

    # Made-up correction without trips on the first day, whose check must fail.
    corrected = {**march, "yellow_trips": spark.createDataFrame(MARCH_FILE[1:] + MARCH_FILE[1:], TRIPS)}
    with pytest.raises(StarCheckError):
        restate_star(spark, corrected, config, store, new_files=corrected)
    assert sorted(store.read("activity_file_day").collect()) == counts

    one_day = {**corrected, "case_days": spark.createDataFrame(CASE_ROWS[1:2], CASES)}
    fact = restate_star(spark, one_day, config, store, new_files=corrected)
    assert [(r["day_of_interest"], r["count_economic_item"]) for r in fact.collect()] == [(dt.date(2020, 3, 2), 4)]


def one_day_star(spark, rows):
    """Made-up trips of one studied day in tables, and a window that holds only that day."""
    tables = {"yellow_trips": spark.createDataFrame(rows, TRIPS), "case_days": spark.createDataFrame(CASE_ROWS[1:2], CASES)}
    return tables, replace(CONFIG, window=DateWindow(dt.date(2020, 3, 1), dt.date(2020, 3, 3)))


def trips_of(fact):
    return [r["count_economic_item"] for r in fact.collect()]


def test_file_corrected_to_no_usable_trip_loses_its_counts(spark, scratch):
    other = [("2020-03-02 12:00:00", "other_2020-03.csv")]
    tables, config = one_day_star(spark, MARCH_FILE[1:] + other)
    store = StarStore(spark, scratch)
    assert trips_of(load_star(spark, tables, config, store)) == [3]
    # Made-up correction that leaves only an unusable row.
    correction = {**tables, "yellow_trips": spark.createDataFrame([("unknown", MARCH_FILE[0][1])], TRIPS)}
    assert trips_of(restate_star(spark, tables, config, store, new_files=correction)) == [1]
    assert trips_of(restate_star(spark, tables, config, store, new_files=correction)) == [1]
    assert trips_of(restate_star(spark, tables, config, store)) == [1]
    again = {**tables, "yellow_trips": spark.createDataFrame(MARCH_FILE[1:2], TRIPS)}
    assert trips_of(restate_star(spark, tables, config, store, new_files=again)) == [2]
    nothing = {**tables, "yellow_trips": tables["yellow_trips"].limit(0)}
    assert trips_of(restate_star(spark, tables, config, store, new_files=nothing, empty_files=[MARCH_FILE[0][1]])) == [1]


def test_failed_load_leaves_no_tables(spark, scratch):
    tables, config = one_day_star(spark, MARCH_FILE[:1])  # no trip on the studied day
    with pytest.raises(StarCheckError):
        load_star(spark, tables, config, StarStore(spark, f"{scratch}/star"))
    assert not os.path.exists(f"{scratch}/star")


class Killed(RuntimeError):
    pass


@pytest.mark.parametrize("writes", range(6))
def test_refresh_killed_between_writes_leaves_the_edition_before(spark, scratch, monkeypatch, writes):
    tables, config = one_day_star(spark, MARCH_FILE)
    editions = Editions(spark, scratch)
    assert editions.current() is None
    publish_star(spark, tables, config, editions)
    before = editions.current()

    done = []
    store_rows = StarStore._append

    def append(store, name, rows):
        if len(done) == writes:
            raise Killed
        done.append(name)
        store_rows(store, name, rows)

    late = {**tables, "yellow_trips": spark.createDataFrame([("2020-03-02 23:00:00", "yellow_tripdata_2020-04.csv")], TRIPS)}
    with monkeypatch.context() as patched, pytest.raises(Killed):
        patched.setattr(StarStore, "_append", append)
        publish_star(spark, tables, config, editions, new_files=late)
    assert editions.current().location == before.location
    assert trips_of(before.read(FACT.name)) == [2] and before.activity_counts().count() == 2
    publish_star(spark, tables, config, editions, new_files=late)
    assert trips_of(editions.current().read(FACT.name)) == [3] and trips_of(before.read(FACT.name)) == [2]

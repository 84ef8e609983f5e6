"""The streaming daily counts: files landing in parts, a stop and a restart from the
checkpoint, a replayed batch; the result always equals the batch count."""

from __future__ import annotations

import datetime as dt

from daymart.config import HAIL, TAXI_COVID
from daymart.operators.series import daily_activity
from daymart.streaming.daily_stream import (
    batch_writer,
    current_day_counts,
    daily_count_stream,
    start_day_counts,
    trip_file_stream,
)

HAIL_SCHEMA = "hvfhs_license_num string, pickup_datetime string, source_file string"

# Made-up trips: repeats, a late row for an early day, codes that are dropped, junk times.
PART_ONE = [
    ("HV0003", "2020-03-01 10:00:00", "fhvhv_tripdata_2020-03.csv"),
    ("HV0003", "2020-03-01 10:00:00", "fhvhv_tripdata_2020-03.csv"),
    ("HV0005", "2020-03-02 11:00:00", "fhvhv_tripdata_2020-03.csv"),
    ("HV0004", "2020-03-02 11:00:00", "fhvhv_tripdata_2020-03.csv"),
    ("hv0003", "2020-03-02 11:00:00", "fhvhv_tripdata_2020-03.csv"),
    (None, "2020-03-02 11:00:00", "fhvhv_tripdata_2020-03.csv"),
    ("HV0003", "not-a-time", "fhvhv_tripdata_2020-03.csv"),
    ("HV0003", "2020-02-29 23:00:00", "fhvhv_tripdata_2020-03.csv"),
]
PART_TWO = [
    ("HV0003", "2020-03-01 18:00:00", "fhvhv_tripdata_2020-05.csv"),
    ("HV0005", "2020-05-05 09:00:00", "fhvhv_tripdata_2020-05.csv"),
    ("HV0005", "2020-06-30 00:00:00", "fhvhv_tripdata_2020-06.csv"),
    ("HV0005", None, "fhvhv_tripdata_2020-06.csv"),
]
CONFIG = type(TAXI_COVID)(activities=(HAIL,), events=TAXI_COVID.events, window=TAXI_COVID.window)


def land(spark, folder, rows):
    spark.createDataFrame(rows, HAIL_SCHEMA).write.mode("append").parquet(folder)


def run_once(spark, root):
    stream = trip_file_stream(spark, f"{root}/landing", spark.createDataFrame([], HAIL_SCHEMA).schema, 1)
    query = start_day_counts(daily_count_stream({"hail_trips": stream}, CONFIG), f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()


def expected(spark, rows):
    batch = spark.createDataFrame(rows, HAIL_SCHEMA)
    daily = daily_activity({"hail_trips": batch}, CONFIG.activities, CONFIG.window)
    return {tuple(r) for r in daily.collect()}


def test_restart_from_checkpoint_neither_loses_nor_double_counts(spark, scratch):
    land(spark, f"{scratch}/landing", PART_ONE)
    run_once(spark, scratch)
    first = {tuple(r) for r in current_day_counts(spark, f"{scratch}/counts").collect()}
    assert first == expected(spark, PART_ONE)
    land(spark, f"{scratch}/landing", PART_TWO)
    run_once(spark, scratch)
    run_once(spark, scratch)  # nothing new: a third run adds nothing
    final = {tuple(r) for r in current_day_counts(spark, f"{scratch}/counts").collect()}
    assert final == expected(spark, PART_ONE + PART_TWO)
    assert ("Uber taxi", dt.date(2020, 3, 1), 3) in final


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    write = batch_writer(f"{scratch}/counts")
    batch = spark.createDataFrame([("Uber taxi", dt.date(2020, 3, 1), 2)], "economic_item string, day date, trips bigint")
    write(batch, 0)
    write(batch, 0)
    later = spark.createDataFrame([("Uber taxi", dt.date(2020, 3, 1), 5)], "economic_item string, day date, trips bigint")
    write(later, 1)
    assert [tuple(r) for r in current_day_counts(spark, f"{scratch}/counts").collect()] == [
        ("Uber taxi", dt.date(2020, 3, 1), 5)
    ]
    assert spark.read.parquet(f"{scratch}/counts").count() == 1


def test_csv_landing_folder(spark, scratch):
    rows = PART_ONE + PART_TWO
    frame = spark.createDataFrame(rows, HAIL_SCHEMA)
    frame.write.option("header", True).csv(f"{scratch}/landing")
    stream = trip_file_stream(spark, f"{scratch}/landing", frame.schema, file_format="csv")
    query = start_day_counts(daily_count_stream({"hail_trips": stream}, CONFIG), f"{scratch}/counts", f"{scratch}/checkpoint")
    query.awaitTermination()
    got = {tuple(r) for r in current_day_counts(spark, f"{scratch}/counts").collect()}
    assert got == expected(spark, rows)

"""Tables kept for later use: typed trips by day, the history of published counts, and a profile of
every column of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.config import STUDY_WINDOW, TAXI_COVID, TRIP_TABLES
from daymart.functions.parsing import file_month
from daymart.operators.series import activity_file_day_counts, filter_date_window, union_all
from daymart.plans.movement import ENDS
from daymart.sinks.count_history import CountHistory
from daymart.sinks.staging import materialize, new_run_folder
from daymart.sinks.trip_archive import read_trip_archive, write_trip_archive
from daymart.sources.tables import read_tables


def typed_trip_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """The three trip logs as one typed table stored by pickup day, read back: economic_item (NULL for
    ride-hail codes outside the study), licence, pickup_day, pickup_at, dropoff_at, pickup_zone,
    dropoff_zone, source_file. Rows with unusable pickups are stored unchanged beside it."""
    path = archive_dir or new_run_folder(spark, "trips")
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    write_trip_archive(tables, {s: ENDS[s.table].dropoff for s in TAXI_COVID.activities}, path)
    return read_trip_archive(spark, path)


def trip_count_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Each count of a service's trips on a day of the study window that was current after some month's
    files had arrived: economic_item, day, trips, valid_from and valid_to (months; NULL while
    current). The logs are read once; months are then added one by one from the small counts."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    counts = filter_date_window(activity_file_day_counts(tables, TAXI_COVID.activities), "day", STUDY_WINDOW)
    monthly = materialize(
        counts.groupBy(file_month("source_file").alias("month"), "economic_item", "day")
        .agg(F.sum("trips").alias("trips"))
        .where("month <> ''")
    )
    history = CountHistory(spark, history_dir or new_run_folder(spark, "history"))
    for (month,) in monthly.select("month").distinct().orderBy("month").collect():  # one row a month
        history.add(monthly.where(F.col("month") == month).drop("month"), month)
    return history.read()


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every monthly trip file: table_name, source_file, column_name, rows, missing
    (NULL, empty or only spaces), distinct_values, lowest and highest (of the other texts, as written).

    Nearly every trip has its own times, while other columns repeat their values. So each time column is
    read and counted apart, and no task holds the different times of two columns at once. Equal values
    of a file are counted on the map side and by value, so that a value that fills a column is no burden
    to any task."""
    parts = []
    for name, table in read_tables(spark, data_dir, TRIP_TABLES).items():
        columns = [c for c in table.columns if c != "source_file"]
        times = [c for c in columns if c.endswith("_datetime")]
        for together in filter(None, [*([c] for c in times), [c for c in columns if c not in times]]):
            values = table.unpivot(["source_file"], together, "column_name", "value")
            known = F.when(F.trim("value") != "", F.col("value"))
            counted = values.groupBy("source_file", "column_name", known.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                counted.groupBy(F.lit(name).alias("table_name"), "source_file", "column_name").agg(
                    F.sum("n").cast("bigint").alias("rows"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
                    F.count("value").alias("distinct_values"),
                    F.min("value").alias("lowest"),
                    F.max("value").alias("highest"),
                )
            )
    return union_all(parts)

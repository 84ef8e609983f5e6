"""How people travelled: fares paid, times of day, trip lengths and speeds, cars on the road, and
dispatch bases that fell silent.

All jobs read each trip log once, use the services of the study, and reduce trips to counts before
anything is shuffled, so no busy day or base meets in one task as single trips.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.config import CASES, GREEN, HAIL, STUDY_WINDOW, TAXI_COVID, TRIP_TABLES, YELLOW, ActivitySource, DateWindow
from daymart.functions.parsing import (
    is_usable_pickup,
    parse_amount,
    parse_miles,
    parse_timestamp,
    pickup_day_text,
)
from daymart.operators.medians import exact_medians
from daymart.operators.model import FACT
from daymart.operators.series import activity_day_keys, activity_event_fact, daily_events, label_column, union_all
from daymart.sources.tables import read_table, read_tables

#: February 2020, the normal month, to June.
HALF_YEAR = DateWindow(dt.date(2020, 1, 31), dt.date(2020, 7, 1))


@dataclass(frozen=True)
class TripEnds:
    """The columns that say when and where a log's trips ended, and how long they were if known."""

    dropoff: str
    distance: str | None = None


ENDS = {
    YELLOW.table: TripEnds("tpep_dropoff_datetime", "trip_distance"),
    GREEN.table: TripEnds("lpep_dropoff_datetime", "trip_distance"),
    HAIL.table: TripEnds("dropoff_datetime"),
}


def taxi_revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of the two taxi services with what their passengers paid: the five fact
    columns, revenue (exact dollars and cents, refunds subtracted, NULL if no trip has an amount)
    and unpriced_trips (counted trips without a readable amount)."""
    tables = read_tables(spark, data_dir, [YELLOW.table, GREEN.table, CASES.table])
    keyed = union_all([activity_day_keys(tables, s, STUDY_WINDOW, extra=["total_amount"]) for s in (YELLOW, GREEN)])
    amount = parse_amount("total_amount")
    daily = (
        keyed.groupBy("economic_item", "day_text")
        .agg(
            F.count_if("usable").alias("trips"),
            F.sum(F.when(F.col("usable"), amount)).cast("decimal(20,2)").alias("revenue"),
            F.count_if(F.col("usable") & amount.isNull()).cast("bigint").alias("unpriced_trips"),
        )
        .where(F.col("trips") > 0)
        .withColumn("day", F.col("day_text").try_cast("date"))
    )
    fact = activity_event_fact(daily, daily_events(tables, TAXI_COVID.events, STUDY_WINDOW))
    paid = daily.select(
        F.col("economic_item").alias("name_economic_item"), F.col("day").alias("day_of_interest"), "revenue", "unpriced_trips"
    )
    return fact.join(paid, ["name_economic_item", "day_of_interest"]).select(*FACT.columns, "revenue", "unpriced_trips")


def trip_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by hour of the day, for each service, month and kind of day from February to June:
    economic_item, month, weekend (Saturday or Sunday), hour, trips, and share, the part of that
    service's trips in such days of the month. Hours without trips have no row."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    keyed = []
    for source in TAXI_COVID.activities:
        rows = activity_day_keys(tables, source, HALF_YEAR, extra=[source.time_column])
        keyed.append(rows.withColumn("hour", F.substring(F.trim(source.time_column), 12, 2)).drop(source.time_column))
    day = F.col("day_text").try_cast("date")
    hourly = (
        union_all(keyed)
        .groupBy("economic_item", "day_text", "hour")
        .agg(F.count_if("usable").alias("trips"))
        .where(F.col("trips") > 0)
        .groupBy("economic_item", F.substring("day_text", 1, 7).alias("month"), (F.weekday(day) >= 5).alias("weekend"), F.col("hour").try_cast("int").alias("hour"))
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )
    together = F.sum("trips").over(Window.partitionBy("economic_item", "month", "weekend"))
    return hourly.withColumn("share", F.col("trips") / together)


def _timed_trips(tables: dict[str, DataFrame], source: ActivitySource, first: Column, last: Column) -> DataFrame:
    """Trips with a usable pickup from ``first`` to ``last`` (times as text) and a usable, later
    drop-off: economic_item, pickup, dropoff, miles. The text test comes first, so that other days
    are never parsed."""
    ends = ENDS[source.table]
    rows = tables[source.table]
    if source.code_labels:
        rows = rows.where(F.col(source.code_column).isin([code for code, _ in source.code_labels]))
    day = pickup_day_text(source.time_column)
    return (
        rows.where((day >= first) & (day <= last))
        .select(
            label_column(source).alias("economic_item"),
            parse_timestamp(source.time_column).alias("pickup"),
            parse_timestamp(ends.dropoff).alias("dropoff"),
            (parse_miles(ends.distance) if ends.distance else F.lit(None).cast("double")).alias("miles"),
        )
        .where("dropoff > pickup")
    )


def trip_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long trips took and how fast taxis moved, per service and day of the study window:
    economic_item, day, timed_trips, median_minutes, median_mph (NULL where no trip has a distance).
    Medians are exact; see ``exact_medians`` for how they stay cheap."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    first, last = (F.lit(d.isoformat()) for d in (STUDY_WINDOW.first_day, STUDY_WINDOW.last_day))
    trips = union_all([_timed_trips(tables, s, first, last) for s in TAXI_COVID.activities])
    took = F.timestamp_diff("MICROSECOND", F.col("pickup"), F.col("dropoff")).cast("double")
    # Both measures go through one aggregation as rows of their own.
    measures = F.array(
        F.struct(F.lit("minutes").alias("measure"), (took / 60e6).alias("value")),
        F.struct(F.lit("mph").alias("measure"), (F.col("miles") / (took / 3600e6)).alias("value")),
    )
    values = trips.select("economic_item", F.col("pickup").cast("date").alias("day"), F.inline(measures))
    medians = exact_medians(values, ["economic_item", "day", "measure"], "value")
    of = lambda measure, column: F.max(F.when(F.col("measure") == measure, F.col(column)))
    return medians.groupBy("economic_item", "day").agg(
        of("minutes", "rows").alias("timed_trips"),
        of("minutes", "median").alias("median_minutes"),
        of("mph", "median").alias("median_mph"),
    )


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once, per service and day of the study window: economic_item,
    day, peak_trips, peak_at (the earliest such moment). A trip is under way from its pickup until
    just before its drop-off; trips of 24 hours or more are left out as unlikely.

    A trip adds one at its pickup and takes one off at its drop-off, on each of the at most two days
    it touches. These changes are summed per moment before the running total, so a day has at most
    as many rows as it has different moments."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    first, last = (F.lit(d.isoformat()) for d in (STUDY_WINDOW.after, STUDY_WINDOW.last_day))
    trips = union_all([_timed_trips(tables, s, first, last) for s in TAXI_COVID.activities])
    pickup, dropoff = F.col("pickup"), F.col("dropoff")
    midnight = dropoff.cast("date").cast("timestamp_ntz")
    overnight = (midnight > pickup) & (midnight < dropoff)
    change = lambda day, at, by: F.struct(day.cast("date").alias("day"), at.alias("at"), F.lit(by).alias("change"))
    changes = F.array_compact(
        F.array(
            change(pickup, pickup, 1),
            F.when(overnight, change(dropoff, midnight, 1)),
            F.when(midnight < dropoff, change(dropoff, dropoff, -1)),
        )
    )
    moments = (
        trips.where(F.timestamp_diff("MICROSECOND", pickup, dropoff) < 86_400_000_000)
        .select("economic_item", F.inline(changes))
        .where(STUDY_WINDOW.contains(F.col("day")))
        .groupBy("economic_item", "day", "at")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("economic_item", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("trips", F.sum("change").over(so_far))
    peak = F.max_by(F.struct("trips", "at"), F.struct("trips", -F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("at"))))
    return running.groupBy("economic_item", "day").agg(peak.alias("peak")).select(
        "economic_item", "day", F.col("peak.trips").cast("bigint").alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def dispatch_base_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ride-hail dispatch base was silent from February to June: base, trips,
    days_worked, first_day, last_day, longest_silence (days in a row without a trip) and silent_from,
    the first of them (the earliest run if several are as long, NULL without any). The days before a
    base's first trip and after its last one are silent too. Spellings of a base that differ in case
    or outer spaces count as one."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    base = F.translate(F.trim("dispatching_base_num"), letters, letters.upper())
    day = pickup_day_text(HAIL.time_column)
    daily = (
        read_table(spark, data_dir, HAIL.table)
        .where(HALF_YEAR.contains_day_text(day))
        .groupBy(base.alias("base"), day.alias("day_text"))
        .agg(F.count_if(is_usable_pickup(HAIL.time_column)).alias("trips"))
        .where("trips > 0 and base <> ''")
        .select("base", F.col("day_text").try_cast("date").alias("day"), "trips")
    )
    # A run of silent days lies between two days with trips, or such a day and the period's end.
    before = F.coalesce(F.lag("day").over(Window.partitionBy("base").orderBy("day")), F.lit(HALF_YEAR.after))
    run = lambda a, b: F.struct((F.datediff(b, a) - 1).alias("days"), (-F.unix_date(a)).alias("order"))
    worked = daily.withColumn("silence", run(before, F.col("day"))).groupBy("base").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("days_worked"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("silence").alias("silence"),
    )
    longest = F.greatest("silence", run(F.col("last_day"), F.lit(HALF_YEAR.before)))
    return worked.withColumn("silence", longest).select(
        "base",
        "trips",
        "days_worked",
        "first_day",
        "last_day",
        F.col("silence.days").cast("bigint").alias("longest_silence"),
        F.when(F.col("silence.days") > 0, F.date_from_unix_date(1 - F.col("silence.order"))).alias("silent_from"),
    )

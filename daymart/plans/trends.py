"""Trend views for the dashboard: weekly series, recovery against a pre-study baseline,
the share of shared ride-hail trips, a trailing 7-day case average, each service's share
of the day's trips, and trips per pickup zone.

All of them start from the same per-day reductions as the fact table, so they read each
log once and shuffle only day-sized data. None needs a window function over the whole
table: a trailing average is computed by sending each day's count to the days it
contributes to and summing there, which spreads over any number of tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.config import HAIL, STUDY_WINDOW, TAXI_COVID, DateWindow
from daymart.operators.series import (
    activity_day_keys,
    count_usable_by_day,
    daily_activity,
    daily_events,
    event_rows,
    union_all,
)
from daymart.plans.study import exact_correlation, load_inputs

# The month before the study window, used as the normal level of each service.
NORMAL_MONTH = DateWindow(dt.date(2020, 1, 31), dt.date(2020, 3, 1))


def weekly_service_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service and week (weeks start on Monday) inside the window, beside the
    week's case total: economic_item, week_start, window_days, trips, case_count (NULL when
    the week has no readable case count). ``window_days`` is the number of the week's days
    that lie inside the window; the first and last weeks have fewer than seven."""
    tables = load_inputs(spark, data_dir)
    week = F.date_trunc("week", F.col("day")).cast("date").alias("week_start")
    trips = (
        daily_activity(tables, TAXI_COVID.activities, TAXI_COVID.window)
        .groupBy("economic_item", week)
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )
    cases = (
        daily_events(tables, TAXI_COVID.events, TAXI_COVID.window)
        .groupBy(week)
        .agg(F.sum("count").cast("bigint").alias("case_count"))
    )
    first = F.greatest("week_start", F.lit(TAXI_COVID.window.first_day))
    last = F.least(F.date_add("week_start", 6), F.lit(TAXI_COVID.window.last_day))
    window_days = (F.datediff(last, first) + 1).alias("window_days")
    return trips.join(cases, "week_start", "left").select(
        "economic_item", "week_start", window_days, "trips", "case_count"
    )


def trip_recovery_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's daily trips inside the window against its normal level, the mean
    trips per calendar day of the month before the window: economic_item, day, trips,
    baseline, recovery (trips / baseline; NULL without a baseline).

    One aggregation covers both periods; the baseline is a window over each service's
    days, so a partition holds one row per day, never trips.
    """
    tables = load_inputs(spark, data_dir)
    both = DateWindow(NORMAL_MONTH.after, STUDY_WINDOW.before)
    daily = daily_activity(tables, TAXI_COVID.activities, both)
    per_service = Window.partitionBy("economic_item")
    days = (NORMAL_MONTH.before - NORMAL_MONTH.after).days - 1
    baseline = F.sum(F.when(NORMAL_MONTH.contains(F.col("day")), F.col("trips"))).over(per_service) / days
    return (
        daily.withColumn("baseline", baseline)
        .where(STUDY_WINDOW.contains(F.col("day")))
        .select(
            "economic_item",
            "day",
            "trips",
            "baseline",
            (F.col("trips") / F.col("baseline")).alias("recovery"),
        )
    )


def shared_ride_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride-hail service and window day: trips, shared_trips (shared-ride flag '1') and
    shared_share, the shared fraction of the day's trips. Counted like the daily series,
    so each pickup is parsed once."""
    tables = load_inputs(spark, data_dir)
    keyed = activity_day_keys(tables, HAIL, STUDY_WINDOW, extra=("sr_flag",))
    shared = F.col("usable") & F.coalesce(F.trim(F.col("sr_flag")) == "1", F.lit(False))
    counted = keyed.groupBy("economic_item", "day_text").agg(
        F.count_if("usable").alias("trips"), F.count_if(shared).alias("shared_trips")
    )
    return counted.where(F.col("trips") > 0).select(
        "economic_item",
        F.col("day_text").try_cast("date").alias("day"),
        "trips",
        "shared_trips",
        (F.col("shared_trips") / F.col("trips")).alias("shared_share"),
    )


def case_rolling_average(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per window day of the case file: day, case_count, and case_average, the mean of the
    readable counts of the ``days`` days ending that day (earlier days of the file count,
    even before the window). A day written twice contributes both rows."""
    tables = load_inputs(spark, data_dir)
    cases = event_rows(tables, TAXI_COVID.events[0]).where(F.col("day").isNotNull())
    spread = cases.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("target"),
        "count",
    )
    trailing = spread.groupBy("target").agg(F.avg("count").alias("case_average"))
    window_days = cases.where(STUDY_WINDOW.contains(F.col("day"))).select("day", F.col("count").alias("case_count"))
    return window_days.join(trailing, window_days["day"] == trailing["target"], "left").select(
        "day", "case_count", "case_average"
    )


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's share of the day's trips across the configured services, per window
    day: economic_item, day, trips, share. The share is a window over each day, whose
    partition holds one row per service."""
    tables = load_inputs(spark, data_dir)
    daily = daily_activity(tables, TAXI_COVID.activities, TAXI_COVID.window)
    day_total = F.sum("trips").over(Window.partitionBy("day"))
    return daily.select("economic_item", "day", "trips", (F.col("trips") / day_total).alias("share"))


def pickup_zone_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service, pickup zone (as written; 264 and 265 are the unknown zones, NULL
    stays NULL) and window day: economic_item, pu_location_id, day, trips. Counted like
    the daily series, so each pickup is parsed once."""
    tables = load_inputs(spark, data_dir)
    keyed = union_all(
        [
            activity_day_keys(tables, source, TAXI_COVID.window, extra=("pu_location_id",))
            for source in TAXI_COVID.activities
        ]
    )
    return count_usable_by_day(keyed, "economic_item", "pu_location_id")


def case_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = 14) -> DataFrame:
    """How closely each service's daily trips inside the window track the case count
    ``lag_days`` earlier, for lags 0 to ``max_lag``: economic_item, lag_days, days (pairs
    with both counts), correlation (NULL for fewer than 2 days or a constant column).

    Case days come from the whole case file, so early window days pair with cases before
    the window. Each case row is sent to the days it lags by a generator, not a join, and
    the work is sized by days x lags.
    """
    tables = load_inputs(spark, data_dir)
    trips = daily_activity(tables, TAXI_COVID.activities, TAXI_COVID.window)
    cases = event_rows(tables, TAXI_COVID.events[0]).where(F.col("day").isNotNull())
    lagged = cases.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"), "day", "count"
    ).select(F.date_add("day", F.col("lag_days")).alias("day"), "lag_days", F.col("count").alias("cases"))
    pairs = trips.join(lagged, on="day", how="inner")
    return exact_correlation(pairs, ["economic_item", "lag_days"], "trips", "cases")

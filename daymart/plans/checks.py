"""Checks of the star schema before it is stored, and reports of what the inner join
loses: series sizes, keys, NULLs, references, declared types, missing days.

Every check reads each trip log once. A check that uses the daily series in several
branches materializes it first: the optimizer shapes the branches differently, so Spark
would not share one scan between them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.config import TAXI_COVID, StarConfig
from daymart.operators import quality
from daymart.operators.model import FACT, STAR_TABLES, star_tables
from daymart.operators.series import study_series, union_series
from daymart.plans.study import load_inputs
from daymart.sinks.staging import materialize


@dataclass(frozen=True)
class StudyFrames:
    """The windowed series of one configuration and the star tables built from them."""

    activity: DataFrame
    events: DataFrame
    series: DataFrame  # label, day, count: the five series stacked
    sizes: DataFrame  # series, days: one row per configured series
    star: Mapping[str, DataFrame]


def study_frames(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: StarConfig,
    *,
    materialized: bool = True,
) -> StudyFrames:
    """Series, sizes and star tables of a configuration.

    The checks use the series many times over, in branches that the optimizer shapes
    differently, so Spark cannot share one scan between them. Materializing the series
    (a reliable checkpoint of a table sized by days x services) makes every branch read
    that small result, and the logs are scanned once per call.
    """
    activity, events = study_series(tables, config)
    if materialized:
        activity, events = materialize(activity), materialize(events)
    series = union_series(activity, events)
    sizes = quality.series_sizes(spark, series, config.activity_labels + config.event_labels)
    star = star_tables(spark, activity, events, config.activity_labels, config.event_labels)
    return StudyFrames(activity, events, series, sizes, star)


def _frames(spark: SparkSession, data_dir: str, *, shared: bool = False) -> StudyFrames:
    """The study's frames. ``shared`` materializes the series first, for plans that use
    it in several branches; a plan that uses it once scans each log once anyway."""
    return study_frames(spark, load_inputs(spark, data_dir), TAXI_COVID, materialized=shared)


def check_equal_series_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four service series and the case series must have equal sizes:
    series, days, equal (the same verdict on all five rows)."""
    return quality.check_equal_counts(_frames(spark, data_dir).sizes)


def check_series_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every windowed series must have at least one row: series, days, passed."""
    return quality.check_not_empty(_frames(spark, data_dir).sizes)


def check_fact_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys held by more than one row (a case day written twice repeats its facts):
    the three key columns and rows."""
    fact = _frames(spark, data_dir).star[FACT.name]
    return quality.check_primary_key(fact, FACT.key)


def check_fact_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per fact column; an unreadable case count shows here instead of being stored:
    column_name, null_rows."""
    fact = _frames(spark, data_dir).star[FACT.name]
    return quality.check_not_null(fact, FACT.not_null)


def check_fact_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose service, day or event is missing from its dimension:
    fact_column, parent, orphan_rows."""
    star = _frames(spark, data_dir, shared=True).star
    return quality.check_foreign_keys(star[FACT.name], FACT, star)


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that do not fit their declared types (names up to 100 characters,
    real dates, 64-bit counts): table_name, column_name, violations."""
    return quality.check_column_types(_frames(spark, data_dir).star, STAR_TABLES)


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks the load runs before storing, one row each: check, findings, passed."""
    frames = _frames(spark, data_dir, shared=True)
    return quality.star_quality(frames.sizes, frames.star, STAR_TABLES)


def missing_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series, the calendar days of the window it lacks: series, day.

    The calendar is generated from the window (a generator per label, not a join); the
    anti join against the series' own days is an equi-join on (series, day).
    """
    frames = _frames(spark, data_dir)
    labels = TAXI_COVID.activity_labels + TAXI_COVID.event_labels
    calendar = quality.labels_frame(spark, labels).select(
        "series", F.explode(TAXI_COVID.window.calendar()).alias("day")
    )
    present = frames.series.select(F.col("label").alias("series"), "day")
    return calendar.join(present, on=["series", "day"], how="left_anti")


def unmatched_join_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the inner join loses, per service: window days with trips but no case row
    ('no_case_row') and case days without trips ('no_trips'): economic_item, day, side."""
    frames = _frames(spark, data_dir)
    case_days = frames.events.where(F.col("day").isNotNull()).select("day").distinct()
    expected = case_days.select(
        F.explode(F.array(*[F.lit(x) for x in TAXI_COVID.activity_labels])).alias("economic_item"),
        "day",
        F.lit(True).alias("has_case"),
    )
    trips = frames.activity.select("economic_item", "day", F.lit(True).alias("has_trips"))
    both = expected.join(trips, on=["economic_item", "day"], how="full_outer")
    return both.where(F.col("has_case").isNull() | F.col("has_trips").isNull()).select(
        "economic_item",
        "day",
        F.when(F.col("has_case").isNull(), F.lit("no_case_row")).otherwise(F.lit("no_trips")).alias("side"),
    )


def fact_trip_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, trips inside the window against trips carried in the fact table:
    economic_item, window_trips, fact_trips, lost_trips (trips on days without a case row)."""
    frames = _frames(spark, data_dir, shared=True)
    window_trips = frames.activity.groupBy("economic_item").agg(F.sum("trips").alias("window_trips"))
    fact_trips = (
        frames.star[FACT.name]
        .groupBy(F.col("name_economic_item").alias("economic_item"))
        .agg(F.sum("count_economic_item").alias("fact_trips"))
    )
    services = quality.labels_frame(spark, TAXI_COVID.activity_labels, "economic_item")
    totals = services.join(window_trips, "economic_item", "left").join(fact_trips, "economic_item", "left")
    return totals.select(
        "economic_item",
        F.coalesce("window_trips", F.lit(0)).cast("bigint").alias("window_trips"),
        F.coalesce("fact_trips", F.lit(0)).cast("bigint").alias("fact_trips"),
    ).withColumn("lost_trips", F.col("window_trips") - F.col("fact_trips"))


__all__ = [
    "StudyFrames",
    "check_column_types",
    "check_equal_series_sizes",
    "check_fact_foreign_keys",
    "check_fact_not_null",
    "check_fact_primary_key",
    "check_series_not_empty",
    "fact_trip_totals_reconcile",
    "missing_series_days",
    "star_quality_report",
    "study_frames",
    "unmatched_join_days",
]

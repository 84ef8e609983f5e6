"""The study's queries: daily trips per service beside daily case counts.

Each public function takes a session and the folder holding the input tables and returns
a lazy DataFrame; nothing is collected. The general form (``fact_for``)
takes any table mapping and configuration, so the same plan serves other activities and
events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.config import (
    CASES,
    HAIL,
    TAXI_COVID,
    TAXI_COVID_THREE_EVENTS,
    TAXI_COVID_WITH_VIA,
    YELLOW,
    StarConfig,
)
from daymart.functions.parsing import format_day, pickup_day
from daymart.operators import model
from daymart.operators.series import (
    activity_event_fact,
    count_by_category_day,
    count_by_day,
    daily_activity,
    daily_events,
    event_rows,
    join_on_day,
    study_series,
    union_series,
)
from daymart.sources.tables import read_tables


def load_inputs(spark: SparkSession, data_dir: str, config: StarConfig = TAXI_COVID) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, config.input_tables)


def fact_for(tables: Mapping[str, DataFrame], config: StarConfig) -> DataFrame:
    """Fact rows of any configuration: one per activity, window day and event, with both
    counts; days without trips or without an event row give no row."""
    activity, events = study_series(tables, config)
    return activity_event_fact(activity, events)


def taxi_covid_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: trips per service and day next to that day's case count, over the study
    window. Columns name_economic_item, day_of_interest, name_event, count_economic_item,
    count_event; no checks and nothing stored."""
    return fact_for(load_inputs(spark, data_dir), TAXI_COVID)


def configured_activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with Via ('HV0004') configured as a fifth service, 'Via taxi'. Only the
    configuration changes; the plan is the same."""
    return fact_for(load_inputs(spark, data_dir, TAXI_COVID_WITH_VIA), TAXI_COVID_WITH_VIA)


def multi_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows for three events per day from the one daily file: cases, hospital
    admissions and deaths, each beside every service's daily trips."""
    return fact_for(load_inputs(spark, data_dir, TAXI_COVID_THREE_EVENTS), TAXI_COVID_THREE_EVENTS)


def daily_service_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three differently shaped trip logs as one labelled daily series of the four
    services over the window: economic_item, day, trips."""
    tables = load_inputs(spark, data_dir)
    return daily_activity(tables, TAXI_COVID.activities, TAXI_COVID.window)


def daily_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case file typed, windowed and labelled, not aggregated: day, case_count, event."""
    tables = load_inputs(spark, data_dir)
    events = daily_events(tables, TAXI_COVID.events, TAXI_COVID.window)
    return events.select("day", F.col("count").alias("case_count"), "event")


def union_service_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four service series and the case series stacked: label, day, count."""
    activity, events = study_series(load_inputs(spark, data_dir), TAXI_COVID)
    return union_series(activity, events)


def count_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per pickup day over all input; unusable pickups form the NULL day."""
    yellow = read_tables(spark, data_dir, [YELLOW.table])[YELLOW.table]
    return count_by_day(yellow, pickup_day(YELLOW.time_column), name="pickup_day")


def count_hail_by_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber and Lyft trips per day from the shared ride-hail feed in one pass, any date,
    with a NULL day per service for unusable pickups: economic_item, day, trips."""
    return count_by_category_day(read_tables(spark, data_dir, [HAIL.table]), HAIL)


def tag_service_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow daily counts (usable pickups, any date) labelled with the service name so
    differently shaped series can be stacked: day, trips, economic_item."""
    tables = read_tables(spark, data_dir, [YELLOW.table])
    daily = daily_activity(tables, (YELLOW,), None)
    return daily.select("day", "trips", "economic_item")


def join_trips_cases_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily yellow trips inner-joined with the case rows on the day, over all dates:
    day, trips, case_count. Days on one side only are lost; NULL days never match."""
    tables = read_tables(spark, data_dir, [YELLOW.table, CASES.table])
    trips = daily_activity(tables, (YELLOW,), None).select("day", "trips")
    cases = event_rows(tables, CASES).select("day", F.col("count").alias("case_count"))
    return join_on_day(trips, cases).select("day", "trips", "case_count")


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic-item dimension: one row per configured service, description NULL. The
    items come from the configuration, so an empty feed still has its item."""
    load_inputs(spark, data_dir)  # the sources must exist even though no rows are needed
    return model.item_dimension(spark, TAXI_COVID.activity_labels)


def event_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event dimension: one row per configured event, description NULL."""
    read_tables(spark, data_dir, [CASES.table])
    return model.event_dimension(spark, TAXI_COVID.event_labels)


def day_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day dimension: one row per distinct day of the windowed case series: day, comment."""
    tables = read_tables(spark, data_dir, [CASES.table])
    return model.day_dimension(daily_events(tables, TAXI_COVID.events, TAXI_COVID.window))


def format_day_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of the day dimension with its yyyy-MM-dd text form: day, day_text."""
    return day_dimension(spark, data_dir).select("day", format_day("day").alias("day_text"))


def column_name_for(label: str) -> str:
    """A label as a column name: lower case, spaces to underscores ('Yellow taxi' -> yellow_taxi)."""
    return label.lower().replace(" ", "_")


def pivot_services(fact: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """One row per day: day_of_interest, count_event and one trips column per service
    (NULL when the service has no fact row that day). A conditional aggregation, so the
    service columns are fixed by configuration and need no extra pass to discover."""
    service_columns = [
        F.max(F.when(F.col("name_economic_item") == label, F.col("count_economic_item"))).alias(
            column_name_for(label)
        )
        for label in labels
    ]
    return fact.groupBy("day_of_interest").agg(
        F.max("count_event").alias("count_event"), *service_columns
    )


def service_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready table of the flagship fact: one row per day with the case count and one
    trip column per service."""
    return pivot_services(taxi_covid_fact(spark, data_dir), TAXI_COVID.activity_labels)


def exact_correlation(df: DataFrame, groups: list[str], x: str, y: str) -> DataFrame:
    """Pearson correlation of two integer columns per group: *groups, days (rows with both
    values), correlation (NULL for fewer than 2 days or a constant column).

    The values are integers, so the moments (n, sums, sums of squares and products) are
    summed exactly as decimals and only the final ratio is floating point. The result is
    therefore the same bits however the rows are partitioned or ordered, and a constant
    column is detected exactly rather than by a rounding-prone variance.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    exact = "decimal(38,0)"
    xs = F.when(both, F.col(x)).cast(exact)
    ys = F.when(both, F.col(y)).cast(exact)
    moments = df.groupBy(*groups).agg(
        F.count_if(both).cast("bigint").alias("days"),
        F.sum(xs).alias("sx"),
        F.sum(ys).alias("sy"),
        F.sum(xs * xs).alias("sxx"),
        F.sum(ys * ys).alias("syy"),
        F.sum(xs * ys).alias("sxy"),
    )
    n = F.col("days").cast(exact)
    covariance = n * F.col("sxy") - F.col("sx") * F.col("sy")
    spread_x = n * F.col("sxx") - F.col("sx") * F.col("sx")
    spread_y = n * F.col("syy") - F.col("sy") * F.col("sy")
    defined = (F.col("days") >= 2) & (spread_x > 0) & (spread_y > 0)
    correlation = covariance.cast("double") / F.sqrt(spread_x.cast("double") * spread_y.cast("double"))
    return moments.select(*groups, "days", F.when(defined, correlation).alias("correlation"))


def correlation_by_item(fact: DataFrame) -> DataFrame:
    """Pearson correlation of daily trips with the daily event count per item: economic_item,
    days (rows with both counts), correlation (NULL for fewer than 2 days or a constant
    column)."""
    renamed = fact.withColumnRenamed("name_economic_item", "economic_item")
    return exact_correlation(renamed, ["economic_item"], "count_economic_item", "count_event")


def trip_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, how closely daily trips track daily case counts over the window."""
    return correlation_by_item(taxi_covid_fact(spark, data_dir))

"""Exploring and assessing the sources before the load: sizes, schemas, licence codes,
unusable pickups, repeated rows, late-filed rows, and the typed views of each raw field.

These are the questions asked of every source before trusting it. Each is one or two
aggregations over a single scan; none collects rows to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.config import CASES, GREEN, HAIL, STUDY_WINDOW, TAXI_COVID, TRIP_TABLES, YELLOW
from daymart.functions.parsing import (
    day_to_epoch_seconds,
    file_month,
    format_epoch_seconds,
    is_usable_pickup,
    parse_integer,
    parse_month_day_year,
    parse_timestamp,
    pickup_day,
    pickup_day_text,
    pickup_problem,
)
from daymart.operators.quality import describe_schema, profile_days
from daymart.operators.series import all_activity_rows, filter_date_window, label_column, union_all
from daymart.sinks.staging import new_run_folder
from daymart.sources.tables import read_table, read_tables

TRIP_SOURCES = {YELLOW.table: YELLOW, GREEN.table: GREEN, HAIL.table: HAIL}
ALL_SOURCES = (*TRIP_TABLES, CASES.table)


# Typed views of single fields -------------------------------------------------------------


def parse_pickup_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride-hail pickup text beside its zone-free timestamp (NULL when unusable), every
    row kept: pickup_text, pickup_ts."""
    hail = read_table(spark, data_dir, HAIL.table)
    return hail.select(
        F.col(HAIL.time_column).alias("pickup_text"),
        parse_timestamp(HAIL.time_column).alias("pickup_ts"),
    )


def pickup_day_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow pickup text replaced by its calendar day under the same column name, every
    row kept; unusable pickups become NULL."""
    yellow = read_table(spark, data_dir, YELLOW.table)
    return yellow.select(pickup_day(YELLOW.time_column).alias(YELLOW.time_column))


def parse_case_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case date text beside its parsed day: date_of_interest, day."""
    cases = read_table(spark, data_dir, CASES.table)
    return cases.select(
        CASES.day_column, parse_month_day_year(CASES.day_column, CASES.day_pattern).alias("day")
    )


def parse_case_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case count text beside its 32-bit value: date_of_interest, case_text, case_count."""
    cases = read_table(spark, data_dir, CASES.table)
    return cases.select(
        CASES.day_column,
        F.col("case_count").alias("case_text"),
        parse_integer("case_count").alias("case_count"),
    )


def case_date_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case date as epoch seconds of its UTC midnight and back as UTC date-time text:
    date_of_interest, epoch_seconds, epoch_text."""
    cases = read_table(spark, data_dir, CASES.table)
    seconds = day_to_epoch_seconds(parse_month_day_year(CASES.day_column, CASES.day_pattern))
    return cases.select(CASES.day_column, seconds.alias("epoch_seconds")).select(
        CASES.day_column, "epoch_seconds", format_epoch_seconds("epoch_seconds").alias("epoch_text")
    )


def filter_licence_code(spark: SparkSession, data_dir: str, licence: str = "HV0003") -> DataFrame:
    """Ride-hail rows of one company by exact licence code, all columns; the equality
    reaches the Parquet scan as a pushed filter."""
    hail = read_table(spark, data_dir, HAIL.table)
    return hail.where(F.col(HAIL.code_column) == F.lit(licence))


def filter_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose usable pickup day lies strictly inside the study window, all
    columns unchanged."""
    yellow = read_table(spark, data_dir, YELLOW.table)
    pickup = F.col(YELLOW.time_column)
    return yellow.where(STUDY_WINDOW.may_contain_raw_text(pickup)).where(
        STUDY_WINDOW.contains(pickup_day(pickup))
    )


def missing_pickup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips whose pickup time is missing, blank or unusable, all columns unchanged.
    Usable times far outside the study are not missing."""
    green = read_table(spark, data_dir, GREEN.table)
    return green.where(parse_timestamp(GREEN.time_column).isNull())


# Sizes, schemas and codes -----------------------------------------------------------------


def preview_trips(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` yellow rows ordered by every column (binary text order, NULLs
    first), so the sample is repeatable. Spark runs this as a top-k per partition, never a
    full sort."""
    yellow = read_table(spark, data_dir, YELLOW.table)
    return yellow.orderBy(*[F.col(c).asc_nulls_first() for c in yellow.columns]).limit(n)


def describe_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of every input source as read:
    table_name, position, column_name, data_type."""
    return describe_schema(spark, read_tables(spark, data_dir, ALL_SOURCES))


def count_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of each input source: table_name, row_count."""
    tables = read_tables(spark, data_dir, ALL_SOURCES)
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def distinct_licence_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence codes that occur in the ride-hail feed, exactly as written."""
    return read_table(spark, data_dir, HAIL.table).select(HAIL.code_column).distinct()


def licence_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per licence code as written, and the service each maps to (NULL when the
    study drops it): hvfhs_license_num, rows, mapped_to."""
    hail = read_table(spark, data_dir, HAIL.table)
    return (
        hail.groupBy(HAIL.code_column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(HAIL.code_column, "rows", label_column(HAIL).alias("mapped_to"))
    )


# Profiles ---------------------------------------------------------------------------------


def every_service(rows: DataFrame) -> DataFrame:
    """``rows`` with one row for each configured service: one without trips has zero counts."""
    labels = [(label,) for source in TAXI_COVID.activities for label in source.labels]
    services = rows.sparkSession.createDataFrame(labels, "economic_item string")
    counts = [name for name, kind in rows.dtypes if kind == "bigint"]
    return services.join(rows, "economic_item", "left").fillna(0, counts)


def trip_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: rows, missing_times (unusable pickups), days_covered, first_day and
    last_day of usable pickups, any year."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    rows = all_activity_rows(tables, TAXI_COVID.activities)
    return every_service(profile_days(rows, "economic_item")).withColumnRenamed("economic_item", "source")


def out_of_window_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of each service accounted for: before the window, inside, after it, or
    unusable. The four counts add up to the service's rows."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    day = F.col("day")
    w = STUDY_WINDOW
    per_day = (
        all_activity_rows(tables, TAXI_COVID.activities)
        .groupBy("economic_item", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    counts = per_day.groupBy("economic_item").agg(
        total(day <= F.lit(w.after)).alias("before_window"),
        total(w.contains(day)).alias("in_window"),
        total(day >= F.lit(w.before)).alias("after_window"),
        total(day.isNull()).alias("unusable"),
    )
    return every_service(counts)


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row of text columns: the same for rows that agree in every column, NULLs
    equal to NULLs only. The lengths come first, so that no text can pass for two."""
    lengths = [F.coalesce(F.octet_length(c), F.lit(-1)) for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *columns), 256))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per trip table: table_name, rows, distinct_rows, repeated_rows.

    Rows are grouped by ``row_digest`` instead of all their columns, so that tasks hold and
    send a few bytes for each. Partial aggregation folds copies on the map side, so even one
    row repeated across a third of the table reaches the shuffle as one row per task."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(row_digest(df.columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    return union_all(parts).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def late_filed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trips filed in a monthly file other than their pickup month:
    table_name, source_file, pickup_month, rows.

    Rows are grouped by file and by the month text of the pickup (its first seven
    characters, which for a usable pickup is exactly its yyyy-MM), counting only usable
    pickups, so each pickup is parsed once."""
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    parts = []
    for name, df in tables.items():
        source = TRIP_SOURCES[name]
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(source.file_column).alias("source_file"),
                F.substring(pickup_day_text(source.time_column), 1, 7).alias("pickup_month"),
                is_usable_pickup(source.time_column).alias("usable"),
            )
        )
    counted = (
        union_all(parts)
        .groupBy("table_name", "source_file", "pickup_month")
        .agg(F.count_if("usable").alias("rows"))
    )
    return counted.where((F.col("rows") > 0) & (F.col("pickup_month") != file_month("source_file")))


def case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case file with its parsed day and count beside the raw text."""
    cases = read_table(spark, data_dir, CASES.table)
    return cases.select(
        CASES.day_column,
        parse_month_day_year(CASES.day_column, CASES.day_pattern).alias("day"),
        parse_integer("case_count").alias("count"),
    )


def case_series_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case file rows whose day or count cannot be read, one row per problem:
    date_of_interest, problem ('bad_day' or 'bad_case_count')."""
    problems = F.array_compact(
        F.array(
            F.when(F.col("day").isNull(), F.lit("bad_day")),
            F.when(F.col("count").isNull(), F.lit("bad_case_count")),
        )
    )
    return case_rows(spark, data_dir).select(CASES.day_column, F.explode(problems).alias("problem"))


def case_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case file as a source, in one row: rows, bad_days, bad_counts, repeated_days,
    first_day, last_day (no window)."""
    per_day = case_rows(spark, data_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("count").isNull()).alias("bad")
    )
    return per_day.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("bad_days"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_counts"),
        F.count_if(F.col("day").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def check_case_day_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window days held by more than one case row (spellings of one day count as the
    same day): day, rows."""
    rows = filter_date_window(case_rows(spark, data_dir), "day", STUDY_WINDOW)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


# Quarantine -------------------------------------------------------------------------------

QUARANTINE = "quarantine"
CLEAN = "clean"


def split_by_pickup(df: DataFrame, time_column: str, path: str) -> None:
    """Write a trip table as two: ``clean`` has the rows with usable pickups, ``quarantine``
    the others with ``pickup_problem`` saying why. Each is a scan with a filter, so that no
    row is sorted or sent to another task."""
    marked = df.withColumn("pickup_problem", pickup_problem(time_column))
    marked.where(F.col("pickup_problem").isNull()).drop("pickup_problem").write.parquet(f"{path}/{CLEAN}")
    marked.where(F.col("pickup_problem").isNotNull()).write.parquet(f"{path}/{QUARANTINE}")


def pickup_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each trip feed into a clean table and a quarantine of rows with unusable
    pickups, written under ``out_dir``; return the quarantine:
    table_name, source_file, pickup_text, reason ('null', 'blank' or 'unparseable')."""
    root = (out_dir or new_run_folder(spark, "quarantine")).rstrip("/")
    tables = read_tables(spark, data_dir, TRIP_TABLES)
    parts = []
    for name, df in tables.items():
        source = TRIP_SOURCES[name]
        split_by_pickup(df, source.time_column, f"{root}/{name}")
        parts.append(
            spark.read.parquet(f"{root}/{name}/{QUARANTINE}").select(
                F.lit(name).alias("table_name"),
                F.col(source.file_column).alias("source_file"),
                F.col(source.time_column).alias("pickup_text"),
                F.col("pickup_problem").alias("reason"),
            )
        )
    return union_all(parts)

"""Data-quality checks and source profiles.

Each check returns a DataFrame of findings, so it composes with other queries and runs
distributed; only the final few summary rows ever reach the Spark driver. The load
(``daymart.plans.star_load``) runs all of them and stores nothing when any fails.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, StringType

from daymart.operators.model import TableSpec
from daymart.operators.series import union_all


def labels_frame(spark: SparkSession, labels: Sequence[str], name: str = "series") -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in labels])).alias(name))


def series_sizes(spark: SparkSession, series: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rows per labelled series, 0 for a label with no rows: series, days.

    ``series`` is the long table of ``union_series`` (label, day, count). Starting from the
    configured labels keeps an empty series visible instead of letting it vanish.
    """
    sizes = series.groupBy(F.col("label").alias("series")).agg(F.count(F.lit(1)).alias("days"))
    return (
        labels_frame(spark, labels)
        .join(sizes, on="series", how="left")
        .select("series", F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"))
    )


def check_equal_counts(sizes: DataFrame) -> DataFrame:
    """All series must have the same number of rows: series, days, equal (same on every row).

    The window spans every row of ``sizes``, which holds one row per configured series.
    """
    everything = Window.partitionBy()
    return sizes.select(
        "series",
        "days",
        (F.min("days").over(everything) == F.max("days").over(everything)).alias("equal"),
    )


def check_not_empty(sizes: DataFrame) -> DataFrame:
    """Every series must have rows: series, days, passed."""
    return sizes.select("series", "days", (F.col("days") > 0).alias("passed"))


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: the key columns and rows."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULLs per column, in one pass: column_name, null_rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows").select(
        "column_name", F.col("null_rows").cast("bigint").alias("null_rows")
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL value is absent from the parent (exact match); NULLs are
    left to the not-null check."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_foreign_keys(
    child: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per reference of ``spec``: fact_column, parent, orphan_rows."""
    rows = [
        orphan_rows(child, column, parents[table], parent_column).agg(
            F.lit(column).alias("fact_column"),
            F.lit(f"{table}.{parent_column}").alias("parent"),
            F.count(F.lit(1)).alias("orphan_rows"),
        )
        for column, table, parent_column in spec.references
    ]
    return union_all(rows)


def type_violation(column: str, declared: str):
    """Count of values of ``column`` that do not fit ``declared``. Lengths count characters."""
    c = F.col(column)
    if declared.startswith("varchar("):
        limit = int(declared[len("varchar(") : -1])
        return F.count_if(c.isNotNull() & (F.length(c.cast("string")) > limit))
    return F.count_if(c.isNotNull() & c.cast("string").try_cast(declared).isNull())


def check_column_types(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Values that do not fit their declared types: table_name, column_name, violations."""
    rows = []
    for spec in specs:
        counts = tables[spec.name].agg(
            *[type_violation(col, declared).alias(col) for col, declared in spec.declared]
        )
        rows.append(
            counts.unpivot([], [c for c, _ in spec.declared], "column_name", "violations").select(
                F.lit(spec.name).alias("table_name"),
                "column_name",
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    return union_all(rows)


SCHEMA_ROWS = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def describe_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column names and Spark types of each table, as rows: table_name, position (1-based),
    column_name, data_type. Reads schemas only, not data."""
    rows = [
        (name, position, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def profile_days(rows: DataFrame, group: str) -> DataFrame:
    """Assess sources of (group, day) rows: rows, missing_times (NULL day), days_covered,
    first_day, last_day per group. Rows are first reduced to (group, day) counts, so the
    shuffle carries one row per group and day whatever the number of trips."""
    per_day = rows.groupBy(group, "day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(group).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_times"),
        F.count("day").cast("bigint").alias("days_covered"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def summarize_checks(findings: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per check from one-row finding counts: check, findings, passed."""
    rows = [
        df.select(F.lit(name).alias("check"), F.col("findings").cast("bigint").alias("findings"))
        for name, df in findings
    ]
    return union_all(rows).select("check", "findings", (F.col("findings") == 0).alias("passed"))


def star_quality(sizes: DataFrame, star: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Every check the load runs before storing, one row each: check, findings, passed.

    equal_sizes: largest minus smallest series size; not_empty: series without rows;
    primary_key: repeated keys over all tables; not_null, foreign_key and column_types:
    NULLs, orphans and misfits in the tables that declare them.

    Each finding is one count over a union of the offending rows (or one pass of
    conditional counts), so the report needs few stages however many tables it covers.
    """
    fact_specs = [s for s in specs if s.references]

    def count_of(frames: list[DataFrame]) -> DataFrame:
        marks = union_all([df.select(F.lit(1).alias("one")) for df in frames])
        return marks.agg(F.count(F.lit(1)).alias("findings"))

    def nulls(spec: TableSpec) -> DataFrame:
        either = [F.count_if(F.col(c).isNull()) for c in spec.not_null]
        return star[spec.name].agg(sum(either[1:], either[0]).alias("n"))

    def misfits(spec: TableSpec) -> DataFrame:
        each = [type_violation(c, declared) for c, declared in spec.declared]
        return star[spec.name].agg(sum(each[1:], each[0]).alias("n"))

    def total(frames: list[DataFrame]) -> DataFrame:
        return union_all(frames).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("findings"))

    repeated = [check_primary_key(star[s.name], s.key) for s in specs]
    orphans = [
        orphan_rows(star[s.name], column, star[table], parent_column)
        for s in fact_specs
        for column, table, parent_column in s.references
    ]
    return summarize_checks(
        [
            ("equal_sizes", sizes.agg(F.coalesce(F.max("days") - F.min("days"), F.lit(0)).alias("findings"))),
            ("not_empty", sizes.agg(F.count_if(F.col("days") == 0).alias("findings"))),
            ("primary_key", count_of(repeated)),
            ("not_null", total([nulls(s) for s in fact_specs])),
            ("foreign_key", count_of(orphans)),
            ("column_types", total([misfits(s) for s in specs if s.declared])),
        ]
    )

"""The star schema: three dimensions and one fact table, their declared constraints, and
the queries that build them from the daily series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymart.operators.series import activity_event_fact


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns, key, references and declared column types.

    Parquet tables do not enforce keys, references or lengths, so the load checks them
    itself before writing (see ``daymart.operators.quality``).
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    declared: tuple[tuple[str, str], ...]  # (column, declared type) checked before storing
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def conform(self, df: DataFrame) -> DataFrame:
        """Columns in table order with the table's types; writers bind by position."""
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])


ECONOMIC_ITEM = TableSpec(
    name="economic_item",
    ddl="name string, description string",
    key=("name",),
    not_null=("name",),
    declared=(("name", "varchar(100)"),),
)
DAY_OF_INTEREST = TableSpec(
    name="day_of_interest",
    ddl="day date, comment string",
    key=("day",),
    not_null=("day",),
    declared=(("day", "date"),),
)
EVENT = TableSpec(
    name="event",
    ddl="name string, description string",
    key=("name",),
    not_null=("name",),
    declared=(("name", "varchar(100)"),),
)
FACT = TableSpec(
    name="economic_item_event_day",
    ddl=(
        "name_economic_item string, day_of_interest date, name_event string, "
        "count_economic_item bigint, count_event bigint"
    ),
    key=("name_economic_item", "day_of_interest", "name_event"),
    not_null=(
        "name_economic_item",
        "day_of_interest",
        "name_event",
        "count_economic_item",
        "count_event",
    ),
    declared=(
        ("name_economic_item", "varchar(100)"),
        ("day_of_interest", "date"),
        ("name_event", "varchar(100)"),
        ("count_economic_item", "bigint"),
        ("count_event", "bigint"),
    ),
    references=(
        ("name_economic_item", "economic_item", "name"),
        ("day_of_interest", "day_of_interest", "day"),
        ("name_event", "event", "name"),
    ),
    # The fact is restated a day at a time (late trips, revised case counts), so each day
    # is its own partition and a restatement rewrites only the days it touches.
    partition_by=("day_of_interest",),
)

STAR_TABLES: tuple[TableSpec, ...] = (ECONOMIC_ITEM, DAY_OF_INTEREST, EVENT, FACT)
DIMENSIONS: tuple[TableSpec, ...] = (ECONOMIC_ITEM, DAY_OF_INTEREST, EVENT)
SPECS = {spec.name: spec for spec in STAR_TABLES}


def label_dimension(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """One row per configured label: name, description (NULL)."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(label) for label in labels])).alias("name"),
        F.lit(None).cast("string").alias("description"),
    )


def item_dimension(spark: SparkSession, activity_labels: Sequence[str]) -> DataFrame:
    """Economic-item dimension: one row per configured activity."""
    return label_dimension(spark, activity_labels)


def event_dimension(spark: SparkSession, event_labels: Sequence[str]) -> DataFrame:
    """Event dimension: one row per configured event."""
    return label_dimension(spark, event_labels)


def day_dimension(events: DataFrame) -> DataFrame:
    """Day dimension: one row per distinct day of the windowed event series, whether or not
    any activity happened that day; a day written twice gives one row."""
    return (
        events.where(F.col("day").isNotNull())
        .select("day")
        .distinct()
        .select("day", F.lit(None).cast("string").alias("comment"))
    )


def star_tables(
    spark: SparkSession,
    activity: DataFrame,
    events: DataFrame,
    activity_labels: Sequence[str],
    event_labels: Sequence[str],
) -> dict[str, DataFrame]:
    """The four star tables from the windowed series, keyed by table name."""
    return {
        ECONOMIC_ITEM.name: item_dimension(spark, activity_labels),
        DAY_OF_INTEREST.name: day_dimension(events),
        EVENT.name: event_dimension(spark, event_labels),
        FACT.name: activity_event_fact(activity, events),
    }

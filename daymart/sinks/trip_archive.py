"""One typed table of all trips, stored by pickup day, beside the rows that couldn't be typed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.config import ActivitySource
from daymart.functions.parsing import parse_timestamp, parse_zone, timestamp_to_day
from daymart.operators.series import label_column, union_all

TRIPS = "trips"
REJECTED = "rejected"
COLUMNS = (
    "economic_item string, licence string, pickup_day date, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, "
    "pickup_zone int, dropoff_zone int, source_file string"
)


def typed_trips(log: DataFrame, source: ActivitySource, dropoff_column: str) -> DataFrame:
    """Every row of one log with a usable pickup, typed. Rows of codes that the study doesn't use
    stay, without an item; times and zones that can't be read are NULL."""
    pickup = parse_timestamp(source.time_column)
    return log.select(
        label_column(source).alias("economic_item"),
        (F.col(source.code_column) if source.code_column else F.lit(None).cast("string")).alias("licence"),
        timestamp_to_day(pickup).alias("pickup_day"),
        pickup.alias("pickup_at"),
        parse_timestamp(dropoff_column).alias("dropoff_at"),
        parse_zone("pu_location_id").alias("pickup_zone"),
        parse_zone("do_location_id").alias("dropoff_zone"),
        F.col(source.file_column).alias("source_file"),
    ).where("pickup_day is not null")


def write_trip_archive(
    tables: Mapping[str, DataFrame], sources: Mapping[ActivitySource, str], path: str
) -> None:
    """Write ``path``/trips, partitioned by pickup day, and ``path``/rejected/<table>, the rows with
    unusable pickups as they came. ``sources`` maps each log to its drop-off column.

    Rows are rebalanced by day before they are written: adaptive execution splits days that are
    larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks and puts small
    ones together, so files are of about that size at any volume and no day waits for one task.
    """
    typed = union_all([typed_trips(tables[s.table], s, dropoff) for s, dropoff in sources.items()])
    typed.hint("rebalance", F.col("pickup_day")).write.partitionBy("pickup_day").parquet(f"{path}/{TRIPS}")
    for source in sources:
        unusable = parse_timestamp(source.time_column).isNull()
        tables[source.table].where(unusable).write.parquet(f"{path}/{REJECTED}/{source.table}")


def read_trip_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived trips. A condition on ``pickup_day`` reads the files of these days alone."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return spark.read.schema(COLUMNS).parquet(f"{path}/{TRIPS}").select(*names)

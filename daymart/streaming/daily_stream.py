"""Daily trip counts kept current as trip files arrive, with Structured Streaming.

Each trip feed is a file stream over its landing folder. The rows are reduced to
(service, day) exactly as in the batch job, unioned, and counted by a stateful streaming
aggregation in update mode: every micro-batch emits only the (service, day) counts it
changed, as running totals. No watermark is set, on purpose: a trip filed months late
still updates its own day, and the state stays small because it holds one row per service
and day, not per trip.

The day-count table has a partition per service and day. A micro-batch overwrites the
partitions whose counts it changed and leaves the others alone, so the table always holds
one current row per service and day, and a batch replayed after a failure writes the same
totals again. Together with the checkpoint (source offsets plus aggregation state) this
gives exactly-once counts across stops, restarts and lost executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daymart.config import StarConfig
from daymart.operators.series import (
    activity_day_keys,
    activity_event_fact,
    count_usable_by_day,
    daily_events,
    union_all,
)

DAY_COUNTS = "economic_item string, day date, trips bigint"


def trip_file_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """A stream of the trip files that land in ``landing``: Parquet, or CSV with a header
    (every column text, named as in ``schema``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.format(file_format).load(landing)


def daily_count_stream(streams: Mapping[str, DataFrame], config: StarConfig) -> DataFrame:
    """Running trips per service and window day over the trip streams:
    economic_item, day, trips."""
    keyed = union_all([activity_day_keys(streams, s, config.window) for s in config.activities])
    return count_usable_by_day(keyed, "economic_item")


def batch_writer(table_path: str):
    """The foreachBatch function: put one micro-batch's updated totals in the place of the
    earlier ones of the same services and days."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("economic_item", "day", F.col("trips").cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("economic_item", "day")
            .parquet(table_path)
        )

    return write


def start_day_counts(
    counts: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing the running day counts to ``table_path``. With ``available_now`` the
    query consumes what has landed and stops; otherwise it runs on ``processing_time``."""
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(table_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_day_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current count of every service and day: economic_item, day, trips."""
    return spark.read.schema(DAY_COUNTS).parquet(table_path).select("economic_item", "day", "trips")


def current_fact(
    spark: SparkSession, table_path: str, tables: Mapping[str, DataFrame], config: StarConfig
) -> DataFrame:
    """The flagship fact from the current day counts and the (static) event file."""
    events = daily_events(tables, config.events, config.window)
    return activity_event_fact(current_day_counts(spark, table_path), events)

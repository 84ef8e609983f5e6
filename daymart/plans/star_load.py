"""The batch job: load, clean, combine, check and store the star schema.

    trip logs --(one scan)--> per-file daily counts --(materialized)--> windowed series
    event file ------------------------------------------------------> windowed series
                         series --> 3 dimensions + fact --> 6 checks --> store

The trip logs are read exactly once per run: their per-file daily counts are computed and
materialized, and every later step (checks, dimensions, fact, restatements) reads that
small table. If any check fails the job raises, naming the failed checks, before anything
is stored. Loads add only keys that are not stored yet, so rerunning a finished or
interrupted run is safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.config import PUBLISHED_FILES, TAXI_COVID, StarConfig
from daymart.operators import quality
from daymart.operators.model import DIMENSIONS, FACT, STAR_TABLES, star_tables
from daymart.operators.series import (
    activity_file_day_counts,
    daily_events,
    delivered_files,
    series_from_file_counts,
    union_series,
)
from daymart.plans.checks import StudyFrames
from daymart.plans.study import load_inputs
from daymart.sinks.editions import Editions
from daymart.sinks.staging import materialize, new_run_folder
from daymart.sinks.star_store import ACTIVITY_COUNTS, StarStore
from daymart.sources.csv import scan_csv_folder


class StarCheckError(RuntimeError):
    """Raised when a check fails before storing; ``failed`` names the failed checks."""

    def __init__(self, failed: list[str], report: list[tuple[str, int]]):
        self.failed = failed
        self.report = report
        details = ", ".join(f"{name} ({findings} findings)" for name, findings in report if name in failed)
        super().__init__(f"star schema checks failed: {details}; nothing was stored")


def frames_from_counts(
    spark: SparkSession, file_counts: DataFrame, tables: Mapping[str, DataFrame], config: StarConfig
) -> StudyFrames:
    """Series, sizes and star tables from stored per-file counts and the event file."""
    activity = series_from_file_counts(file_counts, config.window)
    events = daily_events(tables, config.events, config.window)
    series = union_series(activity, events)
    sizes = quality.series_sizes(spark, series, config.activity_labels + config.event_labels)
    star = star_tables(spark, activity, events, config.activity_labels, config.event_labels)
    return StudyFrames(activity, events, series, sizes, star)


def run_checks(frames: StudyFrames) -> list[tuple[str, int]]:
    """Run all checks and raise ``StarCheckError`` if any fails. Returns (check, findings)."""
    rows = quality.star_quality(frames.sizes, frames.star, STAR_TABLES).collect()  # six rows
    report = [(r["check"], int(r["findings"])) for r in rows]
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise StarCheckError(failed, report)
    return report


def store_star(store: StarStore, frames: StudyFrames) -> None:
    """Dimensions first, fact last, each adding only keys not stored yet."""
    store.create_tables()
    for spec in DIMENSIONS:
        store.load_new_keys(spec.name, frames.star[spec.name])
    store.load_new_keys(FACT.name, frames.star[FACT.name])


def load_star(
    spark: SparkSession, tables: Mapping[str, DataFrame], config: StarConfig, store: StarStore
) -> DataFrame:
    """Run the whole job into ``store`` and return the stored fact table.

    The per-file activity counts are stored beside the star (new keys only), then the
    checks run on the series derived from them; nothing is written to the star tables
    unless every check passes.
    """
    file_counts = materialize(activity_file_day_counts(tables, config.activities))
    frames = frames_from_counts(spark, file_counts, tables, config)
    run_checks(frames)
    store.create_tables([ACTIVITY_COUNTS.name])
    store.load_new_keys(ACTIVITY_COUNTS.name, file_counts.withColumn("delivery", F.lit(0)))
    store_star(store, frames)
    return store.read(FACT.name)


@dataclass(frozen=True)
class Delivery:
    """Newly delivered files: their names, their counts, and all counts with theirs in place of
    what they counted before."""

    files: DataFrame
    fresh: DataFrame
    counts: DataFrame


def receive(
    stored: DataFrame, new_files: Mapping[str, DataFrame], config: StarConfig, empty_files: Sequence[str] = ()
) -> Delivery:
    """Count newly delivered files and put them in place of their earlier deliveries. File names
    come from all rows, usable or not; ``empty_files`` names those that have none at all."""
    files = delivered_files(new_files, config.activities)
    if empty_files:
        files = files.union(stored.sparkSession.createDataFrame([(f,) for f in empty_files], "source_file string"))
    files = materialize(files.distinct())
    fresh = materialize(activity_file_day_counts(new_files, config.activities))
    return Delivery(files, fresh, stored.join(files, "source_file", "left_anti").unionByName(fresh))


def restate_star(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: StarConfig,
    store: StarStore,
    new_files: Mapping[str, DataFrame] | None = None,
    empty_files: Sequence[str] = (),
) -> DataFrame:
    """Bring a stored star up to date in place and return its fact table.

    ``new_files`` holds trip rows of newly arrived files only; their per-file counts are
    added to the stored counts, so old files are not read again. A file delivered again
    replaces its own earlier counts, even if no usable trip is left in it; name files without any
    row in ``empty_files``. Nothing is stored, the counts included, unless every
    check passes on stored and new counts together. ``tables`` must hold the
    event file, possibly revised. The fact is recomputed from the stored counts (a small
    table) and only day partitions whose rows change are rewritten: days touched by late
    rows, days with revised event counts, and days new to the window. New days are added
    to the day dimension first. A day that drops out of a revised event file loses its fact
    rows.

    A run that stops midway is mended by running it again. Until then readers may find some days
    restated and others not; where that matters, use ``publish_star``.
    """
    counts = store.activity_counts()
    delivery = receive(counts, new_files, config, empty_files) if new_files else None
    frames = frames_from_counts(spark, materialize(delivery.counts) if delivery else counts, tables, config)
    run_checks(frames)
    if delivery:
        store.add_delivery(delivery.fresh, delivery.files)
    for spec in DIMENSIONS:
        store.load_new_keys(spec.name, frames.star[spec.name])
    fact = materialize(frames.star[FACT.name])
    store.replace_days(fact, store.changed_days(fact))
    return store.read(FACT.name)


def publish_star(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: StarConfig,
    editions: Editions,
    new_files: Mapping[str, DataFrame] | None = None,
    empty_files: Sequence[str] = (),
) -> DataFrame:
    """Store a new edition of the star, publish it once it is whole, and return its fact table.

    With ``new_files`` the counts of the published edition are carried over and only these files
    are read, as in ``restate_star``; otherwise all logs in ``tables`` are. Dimension rows of the
    published edition stay, with their notes. If a check fails the run raises; then, or if it stops
    at any point, readers keep the edition published before, and another run starts afresh.
    """
    current = editions.current()
    if new_files:
        stored = (current or editions.draft()).activity_counts()
        counts = materialize(receive(stored, new_files, config, empty_files).counts)
    else:
        counts = materialize(activity_file_day_counts(tables, config.activities))
    frames = frames_from_counts(spark, counts, tables, config)
    run_checks(frames)
    draft = editions.draft()
    draft.create_tables([ACTIVITY_COUNTS.name, *(s.name for s in STAR_TABLES)])
    draft.load_new_keys(ACTIVITY_COUNTS.name, counts.withColumn("delivery", F.lit(0)))
    if current:
        for spec in DIMENSIONS:
            draft.load_new_keys(spec.name, current.read(spec.name))
    store_star(draft, frames)
    editions.publish(draft)
    return draft.read(FACT.name)


def default_store(spark: SparkSession, store_dir: str | None, purpose: str) -> StarStore:
    return StarStore(spark, store_dir or new_run_folder(spark, purpose))


def taxi_covid_star_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole batch job: the four services' daily trips beside daily case counts,
    checked and stored as a star schema; returns the stored fact rows. Without
    ``store_dir`` the star goes to a fresh folder under the session's shared scratch root."""
    store = default_store(spark, store_dir, "star")
    return load_star(spark, load_inputs(spark, data_dir), TAXI_COVID, store)


def taxi_covid_csv_load(spark: SparkSession, csv_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole job on a folder of CSV files, named as published: monthly trip files of any layout
    and the daily case file. Returns the stored fact rows. Raises if a feed has no file or a file
    lacks a needed column; nothing is stored then, nor if a check fails."""
    tables = scan_csv_folder(spark, csv_dir, PUBLISHED_FILES, TAXI_COVID.needed_columns)
    return load_star(spark, tables, TAXI_COVID, default_store(spark, store_dir, "star"))


def taxi_covid_star_reload(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The job run twice into the same store: the second run adds nothing and succeeds.
    Returns the stored fact table after both runs."""
    store = default_store(spark, store_dir, "star")
    tables = load_inputs(spark, data_dir)
    load_star(spark, tables, TAXI_COVID, store)
    return load_star(spark, tables, TAXI_COVID, store)


def dashboard_view(store: StarStore) -> DataFrame:
    """Stored fact rows with their dimension notes, joined by exact key; a fact row whose
    key is missing from a dimension still appears, with a NULL note. The dimensions are
    sized by configuration and days, so adaptive execution broadcasts them."""
    items = store.read("economic_item").select(
        F.col("name").alias("name_economic_item"), F.col("description").alias("item_description")
    )
    days = store.read("day_of_interest").select(
        F.col("day").alias("day_of_interest"), F.col("comment").alias("day_comment")
    )
    events = store.read("event").select(
        F.col("name").alias("name_event"), F.col("description").alias("event_description")
    )
    return (
        store.read(FACT.name)
        .join(items, "name_economic_item", "left")
        .join(days, "day_of_interest", "left")
        .join(events, "name_event", "left")
        .select(*FACT.columns, "item_description", "day_comment", "event_description")
    )


def fact_dashboard_view(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the star, then read it back as one denormalised table for the dashboard."""
    store = default_store(spark, store_dir, "star")
    load_star(spark, load_inputs(spark, data_dir), TAXI_COVID, store)
    return dashboard_view(store)

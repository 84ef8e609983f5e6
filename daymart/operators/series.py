"""Daily series: activity logs counted per day, the daily event file typed and labelled,
and the inner join that lines them up.

Scale notes. The logs are the only large inputs. Each is read once, only the time (and
licence) column is projected, and rows are reduced to (activity, day) before the single
shuffle; partial aggregation on the map side means every task sends at most one row per
activity and day, so the shuffle stays tiny and no hot key (one busy base, one licence
holding a third of all trips) can skew it. Everything after that aggregation is sized by
days x activities, not by trips.

The daily counts group rows by the day text of each pickup (its first ten characters)
and count only the usable pickups in each group. The window is a text comparison on
that key, so rows outside it are dropped before any parse, and the parse runs once per
remaining row, inside the aggregation, where the optimizer cannot copy it into a filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymart.config import ActivitySource, DateWindow, EventSource, StarConfig
from daymart.functions.parsing import (
    is_usable_pickup,
    parse_integer,
    parse_month_day_year,
    pickup_day,
    pickup_day_text,
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack any number of tables by column name, keeping duplicates (UNION ALL)."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(DataFrame.unionByName, frames)


def label_column(source: ActivitySource) -> Column:
    """The activity label of each row: a constant, or the code mapped to its label."""
    if source.label is not None:
        return F.lit(source.label)
    pairs = [F.lit(x) for code, label in source.code_labels for x in (code, label)]
    return F.create_map(*pairs)[F.col(source.code_column)]


def activity_rows(
    tables: Mapping[str, DataFrame],
    source: ActivitySource,
    *,
    keep_file: bool = False,
) -> DataFrame:
    """One row per log row that belongs to a configured activity: economic_item and day
    (NULL for an unusable time). Rows of unlisted codes are dropped; the code filter is
    an exact, case-sensitive match and reaches the Parquet scan as a pushed filter."""
    df = tables[source.table]
    if source.code_labels:
        df = df.where(F.col(source.code_column).isin([code for code, _ in source.code_labels]))
    cols = [
        label_column(source).alias("economic_item"),
        pickup_day(F.col(source.time_column)).alias("day"),
    ]
    if keep_file:
        file_col = (
            F.col(source.file_column) if source.file_column else F.col("_metadata.file_path")
        )
        cols.append(file_col.alias("source_file"))
    return df.select(*cols)


def all_activity_rows(
    tables: Mapping[str, DataFrame], activities: Sequence[ActivitySource], *, keep_file: bool = False
) -> DataFrame:
    return union_all([activity_rows(tables, s, keep_file=keep_file) for s in activities])


def activity_day_keys(
    tables: Mapping[str, DataFrame],
    source: ActivitySource,
    window: DateWindow | None,
    *,
    keep_file: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per log row of a configured activity, ready for counting: economic_item,
    day_text (the pickup's day text), usable (whether the pickup is usable), source_file
    when ``keep_file``, and any ``extra`` log columns as they are. With a window, rows
    whose day text falls outside it are dropped before the pickup is parsed."""
    df = tables[source.table]
    if source.code_labels:
        df = df.where(F.col(source.code_column).isin([code for code, _ in source.code_labels]))
    key = pickup_day_text(F.col(source.time_column))
    if window is not None:
        raw = F.col(source.time_column)
        df = df.where(window.may_contain_raw_text(raw)).where(window.contains_day_text(key))
    cols = [
        label_column(source).alias("economic_item"),
        key.alias("day_text"),
        is_usable_pickup(F.col(source.time_column)).alias("usable"),
    ]
    if keep_file:
        file_col = (
            F.col(source.file_column) if source.file_column else F.col("_metadata.file_path")
        )
        cols.append(file_col.alias("source_file"))
    cols.extend(F.col(c) for c in extra)
    return df.select(*cols)


def count_usable_by_day(keyed: DataFrame, *groups: str) -> DataFrame:
    """Usable pickups per ``groups`` and day: *groups, day, trips. Groups holding no
    usable pickup (junk that shares a day text) are dropped; days without trips give no
    row. ``try_cast`` keeps the day conversion safe wherever the optimizer evaluates it."""
    counted = keyed.groupBy(*groups, "day_text").agg(F.count_if("usable").alias("trips"))
    return counted.where(F.col("trips") > 0).select(
        *groups, F.col("day_text").try_cast("date").alias("day"), "trips"
    )


def filter_date_window(df: DataFrame, column: str, window: DateWindow) -> DataFrame:
    """Rows whose day lies strictly between the window's bounds; NULL days are dropped."""
    return df.where(window.contains(F.col(column)))


def count_by_day(df: DataFrame, day: str | Column, name: str = "day") -> DataFrame:
    """Rows per day, duplicates included; NULL days form one group."""
    day_col = F.col(day) if isinstance(day, str) else day
    return df.groupBy(day_col.alias(name)).agg(F.count(F.lit(1)).alias("trips"))


def count_by_category_day(tables: Mapping[str, DataFrame], source: ActivitySource) -> DataFrame:
    """Split one shared log into labelled daily series in a single scan:
    economic_item, day (NULL for unusable times), trips."""
    return (
        activity_rows(tables, source)
        .groupBy("economic_item", "day")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_activity(
    tables: Mapping[str, DataFrame],
    activities: Sequence[ActivitySource],
    window: DateWindow | None,
) -> DataFrame:
    """The labelled daily series of every configured activity: economic_item, day, trips.

    Days without trips give no row. All logs are unioned before the one aggregation, so
    the plan has a single shuffle however many logs there are.
    """
    keyed = union_all([activity_day_keys(tables, s, window) for s in activities])
    return count_usable_by_day(keyed, "economic_item")


def activity_file_day_counts(
    tables: Mapping[str, DataFrame], activities: Sequence[ActivitySource]
) -> DataFrame:
    """Trips per source file, activity and usable day, over all days:
    source_file, economic_item, day, trips.

    This is the small partial aggregate that incremental loads keep: summing it over files
    gives the daily series, and a new month only adds its own files' rows.
    """
    keyed = union_all([activity_day_keys(tables, s, None, keep_file=True) for s in activities])
    return count_usable_by_day(keyed, "source_file", "economic_item")


def delivered_files(tables: Mapping[str, DataFrame], activities: Sequence[ActivitySource]) -> DataFrame:
    """The names of all files that have a row, usable or not: source_file. Reads no other column."""
    names = [
        tables[s.table].select((F.col(s.file_column) if s.file_column else F.col("_metadata.file_path")).alias("source_file"))
        for s in activities
    ]
    return union_all(names).where("source_file is not null").distinct()


def series_from_file_counts(file_counts: DataFrame, window: DateWindow) -> DataFrame:
    """Sum per-file counts into the windowed daily series: economic_item, day, trips."""
    return (
        filter_date_window(file_counts, "day", window)
        .groupBy("economic_item", "day")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


def event_rows(tables: Mapping[str, DataFrame], source: EventSource) -> DataFrame:
    """The daily event file typed and labelled, one row per file row and event:
    event, day (NULL when unreadable), count (int, NULL when unreadable).

    Several count columns become several events in one scan (a generator, not a union).
    """
    df = tables[source.table]
    day = parse_month_day_year(F.col(source.day_column), source.day_pattern).alias("day")
    if len(source.counts) == 1:
        label, column = source.counts[0]
        return df.select(F.lit(label).alias("event"), day, parse_integer(F.col(column)).alias("count"))
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias("event"), parse_integer(F.col(column)).alias("count"))
            for label, column in source.counts
        ]
    )
    return df.select(day, F.inline(pairs)).select("event", "day", "count")


def daily_events(
    tables: Mapping[str, DataFrame], events: Sequence[EventSource], window: DateWindow | None
) -> DataFrame:
    """Every configured event series, typed and windowed; not aggregated, so a day written
    twice gives two rows: event, day, count."""
    rows = union_all([event_rows(tables, e) for e in events])
    return filter_date_window(rows, "day", window) if window else rows


def union_series(activity: DataFrame, events: DataFrame) -> DataFrame:
    """Activity and event series stacked into one long table: label, day, count."""
    return union_all(
        [
            activity.select(
                F.col("economic_item").alias("label"), "day", F.col("trips").cast("bigint").alias("count")
            ),
            events.select(F.col("event").alias("label"), "day", F.col("count").cast("bigint").alias("count")),
        ]
    )


def join_on_day(activity: DataFrame, events: DataFrame) -> DataFrame:
    """Inner equi-join on the day. Unmatched days on either side are lost, NULL days never
    match. Both sides are sized by days, not trips. No side is forced into a broadcast:
    Spark broadcasts a side whose estimated size, or under adaptive execution its measured
    size, is below ``spark.sql.autoBroadcastJoinThreshold``, and sort-merges otherwise."""
    return activity.join(events, on="day", how="inner")


def activity_event_fact(activity: DataFrame, events: DataFrame) -> DataFrame:
    """Fact rows: one per activity, day and event with both counts (the flagship shape)."""
    return join_on_day(activity, events).select(
        F.col("economic_item").alias("name_economic_item"),
        F.col("day").alias("day_of_interest"),
        F.col("event").alias("name_event"),
        F.col("trips").cast("bigint").alias("count_economic_item"),
        F.col("count").cast("bigint").alias("count_event"),
    )


def study_series(tables: Mapping[str, DataFrame], config: StarConfig) -> tuple[DataFrame, DataFrame]:
    """The windowed activity and event series of a configuration."""
    return (
        daily_activity(tables, config.activities, config.window),
        daily_events(tables, config.events, config.window),
    )

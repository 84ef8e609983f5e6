"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """The median of ``value`` per group, NULLs left out: *groups, rows, median.

    Equal values are counted first, on the map side already, so a group is as large as its number
    of different values, however many rows it has. The middle is where the running total of these
    counts reaches half; with an even number of rows it is the mean of the two middle values.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*groups)
    upto = F.sum("n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.select(*groups, value, "n", upto.alias("upto"), F.sum("n").over(group).alias("total"))
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = placed.where((F.col("upto") >= lower) & (F.col("upto") - F.col("n") < upper))
    return middle.groupBy(*groups).agg(
        F.max("total").cast("bigint").alias("rows"),
        ((F.min(value) + F.max(value)) / 2).alias("median"),
    )

"""Every trip count that was ever published, with the months in which it was the current one.

Trips filed late change counts of days that were published before. Each delivery adds a row for
every service and day whose count it changes, and stored rows are never rewritten: until when a
count was valid follows from the row that came after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROWS = "economic_item string, day date, trips bigint, valid_from string"


class CountHistory:
    """The history stored as Parquet at ``path`` (any Hadoop URI). One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(_ROWS).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _ROWS)

    def read(self) -> DataFrame:
        """economic_item, day, trips, valid_from and valid_to, which is NULL for current counts."""
        later = Window.partitionBy("economic_item", "day").orderBy("valid_from")
        return self._rows().withColumn("valid_to", F.lead("valid_from").over(later))

    def add(self, delivered: DataFrame, month: str) -> None:
        """Add a delivery's own trips (economic_item, day, trips) to the current counts. Deliveries come
        in the order of their months; one that is already in the history changes nothing, so a
        stopped run can be repeated. A delivery's rows, one for each service and day at most, go into one
        file, which appears whole or not at all."""
        last = self._rows().agg(F.max("valid_from")).first()[0]
        if last is not None and month <= last:
            return
        current = self.read().where("valid_to is null").select("economic_item", "day", F.col("trips").alias("before"))
        changed = delivered.where("trips > 0").join(current, ["economic_item", "day"], "left")
        total = (F.col("trips") + F.coalesce("before", F.lit(0))).cast("bigint")
        changed.select("economic_item", "day", total.alias("trips"), F.lit(month).alias("valid_from")).coalesce(1).write.mode("append").parquet(self.path)

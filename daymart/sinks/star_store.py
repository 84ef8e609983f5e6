"""The star schema stored as Parquet tables under one location (any Hadoop URI).

Stored rows are never rewritten by a load: loads add only keys the table does not hold
yet, so a second run, or a run restarted after a failure, adds nothing twice. Restating
counts (late trips, a revised event file) rewrites whole day partitions of the fact
table, and only the days whose rows change.

Writes go through Spark's file commit protocol, so a failed write job leaves no partial
files behind, and the dimensions are always written before the fact so that no stored
fact row ever lacks its dimension rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.operators.model import FACT, SPECS, STAR_TABLES, TableSpec
from daymart.operators.quality import describe_schema
from daymart.sinks.staging import materialize

# Per-file daily activity counts kept beside the star, so that a refresh adds the counts of
# new files without reading old ones again. A file can be delivered several times; only its
# last delivery counts. A delivery without usable rows still has a row, without item and day.
ACTIVITY_COUNTS = TableSpec(
    name="activity_file_day",
    ddl="source_file string, economic_item string, day date, trips bigint, delivery int",
    key=("source_file", "economic_item", "day"),
    not_null=("trips", "delivery"),
    declared=(),
)


class StarStore:
    """Four star tables (plus the activity counts) as Parquet folders under ``location``."""

    def __init__(self, spark: SparkSession, location: str, specs: Sequence[TableSpec] = STAR_TABLES):
        self.spark = spark
        self.location = location.rstrip("/")
        self.specs = {s.name: s for s in (*specs, ACTIVITY_COUNTS)}

    def spec(self, name: str) -> TableSpec:
        return self.specs[name]

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create_tables(self, names: Iterable[str] | None = None) -> None:
        """Create the tables unless they exist; existing tables and rows stay as they are
        (an empty write in ``ignore`` mode is CREATE TABLE IF NOT EXISTS for a path)."""
        for name in names or [s.name for s in STAR_TABLES]:
            spec = self.spec(name)
            empty = self.spark.createDataFrame([], spec.schema)
            empty.write.mode("ignore").partitionBy(*spec.partition_by).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """A stored table, columns in table order. One that was never written has no rows."""
        spec = self.spec(name)
        try:
            return spec.conform(self.spark.read.schema(spec.schema).parquet(self.path(name)))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], spec.schema)

    def describe(self, names: Iterable[str] | None = None) -> DataFrame:
        """table_name, position, column_name, data_type of the stored tables."""
        names = list(names or [s.name for s in STAR_TABLES])
        return describe_schema(self.spark, {n: self.read(n) for n in names})

    def _append(self, name: str, rows: DataFrame) -> None:
        spec = self.spec(name)
        spec.conform(rows).write.mode("append").partitionBy(*spec.partition_by).parquet(self.path(name))

    def load_new_keys(self, name: str, rows: DataFrame) -> None:
        """Append the rows whose key the stored table does not hold yet; stored rows are
        never rewritten or removed. Key comparison is exact.

        Reading the stored keys and appending to the same folder is one job: the stored
        files are listed when the read is planned, and appended files appear only when
        the write commits.
        """
        spec = self.spec(name)
        stored_keys = self.read(name).select(*spec.key).distinct()
        fresh = spec.conform(rows).join(stored_keys, on=list(spec.key), how="left_anti")
        self._append(name, fresh)

    def activity_counts(self) -> DataFrame:
        """The counts of each file's last delivery: source_file, economic_item, day, trips."""
        last = F.max("delivery").over(Window.partitionBy("source_file"))
        rows = self.read(ACTIVITY_COUNTS.name).withColumn("last", last)
        return rows.where("delivery = last and trips > 0").drop("delivery", "last")

    def add_delivery(self, counts: DataFrame, files: DataFrame) -> None:
        """Store the ``counts`` of newly delivered ``files`` (one column, ``source_file``), which
        replace what these files counted before. They are few rows, one for each file, item and
        day, and go into one data file: it appears whole or, if the write is stopped, not at all."""
        spec = self.spec(ACTIVITY_COUNTS.name)
        number = (self.read(spec.name).agg(F.max("delivery")).first()[0] or 0) + 1
        empty = files.select("source_file", *(F.lit(None).alias(c) for c in ("economic_item", "day")), F.lit(0).alias("trips"))
        self._append(spec.name, counts.unionByName(empty).withColumn("delivery", F.lit(number)).coalesce(1))

    def replace_days(self, rows: DataFrame, days: DataFrame, name: str = FACT.name) -> None:
        """Rewrite the day partitions listed in ``days`` (one column ``day``) so that they hold
        exactly the ``rows`` of those days; other days stay untouched. Uses dynamic partition
        overwrite, which swaps in each day's files only when the write job commits. A day
        without rows is overwritten by an empty file."""
        spec = self.spec(name)
        (day_column,) = spec.partition_by
        chosen = days.select(F.col("day").alias(day_column)).distinct()
        replacement = materialize(spec.conform(rows).join(chosen, on=day_column, how="left_semi"))
        emptied = chosen.where(F.col(day_column).isNotNull()).join(replacement, day_column, "left_anti").collect()
        (
            replacement.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_column)
            .parquet(self.path(name))
        )
        none = replacement.drop(day_column).limit(0)
        for (day,) in emptied:
            none.write.mode("overwrite").parquet(f"{self.path(name)}/{day_column}={day.isoformat()}")

    def merge_days(self, rows: DataFrame, days: DataFrame, name: str = FACT.name) -> None:
        """Upsert for the given days: keys in ``rows`` take the new values, new keys are
        added, stored keys of those days that ``rows`` lacks are kept. Days not listed are
        untouched."""
        spec = self.spec(name)
        (day_column,) = spec.partition_by
        chosen = days.select(F.col("day").alias(day_column)).distinct()
        new = materialize(spec.conform(rows).join(chosen, on=day_column, how="left_semi"))
        kept = (
            self.read(name)
            .join(chosen, on=day_column, how="left_semi")
            .join(new.select(*spec.key), on=list(spec.key), how="left_anti")
        )
        self.replace_days(spec.conform(new).unionByName(spec.conform(kept)), days, name)

    def changed_days(self, rows: DataFrame, name: str = FACT.name) -> DataFrame:
        """Days whose stored rows differ from ``rows``: a key on one side only, or different
        values under the same key. One column, ``day``."""
        spec = self.spec(name)
        (day_column,) = spec.partition_by
        values = [c for c in spec.columns if c not in spec.key]
        stored = self.read(name).select(*spec.key, *[F.col(v).alias(f"stored_{v}") for v in values])
        fresh = spec.conform(rows).select(*spec.key, *[F.col(v).alias(f"new_{v}") for v in values])
        both = stored.join(fresh, on=list(spec.key), how="full_outer")
        differs = [~F.col(f"stored_{v}").eqNullSafe(F.col(f"new_{v}")) for v in values]
        condition = differs[0]
        for d in differs[1:]:
            condition = condition | d
        return both.where(condition).select(F.col(day_column).alias("day")).distinct()


def open_store(spark: SparkSession, location: str) -> StarStore:
    """A star store at ``location`` with its tables created if missing."""
    store = StarStore(spark, location)
    store.create_tables([*SPECS, ACTIVITY_COUNTS.name])
    return store

"""Whole editions of the star schema, published one after the other.

Each edition is a star store in a folder of its own, and a small table lists those that were
published. Readers take the last one. It is listed only after all its tables are stored, so a
refresh that stops anywhere leaves readers with the edition before, and no reader meets tables
of two editions. Earlier editions stay until whoever runs the lake removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from daymart.sinks.star_store import StarStore

_PUBLISHED = "number int, folder string"


class Editions:
    """The editions under ``location`` (any Hadoop URI). One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _last(self) -> tuple[int, str | None]:
        try:
            listed = self.spark.read.schema(_PUBLISHED).parquet(f"{self.location}/published")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        row = listed.orderBy(listed["number"].desc()).first()
        return (row["number"], row["folder"]) if row else (0, None)

    def current(self) -> StarStore | None:
        """The edition published last, or None before the first."""
        _, folder = self._last()
        return StarStore(self.spark, f"{self.location}/{folder}") if folder else None

    def draft(self) -> StarStore:
        """A new edition that readers don't see until it is published."""
        return StarStore(self.spark, f"{self.location}/edition-{uuid.uuid4().hex}")

    def publish(self, draft: StarStore) -> None:
        """Show readers a finished draft. This writes a single one-row file, so it happens or it doesn't."""
        number, _ = self._last()
        row = self.spark.createDataFrame([(number + 1, draft.location.rsplit("/", 1)[1])], _PUBLISHED)
        row.coalesce(1).write.mode("append").parquet(f"{self.location}/published")

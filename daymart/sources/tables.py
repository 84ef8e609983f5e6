"""Reading the input tables.

The job reads each input by name from one folder of Parquet tables (``<folder>/<name>.parquet``).
Parquet keeps the columns as the raw feeds give them (all text), and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several input tables by name, as a name-to-DataFrame mapping that jobs take."""
    return {name: read_table(spark, data_dir, name) for name in names}

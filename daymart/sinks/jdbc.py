"""Delivering the star schema to a relational database through Spark's JDBC writer.

Dimensions are written before the fact table. Each table is created by the writer with
the declared column types (names as VARCHAR(100)); rows are sent in batches by every
partition in parallel. The load's own checks have already enforced keys, NULLs and
references, because Spark's writer cannot declare key constraints.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from daymart.operators.model import STAR_TABLES, TableSpec


def column_types(spec: TableSpec) -> str:
    """The ``createTableColumnTypes`` option: declared VARCHAR lengths, where Spark's
    default mapping (unbounded text) differs from the table's declaration."""
    declared = dict(spec.declared)
    return ", ".join(
        f"{column} {declared[column].upper()}"
        for column in spec.columns
        if declared.get(column, "").startswith("varchar")
    )


def export_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10000,
) -> None:
    """Write the four star tables to the database at ``url``, dimensions first."""
    for spec in STAR_TABLES:
        writer = spec.conform(tables[spec.name]).write.option("batchsize", batch_size)
        types = column_types(spec)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(url, spec.name, mode=mode, properties=dict(properties or {}))

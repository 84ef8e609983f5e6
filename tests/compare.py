"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("yellow_trips", "green_trips", "hail_trips", "case_days")


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in records)


# DuckDB type names as Spark's short names, for comparing result schemas.
SPARK_TYPE_OF = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DATE": "date",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    cursor = connect(data_dir).execute(sql)
    names = [d[0] for d in cursor.description]
    return names, rows_of(cursor.fetchall())


def duckdb_types(sql: str, data_dir: str) -> list[str]:
    return [SPARK_TYPE_OF.get(str(t), str(t).lower()) for t in connect(data_dir).sql(sql).types]


def spark_result(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def assert_same(df, sql: str, data_dir: str) -> None:
    assert [f.dataType.simpleString() for f in df.schema.fields] == duckdb_types(sql, data_dir)
    spark_cols, spark_rows = spark_result(df)
    duck_cols, duck_rows = duckdb_result(sql, data_dir)
    assert spark_cols == duck_cols
    missing = duck_rows - spark_rows
    extra = spark_rows - duck_rows
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

"""Counts over a whole table in a fixed number of cells, for hashed features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymart.llm.words import slices

_PART = 1 << 12


def count_cells(texts: DataFrame, size: int, find: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often each of ``size`` cells occurs in ``find(batch)`` over all rows of ``texts``,
    which has a column ``text``. Tasks send sums, so what reaches the driver is 8 bytes a
    cell however large the table is."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(find(batch), minlength=size)
        parts = [(i, total[i : i + _PART]) for i in range(0, size, _PART)]
        parts = [(i, x.tobytes()) for i, x in parts if x.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int64()), pa.array([x for _, x in parts], pa.binary())], ["part", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in parts["counts"])
        return pd.DataFrame({"part": parts["part"][:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    out = np.zeros(size, np.int64)
    for part, counts in texts.mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).collect():
        out[part : part + _PART] = np.frombuffer(counts, np.int64)
    return out


def flag_cells(keys: DataFrame, size: int) -> np.ndarray:
    """Which of ``size`` cells the long column ``key`` falls into. A scan can drop nearly all
    rows that have none of the keys by this, before the exact join; it takes a byte a cell."""
    out = np.zeros(size, bool)
    cells = keys.select(F.pmod("key", F.lit(size)).cast("int").alias("cell")).where("cell is not null").distinct()
    out[np.array(cells.toArrow()["cell"], np.int64)] = True
    return out


def flagged(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return flags[keys.view(np.int64) % len(flags)]

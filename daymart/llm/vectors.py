"""Embedding vectors as whole numbers, so that sums, products and ties are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a task compares at once.
ROWS = 2048


def whole_vectors(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """Replace each component x by floor(scale * x), leaving out rows that can't be used.

    Those are null vectors, vectors with a null or non-finite component, and vectors so long
    that 64 bits can't hold exact products (for 64 components, at 2**27 or more after scaling).
    """
    size = F.greatest(F.size(column), F.lit(1))

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < F.sqrt(F.lit(2.0**60) / size))

    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(F.col(column).isNotNull() & F.forall(column, usable)).withColumn(column, whole)


def matrix(lists: pa.Array, kind: type = np.int64) -> np.ndarray:
    """A column of equally long lists as a matrix with a row for each."""
    return np.asarray(lists.flatten()).astype(kind).reshape(len(lists), -1)


def chunks(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``rows`` rows."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)

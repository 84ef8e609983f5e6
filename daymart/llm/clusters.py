"""Cluster vectors around centroids, comparing centroids in pairs by the plane between them."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.vectors import chunks, matrix, whole_vectors
from daymart.sinks.staging import materialize

_RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass
class Bisectors:
    """For centroids i < j, a vector x is nearer to j just when normals[i, j] . x > thresholds[i, j]."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        lengths = (centroids**2).sum(1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), lengths[None] - lengths[:, None])

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row. Each one in turn challenges the winner so far, which
        keeps its place unless the challenger is strictly nearer; so ties go to the smaller number."""
        winner = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", x, self.normals[winner, rival])
            winner[side > self.thresholds[winner, rival]] = rival
        return winner


def _move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays.
    A task sends one row of sums for each cluster, so that no cluster's vectors meet anywhere."""
    dimensions = centroids.shape[1]

    def add_up(batches):
        planes = Bisectors.between(centroids)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in chunks(batches):
            x = matrix(batch.column("vector"))
            cluster = planes.nearest(x)
            order = np.argsort(cluster, kind="stable")
            present, first, n = np.unique(cluster[order], return_index=True, return_counts=True)
            total[present] += np.add.reduceat(x[order], first)
            count[present] += n
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, total array<long>")
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(dimensions)]
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("total")).collect():
        moved[row["cluster"]] = [int(t) // row["n"] for t in row["total"]]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, dimensions: int = 64, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Cluster by rounds of assigning vectors to the nearest centroid and moving centroids to means.

    Components become whole numbers, floor(``scale`` * x), and all arithmetic is exact. The first
    centroids are the vectors whose ids hash lowest with ``seed``. Returns the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all; null beyond 64 bits) and ``centroid_sha256``.

    Vectors of other than ``dimensions`` components and those that `whole_vectors` leaves out are
    not returned. With fewer vectors than ``clusters`` each starts a cluster. Repeated rows all
    count; equal vectors share a cluster. Ids may be null, but such rows don't start a cluster
    while others are left. The input is read once a round, so pass a stored table.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.size("vector") == dimensions), "vector", scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    kind = dict(rows.dtypes)["id"]
    if not first:
        return spark.createDataFrame([], f"id {kind}, {_RESULT}").withColumnRenamed("id", id_col)
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _move(rows, centroids)

    def assign(batches):
        planes = Bisectors.between(centroids)
        for batch in chunks(batches):
            x = matrix(batch.column("vector"))
            cluster = planes.nearest(x)
            distance = ((x - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = materialize(rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fits = {c: int(s) if s < 2**63 else None for c, s in [*sums.items(), (None, sum(sums.values()))]}
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    known = [(c, fits[c], fits[None], hashlib.sha256(texts[c].encode()).hexdigest()) for c in sums]
    # One row for each cluster, at most ``clusters``.
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (
        assigned.join(F.broadcast(about), "cluster")
        .select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
        .withColumnRenamed("id", id_col)
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table in 40 clusters after 5 rounds."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), clusters=40, rounds=5, seed=2)

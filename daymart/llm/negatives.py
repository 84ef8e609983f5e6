"""Hard negatives for contrastive training: rows of another label that score nearly as high as a
positive, found among all rows with the help of angles to a few reference directions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.llm.vectors import chunks, matrix, whole_vectors
from daymart.sinks.staging import materialize, new_run_folder

#: Directions to which every vector's angle is stored.
REFERENCES = 8
#: Anchors searched for in one pass over the table, which bounds what is broadcast.
ANCHORS = 1 << 14
#: Anchors compared at once with a chunk of rows.
_TILE = 256
#: Error allowed in the cosine of a stored angle; the arc cosine loses half its digits near 1.
_SLACK = 1e-6
_LIMIT = 2**62
_FOUND = "anchor long, window int, score long, id long"


@dataclass
class Rows:
    """Vectors as whole numbers, with their lengths and their angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Rows:
        columns = {n: c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for n, c in zip(batch.schema.names, batch.columns, strict=True)}
        return cls(
            np.asarray(columns["id"]), np.asarray(columns["label"]), matrix(columns["vector"]),
            np.asarray(columns["length"]), matrix(columns["angles"], np.float64),
        )

    def take(self, rows: slice | np.ndarray) -> Rows:
        return Rows(self.ids[rows], self.labels[rows], self.vectors[rows], self.lengths[rows], self.angles[rows])


def angles_to(references: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each vector and its angles to the references; a zero vector's are 0."""
    x = vectors.astype(float)
    lengths = np.sqrt((x**2).sum(1))
    units = references / np.sqrt((references**2).sum(1))[:, None]
    cosines = x @ units.T / np.maximum(lengths, 1)[:, None]
    return lengths, np.where(lengths[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0)


def score_bounds(anchors: Rows, low: np.ndarray, high: np.ndarray, shortest: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each anchor with each group of vectors.

    A group's angles to reference r lie from ``low[:, r]`` to ``high[:, r]`` and its lengths from
    ``shortest`` to ``longest``. Two vectors are at least as far apart as their angles to a reference
    differ, and at most as far as these add up to, the other way around the circle included.
    """
    near = np.zeros((len(anchors.ids), len(low)))
    far = np.full_like(near, np.pi)
    for r in range(low.shape[1]):
        own = anchors.angles[:, r, None]
        np.maximum(near, own - high[:, r], out=near)
        np.maximum(near, low[:, r] - own, out=near)
        np.minimum(far, own + high[:, r], out=far)
        np.minimum(far, 2 * np.pi - own - low[:, r], out=far)
    most, least = np.cos(near) + _SLACK, np.cos(far) - _SLACK
    own = anchors.lengths[:, None]
    return own * least * np.where(least > 0, shortest, longest) - 1, own * most * np.where(most > 0, longest, shortest) + 1


def exact_scores(anchors: np.ndarray, vectors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of the wanted pairs; all others are -2**62."""
    largest = max(int(np.abs(anchors).max(initial=0)), int(np.abs(vectors).max(initial=0)))
    if largest**2 * vectors.shape[1] < 2**53:  # whole numbers that a double holds exactly
        anchors, vectors = anchors.astype(float), vectors.astype(float)
    scores = np.full(wanted.shape, -_LIMIT, np.int64)
    everything = wanted.all(1)
    scores[everything] = anchors[everything] @ vectors.T
    for a in np.flatnonzero(~everything & wanted.any(1)):
        at = np.flatnonzero(wanted[a])
        scores[a, at] = vectors[at] @ anchors[a]
    return scores


def _leading(found: np.ndarray, most: int) -> np.ndarray:
    """Of rows (group, score, id), the ``most`` of each group with the highest scores, then smallest ids."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    _, first, n = np.unique(found[:, 0], return_index=True, return_counts=True)
    return found[np.arange(len(found)) - np.repeat(first, n) < most]


def search(batches: Iterator[pa.RecordBatch], anchors: Rows, windows: np.ndarray, same_label: bool, most: int) -> Iterator[pa.RecordBatch]:
    """The best ``most`` rows of the batches for each anchor and window of scores.

    ``windows[a, w]`` holds the least and greatest score wanted. Rows of the anchor's label are
    searched if ``same_label``, else those of others; the anchor's own id never counts. Once a
    window has ``most`` rows, only higher scores or equal ones are of interest. Vectors are scored
    only where the bounds from their angles overlap a window.
    """
    count = windows.shape[1]
    floors, best = windows[:, :, 0].copy(), np.zeros((0, 3), np.int64)
    for batch in chunks(batches):
        rows = Rows.of(batch)
        span = [f(x, axis=0, keepdims=True) for x in (rows.angles, rows.lengths) for f in (np.min, np.max)]
        least, greatest = score_bounds(anchors, *span)
        close = np.flatnonzero(((floors <= greatest) & (windows[:, :, 1] >= least)).any(1))
        new = [best]
        for at in range(0, len(close), _TILE):
            tile = close[at : at + _TILE]
            some = anchors.take(tile)
            least, greatest = score_bounds(some, rows.angles, rows.angles, rows.lengths, rows.lengths)
            allowed = ((some.labels[:, None] == rows.labels) == same_label) & (some.ids[:, None] != rows.ids)
            overlaps = np.zeros_like(allowed)
            for w in range(count):
                overlaps |= (floors[tile, w, None] <= greatest) & (windows[tile, w, 1, None] >= least)
            scores = exact_scores(some.vectors, rows.vectors, allowed & overlaps)
            for w in range(count):
                inside = np.where(allowed & (scores >= floors[tile, w, None]) & (scores <= windows[tile, w, 1, None]), scores, -_LIMIT)
                if len(rows.ids) > most:  # fewer to sort: what scores below the last wanted one goes
                    inside[inside < np.partition(inside, -most, axis=1)[:, -most, None]] = -_LIMIT
                a, b = np.nonzero(inside > -_LIMIT)
                new.append(np.column_stack([tile[a] * count + w, inside[a, b], rows.ids[b]]))
        best = _leading(np.concatenate(new), most)
        groups, first, n = np.unique(best[:, 0], return_index=True, return_counts=True)
        full = n == most
        floors.reshape(-1)[groups[full]] = best[first[full] + most - 1, 1]
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (anchors.ids[best[:, 0] // count], (best[:, 0] % count).astype(np.int32), best[:, 1], best[:, 2])],
        ["anchor", "window", "score", "id"],
    )


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best of all tasks' rows, with ``rank`` from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def with_angles(rows: DataFrame) -> DataFrame:
    """Add each vector's length and angles, and store rows with alike angles together, so that
    whole chunks can be passed over. The references are rows picked by a hash of their ids."""
    picked = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id", "vector").limit(REFERENCES)
    references = np.array([r["vector"] for r in picked.select("vector").collect()] or [[1] * 1], float)

    def measure(batches):
        for batch in chunks(batches):
            x = matrix(batch.column("vector"))
            lengths, angles = angles_to(references, x) if x.shape[1] == references.shape[1] else (np.zeros(len(x)), np.zeros((len(x), 1)))
            nearest = angles.argmin(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths), pa.array(list(angles), pa.list_(pa.float64())), pa.array(nearest), pa.array(angles.min(1))],
                [*batch.schema.names, "length", "angles", "nearest", "angle"],
            )

    measured = rows.mapInArrow(measure, "id long, label long, vector array<int>, length double, angles array<double>, nearest int, angle double")
    # The id keeps many equal vectors from falling into one partition.
    return materialize(measured.repartitionByRange("nearest", "angle", "id").sortWithinPartitions("nearest", "angle"))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the rows most easily taken for that positive.

    ``vectors`` has ``id`` and ``label`` (whole numbers) and ``vector``; ``anchors`` is a condition on
    these. Components become floor(``scale`` * x), a score is the exact inner product, and higher
    scores come first, then smaller ids. An anchor's positives are its best other rows of the same
    label. Its negatives for a positive are the best rows of other labels that score at most as high
    as the positive and at least ``least_percent`` of it. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null id or label, and those that `whole_vectors` leaves out, take no part. A shorter
    vector counts as filled up with zeros. Repeated ids all count as candidates, while an anchor is
    searched for once. Positives without a fitting negative give no row. Any number of anchors is
    searched for, in passes of about ``ANCHORS``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector")
    queries = rows.where(anchors).select("id").distinct()
    rows = whole_vectors(rows.where("id is not null and label is not null"), "vector", scale)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0), width)), 1, width) if width else F.col("vector")
    table = with_angles(rows.withColumn("vector", padded))
    wanted = table.join(queries, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector", "length", "angles")).alias("row")).select("id", "row.*")
    passes = -(-wanted.count() // ANCHORS)
    target = new_run_folder(spark, "negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(target)
    for k in range(passes):
        # Ids are distinct here, so their hashes fill the passes evenly.
        block = Rows.of(wanted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).toArrow())
        if len(block.ids):
            _search_block(table, block, positives, negatives, least_percent).write.mode("append").parquet(target)
    return spark.read.schema(result).parquet(target)


def _search_block(table: DataFrame, block: Rows, positives: int, negatives: int, least_percent: int) -> DataFrame:
    spark = table.sparkSession
    shared = spark.sparkContext.broadcast(block)
    open_window = np.tile(np.array([-_LIMIT + 1, _LIMIT]), (len(block.ids), 1, 1))
    near = _ranked(table.mapInArrow(lambda batches: search(batches, shared.value, open_window, True, positives), _FOUND), positives).toArrow()
    position = np.argsort(block.ids)
    at = position[np.searchsorted(block.ids, np.asarray(near["anchor"]), sorter=position)]
    window, score = np.asarray(near["rank"]) - 1, np.asarray(near["score"])
    windows = np.tile(np.array([1, 0]), (len(block.ids), positives, 1))  # empty where a positive is missing
    windows[at, window, 0], windows[at, window, 1] = -(-score * least_percent // 100), score
    found = _ranked(table.mapInArrow(lambda batches: search(batches, shared.value, windows, False, negatives), _FOUND), negatives)
    # At most ``positives`` rows for each anchor of the pass.
    chosen = spark.createDataFrame(pa.table({"anchor": near["anchor"], "window": pa.array(window, pa.int32()), "positive_id": near["id"], "positive_score": near["score"]}))
    return found.join(F.broadcast(chosen), ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. A seventh of the labels is moved on by one,
    so that close vectors of different labels occur."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)

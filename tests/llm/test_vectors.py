"""Clustering and hard negatives against every pair compared, on made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from daymart.llm import negatives
from daymart.llm.clusters import cluster_vectors
from daymart.llm.negatives import mine_hard_negatives

SIZE = 4
VECTORS = "vec_id long, embedding array<float>, label int, cluster string, distance string"


def whole(vector):
    """The components as whole numbers, or None for a vector that can't be used."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def made_up(count: int, seed: int = 3):
    """Coarse random vectors, so that ties and equal vectors are frequent, a third of them the same."""
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-4, 4) / 8 for _ in range(SIZE)] if i % 3 else [0.25] * SIZE, rng.randint(0, 2)) for i in range(count)]
    odd = [None, [0.5, None, 0.5, 0.5], [math.nan] * SIZE, [math.inf, 0.0, 0.0, 0.0], [0.0] * SIZE]
    return rows + [(count + i, v, 1) for i, v in enumerate(odd)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)


def clusters_by_hand(rows, clusters: int, rounds: int):
    points = [(i, whole(v)) for i, v, _ in rows if v is not None and len(v) == SIZE and whole(v) is not None]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    centres = [v for _, v in sorted(points, key=lambda p: hashlib.sha256(f"5:{p[0]}".encode()).hexdigest())[:clusters]]
    nearest = lambda v: min(range(len(centres)), key=lambda c: (distance(v, centres[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in points:
            members[nearest(v)].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centres, strict=True)]
    return {i: (nearest(v), distance(v, centres[nearest(v)])) for i, v in points}


@pytest.mark.parametrize("count, clusters", [(150, 12), (3, 12)])
def test_clusters_equal_all_distances(spark, count, clusters):
    rows = [*made_up(count), (-1, [0.5] * (SIZE + 1), 0), (-2, [], 0)]
    found = cluster_vectors(table(spark, rows), clusters, rounds=3, seed=5, dimensions=SIZE).collect()
    expected = clusters_by_hand(rows, clusters, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])


def test_repeated_vectors_and_null_ids_are_clustered(spark):
    rows = [(1, [0.5] * SIZE, 0), (1, [0.5] * SIZE, 0), (None, [0.25] * SIZE, 0)]
    found = cluster_vectors(table(spark, rows), 1, rounds=0, dimensions=SIZE).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found) == [(0, SIZE * 64**2), (1, 0), (1, 0)]


def test_no_vectors_give_no_clusters(spark):
    found = cluster_vectors(table(spark, []), 3, rounds=2, dimensions=SIZE)
    assert found.count() == 0 and found.columns[:3] == ["vec_id", "cluster", "distance"]


def negatives_by_hand(rows, every: int):
    rows = [(i, whole(v), label) for i, v, label in rows if label is not None and whole(v) is not None]
    out = set()
    for anchor, v, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, k) for i, w, k in rows if i != anchor)
        for low, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -80 * low <= -100 * s[0] <= -100 * low][:5]
            out |= {(anchor, positive, n, i, -low, -s) for n, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [1 << 14, 3])
def test_negatives_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHORS", block)  # several passes must give the same rows as one
    rows = [*made_up(160), (500, [0.5, 0.25], 0), (505, [0.5] * SIZE, None)]
    vectors = table(spark, rows).select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"), "cluster")
    found = mine_hard_negatives(vectors, F.col("id") % 20 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == negatives_by_hand(rows, 20)


def test_no_anchors_give_no_negatives(spark):
    vectors = spark.createDataFrame([(1, 0, [0.5])], "id long, label int, vector array<float>")
    assert mine_hard_negatives(vectors, F.col("id") == 2).count() == 0
    assert mine_hard_negatives(vectors.limit(0), F.col("id") == 1).count() == 0


def test_bounds_from_angles_hold_every_score():
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (200, 6))
    lengths, angles = negatives.angles_to(vectors[:5].astype(float), vectors)
    rows = negatives.Rows(np.arange(200), np.zeros(200), vectors, lengths, angles)
    low, high = negatives.score_bounds(rows, angles, angles, lengths, lengths)
    scores = vectors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high - low < 2 * np.outer(lengths, lengths)).mean() > 0.9  # tighter than lengths alone

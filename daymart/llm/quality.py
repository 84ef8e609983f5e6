"""Text quality by a factorisation machine: hashed words, the text's structure and metadata, each
with a weight of its own and a short vector whose products weigh all pairs of features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.toxicity import fold
from daymart.llm.words import Words, find_words, slices

#: Cells for hashed words; a text has at most so many word features, however long it is.
CELLS = 1 << 12
#: Numbers in the vector of each feature.
RANK = 8
#: Byte classes whose shares of a text are features: capitals, digits, punctuation of prose, other
#: ASCII symbols, bytes beyond ASCII.
CLASSES = (
    range(65, 91),
    range(48, 58),
    tuple(b".,;:'\"?-()"),
    tuple(b"!#$%&*+/<=>@[\\]^_`{|}~"),
    range(128, 256),
)
_STRUCTURE = len(CLASSES) + 4
_STEPS, _BATCH = 750, 128


@dataclass
class Features:
    """Sparse rows: row i has the cells ``cell[first[i]:first[i + 1]]`` with ``value``; ``dense`` are
    the numbers that every row has."""

    first: np.ndarray
    cell: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def word_features(words: Words) -> Features:
    """The cells of each text's words, with the roots of their shares of its words as values, and
    statistics of its structure."""
    count = words.counts()
    key = np.repeat(np.arange(len(count)), count) * CELLS + (words.hashes() % np.uint64(CELLS)).astype(np.int64)
    key, times = np.unique(key, return_counts=True)
    text = key // CELLS
    first = np.searchsorted(text, np.arange(len(count) + 1))
    size = np.diff(words.offsets)
    shares = [_sums(np.isin(words.data, tuple(c)).astype(np.int64), words.offsets) / np.maximum(size, 1) for c in CLASSES]
    some = np.maximum(count, 1)
    letters = _sums(words.ends - words.starts, words.first)
    breaks = _sums((words.data == 10).astype(np.int64), words.offsets)
    structure = [*(np.sqrt(s) for s in shares), np.log1p(size), np.log1p(letters / some), np.log1p(breaks / some * 10), np.diff(first) / some]
    return Features(first, key % CELLS, np.sqrt(times / some[text]), np.column_stack(structure))


@dataclass
class Machine:
    """``weights`` and ``vectors`` of the cells, then of the dense features. ``middle`` and ``spread``
    put these on one scale."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray

    def scaled(self, dense: np.ndarray) -> np.ndarray:
        """Missing numbers count as average."""
        return np.nan_to_num(np.clip((dense - self.middle) / self.spread, -4, 4)) / 4

    def predict(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of label 1 and the sums of vectors they rest on. Over all pairs of features,
        the products of two vectors add up to half of (squared sum - sum of squares), so the time
        taken is linear in the number of features."""
        dense = self.scaled(x.dense)
        own = self.vectors[x.cell] * x.value[:, None]
        total = _sums(own, x.first) + dense @ self.vectors[CELLS:]
        squares = _sums(own**2, x.first) + dense**2 @ self.vectors[CELLS:] ** 2
        linear = _sums(self.weights[x.cell] * x.value, x.first) + dense @ self.weights[CELLS:]
        return self.bias + linear + (total**2 - squares).sum(1) / 2, total


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(x: Features, y: np.ndarray, importance: np.ndarray, seed: int = 1) -> Machine:
    """Fit by gradient steps on small batches, each number with a step size of its own."""
    rng = np.random.default_rng(seed)
    width = CELLS + x.dense.shape[1]
    known = np.isfinite(x.dense)
    n = np.maximum(known.sum(0), 1)
    middle = np.where(known, x.dense, 0).sum(0) / n
    spread = np.sqrt(np.where(known, (x.dense - middle) ** 2, 0).sum(0) / n)
    machine = Machine(0.0, np.zeros(width), rng.normal(0, 0.05, (width, RANK)), middle, np.where(spread > 0, spread, 1))
    seen = [0.0, np.full(width, 1e-8), np.full((width, RANK), 1e-8)]
    order = np.zeros(0, np.int64)
    for _ in range(_STEPS):
        order = order if len(order) else rng.permutation(len(y))
        rows, order = order[:_BATCH], order[_BATCH:]
        size = np.diff(x.first)[rows]
        first = np.concatenate([[0], np.cumsum(size)])
        entries = np.arange(first[-1]) + np.repeat(x.first[rows] - first[:-1], size)
        part = Features(first, x.cell[entries], x.value[entries], x.dense[rows])
        odds, total = machine.predict(part)
        slope = importance[rows] * (_chance(odds) - y[rows]) / len(rows)
        dense, row = machine.scaled(part.dense), np.repeat(np.arange(len(rows)), size)
        by_entry = slope[row] * part.value
        weights, vectors = 1e-5 * machine.weights, 1e-5 * machine.vectors
        weights[:CELLS] += np.bincount(part.cell, by_entry, CELLS)
        weights[CELLS:] += dense.T @ slope
        change = by_entry[:, None] * (total[row] - machine.vectors[part.cell] * part.value[:, None])
        for k in range(RANK):
            vectors[:CELLS, k] += np.bincount(part.cell, change[:, k], CELLS)
        vectors[CELLS:] += dense.T @ (slope[:, None] * total) - machine.vectors[CELLS:] * (dense**2 * slope[:, None]).sum(0)[:, None]
        for k, g in enumerate((slope.sum(), weights, vectors)):
            seen[k] = seen[k] + g**2
        machine.bias -= 0.1 * slope.sum() / np.sqrt(seen[0] + 1e-8)
        machine.weights -= 0.1 * weights / np.sqrt(seen[1])
        machine.vectors -= 0.05 * vectors / np.sqrt(seen[2])
    return machine


def _features(batch: pa.RecordBatch, metadata: int) -> Features:
    x = word_features(find_words(batch.column("text")))
    extra = [np.asarray(batch.column(f"m{k}").cast(pa.float64()).fill_null(np.nan)) for k in range(metadata)]
    with np.errstate(invalid="ignore"):
        x.dense = np.column_stack([x.dense, *(np.sign(m) * np.log1p(np.abs(m)) for m in extra)])
    return x


def train_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample: int = 4_000) -> Machine | float:
    """Learn from documents marked as a whole.

    ``docs`` has ``id``, ``text`` and the number columns ``metadata``; ``labels`` has ``id`` and
    ``label``, 0 or 1. At most ``sample`` documents of either label are used, chosen by a hash of
    their ids, and weighted so that the scores follow the labels' true shares. As a text has at most
    ``CELLS`` word features, this bounds what the Spark driver holds. Where a label is missing, the
    result is the share of label 1, or 0.5 without any labels.
    """
    labels = labels.where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    share = dict(labels.groupBy("label").count().collect())
    if len(share) < 2:
        return float(next(iter(share), 0.5))
    picked = [labels.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1)]
    # At most 2 * ``sample`` ids and labels.
    texts = docs.join(F.broadcast(picked[0].union(picked[1])), "id")
    numbers = [F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata)]
    extra = len(numbers)

    def gather(batches):
        for batch in slices(batches, "text"):
            x = _features(batch, extra)
            lists = [pa.ListArray.from_arrays(pa.array(x.first, pa.int32()), pa.array(v, t)) for v, t in ((x.cell, pa.int32()), (x.value, pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists, pa.array(list(x.dense), pa.list_(pa.float64()))], ["id", "label", "cell", "value", "dense"])

    kind = dict(docs.dtypes)["id"]
    schema = f"id {kind}, label int, cell array<int>, value array<float>, dense array<double>"
    rows = texts.select("id", F.col("label").cast("int").alias("label"), "text", *numbers).mapInArrow(gather, schema).toArrow()
    if not len(rows) or len(rows["label"].unique()) < 2:
        return share[1] / (share[0] + share[1])
    rows = rows.sort_by("id").combine_chunks()  # the same model however the rows were spread
    y = np.asarray(rows["label"]).astype(float)
    first = np.concatenate([[0], np.cumsum(np.asarray(rows["cell"].combine_chunks().value_lengths()))])
    flat = [np.asarray(rows[c].combine_chunks().flatten()) for c in ("cell", "value", "dense")]
    used = y.sum() / len(y)
    true = share[1] / (share[0] + share[1])
    return fit(Features(first, flat[0].astype(np.int64), flat[1].astype(float), flat[2].reshape(-1, _STRUCTURE + extra)), y, np.where(y == 1, true / used, (1 - true) / (1 - used)))


def score_quality(docs: DataFrame, model: Machine | float, metadata: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document's whole text: the id and ``score``, the probability of label 1.

    Null texts are scored like empty ones, null metadata as average. Ids may repeat or be null, and
    other columns are ignored. A model that is a number is every document's score.
    """
    numbers = [F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *numbers)
    if isinstance(model, float):
        return rows.select(F.col("id").alias(id_col), F.lit(model).alias("score"))
    shared, extra = docs.sparkSession.sparkContext.broadcast(model), len(numbers)

    def score(batches):
        for batch in slices(batches, "text"):
            odds, _ = shared.value.predict(_features(batch, extra))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_chance(odds))], ["id", "score"])

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels of four folds in five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = train_quality(docs.select(F.col("doc_id").alias("id"), "text", "n_chars"), known, ["n_chars"])
    return score_quality(docs, model, ["n_chars"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

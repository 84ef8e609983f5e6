"""Toxic words and documents, by a linear-chain conditional random field trained here."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.cells import count_cells
from daymart.llm.words import Words, find_words, slices, span_hashes
from daymart.sinks.staging import materialize

#: Cells for hashed words and word beginnings.
CELLS = 1 << 19
#: Bytes of the word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 7)
#: A chain is a line; longer ones are cut after so many words.
CHAIN_WORDS = 512
#: Log of the ratio between a word's shares of toxic and of clean documents that labels it as toxic.
LABEL_AT = 2.0
#: Documents with a word that are assumed before any is seen; they keep rare words near 0.
_ASSUMED = 5
_SPANS = "array<struct<start: long, end: long, probability: double>>"


def _cells(words: Words) -> np.ndarray:
    """For each word, the cell of the word and of each of its beginnings."""
    ends = [words.ends, *(np.minimum(words.ends, words.starts + n) for n in BEGINNINGS)]
    hashes = [span_hashes(words.data, words.starts, e) + np.uint64(k) for k, e in enumerate(ends)]
    return np.stack([(h % np.uint64(CELLS)).astype(np.int64) for h in hashes], 1)


def _chains(words: Words) -> np.ndarray:
    """Where chains begin among the words, and the number of words."""
    breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
    starts = np.unique(np.concatenate([words.first[:-1], breaks]))
    starts = starts[starts < len(words.starts)]
    lengths = np.diff(np.append(starts, len(words.starts)))
    pieces = -(-lengths // CHAIN_WORDS)
    begin = np.repeat(starts, pieces)
    within = np.arange(len(begin)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(begin + within * CHAIN_WORDS, len(words.starts))


@dataclass
class Model:
    """``lift``: per cell, the log of its share of toxic over its share of clean documents.
    ``weights``: of a word's features; ``moves``: of state changes, [from, to]; ``document``:
    of a document's summary."""

    lift: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def features(self, words: Words) -> np.ndarray:
        lift = np.clip(self.lift[_cells(words)], -3, 6) / 3
        return np.column_stack([np.ones(len(lift)), lift, lift.max(1, initial=-1)]) if len(lift) else np.zeros((0, len(BEGINNINGS) + 3))


def marginals(scores: np.ndarray, chains: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: each word's probability of state 1, and the
    expected number of each state change. ``scores`` are log potentials of state 1."""
    begin, lengths = chains[:-1], np.diff(chains)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = begin[order], lengths[order]
    odds, move = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    ahead, back = np.empty(len(scores)), np.full(len(scores), 0.5)
    counts = np.zeros((2, 2))
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
    for t, n in enumerate(active):
        at = begin[:n] + t
        p = ahead[at - 1] if t else np.full(n, 0.5)
        one = odds[at] * (p * move[1, 1] + (1 - p) * move[0, 1] if t else 1)
        zero = p * move[1, 0] + (1 - p) * move[0, 0] if t else 1
        ahead[at] = one / (one + zero)
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        q, p = back[at], ahead[at - 1]
        one, zero = odds[at] * q, 1 - q
        joint = np.array([[(1 - p) * move[0, 0] * zero, (1 - p) * move[0, 1] * one], [p * move[1, 0] * zero, p * move[1, 1] * one]])
        low, high = move[0, 0] * zero + move[0, 1] * one, move[1, 0] * zero + move[1, 1] * one
        back[at - 1] = high / (low + high)
        counts += (joint / joint.sum((0, 1))).sum(2)
    both = ahead * back
    return both / (both + (1 - ahead) * (1 - back)), counts


def train_field(features: np.ndarray, labels: np.ndarray, chains: np.ndarray, rounds: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Weights and state changes of greatest likelihood, by gradient ascent with momentum."""
    inside = np.ones(len(labels), bool)
    inside[chains[:-1]] = False
    seen = np.zeros((2, 2))
    at = np.flatnonzero(inside)
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    value = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(value), np.zeros_like(value)
    for k in range(1, rounds + 1):
        p, expected = marginals(features @ value[:-4], chains, value[-4:].reshape(2, 2))
        slope = np.append(features.T @ (labels - p), (seen - expected).ravel()) / len(labels) - 1e-4 * value
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value += 0.2 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return value[:-4], value[-4:].reshape(2, 2)


def summaries(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and for each document what its score rests on:
    a constant, the expected number of toxic words and the highest probability."""
    p, _ = marginals(model.features(words) @ model.weights, _chains(words), model.moves)
    total = np.concatenate([[0], np.cumsum(p)])
    full = words.counts() > 0
    highest = np.zeros(len(full))
    if len(p):
        highest[full] = np.maximum.reduceat(p, words.first[:-1][full])
    return p, np.column_stack([np.ones(len(full)), np.log1p(np.maximum(total[words.first[1:]] - total[words.first[:-1]], 0)), highest])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    value = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ value, -30, 30)))
        value += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(value)), x.T @ (weight * (y - p)) - 0.1 * value)
    return value


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, chains: int = 4_000) -> Model | None:
    """Learn which words are toxic from documents marked as a whole.

    ``docs`` has ``id`` and ``text``, ``labels`` ``id`` and ``toxic``. At most ``sample``
    documents of either mark are used, chosen by a hash of their id. Words and word
    beginnings that far more toxic than clean documents have label the words of the toxic ones; the field is trained on at most ``chains`` lines with and as many without such
    words. Returns None where either mark is missing.
    """
    labels = labels.where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = dict(labels.groupBy("toxic").count().collect())
    if len(share) < 2:
        return None
    picked = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1)]
    texts = materialize(docs.join(F.broadcast(picked[0].union(picked[1])), "id").select("text", F.col("toxic").cast("int").alias("toxic")))

    def distinct_cells(batch: pa.RecordBatch) -> np.ndarray:
        words = find_words(batch.column("text"))
        cells = _cells(words)
        return np.concatenate([np.unique(cells[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])

    clean, toxic = (count_cells(texts.where(F.col("toxic") == k).select("text"), CELLS, distinct_cells) for k in (0, 1))
    used = dict(texts.groupBy("toxic").count().collect())
    if len(used) < 2:
        return None
    part = used[1] / (used[0] + used[1])
    lift = np.log((toxic + _ASSUMED * part) / used[1]) - np.log((clean + _ASSUMED * (1 - part)) / used[0])
    blank = Model(lift, np.zeros(0), np.zeros((2, 2)), np.zeros(0))

    def lines(batches):
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            at = _chains(words)
            marks = np.repeat(np.array(batch.column("toxic")), words.counts())
            marks = ((marks == 1) & (blank.lift[_cells(words)].max(1, initial=0) > LABEL_AT)).astype(np.int8)
            x = blank.features(words).astype(np.float32)
            rows = [(int(marks[a:b].any()), marks[a:b].tobytes(), x[a:b].tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else ((), (), ()), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["any", "marks", "x"])

    found = materialize(texts.mapInArrow(lines, "any int, marks binary, x binary"))
    # Collected directly, an ordered limit would send the first lines of every partition to the driver.
    rows = [r for k in (0, 1) for r in materialize(found.where(F.col("any") == k).orderBy(F.xxhash64("x"), "marks").limit(chains)).collect()]
    marks = [np.frombuffer(r["marks"], np.int8) for r in rows]
    width = len(BEGINNINGS) + 3
    x = np.concatenate([np.frombuffer(r["x"], np.float32).reshape(-1, width) for r in rows]).astype(float)
    weights, moves = train_field(x, np.concatenate(marks).astype(np.int64), np.concatenate([[0], np.cumsum([len(m) for m in marks])]))
    model = Model(blank.lift, weights, moves, np.zeros(3))

    def sums(batches):
        for batch in slices(batches, "text"):
            _, seen = summaries(model, find_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), *(pa.array(c) for c in seen.T)], ["toxic", "a", "b", "c"])

    rows = np.array(texts.mapInArrow(sums, "toxic int, a double, b double, c double").collect(), float)
    y = rows[:, 0]
    model.document = fit_logistic(rows[:, 1:], y, np.where(y == 1, share[1] / used[1], share[0] / used[0]))
    return model


def score_toxicity(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Score every document: the id, ``score`` from 0 to 1 and ``spans``, the words whose
    probability of being toxic is ``least`` or more, by code points with the end exclusive.

    Null and empty texts are scored like texts without toxic words. Rows may repeat and the id
    may be null. Without a model every score is 0. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"), F.array().cast(_SPANS).alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])

    def score(batches):
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            p, seen = summaries(shared.value, words)
            hit = np.flatnonzero(p >= least)
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            document = np.searchsorted(words.first, hit, "right") - 1
            base = points[words.offsets[document]]
            spans = pa.StructArray.from_arrays([pa.array(points[words.starts[hit]] - base), pa.array(points[words.ends[hit]] - base), pa.array(p[hit])], fields=list(span))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, words.first), pa.int32()), spans)
            scores = 1 / (1 + np.exp(-np.clip(seen @ shared.value.document, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), lists], ["id", "score", "spans"])

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(score, f"id {kind}, score double, spans {_SPANS}").withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of two folds in three."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    model = train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "spans",
    )

"""Training documents that contain items of a benchmark, exact or edited."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.cells import count_cells, flag_cells, flagged
from daymart.llm.words import find_words, slices
from daymart.sinks.staging import materialize

CELLS = 1 << 23
#: Cells for the frequencies of words.
FREQUENCIES = 1 << 20
#: How many of an item's rarest words a document must have, beside those that edits may take.
SHARED = 3
#: What a word replaced, added or left out costs against the 1 that an equal word scores.
PENALTY = 0.25


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment (Smith-Waterman) of an item's words with part of a passage:
    its score and the place after its last word in the passage."""
    slope = PENALTY * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        fresh = np.maximum(row - PENALTY, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, 1, -PENALTY))
        row = np.maximum.accumulate(fresh + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def near_item(item: np.ndarray, words: np.ndarray, least: int, reach: int) -> list[tuple[int, int]]:
    """The parts of a text where ``least`` words of the item lie within ``reach`` words."""
    hits = np.flatnonzero(np.isin(words, item))
    begin = hits[: max(len(hits) - least + 1, 0)]
    begin = begin[hits[least - 1 :] - begin < reach]
    if not len(begin):
        return []
    new = np.flatnonzero(np.diff(begin) > reach) + 1
    return [(int(part[0]), int(part[-1]) + reach) for part in np.split(begin, new)]


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """Find which documents contain which benchmark items.

    ``docs`` has ``id`` and ``text``, ``benchmark`` ``item`` and ``text``; other columns are
    ignored. An item counts as found when ``similarity`` of its words are there in order and the
    others are replaced, or better by the score of `align`. A copy that good lacks few words, so
    some of the item's rarest ones must be in the document wherever the edits are; documents
    that have these are aligned with the item word by word.

    Returns ``id``, ``item``, ``score`` (1 for an exact copy) and ``last_word``, the number of
    words in the document up to the end of the best copy. Null or empty texts match nothing,
    nor do items with fewer than ``least_words`` words. Rows without an id are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("id is not null").select(F.col("id").cast("long").alias("id"), "text")
    benchmark = benchmark.where("item is not null").select(F.col("item").cast("long").alias("item"), "text")
    least = similarity - (1 - similarity) * PENALTY
    frequency = count_cells(docs.select("text"), FREQUENCIES, lambda batch: (find_words(batch.column("text")).hashes() % FREQUENCIES).astype(np.int64))
    frequency = spark.sparkContext.broadcast(frequency)

    def item_seeds(batches):
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            for i, item in enumerate(batch.column("item").to_pylist()):
                own = hashes[words.first[i] : words.first[i + 1]]
                if len(own) < max(least_words, 1):
                    continue
                lost = int(len(own) * (1 - least) + 1e-9)
                rare = own[np.lexsort((own, frequency.value[own % FREQUENCIES]))][: lost + SHARED]
                keys, times = np.unique(rare, return_counts=True)
                yield pa.RecordBatch.from_pydict({"item": [item], "item_words": [own.tobytes()], "need": [len(rare) - lost], "keys": [keys.view(np.int64)], "times": [times]})

    items = materialize(benchmark.mapInArrow(item_seeds, "item long, item_words binary, need long, keys array<long>, times array<long>"))
    seeds = items.select("item", "need", F.explode(F.arrays_zip("keys", "times")).alias("seed")).select("item", "need", F.col("seed.keys").alias("key"), F.col("seed.times").alias("times"))
    known = spark.sparkContext.broadcast(flag_cells(seeds, CELLS))

    def seeds_found(batches):
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            hits = np.flatnonzero(flagged(known.value, hashes))
            text = np.searchsorted(words.first, hits, "right") - 1
            ids = np.array(batch.column("id"), np.int64)[text]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes[hits].view(np.int64))], ["id", "key"])

    hits = docs.mapInArrow(seeds_found, "id long, key long").distinct()
    shared = hits.join(seeds, "key").groupBy("id", "item").agg(F.sum("times").alias("times"), F.min("need").alias("need"))
    pairs = materialize(shared.where("times >= need").select("id", "item"))
    wanted = spark.sparkContext.broadcast(flag_cells(pairs.select(F.col("id").alias("key")), CELLS))

    def spelt(batches):
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(flagged(wanted.value, np.array(batch.column("id"), np.int64))))
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            rows = [hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], ["id", "words"])

    def score(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                item, words = np.frombuffer(row["item_words"], np.uint64), np.frombuffer(row["words"], np.uint64)
                goal = least * len(item) - 1e-9
                reach = len(item) + int((len(item) - goal) / PENALTY) + 1
                for begin, to in near_item(item, words, int(np.ceil(goal)), reach):
                    best, end = align(item, words[begin:to])
                    if best >= goal:
                        rows.append((row["id"], row["item"], best / len(item), begin + end))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["id", "item", "score", "last_word"])

    scored = pairs.join(items.select("item", "item_words"), "item").join(docs.mapInArrow(spelt, "id long, words binary"), "id")
    return (
        scored.select("id", "item", "item_words", "words")
        .mapInArrow(score, "id long, item long, score double, last_word long")
        .groupBy("id", "item")
        .agg(F.max(F.struct("score", "last_word")).alias("best"))
        .select("id", "item", "best.*")
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how closely."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("item"), "text")
    found = contaminated(docs, items)
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})

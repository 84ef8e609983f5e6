"""Groups of documents whose word shingles nearly agree: an exact Jaccard join."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.cells import count_cells, flag_cells
from daymart.llm.components import linked_groups
from daymart.llm.words import SLICE_BYTES, find_words, mix, shingles, slices
from daymart.sinks.staging import materialize

#: Cells of the table that estimates how common a shingle is: 4 MB, whatever the corpus size.
CELLS = 1 << 20


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    words = find_words(batch.column("text"))
    made, at = shingles(words.hashes(), words.first, size)
    for i in range(len(batch)):
        yield np.unique(made[at[i] : at[i + 1]])


def _unpacked(column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"text": pa.array([zlib.decompress(x.as_buffer()).decode() for x in column], pa.large_string())})


def _set_id(found: np.ndarray) -> int:
    """Equal for equal shingle sets."""
    return int((mix(found ^ np.uint64(len(found))).sum(dtype=np.uint64)).astype(np.int64))


def part_sizes(found: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each of equal ranges of hashes. The number of
    ranges grows with the set, so that each holds four to eight shingles and fits in a byte."""
    bits = max(len(found).bit_length() - 3, 1)
    return np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8)


def most_shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles two sets can have in common at most, from their `part_sizes`."""
    ranges = min(len(a), len(b))
    a, b = (x.reshape(ranges, -1).sum(1, dtype=np.int64) for x in (a, b))
    return int(np.minimum(a, b).sum())


def ngram_jaccard_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths, and name each document's connected group.

    Equal sets are folded first. Each remaining set is ordered from its rarest shingle to its
    commonest and only the prefix that a similar set must touch is joined; set sizes,
    positions in the order and the sizes of hashed parts of the sets rule out pairs before
    the texts of the rest are sent for one exact comparison.

    Returns one row per input row with an id: the id, ``n_shingles`` and ``component_id``,
    the smallest id in the group. A text with fewer words than a shingle has its whole word
    sequence as its only shingle; a null, empty or blank text has none and links with nothing.
    Repeated ids are separate texts under one name. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def describe(batches):
        for batch in slices(batches, "text"):
            sets = [(len(x), _set_id(x), part_sizes(x).tobytes()) for x in _shingle_sets(batch, shingle_words)]
            columns = [pa.array(c) for c in zip(*sets, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n", "set_id", "parts"])

    named = materialize(docs.mapInArrow(describe, "id long, n long, set_id long, parts binary"))
    folded = named.where("n > 0").groupBy("set_id").agg(F.min("id").alias("node"))
    parts = materialize(named.where("n > 0").select("set_id", "n", "parts").dropDuplicates(["set_id"]))

    def cell(found: np.ndarray) -> np.ndarray:
        return (found % np.uint64(CELLS)).astype(np.int64)

    common = count_cells(docs.select("text"), CELLS, lambda batch: cell(np.concatenate(list(_shingle_sets(batch, shingle_words)))))
    common = spark.sparkContext.broadcast(np.minimum(common, np.iinfo(np.int32).max).astype(np.int32))

    def prefixes(batches):
        seen = set()
        for batch in slices(batches, "text"):
            keys, sets, sizes, places = [], [], [], []
            for found in _shingle_sets(batch, shingle_words):
                n = len(found)
                set_id = _set_id(found)
                if n and set_id not in seen:
                    seen.add(set_id)
                    keep = n - -(-percent * n // 100) + 1
                    order = np.lexsort((found, common.value[cell(found)]))[:keep]
                    keys.append(found[order].view(np.int64))
                    sets.append(np.full(keep, set_id))
                    sizes.append(np.full(keep, n))
                    places.append(np.arange(keep))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, sets, sizes, places)], ["key", "node", "n", "place"])

    members = docs.select("text").mapInArrow(prefixes, "key long, node long, n long, place long")

    def may_link(a: str, b: str) -> Column:
        """Length and position filters: what two sets can share from this shingle on."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        shared = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
        return shared * (100 + percent) >= (n + m) * percent

    def enough(both: int, n: int, m: int) -> bool:
        return 100 * both >= percent * (n + m - both)

    def may_agree(batches):
        """Suffix filter: what the sizes of hashed parts allow two sets to share."""
        for batch in batches:
            sizes = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "parts_a", "parts_b")), strict=True)
            keep = [enough(most_shared(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), n, m) for n, m, a, b in sizes]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def agree(a: np.ndarray, b: np.ndarray) -> bool:
        return enough(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))

    def similar(batches):
        for batch in batches:
            for part in slices([batch], "packed_a", SLICE_BYTES // 4):
                sets = [_shingle_sets(_unpacked(part.column(c)), shingle_words) for c in ("packed_a", "packed_b")]
                keep = [agree(a, b) for a, b in zip(*sets, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verify(pairs: DataFrame) -> DataFrame:
        """Texts travel compressed, which takes a third of the space of their shingles."""
        pairs = pairs.join(parts.toDF("a", "n_a", "parts_a"), "a").join(parts.toDF("b", "n_b", "parts_b"), "b")
        pairs = materialize(pairs.mapInArrow(may_agree, "a long, b long"))
        asked = pairs.select(F.explode(F.array("a", "b")).alias("key"))
        wanted = spark.sparkContext.broadcast(flag_cells(asked, CELLS))

        def contents(batches):
            seen = set()
            for batch in slices(batches, "text"):
                rows = []
                for i, x in enumerate(_shingle_sets(batch, shingle_words)):
                    set_id = _set_id(x)
                    if len(x) and wanted.value[set_id % CELLS] and set_id not in seen:
                        seen.add(set_id)
                        rows.append((set_id, zlib.compress(batch.column("text")[i].as_py().encode(), 1)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["node", "packed"])

        texts = docs.select("text").mapInArrow(contents, "node long, packed binary").dropDuplicates(["node"])
        return pairs.join(texts.toDF("a", "packed_a"), "a").join(texts.toDF("b", "packed_b"), "b").mapInArrow(similar, "a long, b long")

    groups = linked_groups(members, may_link, verify, rank="place")
    labels = folded.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    labels = labels.withColumn("component", F.coalesce("component", "set_id"))
    lowest = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = labels.join(lowest, "component").select("set_id", "component_id")
    return (
        named.withColumn("set_id", F.when(F.col("n") > 0, F.col("set_id")))
        .join(labels, "set_id", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 90 % of shared three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ngram_jaccard_groups(docs, shingle_words=3, percent=90)

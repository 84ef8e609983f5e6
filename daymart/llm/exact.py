"""Exact duplicates: which copy of each text stays, by merging sorted runs of digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.sinks.staging import materialize

#: Runs that exchange digests with each other in a round, as a power of two, and rounds. There are
#: 2 ** (BITS * ROUNDS) runs.
BITS = 4
ROUNDS = 3


def without_spaces(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    for space in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name, for every document, the copy of its text that stays.

    Texts are equal when they agree after deleting ASCII white space; null is empty. The
    longest original text stays, of equally long ones the smallest id. Every input partition
    is a run of digests, numbered in base 16. In each round the 16 runs whose numbers differ in one
    digit exchange their digests: each gets those whose own number has its digit there, and merges
    the sorted parts that arrive, keeping one row per digest with its best copy and the group's
    size. Copies from runs that differ in every digit meet in the last round only, when a group of
    any size has shrunk to a few rows. A digest counts as the same only with the same length and a
    second, independent hash.

    Returns one row per input row with an id: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. Of repeated rows with the id that stays, all are marked as kept.
    Other columns are ignored.
    """
    plain = F.coalesce(F.col(text_col), F.lit(""))
    digests = materialize(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.char_length(plain).alias("chars"), without_spaces(plain).alias("bare"))
        .select("id", "chars", F.unhex(F.sha2("bare", 256)).alias("digest"), F.struct(F.octet_length("bare"), F.xxhash64("bare")).alias("proof"), F.spark_partition_id().alias("run"))
    )
    best = F.struct((-F.col("chars")).alias("less"), F.col("id").alias("id"))
    runs = digests.select("digest", "proof", F.pmod("run", F.lit(1 << BITS * ROUNDS)).alias("run"), best.alias("best"), F.lit(1).cast("long").alias("size"))
    for k in range(ROUNDS):
        digit = ((1 << BITS) - 1) << BITS * k
        own = F.xxhash64("digest").bitwiseAND(F.lit(digit)).cast("int")
        runs = (
            runs.withColumn("run", F.col("run").bitwiseAND(F.lit(~digit)).bitwiseOR(own))
            .groupBy("run", "digest", "proof")
            .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        )
    merged = runs.select("digest", "proof", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"))
    return digests.join(merged, ["digest", "proof"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of its exact copies that stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))

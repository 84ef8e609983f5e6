"""Turn raw documents into training ids: five stages, each stored before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.decontamination import contaminated
from daymart.llm.jaccard import ngram_jaccard_groups
from daymart.llm.lines import without_repeated_lines
from daymart.llm.pieces import default_model, encode_texts
from daymart.llm.toxicity import score_toxicity, train_toxicity
from daymart.sinks.staging import new_run_folder


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of 0.7 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return _without(docs, score_toxicity(docs, model).where("score >= 0.7"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one occurrence of each line that nearly repeats. Documents of which nothing is
    left, because every line stands in another one, go; ``n_chars`` follows the text."""
    left = without_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, size).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return _without(docs, ngram_jaccard_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("item"), "text")
    found = contaminated(docs.select(F.col("doc_id").alias("id"), "text"), items)
    return _without(docs, found.withColumnRenamed("id", "doc_id"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the texts by ids for training, with a tenth of the merges skipped."""
    return encode_texts(docs, default_model(), dropout=0.1, seed=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

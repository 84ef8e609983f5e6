"""Where intermediate results live, and how a result is computed once and reused.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``; when a session has none, under its warehouse directory. Both are
cluster settings, so every executor sees the same files and a lost executor loses nothing
that was written.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, set by ``spark.checkpoint.dir`` or on the
    context. Spark Connect sessions have no context; their setting is read instead."""
    try:
        context = spark.sparkContext
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None)
    return context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_root(master: str, checkpoints: str | None, warehouse: str) -> str:
    """The checkpoint directory, else the warehouse directory. A warehouse in a local folder
    is refused unless driver and tasks run on one machine: elsewhere each executor would
    write to its own disk."""
    on_one_machine = re.match(r"local(\[|-cluster|$)", master)
    if not checkpoints and not on_one_machine and re.match(r"file:|/", warehouse):
        raise ValueError(
            f"intermediate tables need a folder that all executors share, but {warehouse} is local to each: "
            "set spark.checkpoint.dir or a shared spark.sql.warehouse.dir"
        )
    return (checkpoints or warehouse).rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    master = spark.conf.get("spark.master", "local")
    return shared_root(master, checkpoint_dir(spark), spark.conf.get("spark.sql.warehouse.dir"))


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the scratch root (created on first write)."""
    return f"{scratch_root(spark)}/daymart/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so later actions read the stored result
    instead of rescanning the inputs, and a lost executor costs no recomputation.

    Uses Spark's reliable checkpoint when the session has a checkpoint directory,
    otherwise writes a Parquet table to a fresh scratch folder and reads it back.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = new_run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

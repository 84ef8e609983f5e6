"""Where intermediate tables go, and that they hold what was computed."""

from __future__ import annotations

import pytest

from daymart.sinks import staging


def test_a_cluster_needs_a_shared_folder():
    for warehouse in ("file:/home/me/spark-warehouse", "/home/me/spark-warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            staging.shared_root("spark://head:7077", None, warehouse)
        assert staging.shared_root("spark://head:7077", "hdfs://lake/tmp/", warehouse) == "hdfs://lake/tmp"
        assert staging.shared_root("local[8]", None, warehouse) == warehouse
    assert staging.shared_root("yarn", None, "s3a://lake/warehouse") == "s3a://lake/warehouse"


def test_materialize_without_a_checkpoint_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr(staging, "checkpoint_dir", lambda _: None)
    monkeypatch.setattr(staging, "scratch_root", lambda _: scratch)
    stored = staging.materialize(spark.range(3))
    assert {r["id"] for r in stored.collect()} == {0, 1, 2}
    assert stored.inputFiles()[0].startswith(f"file://{scratch}/daymart/stage-")

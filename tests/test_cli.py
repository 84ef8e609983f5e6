"""The command-line entry: the report mode prints the checks, the load stores the star."""

from __future__ import annotations

from daymart.__main__ import main
from daymart.operators.model import FACT
from daymart.sinks.star_store import StarStore
from tests import golden


def test_report_mode(spark, sf001, capsys):
    assert main(["--data", sf001, "--report"]) == 0
    out = capsys.readouterr().out
    for check in ("equal_sizes", "not_empty", "primary_key", "not_null", "foreign_key", "column_types"):
        assert check in out


def test_load_mode_stores_the_star(spark, sf001, scratch):
    assert main(["--data", sf001, "--store", scratch]) == 0
    assert StarStore(spark, scratch).read(FACT.name).count() == 484


def test_published_csv_files(spark, tmp_path):
    folder = golden.write_files(tmp_path / "in")
    assert main(["--csv", str(folder), "--store", str(tmp_path / "star")]) == 0
    fact = StarStore(spark, str(tmp_path / "star")).read(FACT.name)
    assert {tuple(r) for r in fact.select(*FACT.columns).collect()} == golden.EXPECTED_FACT


def test_failed_checks_exit_nonzero(spark, odd, scratch, capsys):
    assert main(["--data", odd, "--store", scratch]) == 1
    assert "not_null" in capsys.readouterr().err
    assert StarStore(spark, scratch).read(FACT.name).count() == 0

"""Every query with SQL beside it returns the same rows as that SQL run by DuckDB over the
same tables, on regular tables and on the odd copy (NULLs, repeated rows and keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

import daymart.plans as plans_pkg
from daymart.plans import archive, checks, exploration, movement, star_load, study, trends
from daymart.plans.star_load import StarCheckError
from tests.compare import assert_same

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
MODULES = (study, exploration, checks, star_load, trends, movement, archive)
STORING = {"taxi_covid_star_load", "taxi_covid_star_reload", "fact_dashboard_view"}


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(query(name)(spark, sf001), (SQL_DIR / f"{name}.sql").read_text(), sf001)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in STORING])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(query(name)(spark, odd), (SQL_DIR / f"{name}.sql").read_text(), odd)


def test_load_refuses_odd_rows(spark, odd):
    # The odd tables hold unreadable case counts inside the window, so the not-null
    # check fails and nothing may be stored.
    with pytest.raises(StarCheckError) as failure:
        star_load.taxi_covid_star_load(spark, odd)
    assert "not_null" in failure.value.failed

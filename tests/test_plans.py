"""Plan shape: one scan per log, pruned columns, pushed filters, no Python in any plan,
and checks that read the materialized series instead of the logs."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from daymart.plans import archive, checks, exploration, movement, star_load, study, trends


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"{table}\.parquet", plan))


def test_flagship_reads_each_log_once_with_one_aggregation_shuffle(spark, sf001):
    df = study.taxi_covid_fact(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    for table in ("yellow_trips", "green_trips", "hail_trips", "case_days"):
        assert formatted.count(f"{table}.parquet]") == 1
    assert "ReadSchema: struct<hvfhs_license_num:string,pickup_datetime:string>" in formatted
    assert "ReadSchema: struct<tpep_pickup_datetime:string>" in formatted
    assert "PushedFilters: [In(hvfhs_license_num, [HV0003,HV0005])" in formatted
    assert formatted.count("hashpartitioning(economic_item") == 1


def test_licence_filter_reaches_the_scan(spark, sf001):
    plan = exploration.filter_licence_code(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(hvfhs_license_num,HV0003)" in plan


@pytest.mark.parametrize(
    "query",
    [
        study.taxi_covid_fact,
        study.service_day_pivot,
        study.trip_case_correlation,
        exploration.trip_source_profile,
        exploration.late_filed_trips,
        exploration.duplicate_trip_rows,
        checks.star_quality_report,
    ],
)
def test_no_python_in_plans(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize(
    "query",
    [checks.star_quality_report, checks.fact_trip_totals_reconcile, checks.check_fact_foreign_keys],
)
def test_multi_branch_checks_read_the_materialized_series_not_the_logs(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    for table in ("yellow_trips", "green_trips", "hail_trips"):
        assert scans_of(plan, table) == 0


@pytest.mark.parametrize(
    "query",
    [
        checks.unmatched_join_days,
        checks.missing_series_days,
        checks.check_equal_series_sizes,
        checks.check_fact_primary_key,
        checks.check_column_types,
    ],
)
def test_single_branch_checks_scan_each_log_once(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    for table in ("yellow_trips", "green_trips", "hail_trips"):
        assert scans_of(plan, table) == 1


def test_preview_is_a_top_k_not_a_sort(spark, sf001):
    plan = exploration.preview_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_fact_join_has_no_broadcast_hint(spark, sf001):
    logical = study.taxi_covid_fact(spark, sf001)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in logical.lower()


def test_dashboard_view_keeps_fact_rows_without_dimension(spark, sf001, scratch):
    store = star_load.default_store(spark, scratch, "star")
    view = star_load.dashboard_view(store)
    assert view.columns[-3:] == ["item_description", "day_comment", "event_description"]


def test_split_of_the_shared_feed_reads_it_once(spark, sf001):
    plan = executed_plan(study.count_hail_by_service_day(spark, sf001))
    assert scans_of(plan, "hail_trips") == 1
    assert "In(hvfhs_license_num, [HV0003,HV0005])" in plan


def test_window_reaches_the_parquet_scan(spark, sf001):
    formatted = study.taxi_covid_fact(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    for column in ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime"):
        assert f"GreaterThanOrEqual({column},2020-03-01)" in formatted
        assert f"LessThan({column},2020-06-30)" in formatted


PLANNED = sorted(
    p.stem
    for p in (Path(study.__file__).parent / "sql").glob("*.sql")
    if p.stem not in {"taxi_covid_star_load", "taxi_covid_star_reload", "fact_dashboard_view", "pickup_quarantine"}
)


@pytest.mark.parametrize("name", PLANNED)
def test_no_cross_join_or_python_in_any_query(spark, sf001, name):
    module = next(m for m in (study, exploration, checks, trends, movement, archive) if hasattr(m, name))
    plan = getattr(module, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|PythonUDF|ArrowEvalPython|BatchEvalPython", plan)

"""The Parquet star store: create if missing, add new keys only, restate day partitions."""

from __future__ import annotations

import datetime as dt

from daymart.operators.model import DAY_OF_INTEREST, ECONOMIC_ITEM, FACT
from daymart.plans.star_load import dashboard_view
from daymart.sinks.jdbc import column_types
from daymart.sinks.star_store import StarStore, open_store

D1, D2, D3 = dt.date(2020, 3, 1), dt.date(2020, 3, 2), dt.date(2020, 3, 3)


def fact_df(spark, rows):
    return spark.createDataFrame(rows, FACT.schema)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_create_is_idempotent_and_keeps_rows(spark, scratch):
    store = StarStore(spark, scratch)
    store.create_tables()
    store.load_new_keys(DAY_OF_INTEREST.name, spark.createDataFrame([(D1, "kept")], DAY_OF_INTEREST.schema))
    store.create_tables()
    assert as_set(store.read(DAY_OF_INTEREST.name)) == {(D1, "kept")}
    described = {(r["table_name"], r["position"], r["column_name"], r["data_type"]) for r in store.describe().collect()}
    assert ("economic_item_event_day", 5, "count_event", "bigint") in described
    assert len(described) == 11


def test_new_keys_only_and_exact_key_match(spark, scratch):
    store = open_store(spark, scratch)
    store.load_new_keys(ECONOMIC_ITEM.name, spark.createDataFrame([("Yellow taxi", "first load")], ECONOMIC_ITEM.schema))
    incoming = spark.createDataFrame(
        [("Yellow taxi", None), ("yellow taxi", None), ("Yellow taxi ", None), ("Bus", None), ("Bus", None)],
        ECONOMIC_ITEM.schema,
    )
    store.load_new_keys(ECONOMIC_ITEM.name, incoming.dropDuplicates(["name"]))
    assert as_set(store.read(ECONOMIC_ITEM.name)) == {
        ("Yellow taxi", "first load"),
        ("yellow taxi", None),
        ("Yellow taxi ", None),
        ("Bus", None),
    }


def test_merge_days_updates_inserts_and_keeps(spark, scratch):
    store = open_store(spark, scratch)
    store.load_new_keys(
        FACT.name,
        fact_df(spark, [("A", D1, "E", 1, 0), ("A", D2, "E", 1, 0), ("B", D2, "E", 1, 0), ("A", D3, "E", 1, 0)]),
    )
    fresh = fact_df(spark, [("A", D2, "E", 7, 70), ("C", D2, "E", 5, 70), ("A", D3, "E", 9, 90)])
    store.merge_days(fresh, spark.createDataFrame([(D2,)], "day date"))
    assert as_set(store.read(FACT.name)) == {
        ("A", D1, "E", 1, 0),
        ("A", D2, "E", 7, 70),
        ("B", D2, "E", 1, 0),
        ("C", D2, "E", 5, 70),
        ("A", D3, "E", 1, 0),
    }


def test_changed_days_and_replace(spark, scratch):
    store = open_store(spark, scratch)
    store.load_new_keys(FACT.name, fact_df(spark, [("A", D1, "E", 1, None), ("A", D2, "E", 2, 20)]))
    fresh = fact_df(spark, [("A", D1, "E", 1, None), ("A", D2, "E", 2, 21), ("A", D3, "E", 3, 30)])
    changed = {r["day"] for r in store.changed_days(fresh).collect()}
    assert changed == {D2, D3}
    store.replace_days(fresh, store.changed_days(fresh))
    assert as_set(store.read(FACT.name)) == as_set(fresh)


def test_dashboard_view_keeps_orphan_fact_rows(spark, scratch):
    store = open_store(spark, scratch)
    store.load_new_keys(ECONOMIC_ITEM.name, spark.createDataFrame([("A", "note")], ECONOMIC_ITEM.schema))
    store.load_new_keys(FACT.name, fact_df(spark, [("A", D1, "E", 1, 2), ("Z", D1, "E", 3, 2)]))
    rows = {r["name_economic_item"]: r for r in dashboard_view(store).collect()}
    assert rows["A"]["item_description"] == "note"
    assert rows["Z"]["item_description"] is None and rows["Z"]["count_economic_item"] == 3


def test_jdbc_column_types_declare_name_lengths():
    assert column_types(ECONOMIC_ITEM) == "name VARCHAR(100)"
    assert column_types(FACT) == "name_economic_item VARCHAR(100), name_event VARCHAR(100)"
    assert column_types(DAY_OF_INTEREST) == ""

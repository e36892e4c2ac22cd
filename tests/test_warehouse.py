"""Tables for analysts, rows in quarantine, and published files, against hand-written rows and independent SQL."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from orderlake.operators.aggregates import row_counts
from orderlake.plans import jobs, quarantine, warehouse, warehouse_sql
from orderlake.plans import reports as R
from orderlake.plans.incremental import apply_pending, backfill, load_audit, stored_table
from orderlake.plans.lake import Lake
from orderlake.plans.reconcile import reconcile
from orderlake.session import new_run_folder, write_as_file
from orderlake.sources.csv import write_csv
from orderlake.sources.parquet import write_compacted
from orderlake.specs import RAW_TABLES

from oracle import assert_same, data_dir, duck

D1, D2, D3 = (dt.date(2018, 1, d) for d in (1, 2, 3))
NOON = dt.datetime(2018, 1, 1, 12)


def raw(spark, table, *rows):
    return spark.createDataFrame(rows, RAW_TABLES[table].schema)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [
    ("order_fact_table", warehouse_sql.ORDER_FACTS),
    ("seller_scorecard", warehouse_sql.SELLER_SCORECARD),
    ("customer_retention", warehouse_sql.CUSTOMER_RETENTION),
    ("product_sales_ranked", warehouse_sql.PRODUCT_SALES_RANKED),
    ("monthly_sales_store", warehouse_sql.MONTHLY_SALES),
])
def test_analyst_table_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder).collect(), duck(folder, sql))


def header(day, status, delivered=None, order="o1", customer="c1"):
    return (order, customer, status, NOON, None, None, delivered, dt.datetime(2018, 1, 5), day)


def test_replayed_old_state_does_not_replace_the_current_one(spark):
    late = dt.datetime(2018, 1, 6, 1)
    headers = raw(spark, "order_headers", header(D1, "shipped"), header(D2, "delivered", late), header(D3, "shipped"))
    line = ("o1", 1, "p1", "s1", NOON, Decimal("10.00"), None)
    items = raw(spark, "order_items", (*line, D1), (*line, D3), ("o1", 2, "p1", "s1", NOON, None, Decimal("1.50"), D1))
    payments = spark.createDataFrame([], RAW_TABLES["order_payments"].schema)
    reviews = raw(spark, "order_reviews", *[(f"r{n}", "o1", n, None, None, NOON, NOON, D1) for n in (4, 5)])
    facts = warehouse.order_facts(headers, items, payments, reviews)
    (row,) = facts.collect()
    assert tuple(row) == ("o1", "c1", "delivered", NOON, late, dt.datetime(2018, 1, 5), 2, Decimal("10.00"), Decimal("1.50"), None, 4.5)
    sellers = raw(spark, "sellers", ("s1", None, None, None), ("s1", "1", None, None), ("s2", None, None, None))
    assert sorted(map(tuple, warehouse.seller_scorecard(sellers, items, facts).collect())) == [
        ("s1", 1, Decimal("10.00"), 1.0, 4.5), ("s2", 0, None, None, None)]


def test_one_row_of_each_key_is_loaded_and_the_others_are_kept_aside(spark):
    def buyer(key, city, day, state="SP"):
        return (key, "u", "1", city, state, day)

    rows = [
        buyer("a", "old", D1), buyer("a", "new", D2), buyer("a", "old", D3),  # the old address is sent again
        buyer("b", None, D1), buyer("b", None, D1),
        buyer("c", "x", D1, "SPX"), buyer("c", "y", D1),
        (None, "u", "1", "x", "SPX", D1),
    ]
    judged = quarantine.judge_rows(raw(spark, "customers", *rows), RAW_TABLES["customers"]).collect()
    assert Counter((r.customer_id, r.customer_city, r.outcome) for r in judged) == {
        ("a", "new", "loaded"): 1, ("a", "old", "primary_key"): 2, ("b", None, "loaded"): 1, ("b", None, "primary_key"): 1,
        ("c", "x", "max_length"): 1, ("c", "y", "loaded"): 1, (None, "x", "not_null"): 1}


def test_outcomes_add_up_to_every_table(spark, odd):
    total = Counter()
    for r in jobs.load_with_quarantine(spark, odd).collect():
        total[r.table_name] += r.row_count
    assert total == {t: jobs.RawTables(spark, odd)[t].count() for t in RAW_TABLES}


def test_published_copies_hold_the_same_numbers(spark, odd):
    cells = jobs.publish_reports_files(spark, odd).collect()
    csv, records = (Counter(tuple(r)[:1] + tuple(r)[2:] for r in cells if r.file_format == f) for f in ("csv", "json"))
    assert csv == records
    days = {r.label: r.value for r in cells if r.report_name == "orders_per_day" and r.file_format == "csv"}
    assert days == {r.day and r.day.isoformat(): r.orders for r in jobs.orders_per_day(spark, odd).collect()}


def test_api_records_are_text_only(spark, odd):
    rows = [r for r in jobs.dashboard_api_records(spark, odd).collect() if r.file_name == "order_per_city.csv"]
    values = [json.loads(r.record) for r in rows]
    assert values and all(isinstance(v, str) for record in values for v in record.values())


def test_a_file_is_replaced_only_by_a_complete_one(spark):
    path = new_run_folder(spark, "single") + "/report.csv"

    def write(value):
        rows = spark.range(1).selectExpr(f"CAST('{value}' AS INT) AS a")
        write_as_file(spark, lambda folder: write_csv(rows, folder, single_file=True), path)

    write(1)
    with pytest.raises(Exception):
        write("not a number")
    assert open(path.removeprefix("file:")).read() == "a\n1\n"
    write(2)
    assert open(path.removeprefix("file:")).read() == "a\n2\n"


def test_dated_folder_gives_the_same_tables_as_the_daily_load(spark, odd):
    folder = {r.table_name: tuple(r)[1:] for r in jobs.incremental_load_folder(spark, odd).collect()}
    runs = jobs.incremental_load_replay(spark, odd).collect()
    assert folder == {r.table_name: tuple(r)[2:] for r in runs if r.run == 1}
    again = {r.table_name: r for r in runs if r.run == 2}
    assert all(r.rows_written == 0 and r.status == "appended" for t, r in again.items() if t not in ("products", "sellers"))
    assert {t: r.stored_rows for t, r in again.items()} == {t: v[2] for t, v in folder.items()}


def test_stopped_backfill_keeps_its_finished_jobs(spark, odd):
    tables = jobs.RawTables(spark, odd)
    lake = Lake(spark, new_run_folder(spark, "stopped"))
    backfill(spark, tables, lake, tables=["customers"], rows_per_job=500, max_jobs=1, mirror=False)
    done = load_audit(lake, ["customers"]).count()
    assert 0 < done < tables["customers"].select("load_date").distinct().count()
    backfill(spark, tables, lake, tables=["customers"], mirror=False)
    whole = Lake(spark, new_run_folder(spark, "whole"))
    apply_pending(spark, tables["customers"], "customers", whole, mirror=False)
    assert_same(stored_table(lake, "customers").collect(), stored_table(whole, "customers").collect())


def test_city_reports_count_every_pair(spark):
    """Two equal buyer rows and a repeated order give four pairs; cities tie in the ranking by name."""
    buyers = spark.createDataFrame(
        [("c1", "rio"), ("c1", "rio"), ("c2", None), ("c3", "bahia"), ("c4", "none")], "customer_id string, customer_city string")
    times = "order_purchase_timestamp, order_approved_timestamp, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"
    schema = "order_id string, customer_id string, " + times.replace(",", " timestamp_ntz,") + " timestamp_ntz"
    day = [dt.datetime(2018, 1, n) for n in range(1, 12)]
    first = (day[0], day[1], day[2], day[4], day[9])
    orders = spark.createDataFrame(
        [("o1", "c1", *first), ("o1", "c1", *first), ("o2", "c2", *first), ("o3", "c3", day[0], None, None, None, day[9])], schema)
    assert [tuple(r) for r in R.top_cities_by_orders(buyers, orders).collect()] == [("rio", 4), (None, 1), ("bahia", 1)]
    assert [tuple(r) for r in R.city_delivery_stats(orders, buyers, 1).collect()] == [
        ("bahia", None, None, None), (None, 2.0, 2.0, 5.0), ("rio", 2.0, 2.0, 5.0)]
    assert [tuple(r) for r in R.city_approval_stats(orders, buyers, 2).collect()] == [("rio", 1.0, 3.0, 5.0)]


@pytest.mark.parametrize("name, exchanges", [
    ("top_cities_by_orders", 3), ("city_delivery_stats", 4), ("top_categories_by_reviews", 8)])
def test_reports_shuffle_no_more_than_their_joins_need(spark, sf001, name, exchanges):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") <= exchanges


def test_kpis_count_distinct_ids_and_no_nulls(spark):
    products = spark.createDataFrame([("p1",), ("p2",), ("p2",)], "product_id string")
    buyers = spark.createDataFrame([("c1", "u1"), ("c1", "u1"), ("c2", "u1"), ("c3", None)], "customer_id string, customer_unique_id string")
    reviews = spark.createDataFrame([("r1",), ("r1",), (None,)], "review_id string")
    assert R.kpis(products, buyers, reviews).first().asDict() == {
        "number_of_products": 2, "number_of_customers": 1, "number_of_reviews": 1, "number_of_orders": 3}


def test_row_counts_and_reconciliation_by_hand(spark):
    first = spark.createDataFrame([("a", D1), ("a", D1), (None, D2)], "x string, load_date date")
    assert {tuple(r) for r in row_counts({"t": first}, by="load_date").collect()} == {("t", D1, 2), ("t", D2, 1)}
    second = spark.createDataFrame([("a", D1), (None, D2), ("b", None)], "x string, load_date date")
    found = reconcile(spark, {"t": (first, second, ["x", "load_date"]), "none": (first.limit(0), second.limit(0), ["x"])}).collect()
    assert {tuple(r) for r in found} == {("t", 3, 3, 1, 1), ("none", 0, 0, 0, 0)}


def test_compacted_files_follow_the_size_of_the_data(spark):
    folder = new_run_folder(spark, "compacted")
    rows = spark.range(0, 1000, 1, 8)
    write_compacted(rows, f"{folder}/few")
    write_compacted(rows, f"{folder}/three", num_files=3)
    few, three = (spark.read.parquet(f"{folder}/{name}") for name in ("few", "three"))
    assert len(few.inputFiles()) == 1 and len(three.inputFiles()) == 3
    assert few.count() == three.count() == few.distinct().count() == 1000

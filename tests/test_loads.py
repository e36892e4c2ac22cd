"""Full loads, raw-zone CSV exports and mirrors, bulk loads, publishing and reconciliation."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from orderlake.plans import jobs
from orderlake.plans.database import bulk_load, write_source_csv
from orderlake.plans.publish import REPORT_NAMES, publish_reports
from orderlake.plans.report_sql import BY_QUERY
from orderlake.session import new_run_folder
from orderlake.sources.csv import read_csv_typed
from orderlake.specs import RAW_TABLES

from oracle import assert_same, duck


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.mark.parametrize("scale", ["odd"])
def test_inspection_queries_match_sql(spark, scale):
    from oracle import data_dir

    folder = data_dir(scale)
    for name, ordered in [("constraint_check", False), ("batch_row_counts", False), ("table_preview", True)]:
        assert_same(getattr(jobs, name)(spark, folder).collect(), duck(folder, BY_QUERY[name]), ordered=ordered)


def test_bulk_load_rejects_broken_tables_and_loads_clean_ones(spark, odd):
    raw = jobs.RawTables(spark, odd)
    root = new_run_folder(spark, "bulk")
    write_source_csv(spark, raw, f"{root}/csv")
    db = "bulk_test"
    out = {r.table_name: r for r in bulk_load(spark, f"{root}/csv", database=db, location=f"{root}/wh").collect()}
    checks = {(r.table_name, r.rule, r.column_name): r.violations
              for r in jobs.constraint_check(spark, odd).collect()}
    for table, row in out.items():
        if row.status == "loaded":
            back = spark.table(f"{db}.{table}")
            assert row.rows_loaded == raw[table].count()
            assert_same(back.collect(), raw[table].select(*RAW_TABLES[table].source_columns).collect())
        else:
            assert row.rows_loaded == 0
    assert out["customers"].status == "rejected"
    assert checks[("customers", "primary_key", "customer_id")] > 0


def test_bulk_load_rejects_unparsable_value(spark):
    root = new_run_folder(spark, "bulk-bad")
    os.makedirs(_local(root), exist_ok=True)
    header = ",".join(RAW_TABLES["order_payments"].source_columns)
    for name, spec in RAW_TABLES.items():
        path = _local(f"{root}/{name}.csv")
        os.makedirs(path, exist_ok=True)
        with open(os.path.join(path, "part-0.csv"), "w") as f:
            f.write(",".join(spec.source_columns) + "\n")
    with open(os.path.join(_local(f"{root}/order_payments.csv"), "part-0.csv"), "w") as f:
        f.write(header + "\no1,bad,credit_card,1,10.00\n")
    out = {r.table_name: r for r in bulk_load(spark, root, database="bulk_bad").collect()}
    assert out["order_payments"].status == "rejected"
    assert out["sellers"].status == "loaded" and out["sellers"].rows_loaded == 0


def test_publish_writes_csv_and_json_with_nulls(spark, sf001):
    raw = jobs.RawTables(spark, sf001)
    root = new_run_folder(spark, "publish")
    tables = {t: raw.processed(t) for t in ("customers", "orders", "order_items", "order_reviews", "products")}
    out = {r.report_name: r.rows_written for r in publish_reports(spark, tables, root).collect()}
    assert list(out) == REPORT_NAMES
    for name in REPORT_NAMES:
        with open(os.path.join(_local(root), f"{name}.json")) as f:
            records = [json.loads(line) for line in f if line.strip()]
        assert len(records) == out[name]
        with open(os.path.join(_local(root), f"{name}.csv")) as f:
            header = f.readline().strip().split(",")
        assert all(set(r) == set(header) for r in records)
    # the monthly report has months where a bucket is empty: its key is present with null
    with open(os.path.join(_local(root), "product_category_sales_by_month.json")) as f:
        month_rows = [json.loads(line) for line in f]
    assert any(v is None for r in month_rows for v in r.values())


def test_reconciliation_counts_are_consistent(spark, sf001):
    rows = {r.table_name: r for r in jobs.load_reconciliation(spark, sf001).collect()}
    assert set(rows) == {"customers", "order_items", "order_payments", "order_reviews", "orders"}
    for r in rows.values():
        assert r.full_rows - r.only_in_full == r.incremental_rows - r.only_in_incremental
        assert r.only_in_incremental == 0
    want = duck(sf001, f"SELECT COUNT(*) FROM ({BY_QUERY['incremental_customers']})")[0][0]
    assert rows["customers"].incremental_rows == want


def test_line_breaks_in_any_text_column_survive_csv(spark):
    from orderlake.session import new_run_folder
    from orderlake.sources.csv import read_csv_strings, read_csv_typed, write_csv

    rows = [("s1", "01310", "sao\npaulo", "SP"), ("s2", "20040", "rio\r\nde janeiro", "RJ")]
    sellers = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    path = new_run_folder(spark, "breaks")
    write_csv(sellers, path)
    assert {tuple(r) for r in read_csv_typed(spark, path, sellers.schema).collect()} == set(rows)
    assert {tuple(r) for r in read_csv_strings(spark, path).collect()} == set(rows)

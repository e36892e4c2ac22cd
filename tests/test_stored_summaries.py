"""Months, summaries and totals that loads and streams keep up to date, against the same results worked out at once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators.ranking import rank_all
from orderlake.plans import jobs, monthly, warehouse_sql
from orderlake.plans.lake import Lake
from orderlake.plans.quarantine import judge_rows
from orderlake.plans.reconcile import reconcile
from orderlake.session import new_run_folder
from orderlake.specs import RAW_TABLES
from orderlake.streaming.city_delivery import city_delivery_result, city_delivery_total, start_city_delivery
from orderlake.streaming.ingest import read_batch_stream

from oracle import assert_same, data_dir, duck

D1, D2, D3 = (dt.date(2018, 3, d) for d in (1, 2, 3))
JANUARY, FEBRUARY = dt.datetime(2018, 1, 9, 12), dt.datetime(2018, 2, 9, 12)


def raw(spark, table, *rows):
    return spark.createDataFrame(rows, RAW_TABLES[table].schema)


def header(order, bought, status, day, customer="c1"):
    done = bought and bought + dt.timedelta(days=4)
    return (order, customer, status, bought, None, bought and bought + dt.timedelta(days=1), done, bought and bought + dt.timedelta(days=9), day)


def line(order, number, price, day):
    return (order, number, "p1", "s1", JANUARY, Decimal(price), Decimal("1.00"), day)


def test_ranks_and_running_sums_cross_the_borders_of_ranges(spark):
    """Half of all rows tie; NULL comes after all values, zero and negative ones included."""
    rows = [(i, Decimal(7 if i % 2 else i - 50)) for i in range(400)] + [(400, None), (401, None)]
    table = spark.createDataFrame(rows, "id int, v decimal(38,2)")
    found = rank_all(table, "v", new_run_folder(spark, "ranks") + "/values").collect()
    assert len(found) == len(rows)
    for r in found:
        above = [v for _, v in rows if v is not None and (r.v is None or v > r.v)]
        same = [v for _, v in rows if v is not None and v == r.v]
        assert (r["rank"], r.running) == (len(above) + 1, sum(above + same))


def test_ranks_of_nothing(spark):
    table = spark.createDataFrame([(1, None)], "id int, v decimal(38,2)")
    assert [tuple(r) for r in rank_all(table, "v", new_run_folder(spark, "ranks") + "/values").collect()] == [(1, None, 1, None)]
    assert rank_all(table.limit(0), "v", new_run_folder(spark, "ranks") + "/values").count() == 0


def test_a_batch_rewrites_only_the_months_that_it_changes(spark):
    headers = raw(
        spark, "order_headers",
        header("o1", JANUARY, "delivered", D1), header("o2", FEBRUARY, "delivered", D1), header("o3", None, "delivered", D1),
        header("o4", JANUARY, "shipped", D1), header("o4", JANUARY, "delivered", D2),  # delivered in a later batch
        header("o2", JANUARY, "delivered", D3),  # its purchase time was corrected
    )
    items = raw(spark, "order_items", *[line(f"o{n}", 1, f"{n}.00", D1) for n in range(1, 5)], line("o1", 1, "1.00", D3), line("o9", 1, "5.00", D1))
    lake = Lake(spark, new_run_folder(spark, "monthly"))

    def sales():
        return {str(r.year_month)[:7]: (r.orders, r.lines, r.total_sales)
                for r in monthly.monthly_sales(monthly.stored(lake, lake.log(monthly.TABLE).live, "2017-01")).collect()}

    assert monthly.apply_batches(lake, headers, items, D1, D1) == ["2018-01", "2018-02", "unknown"]
    assert sales() == {"2018-01": (1, 1, Decimal("2.00")), "2018-02": (1, 1, Decimal("3.00"))}
    february = [f for f in lake.log(monthly.TABLE).live if f.endswith("2018-02")]
    for _ in range(2):  # a batch that comes again changes nothing
        assert monthly.apply_batches(lake, headers, items, D2, D2) == ["2018-01"]
        assert sales() == {"2018-01": (2, 2, Decimal("7.00")), "2018-02": (1, 1, Decimal("3.00"))}
    assert february == [f for f in lake.log(monthly.TABLE).live if f.endswith("2018-02")]
    assert monthly.apply_batches(lake, headers, items, D3, D3) == ["2018-01", "2018-02"]
    assert sales() == {"2018-01": (3, 3, Decimal("10.00"))}


def test_a_monthly_report_opens_only_its_months(spark, sf001):
    lake, tables = Lake(spark, new_run_folder(spark, "monthly")), jobs.RawTables(spark, sf001)
    monthly.apply_batches(lake, tables["order_headers"], tables["order_items"], dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    files = monthly.stored(lake, lake.log(monthly.TABLE).live, "2018-06").inputFiles()
    assert files and all("month=2018-" in f and f.split("month=")[1][:7] >= "2018-06" for f in files)
    assert monthly.stored(lake, lake.log(monthly.TABLE).live, "2100-01") is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_from_summaries_stay_near_the_exact_ones(spark, scale):
    exact = {r[0]: r[1:] for r in duck(data_dir(scale), warehouse_sql.KPI_HISTORY)}
    found = {r[0]: tuple(r)[1:] for r in jobs.kpi_growth(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    for day, counts in exact.items():
        assert all(abs(a - b) <= (0.02 * b if b >= 50 else 0) for a, b in zip(found[day], counts))


def test_only_parts_that_differ_are_compared_by_row(spark):
    """Swapped NULLs, repeats that cancel out and equal tables in another order."""
    schema = "a string, b string"
    first = spark.createDataFrame([("x", None), ("y", "y"), ("y", "y")], schema)
    second = spark.createDataFrame([(None, "x"), ("z", "z"), ("z", "z")], schema)
    many = spark.range(5000).selectExpr("string(id % 1000) AS a", "string(id % 7) AS b")
    found = reconcile(spark, {"t": (first, second, ["a", "b"]), "same": (many, many.orderBy(F.rand(1)), ["a", "b"]),
                              "one": (many, many.union(first.limit(1)), ["a", "b"])}).collect()
    assert {tuple(r) for r in found} == {("t", 3, 3, 3, 3), ("same", 5000, 5000, 0, 0), ("one", 5000, 5001, 0, 1)}


def test_a_row_with_very_many_copies_is_set_aside_whole(spark):
    one = raw(spark, "customers", ("a", "u", "1", "x", "SP", D1))
    rows = one.crossJoin(spark.range(25_001)).drop("id")
    judged = judge_rows(rows, RAW_TABLES["customers"]).groupBy("outcome").count().collect()
    assert {tuple(r) for r in judged} == {("loaded", 1), ("primary_key", 25_000)}


def test_pairs_count_once_whichever_side_comes_first(spark):
    folder = new_run_folder(spark, "cities")
    buyers = [("c1", "u1", "1", "rio", "RJ"), ("c2", "u2", "1", None, "RJ"), ("c3", "u3", "1", "rio", "RJ")]
    waves = [
        ([header("o1", JANUARY, "delivered", D1, "c1"), header("o3", JANUARY, "shipped", D1, "c3")], [(*buyers[1], D1)]),
        ([header("o2", JANUARY, "delivered", D2, "c2"), header("o1", JANUARY, "delivered", D2, "c1")], [(*buyers[0], D2), (*buyers[2], D2)]),
        ([header("o3", None, "delivered", D3, "c3")], [(*buyers[0], D3)]),
    ]
    expected = [set(), {("rio", 1, 1.0, 3.0, 5.0), (None, 1, 1.0, 3.0, 5.0)}, {("rio", 2, 1.0, 3.0, 5.0), (None, 1, 1.0, 3.0, 5.0)}]
    for (orders, customers), result in zip(waves, expected):
        for name, rows in (("order_headers", orders), ("customers", customers)):
            raw(spark, name, *rows).write.mode("append").parquet(f"{folder}/landing/{name}")
        streams = [read_batch_stream(spark, f"{folder}/landing/{name}", name) for name in ("order_headers", "customers")]
        start_city_delivery(*streams, f"{folder}/report").awaitTermination()
        found = city_delivery_result(city_delivery_total(f"{folder}/report/totals"), spark).collect()
        assert {tuple(r) for r in found} == result and len(found) == len(result)

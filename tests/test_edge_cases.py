"""Hand-built edge cases for transforms, reports, CSV handling and constraint checks."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import day_diff, like, total_price
from orderlake.operators.quality import check_constraints
from orderlake.plans import reports as R
from orderlake.plans import transforms as TF
from orderlake.session import new_run_folder
from orderlake.sources.csv import read_csv_typed, write_csv
from orderlake.specs import RAW_TABLES


def test_line_total_multiplies_by_line_number(spark):
    df = spark.createDataFrame([(Decimal("10.00"), Decimal("2.50"), 3), (None, Decimal("1.00"), 1)],
                               "price decimal(10,2), freight_value decimal(10,2), order_item_id int")
    got = df.select(total_price().alias("a"), total_price(multiply_by_item_id=False).alias("b")).collect()
    assert (got[0].a, got[0].b) == (Decimal("37.50"), Decimal("12.50"))
    assert got[1].a is None


def _ranked(spark, totals):
    df = spark.createDataFrame([(c, Decimal(v)) for c, v in totals], "category string, raw_total decimal(20,2)")
    from orderlake.operators.ranking import rank_desc

    return rank_desc(df, "raw_total").select("category", F.col("raw_total").cast("decimal(38,2)").alias("total_sales"), "rank")


def test_others_row_with_ties_in_the_head(spark):
    ranked = _ranked(spark, [("a", "30"), ("b", "20"), ("c", "20"), ("d", "5")])
    got = [tuple(r) for r in R.category_sales_with_others(ranked, n=2).collect()]
    assert got == [("a", Decimal("30.00")), ("b", Decimal("20.00")), ("c", Decimal("20.00")), ("Others", Decimal("5.00"))]


def test_others_row_is_null_when_nothing_is_left(spark):
    ranked = _ranked(spark, [("a", "30"), ("b", "20"), ("c", "20"), ("d", "5")])
    got = [tuple(r) for r in R.category_sales_with_others(ranked, n=15).collect()]
    assert got[-1] == ("Others", None) and len(got) == 5


def test_upper_variant_keeps_duplicate_rows(spark):
    ranked = _ranked(spark, [("a", "30"), ("A", "30"), ("b", "1")])
    got = [tuple(r) for r in R.category_sales_with_others_upper(ranked, n=2).collect()]
    assert got == [("A", Decimal("30.00")), ("A", Decimal("30.00")), ("OTHERS", Decimal("1.00"))]


def test_like_underscore_matches_one_character(spark):
    df = spark.createDataFrame([("computers",), ("computers_accessories",), ("computer",)], "c string")
    assert [r.m for r in df.select(like("c", "computer_%").alias("m")).collect()] == [True, True, False]


def test_calendar_day_difference_and_delay_sign(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1))], "s timestamp_ntz, e timestamp_ntz"
    )
    assert df.select(day_diff("e", "s")).first()[0] == 1
    ts = spark.createDataFrame(
        [(dt.datetime(2018, 1, 10), dt.datetime(2018, 1, 7))], "est timestamp_ntz, got timestamp_ntz"
    )
    assert ts.select(day_diff("est", "got")).first()[0] == 3


def _orders(spark, rows):
    return TF.clean_orders(spark.createDataFrame(rows, RAW_TABLES["order_headers"].schema))


def test_monthly_bucket_without_sales_is_null(spark):
    t = dt.datetime(2017, 3, 5, 12)
    orders = _orders(spark, [("o1", "c1", "delivered", t, t, t, t, t, dt.date(2017, 3, 6))])
    items = TF.clean_order_items(spark.createDataFrame(
        [("o1", 1, "p1", "s1", t, Decimal("10.00"), Decimal("1.00"), dt.date(2017, 3, 6))],
        RAW_TABLES["order_items"].schema))
    products = spark.createDataFrame([("p1", 100, "health_beauty")], "product_id string, product_weight_g int, category string")
    leaders = spark.createDataFrame([("health_beauty",), ("watches_gifts",)], "category string")
    row = R.category_sales_by_month(orders, items, products, leaders).first()
    assert row.year_month == dt.date(2017, 3, 1)
    assert row.health_beauty == Decimal("11.00") and row.watches_gifts is None


def test_review_counts_once_per_matching_line(spark):
    t = dt.datetime(2018, 1, 1)
    reviews = spark.createDataFrame([("r1", "o1", 5, None, None, t, t, dt.date(2018, 1, 2))], RAW_TABLES["order_reviews"].schema)
    items = spark.createDataFrame([("o1", i, "p1", "s1", t, Decimal("1.00"), Decimal("1.00"), dt.date(2018, 1, 2))
                                   for i in (1, 2, 3)], RAW_TABLES["order_items"].schema)
    products = spark.createDataFrame([("p1", "beleza", 1, 1, 1, 1, 1, 1, 1)], RAW_TABLES["products"].schema)
    translation = spark.createDataFrame([("beleza", "health_beauty")], RAW_TABLES["product_category_name_translation"].schema)
    got = R.top_categories_by_reviews(reviews, items, products, translation).collect()
    assert [tuple(r) for r in got] == [("health_beauty", 3)]


def test_products_keep_only_exact_translations(spark):
    products = spark.createDataFrame(
        [("p1", "beleza", 1, 1, 1, 5, 1, 1, 1), ("p2", "beleza ", 1, 1, 1, 5, 1, 1, 1), ("p3", None, None, None, None, 5, 1, 1, 1)],
        RAW_TABLES["products"].schema)
    translation = spark.createDataFrame([("beleza", "health_beauty")], RAW_TABLES["product_category_name_translation"].schema)
    got = TF.clean_products(products, translation).collect()
    assert [tuple(r) for r in got] == [("p1", 5, "health_beauty")]


def test_csv_keeps_quoted_text_and_leading_zeros(spark):
    folder = new_run_folder(spark, "csv-edge")
    schema = RAW_TABLES["order_reviews"].schema
    t = dt.datetime(2018, 5, 1, 8, 30)
    # made-up review texts holding commas, quotes, CR/LF breaks and padding
    rows = [("r1", "o1", 4, "", 'good, "fast"\r\nthanks “ok” 😀', t, t, dt.date(2018, 5, 2)),
            ("r2", "o2", None, None, "  padded  ", t, None, dt.date(2018, 5, 2))]
    write_csv(spark.createDataFrame(rows, schema), f"{folder}/reviews.csv")
    back = sorted(read_csv_typed(spark, f"{folder}/reviews.csv", schema, mode="FAILFAST").collect())
    assert [tuple(r) for r in back] == rows
    zips = spark.createDataFrame([("c1", "u1", "01310", "x", "SP", dt.date(2018, 1, 1))], RAW_TABLES["customers"].schema)
    write_csv(zips, f"{folder}/customers.csv")
    assert read_csv_typed(spark, f"{folder}/customers.csv", RAW_TABLES["customers"].schema).first().customer_zip_code_prefix == "01310"


def test_bad_integer_cell_is_null_or_an_error(spark):
    folder = new_run_folder(spark, "csv-bad")
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "payments.csv"), "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\no1,bad,boleto,1,5.00\n")
    schema = RAW_TABLES["order_payments"].schema
    from pyspark.sql import types as T

    source = T.StructType([f for f in schema.fields if f.name != "load_date"])
    assert read_csv_typed(spark, f"{folder}/payments.csv", source).first().payment_sequential is None
    with pytest.raises(Exception):
        read_csv_typed(spark, f"{folder}/payments.csv", source, mode="FAILFAST").collect()


def test_one_violation_per_rule(spark):
    rows = [("o1", "c1", "delivered", None, None, None, None, None, dt.date(2018, 1, 1)),
            ("o1", None, "delivered", None, None, None, None, None, dt.date(2018, 1, 1))]
    df = spark.createDataFrame(rows, RAW_TABLES["order_headers"].schema)
    got = {(r.rule, r.column_name): r.violations for r in check_constraints(df, RAW_TABLES["order_headers"], {}).collect()}
    assert got == {("not_null", "order_id"): 0, ("not_null", "customer_id"): 1, ("primary_key", "order_id"): 1}
    states = spark.createDataFrame([("s1", "1", "x", "ABC"), ("s2", "1", "x", "SP")], RAW_TABLES["sellers"].schema)
    got = {(r.rule, r.column_name): r.violations for r in check_constraints(states, RAW_TABLES["sellers"], {"seller_state": 2}).collect()}
    assert got[("max_length", "seller_state")] == 1


def test_plans_push_filters_and_hold_no_python(spark, sf001):
    from orderlake.plans import jobs

    def plan(df):
        import contextlib
        import io

        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        return out.getvalue()

    monthly = plan(jobs.category_sales_by_month(spark, sf001))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in monthly
    assert "EqualTo(order_status,delivered)" in monthly
    for name in ["orders_per_day", "category_sales_ranked", "city_delivery_stats", "kpis", "top_categories_by_reviews",
                 "incremental_orders"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_lookup_broadcasts_only_under_its_bound(spark, sf001):
    import contextlib
    import io

    from orderlake.operators.joins import broadcast_lookup
    from orderlake.plans import jobs

    raw = jobs.RawTables(spark, sf001)
    products, translation = raw["products"], raw["product_category_name_translation"]

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    small = broadcast_lookup(products, translation, "product_category", "product_category_name")
    large = broadcast_lookup(products, translation, "product_category", "product_category_name", max_rows=10)
    assert "BroadcastHashJoin" in plan(small)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))

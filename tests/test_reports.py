"""Reports and processed tables compared with independent SQL on real and odd tables."""

from __future__ import annotations

import pytest

from orderlake.plans import jobs
from orderlake.plans.report_sql import BY_QUERY

from oracle import assert_same, duck

ORDERED = {
    "orders_per_day",
    "top_cities_by_orders",
    "category_sales_with_others",
    "category_sales_with_others_upper",
    "top_categories",
    "category_sales_by_month",
    "city_delivery_stats",
    "city_approval_stats",
    "top_categories_by_avg_price",
    "top_categories_by_reviews",
    "table_preview",
}

REPORTS = [
    "clean_customers",
    "clean_order_items",
    "clean_order_payments",
    "clean_order_reviews",
    "clean_orders",
    "clean_products",
    "clean_sellers",
    "orders_per_day",
    "top_cities_by_orders",
    "category_sales_ranked",
    "category_sales_with_others",
    "category_sales_with_others_upper",
    "top_categories",
    "category_sales_by_month",
    "city_delivery_stats",
    "city_approval_stats",
    "top_categories_by_avg_price",
    "top_categories_by_reviews",
    "kpis",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, scale):
    from oracle import data_dir

    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder, BY_QUERY[name])
    assert_same(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("min_orders", [20, 60])
def test_city_stats_with_reachable_threshold(spark, sf001, min_orders):
    from orderlake.plans import reports as R
    from orderlake.plans.report_sql import city_approval_stats_sql, city_delivery_stats_sql

    raw = jobs.RawTables(spark, sf001)
    for fn, sql in [(R.city_delivery_stats, city_delivery_stats_sql), (R.city_approval_stats, city_approval_stats_sql)]:
        got = fn(raw.processed("orders"), raw.processed("customers"), min_orders).collect()
        assert got, "threshold should keep some cities"
        assert_same(got, duck(sf001, sql(min_orders)), ordered=True)


def test_kpis_approx_within_two_percent(spark, sf001):
    exact = jobs.kpis(spark, sf001).first().asDict()
    approx = jobs.kpis_approx(spark, sf001).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v, (k, approx[k], v)


def test_others_row_sums_to_ranked_total(spark, sf001):
    ranked = jobs.category_sales_ranked(spark, sf001).collect()
    with_others = jobs.category_sales_with_others(spark, sf001).collect()
    assert sum(r.total_sales for r in ranked) == sum(r.total_sales for r in with_others)


def test_orders_per_day_sums_to_delivered_rows(spark, sf001):
    total = sum(r.orders for r in jobs.orders_per_day(spark, sf001).collect())
    assert total == jobs.clean_orders(spark, sf001).count()


def test_adhoc_views_expose_every_processed_table(spark, sf001):
    inventory = {r.view_name: r.row_count for r in jobs.adhoc_sql_views(spark, sf001).collect()}
    raw = jobs.RawTables(spark, sf001)
    for table in ["customers", "order_items", "order_payments", "order_reviews", "orders", "products", "sellers"]:
        assert inventory[table] == raw.processed(table).count()
        assert spark.sql(f"SELECT COUNT(*) FROM {table}").first()[0] == inventory[table]
    joined = spark.sql(
        "SELECT c.customer_city, COUNT(*) AS n FROM orders o JOIN customers c USING (customer_id) "
        "GROUP BY c.customer_city ORDER BY n DESC, c.customer_city LIMIT 1").first()
    top = jobs.top_cities_by_orders(spark, sf001).first()
    assert (joined.customer_city, joined.n) == (top.customer_city, top.order_count)
    assert inventory["category_totals"] == jobs.category_sales_ranked(spark, sf001).count()

"""Dashboard reports over processed tables.

Every report is a pure DataFrame function. Fact tables are aggregated per join
key before they are joined (order lines per product, orders per buyer), so a
hot product, seller or city collapses in the map-side partial aggregate and
the joins move one row per key instead of one row per line. Global windows and
sorts run only over aggregated rows whose count is bounded by the number of
categories or cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import day_diff, month_start, round_money, to_day, total_price
from orderlake.operators.aggregates import conditional_sums, metrics_row
from orderlake.operators.ranking import rank_desc, top_k
from orderlake.operators.setops import union_all, union_distinct
from orderlake.plans.transforms import translate_products

# Monthly chart buckets, in column order: name -> LIKE pattern on the English category.
DEFAULT_BUCKETS: dict[str, str] = {
    "health_beauty": "health_%",
    "watches_gifts": "watches_%",
    "bed_bath_table": "bed_bath_table",
    "sports_leisure": "sports_leisure",
    "computer_accessories": "computer_%",
}


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Processed (delivered) orders per purchase date, ascending; NULL date first."""
    return (
        orders.groupBy(to_day("order_purchase_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("day").asc_nulls_first())
    )


def top_cities_by_orders(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Cities with the most (buyer, delivered order) pairs on ``customer_id``.

    Repeated rows on either side count repeatedly.
    """
    per_buyer = orders.groupBy("customer_id").agg(F.count("order_id").alias("_orders"))
    per_city = (
        customers.select("customer_id", "customer_city").join(per_buyer, "customer_id")
        .groupBy("customer_city")
        .agg(F.sum("_orders").cast("bigint").alias("order_count"))
    )
    return top_k(per_city, "order_count", k, [F.col("customer_city").asc_nulls_first()])


def category_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Unrounded ``sum(price)`` per English category over (line, translated product) pairs.

    ``products`` is the processed products table (``product_id``, ``category``).
    Lines are summed per product first; the per-category sum of product sums
    equals the sum over pairs, and NULL prices are skipped at both levels.
    """
    per_product = items.groupBy("product_id").agg(F.sum("price").alias("_s"))
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("_s").alias("raw_total"))
    )


def category_sales_ranked(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category rounded to cents, ranked by the unrounded total (ties share a rank)."""
    totals = category_totals(items, products)
    return rank_desc(totals, "raw_total").select(
        "category", round_money(F.col("raw_total")).alias("total_sales"), "rank"
    )


def category_sales_with_others(ranked: DataFrame, n: int = 15) -> DataFrame:
    """Categories ranked ``<= n`` plus one ``Others`` row summing the rounded rest.

    ``Others`` is NULL when no category ranks below ``n``. Identical rows appear
    once. Sorted by total descending, NULL last, then by category.
    """
    head = ranked.where(F.col("rank") <= n).select("category", "total_sales")
    tail = ranked.where(F.col("rank") > n).agg(
        F.lit("Others").alias("category"), round_money(F.sum("total_sales")).alias("total_sales")
    )
    return union_distinct(head, tail).orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()
    )


def category_sales_with_others_upper(ranked: DataFrame, n: int = 15) -> DataFrame:
    """Notebook variant: ranked by the rounded total, labels upper-cased, an ``OTHERS`` row, duplicates kept."""
    r = rank_desc(ranked.select("category", "total_sales"), "total_sales", "rrank")
    head = r.where(F.col("rrank") <= n).select(F.upper("category").alias("category"), "total_sales")
    tail = r.where(F.col("rrank") > n).agg(
        F.lit("OTHERS").alias("category"), round_money(F.sum("total_sales")).alias("total_sales")
    )
    return union_all(head, tail).orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()
    )


def top_categories(ranked: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` categories by total descending (NULL last), ties by name: a limit, not a rank filter."""
    return top_k(ranked, "total_sales", k, [F.col("category").asc_nulls_first()]).select("category")


def category_sales_by_month(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    leaders: DataFrame,
    buckets: dict[str, str] | None = None,
    since: str = "2017-01",
) -> DataFrame:
    """Monthly ``sum(total_price)`` of the leading categories, one column per LIKE bucket.

    Pairs are (delivered order, line, translated product) on ``order_id`` and
    ``product_id``, restricted to ``leaders`` (a bounded list, broadcast) and to
    purchases from the first day of ``since`` (pushed to the scan). Lines of other
    products drop out before the join with the orders, and sums are taken once,
    by month. A bucket with no pair in a month is NULL.
    """
    buckets = DEFAULT_BUCKETS if buckets is None else buckets
    start = F.lit(f"{since}-01 00:00:00").cast("timestamp_ntz")
    months = orders.where(F.col("order_purchase_timestamp") >= start).select(
        "order_id", month_start("order_purchase_timestamp").alias("year_month")
    )
    lead_products = products.join(F.broadcast(leaders.select("category")), "category").select(
        "product_id", "category"
    )
    lines = items.select("order_id", "product_id", total_price().alias("_v")).join(lead_products, "product_id")
    pairs = lines.join(months, "order_id").select("year_month", "category", "_v")
    sums = conditional_sums(pairs, ["year_month"], F.col("_v"), {n: F.col("category").like(p) for n, p in buckets.items()})
    per_month = sums.select("year_month", *[round_money(F.col(n)).alias(n) for n in buckets])
    return per_month.orderBy(F.col("year_month").asc_nulls_first())


# Milestone pairs of the delivery statistics: (output column, end, start).
DELIVERY_STEPS = [
    ("carrier_days", "order_delivered_carrier_date", "order_purchase_timestamp"),
    ("deliver_days", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("delay_days", "order_estimated_delivery_date", "order_delivered_customer_date"),
]
APPROVAL_STEPS = [
    ("approve_days", "order_approved_timestamp", "order_purchase_timestamp"),
    ("deliver_days", "order_delivered_customer_date", "order_approved_timestamp"),
    ("delay_days", "order_estimated_delivery_date", "order_delivered_customer_date"),
]


def city_milestone_sums(orders: DataFrame, customers: DataFrame, steps) -> DataFrame:
    """Per buyer city the (delivered order, buyer) ``pairs``, and sum and count of each calendar-day gap between milestones.

    Orders are summed per ``customer_id`` before the join. Sums over disjoint sets of pairs can be added.
    """
    aggs = [F.count(F.lit(1)).alias("pairs")]
    for name, end, start in steps:
        d = day_diff(end, start)
        aggs += [F.sum(d).alias(f"sum_{name}"), F.count(d).alias(f"count_{name}")]
    per_buyer = orders.groupBy("customer_id").agg(*aggs)
    joined = customers.select("customer_id", "customer_city").join(per_buyer, "customer_id")
    return joined.groupBy("customer_city").agg(*[F.sum(c).alias(c) for c in per_buyer.columns[1:]])


def milestone_means(steps) -> list[Column]:
    """The mean of each gap from the columns of ``city_milestone_sums``; NULL without a gap."""
    return [F.when(F.col(f"count_{n}") > 0, F.col(f"sum_{n}").cast("double") / F.col(f"count_{n}")).alias(n) for n, _, _ in steps]


def city_milestone_stats(orders: DataFrame, customers: DataFrame, steps, min_orders: int) -> DataFrame:
    """Mean calendar-day gaps per buyer city over (delivered order, buyer) pairs.

    Cities need at least ``min_orders`` pairs. Each mean skips pairs whose gap
    is NULL. Sorted by the sum of the means ascending, NULL first, then by city.
    """
    per_city = city_milestone_sums(orders, customers, steps).where(F.col("pairs") >= min_orders)
    out = per_city.select("customer_city", *milestone_means(steps))
    total = sum((F.col(n) for n, _, _ in steps[1:]), F.col(steps[0][0]))
    return out.orderBy(total.asc_nulls_first(), F.col("customer_city").asc_nulls_first())


def city_delivery_stats(orders: DataFrame, customers: DataFrame, min_orders: int = 911) -> DataFrame:
    """Mean days purchase->carrier, carrier->customer and estimated-actual (positive = early)."""
    return city_milestone_stats(orders, customers, DELIVERY_STEPS, min_orders)


def city_approval_stats(orders: DataFrame, customers: DataFrame, min_orders: int = 911) -> DataFrame:
    """Mean days purchase->approval, approval->customer and estimated-actual (positive = early)."""
    return city_milestone_stats(orders, customers, APPROVAL_STEPS, min_orders)


def top_categories_by_avg_price(raw_items: DataFrame, raw_products: DataFrame, k: int = 10) -> DataFrame:
    """Source-language categories with the highest mean ``price + freight_value`` per line.

    Lines are summed per product (only lines with both values) before the join;
    the mean is the exact decimal sum divided by the count.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_product = raw_items.groupBy("product_id").agg(
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("_s"),
        F.count(F.when(both, F.lit(1))).alias("_c"),
    )
    cats = raw_products.where(F.col("product_category").isNotNull()).select("product_id", "product_category")
    per_cat = (
        per_product.join(cats, "product_id")
        .groupBy("product_category")
        .agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
        .select(
            "product_category",
            F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c")).alias("avg_total_price"),
        )
    )
    return top_k(per_cat, "avg_total_price", k, [F.col("product_category").asc_nulls_first()])


def top_categories_by_reviews(
    raw_reviews: DataFrame, raw_items: DataFrame, raw_products: DataFrame, translation: DataFrame, k: int = 10
) -> DataFrame:
    """English categories with the most scored reviews, a review counting once per matching line.

    Reviews are counted per order before they are joined to the lines.
    """
    per_order = raw_reviews.groupBy("order_id").agg(F.count("review_score").alias("_scored"))
    per_product = (
        raw_items.select("order_id", "product_id").join(per_order, "order_id")
        .groupBy("product_id")
        .agg(F.sum("_scored").alias("_n"))
    )
    named = translate_products(raw_products, translation).where(
        F.col("product_category_name_english").isNotNull()
    ).select("product_id", F.col("product_category_name_english").alias("category"))
    per_cat = (
        per_product.join(named, "product_id")
        .groupBy("category")
        .agg(F.sum("_n").cast("bigint").alias("total_reviews"))
    )
    return top_k(per_cat, "total_reviews", k, [F.col("category").asc_nulls_first()])


def _kpi_inputs(products: DataFrame, customers: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    return {
        "number_of_products": products.select("product_id"),
        "number_of_customers": customers.select("customer_unique_id"),
        "number_of_reviews": reviews.select("review_id"),
        "number_of_orders": customers.select("customer_id"),
    }


def kpis(products: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row of exact distinct counts: translated products, people, reviews and orders.

    ``products`` is the translated products table; orders are counted as buyer
    records (one per order, whatever its status). NULL ids are not counted.
    """
    return metrics_row(_kpi_inputs(products, customers, reviews), kind="exact")


def kpis_approx(products: DataFrame, customers: DataFrame, reviews: DataFrame, rsd: float = 0.005) -> DataFrame:
    """The KPI counts estimated with HyperLogLog++ (relative standard deviation ``rsd``).

    Memory per count is fixed by ``rsd``, not by the data, and repeated rows
    never change a sketch.
    """
    return metrics_row(_kpi_inputs(products, customers, reviews), kind="approx", rsd=rsd)


__all__ = [
    "orders_per_day",
    "top_cities_by_orders",
    "category_totals",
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
    "kpis_approx",
]

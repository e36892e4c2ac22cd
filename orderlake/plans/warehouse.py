"""Tables for analysts that stay right however often batches are sent again.

A batch may repeat rows that earlier batches held, so rows equal in all columns but ``load_date`` count once here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import REPORT_MONEY, month_start
from orderlake.operators.ranking import rank_all
from orderlake.specs import DELIVERED, RAW_TABLES

# What decides between two states of an order that were first sent on the same day, most important first.
_STATE_COLUMNS = [
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_status",
    "customer_id",
]


def once(rows: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` without repeats, which collapse before they are shuffled, so that a hot order fills no task."""
    return rows.select(*RAW_TABLES[table].source_columns).distinct()


def current_states(headers: DataFrame) -> DataFrame:
    """One row per ``order_id`` with ``now``, its current state: the one first sent latest."""
    return (
        headers.groupBy("order_id", *_STATE_COLUMNS).agg(F.min("load_date").alias("since"))
        .groupBy("order_id").agg(F.max(F.struct("since", *_STATE_COLUMNS)).alias("now"))
    )


def order_facts(headers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order: its current state, number and value of lines, payments and mean review score.

    Sums and means skip NULLs and are NULL without values.
    """
    lines = once(items, "order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(38,2)").alias("item_value"),
        F.sum("freight_value").cast("decimal(38,2)").alias("freight_value"),
    )
    paid = once(payments, "order_payments").groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(38,2)").alias("paid_value")
    )
    scores = once(reviews, "order_reviews").groupBy("order_id").agg(F.avg("review_score").alias("mean_review_score"))
    joined = reduce(lambda a, b: a.join(b, "order_id", "left"), [lines, paid, scores], current_states(headers))
    return joined.select(
        "order_id",
        "now.customer_id",
        "now.order_status",
        "now.order_purchase_timestamp",
        "now.order_delivered_customer_date",
        "now.order_estimated_delivery_date",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        "item_value",
        "freight_value",
        "paid_value",
        "mean_review_score",
    )


def seller_scorecard(sellers: DataFrame, items: DataFrame, facts: DataFrame) -> DataFrame:
    """Per seller: orders, sales, the share of orders delivered after the estimated day, and the mean review score.

    ``facts`` is the table of ``order_facts``. An order with several sellers counts fully for each.
    """
    delivered, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    per_order = once(items, "order_items").groupBy("order_id", "seller_id").agg(F.sum("price").alias("price"))
    known = facts.select("order_id", (delivered > promised).cast("double").alias("late"), "mean_review_score")
    sold = per_order.join(known, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("decimal(38,2)").alias("sales"),
        F.avg("late").alias("late_share"),
        F.avg("mean_review_score").alias("mean_review_score"),
    )
    return sellers.select("seller_id").distinct().join(sold, "seller_id", "left").select(
        "seller_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "sales", "late_share", "mean_review_score"
    )


def product_sales_ranked(items: DataFrame, folder: str) -> DataFrame:
    """Every product sold with its sales, its rank by them, and the sales of all products up to that rank.

    ``folder`` is a new folder for the sorted totals.
    """
    sales = (
        once(items, "order_items").where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.sum("price").cast(REPORT_MONEY).alias("total_sales"))
    )
    return rank_all(sales, "total_sales", folder, "sales_rank", "running_sales")


def customer_retention(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """How many people of each first-purchase month ordered again, by months since then.

    A person's distinct months are gathered in one row; the calendar bounds them, not the number of orders.
    """
    orders = (
        headers.where((F.col("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", month_start("order_purchase_timestamp").alias("month")).distinct()
    )
    people = customers.select("customer_id", "customer_unique_id").distinct()
    months = people.join(orders, "customer_id").groupBy("customer_unique_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")
    )
    later = F.round(F.months_between("month", "cohort_month")).cast("int")
    return (
        months.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("people"))
    )

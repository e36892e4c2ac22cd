"""How the headline counts grew, from small summaries of every batch instead of all rows.

Each batch date gets one sketch of the ids it brought, for each count. Sketches of several dates merge into the sketch
of all their ids, and an id that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each sketch has 2^16 registers of a byte at most: a standard error of 0.4 percent.
REGISTERS = 16
#: Each count and the column whose distinct values it counts.
COUNTED = {
    "number_of_customers": "customer_unique_id",
    "number_of_orders": "customer_id",
    "number_of_reviews": "review_id",
}


def summarize(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per ``load_date`` of the given rows with a sketch for each count."""
    ids = customers.select("load_date", "customer_unique_id", "customer_id").unionByName(
        reviews.select("load_date", "review_id"), allowMissingColumns=True
    )
    return ids.groupBy("load_date").agg(*[F.hll_sketch_agg(c, REGISTERS).alias(name) for name, c in COUNTED.items()])


def add_batches(folder: str, customers: DataFrame, reviews: DataFrame) -> None:
    """Stores the summaries of new batches besides those in ``folder``; batches stored before may come again."""
    summarize(customers, reviews).coalesce(1).write.mode("append").parquet(folder)


def growth(summaries: DataFrame) -> DataFrame:
    """Per ``load_date`` each count over all batches up to that date.

    The window has no partition: it reads a row per date, not per id.
    """
    so_far = Window.orderBy("load_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select("load_date", *[F.hll_union_agg(name).over(so_far).alias(name) for name in COUNTED])
    return merged.select("load_date", *[F.hll_sketch_estimate(name).alias(name) for name in COUNTED]).distinct()

"""Aggregate operators: conditional pivots, row-count audits, distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_sums(df: DataFrame, keys: list[str], value: Column, buckets: dict[str, Column]) -> DataFrame:
    """One column per bucket: the sum of ``value`` over rows where its predicate holds.

    A bucket with no matching row is NULL, not 0 (a hand-made pivot).
    """
    return df.groupBy(*keys).agg(*[F.sum(F.when(p, value)).alias(name) for name, p in buckets.items()])


def group_count(df: DataFrame, keys, col: str | None = None, alias: str = "count") -> DataFrame:
    """``count(*)`` or the non-NULL ``count(col)`` per group."""
    return df.groupBy(*keys).agg((F.count(F.lit(1)) if col is None else F.count(col)).alias(alias))


def global_sum(df: DataFrame, col: str, alias: str = "total") -> DataFrame:
    """Ungrouped sum; an empty input gives one NULL row."""
    return df.agg(F.sum(col).alias(alias))


def row_counts(tables: dict[str, DataFrame], by: str | None = None) -> DataFrame:
    """Audit rows ``(table_name[, by], row_count)``, one aggregate per table, unioned."""
    parts = []
    for name, df in tables.items():
        keys = [F.lit(name).alias("table_name")] + ([F.col(by)] if by else [])
        parts.append(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def metrics_row(values: dict[str, DataFrame], kind: str = "exact", rsd: float = 0.005) -> DataFrame:
    """One row with a distinct count per metric, each over its own one-column DataFrame.

    The inputs are stacked as (metric, value) and counted per metric, then
    folded into columns, so no cross join of single-row aggregates is needed.
    NULL values are not counted.
    """
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("string").alias("value"))
         for name, df in values.items()],
    )
    counter = F.count_distinct("value") if kind == "exact" else F.approx_count_distinct("value", rsd)
    per_metric = stacked.groupBy("metric").agg(counter.alias("n"))
    return per_metric.agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
          for name in values]
    )

"""Ranking, sorting, top-k and previews with explicit, deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, measure: str | Column, alias: str = "rank") -> DataFrame:
    """Global rank by ``measure`` descending: ties share a rank and leave a gap, NULL last.

    The window has no partition, so it runs in one task; use it only on
    aggregated rows whose count is bounded (one per category).
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.withColumn(alias, F.rank().over(Window.orderBy(m.desc_nulls_last())).cast("int"))


def rank_all(df: DataFrame, measure: str, folder: str, alias: str = "rank", running: str = "running") -> DataFrame:
    """``rank_desc`` for any number of rows, with the ``running`` sum of ``measure`` up to each rank.

    Equal values collapse first, so ties share both. The distinct values are sorted into ranges, one for each task, and
    written to the new ``folder``. Every range then starts from the count and sum of those before it.
    """
    value, before = F.col(measure), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("n"), F.sum(measure).alias("total"))
    values.repartitionByRange(value.desc_nulls_last()).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    values = df.sparkSession.read.parquet(folder)
    ranges = values.groupBy("part").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    starts = ranges.select("part", F.sum("n").over(before).alias("above"), F.sum("total").over(before).alias("above_total"))
    inside = Window.partitionBy("part").orderBy(value.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    here, above = F.sum("total").over(inside), F.col("above_total")
    placed = values.join(F.broadcast(starts), "part").select(
        value.alias("_value"),
        (F.coalesce("above", F.lit(0)) + F.sum("n").over(inside) - F.col("n") + 1).alias(alias),
        F.coalesce(above + here, above, here).cast(df.schema[measure].dataType).alias(running),
    )
    return df.join(placed, value.eqNullSafe(F.col("_value"))).drop("_value")


def sort_rows(df: DataFrame, *exprs: Column) -> DataFrame:
    """Total order over the rows (ascending or descending expressions)."""
    return df.orderBy(*exprs)


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[Column] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties broken by ``tie_break``.

    Spark plans this as a per-task top-k followed by one merge, never a full sort.
    """
    order = [F.col(measure).desc_nulls_last()] + list(tie_break or [])
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a fixed order (all columns ascending, NULLs first, by default)."""
    cols = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)

"""Named temporary views for ad-hoc SQL over lake tables and intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Registers each DataFrame under its name for ``spark.sql``; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)

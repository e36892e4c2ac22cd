"""Set operations on reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: positional, duplicates removed."""
    return a.union(b).distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION ALL`` by column name: duplicates kept."""
    return a.unionByName(b)

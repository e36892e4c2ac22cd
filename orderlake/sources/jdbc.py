"""Operational database access over JDBC.

Tables are read in parallel ranges of a numeric or date column, so no single
task or the driver pulls a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partitioning: tuple[str, object, object, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads a database table; ``partitioning`` is (column, lower, upper, partitions)."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partitioning is not None:
        column, lower, upper, n = partitioning
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(n))
        )
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Creates the table (with ``column_types`` as its DDL types when given) and loads ``df``."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.options(**(properties or {})).save()

"""Parquet lake tables and the raw tables exported by the operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.specs import RAW_TABLES


def read_parquet(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scans ``<root>/<table>``; filters and projections reach the Parquet reader."""
    return spark.read.parquet(f"{root}/{table}")


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table exported as Parquet (``<root>/<table>.parquet``), read with its declared schema."""
    return spark.read.schema(RAW_TABLES[table].schema).parquet(f"{root}/{table}.parquet")


def write_parquet_overwrite(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replaces the table at ``path``."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_parquet_append(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Adds files beside the stored ones; the stored files are untouched."""
    df.write.mode("append").option("compression", compression).parquet(path)


def write_compacted(
    df: DataFrame, path: str, num_files: int | None = None, compression: str = "snappy", mode: str = "overwrite"
) -> None:
    """Writes ``df`` anew in files of even size with the given codec (a full shuffle).

    Without ``num_files`` their number follows from the data: Spark makes each about
    as large as ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    even = df.repartition(num_files) if num_files else df.hint("rebalance")
    even.write.mode(mode).option("compression", compression).parquet(path)

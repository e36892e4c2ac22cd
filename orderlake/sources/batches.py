"""Dated load batches: ``<root>/<load_date>/<table>.csv`` folders of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import path_exists
from orderlake.sources.csv import read_csv_typed, write_csv
from orderlake.specs import RAW_TABLES


def batch_path(root: str, load_date: str, table: str) -> str:
    return f"{root}/{load_date}/{table}.csv"


def read_load_batch(spark: SparkSession, root: str, load_date: str, table: str) -> DataFrame | None:
    """One table of one dated batch folder, or None when the batch lacks that table.

    The batch CSV holds the source columns; ``load_date`` is taken from the folder.
    """
    path = batch_path(root, load_date, table)
    if not path_exists(spark, path):
        return None
    spec = RAW_TABLES[table]
    source = spec.schema
    if spec.batched:
        source = T.StructType([f for f in spec.schema.fields if f.name != "load_date"])
    df = read_csv_typed(spark, path, source)
    if spec.batched:
        df = df.withColumn("load_date", F.lit(load_date).cast("date"))
    return df


def write_load_batch(df: DataFrame, root: str, load_date: str, table: str) -> None:
    """Writes one table of one dated batch as ``<root>/<load_date>/<table>.csv`` (source columns only)."""
    spec = RAW_TABLES[table]
    write_csv(df.select(*spec.source_columns), batch_path(root, load_date, table))

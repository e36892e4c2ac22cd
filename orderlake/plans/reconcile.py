"""Reconciliation of two loads of the same table as multisets of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts that the rows of a table are dealt into by their hash, to compare checksums of.
PARTS = 4096
_COUNTS = ["full_rows", "incremental_rows", "only_in_full", "only_in_incremental"]


def multiset_difference(full: DataFrame, incremental: DataFrame, columns: list[str], parts: int = PARTS) -> DataFrame:
    """Rows that sum up to ``full_rows, incremental_rows, only_in_full, only_in_incremental``.

    Rows compare on ``columns`` with NULL equal to NULL. Both tables are dealt into parts by a hash of the row, and
    each part gets a count and a checksum that don't depend on the order of rows. Only rows of parts that differ are
    shuffled and counted one by one.
    """
    both = full.select(*columns, F.lit(1).alias("_side")).unionByName(incremental.select(*columns, F.lit(-1).alias("_side")))
    # hashing passes over NULLs, so where they stand is hashed too
    both = both.withColumn("_hash", F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]))
    both = both.withColumn("_part", F.pmod("_hash", F.lit(parts)))
    low, high = F.col("_hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("_hash", 32)
    sums = both.groupBy("_part").agg(
        F.count_if(F.col("_side") > 0).alias("full_rows"),
        F.count_if(F.col("_side") < 0).alias("incremental_rows"),
        F.sum(low * F.col("_side")).alias("low"),
        F.sum(high * F.col("_side")).alias("high"),
    )
    differing = sums.where("full_rows <> incremental_rows or low <> 0 or high <> 0").select("_part")
    surplus = both.join(F.broadcast(differing), "_part", "left_semi").groupBy(*columns).agg(F.sum("_side").alias("n"))
    none = F.lit(0).cast("bigint")
    return sums.select("full_rows", "incremental_rows", none.alias("only_in_full"), none.alias("only_in_incremental")).unionByName(
        surplus.where("n <> 0").select(
            none.alias("full_rows"), none.alias("incremental_rows"),
            F.greatest("n", none).alias("only_in_full"), F.greatest(-F.col("n"), none).alias("only_in_incremental"),
        )
    )


def reconcile(spark: SparkSession, pairs: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Per table: row counts of both loads and the rows found in only one of them."""
    parts = [
        multiset_difference(f, i, cols).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _COUNTS])
        .select(F.lit(name).alias("table_name"), "*")
        for name, (f, i, cols) in pairs.items()
    ]
    return reduce(DataFrame.unionByName, parts)

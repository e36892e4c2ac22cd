"""Loads the rows that keep the source's constraints and sets the others aside with their reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import run_concurrently
from orderlake.specs import RAW_TABLES, RawTable

OUTCOMES = ["loaded", "not_null", "max_length", "primary_key"]
#: Copies of one row that are written out at a time.
_BLOCK = 10_000


def judge_rows(rows: DataFrame, spec: RawTable) -> DataFrame:
    """Adds ``outcome`` to every row: ``loaded``, or the first rule that it breaks.

    Of the valid rows of one primary key, one is loaded: the one whose content was
    first sent latest. Equal rows are counted before they are compared, so a key
    with very many repeats is no burden.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.not_null], F.lit(False))
    long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in spec.max_length.items()], F.lit(False))
    judged = rows.withColumn("outcome", F.when(missing, "not_null").when(long, "max_length").otherwise("loaded"))
    if not spec.primary_key:
        return judged
    key, content = spec.primary_key, F.struct(*spec.source_columns)
    sent = F.col("load_date") if spec.batched else F.lit(None).cast("date")
    valid = judged.where("outcome = 'loaded'").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    valid = valid.select("*", content.alias("content"), sent.alias("sent"))
    newest = (
        valid.groupBy(key, "content").agg(F.min("sent").alias("first"))
        .groupBy(F.col(key).alias("of_key")).agg(F.max(F.struct("first", "content")).alias("newest"))
    )
    chosen = F.col("content").eqNullSafe(F.col("newest.content")) & F.col("sent").eqNullSafe(F.col("newest.first"))
    ranked = valid.join(newest, F.col(key) == F.col("of_key")).withColumn("rest", F.col("copies") - F.when(chosen, 1).otherwise(0))
    loaded = ranked.where("rest < copies").select(*rows.columns, F.lit("loaded").alias("outcome"))
    # copies are spread in blocks, so that no array grows with them
    blocks = ranked.where("rest > 0").select(*rows.columns, "rest", F.explode(F.sequence(F.lit(0), F.col("rest") - 1, F.lit(_BLOCK))).alias("at"))
    others = blocks.select(*rows.columns, F.lit("primary_key").alias("outcome"), F.explode(
        F.array_repeat(F.lit(0), F.least(F.col("rest") - F.col("at"), F.lit(_BLOCK)).cast("int"))).alias("at")).drop("at")
    return judged.where("outcome <> 'loaded'").unionByName(loaded).unionByName(others)


def load_with_quarantine(spark: SparkSession, tables, root: str) -> DataFrame:
    """Stores every row once in ``<root>/<table>``: valid rows in its folder ``outcome=loaded``, the others in those of their reasons.

    Returns ``table_name, outcome, row_count`` with a row for each table and outcome.
    """

    def load(name: str) -> list[tuple[str, str, int]]:
        spec = RAW_TABLES[name]
        judged = judge_rows(tables[name], spec)
        judged.write.partitionBy("outcome").parquet(f"{root}/{name}")
        stored = spark.read.schema(judged.schema).parquet(f"{root}/{name}")
        counts = {r[0]: r[1] for r in stored.groupBy("outcome").count().collect()}
        return [(name, outcome, counts.get(outcome, 0)) for outcome in OUTCOMES]

    found = [row for rows in run_concurrently(load, RAW_TABLES) for row in rows]
    return spark.createDataFrame(found, "table_name string, outcome string, row_count bigint")

"""Address history of buyer records: every version of a record with the period in which it was valid.

A version is a distinct row, dated by the first batch that sent it. It holds until the next version of the same
``customer_id``. Of versions that one batch sent for the same record, the greatest counts; the others are stored with an empty
period, so that they are known if a later batch sends them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import is_small, probe_row_bound
from orderlake.plans.lake import Lake
from orderlake.specs import PROCESSED_COLUMNS

KEY = "customer_id"
VERSION = PROCESSED_COLUMNS["customers"]
TABLE = "customer_history"


def periods(versions: DataFrame) -> DataFrame:
    """``versions`` (the record's columns and ``valid_from``, in any number of copies) with ``valid_to``; equal to ``valid_from`` if never valid."""
    firsts = versions.groupBy(*VERSION).agg(F.min("valid_from").alias("valid_from"))
    same_day = Window.partitionBy(KEY, "valid_from").orderBy(*[F.desc_nulls_last(c) for c in VERSION])
    dated = firsts.withColumn("day", F.datediff("valid_from", F.lit("1970-01-01").cast("date")))
    later = Window.partitionBy(KEY).orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    shadowed = F.row_number().over(same_day) > 1
    return dated.withColumn("valid_to", F.min("valid_from").over(later)).withColumn(
        "valid_to", F.when(shadowed, F.col("valid_from")).otherwise(F.col("valid_to"))
    ).select(*VERSION, "valid_from", "valid_to")


def updated(history: DataFrame, batches: DataFrame) -> DataFrame:
    """``history`` after one or more dated batches of buyer records.

    Only records that the batches name are worked out anew. The others are copied, without a shuffle if the batches are small.
    """
    new = batches.where(F.col(KEY).isNotNull()).select(*VERSION, F.col("load_date").alias("valid_from")).distinct()
    named = new.select(KEY).distinct()
    if is_small(batches, probe_row_bound(named, [KEY])):
        named = F.broadcast(named)
    touched = history.join(named, KEY, "left_semi").select(*VERSION, "valid_from")
    return history.join(named, KEY, "left_anti").select(*history.columns).unionByName(periods(touched.unionByName(new)))


def apply_batches(lake: Lake, batches: DataFrame) -> None:
    """Brings the stored history up to date; readers see the new version once it is complete."""
    new = periods(batches.where(F.col(KEY).isNotNull()).withColumnRenamed("load_date", "valid_from"))
    old = stored(lake, new)
    result = new if old is None else updated(old, batches)
    result.write.mode("errorifexists").parquet(lake.new_version_path(TABLE))


def stored(lake: Lake, like: DataFrame) -> DataFrame | None:
    """The latest complete version of the stored history, never valid versions included."""
    found = lake.versions(TABLE)
    return lake.spark.read.schema(like.schema).parquet(f"{lake.processed_path(TABLE)}/version={found[-1]}") if found else None


def valid(history: DataFrame) -> DataFrame:
    """The versions that were ever valid."""
    return history.where("valid_to is null or valid_from < valid_to")

"""Continuous ingest of batch-fed tables with Structured Streaming.

Rows arrive in ascending ``load_date``; one date may arrive in several parts.
Each micro-batch is handled in ``foreachBatch``:

1. rows are put in the stored layout (delivered orders only, line totals);
2. a row is new when its ``load_date`` is the earliest among equal rows of the
   micro-batch and no stored row of a strictly earlier ``load_date`` equals it
   (NULL equal to NULL) - the same rule as the batch loader;
3. the new rows are written to ``<stored>/batch_id=<N>`` with overwrite of
   that folder only, so a micro-batch replayed after a failure replaces its own
   output and the stream's checkpoint makes the whole pipeline exactly-once;
4. running totals read back what step 3 wrote and fold it into a new version
   ``<totals>/version=<N>`` derived from the latest version before ``N``.

The stored table itself is the dedup state: no state store grows with the
number of distinct rows, and a hot key is handled by the shuffle joins'
skew handling rather than by one stateful task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import REPORT_MONEY, to_day
from orderlake.plans.incremental import new_rows, stored_rows
from orderlake.plans.lake import processed_schema
from orderlake.session import is_committed, list_dirs, path_exists
from orderlake.specs import INCREMENTAL_RULES, PROCESSED_COLUMNS, RAW_TABLES


def read_batch_stream(spark: SparkSession, landing: str, raw_table: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw rows landing under ``landing`` (Parquet or raw-zone CSV files)."""
    reader = spark.readStream.schema(RAW_TABLES[raw_table].schema).format(fmt)
    if fmt == "csv":
        from orderlake.sources.csv import _read_options

        reader = reader.options(**_read_options(raw_table == "order_reviews"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _stream_schema(table: str) -> T.StructType:
    s = processed_schema(table, with_load_date=True)
    return T.StructType(s.fields + [T.StructField("batch_id", T.LongType())])


def stored_stream_table(spark: SparkSession, stored: str, table: str, with_load_date: bool = False) -> DataFrame:
    """Rows stored by a stream so far (processed columns)."""
    cols = PROCESSED_COLUMNS[table] + (["load_date"] if with_load_date else [])
    if not path_exists(spark, stored):
        return spark.createDataFrame([], processed_schema(table, with_load_date))
    return spark.read.schema(_stream_schema(table)).parquet(stored).select(*cols)


def stored_before(spark: SparkSession, stored: str, table: str, batch_id: int) -> DataFrame:
    """Rows, with ``load_date``, that a stream stored in micro-batches before ``batch_id``."""
    return spark.read.schema(_stream_schema(table)).parquet(stored).where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")


@dataclass
class RunningTotal:
    """A small totals table kept up to date per micro-batch, one version per batch id.

    ``delta`` turns the rows stored by one micro-batch into partial totals per
    key; versions are merged by summing each measure (a NULL partial is skipped,
    so a total is NULL only while all its parts are NULL).
    """

    root: str
    keys: list[str]
    measures: list[str]
    delta: Callable[[DataFrame], DataFrame]
    schema: T.StructType = field(default=None)

    def _version(self, spark: SparkSession, before: int | None = None) -> int | None:
        found = []
        for name in list_dirs(spark, self.root):
            if name.startswith("version="):
                v = int(name.split("=", 1)[1])
                if (before is None or v < before) and is_committed(spark, f"{self.root}/{name}"):
                    found.append(v)
        return max(found) if found else None

    def current(self, spark: SparkSession) -> DataFrame:
        v = self._version(spark)
        if v is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/version={v}")

    def update(self, spark: SparkSession, stored_now: DataFrame, batch_id: int) -> None:
        prev_v = self._version(spark, before=batch_id)
        part = self.delta(stored_now).select(*self.keys, *self.measures)
        if prev_v is not None:
            prev = spark.read.schema(self.schema).parquet(f"{self.root}/version={prev_v}")
            part = prev.unionByName(part)
        merged = part.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        merged.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/version={batch_id}")


def orders_per_day_total(root: str) -> RunningTotal:
    """Stored delivered orders per purchase day."""
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("orders", T.LongType())])
    return RunningTotal(
        root,
        ["day"],
        ["orders"],
        lambda rows: rows.groupBy(to_day("order_purchase_timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("orders")
        ),
        schema,
    )


def category_sales_total(root: str, products: DataFrame) -> RunningTotal:
    """Unrounded ``sum(price)`` per English category of stored lines; ``products`` is translated."""
    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("raw_total", T.DecimalType(38, 2))])

    def delta(rows: DataFrame) -> DataFrame:
        per_product = rows.groupBy("product_id").agg(F.sum("price").alias("_s"))
        return (
            per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.sum("_s").alias("raw_total"))
        )

    return RunningTotal(root, ["category"], ["raw_total"], delta, schema)


class StreamIngest:
    """The ``foreachBatch`` handler storing the new rows of each micro-batch."""

    def __init__(self, table: str, stored: str, totals: list[RunningTotal] | None = None):
        self.table = table
        self.stored = stored
        self.totals = totals or []
        self.rule = INCREMENTAL_RULES[table]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = stored_rows(self.table, batch)
        history = None
        if path_exists(spark, self.stored):
            history = stored_before(spark, self.stored, self.table, batch_id)
        fresh = new_rows(rows, history, self.rule.compare, strictly_earlier=True, prune_on=self.rule.prune_on,
                         probe_on=self.rule.probe_on)
        fresh.write.mode("overwrite").parquet(f"{self.stored}/batch_id={batch_id}")
        for total in self.totals:
            total.update(spark, self.written(spark, batch_id), batch_id)

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch has stored."""
        schema = processed_schema(self.table, with_load_date=True)
        return spark.read.schema(schema).parquet(f"{self.stored}/batch_id={batch_id}")


def start_ingest(stream: DataFrame, table: str, stored: str, checkpoint: str,
                 totals: list[RunningTotal] | None = None, available_now: bool = True,
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Starts the ingest of ``stream`` into ``stored``; progress is kept in ``checkpoint``.

    By default the query processes what has landed and stops (a scheduled,
    restartable run); with ``available_now=False`` it runs continuously.
    """
    writer = stream.writeStream.foreachBatch(StreamIngest(table, stored, totals)).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def category_sales_result(total: RunningTotal, spark: SparkSession) -> DataFrame:
    """The category totals rounded to cents."""
    return total.current(spark).select(
        "category", F.round(F.col("raw_total"), 2).cast(REPORT_MONEY).alias("total_sales")
    )


def orders_per_day_result(total: RunningTotal, spark: SparkSession) -> DataFrame:
    return total.current(spark).select("day", "orders").orderBy(F.col("day").asc_nulls_first())

"""Delivered orders and delivery times per customer city, kept up to date while orders and buyer records both arrive.

One stream reads both tables, so one checkpoint covers both, and every micro-batch knows exactly which rows came before. An
order and its buyer record form a pair in the micro-batch that stores the later of the two: new orders meet all
buyer records stored so far, new buyer records meet the orders stored before. No state waits for the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.reports import DELIVERY_STEPS, city_milestone_sums, milestone_means
from orderlake.specs import INCREMENTAL_RULES, RAW_TABLES
from orderlake.streaming.ingest import RunningTotal, StreamIngest, stored_before

_MEASURES = ["pairs", *[f"{part}_{name}" for name, _, _ in DELIVERY_STEPS for part in ("sum", "count")]]
_SCHEMA = T.StructType([T.StructField("customer_city", T.StringType()), *[T.StructField(m, T.LongType()) for m in _MEASURES]])


def city_delivery_total(root: str) -> RunningTotal:
    """The running sums of every city, from which ``city_delivery_result`` takes the means."""
    return RunningTotal(root, ["customer_city"], _MEASURES, lambda sums: sums, _SCHEMA)


def city_delivery_result(total: RunningTotal, spark: SparkSession) -> DataFrame:
    return total.current(spark).select("customer_city", F.col("pairs").alias("order_count"), *milestone_means(DELIVERY_STEPS))


def start_city_delivery(orders: DataFrame, customers: DataFrame, folder: str) -> StreamingQuery:
    """Starts the report on streams of raw order headers and buyer records; processes what has landed and stops.

    Under ``folder`` lie both stored tables (``orders`` and ``customers``), the report's versions (``totals``) and the
    stream's progress (``checkpoint``). A micro-batch that is repeated after a stop replaces what it wrote.
    """
    ingests = {table: StreamIngest(table, f"{folder}/{table}") for table in ("orders", "customers")}
    total = city_delivery_total(f"{folder}/totals")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new, old = {}, {}
        for table, ingest in ingests.items():
            columns = RAW_TABLES[INCREMENTAL_RULES[table].raw].columns
            ingest(batch.where(F.col("arrived_in") == table).select(*columns), batch_id)
            new[table] = ingest.written(spark, batch_id)
            old[table] = stored_before(spark, ingest.stored, table, batch_id)
        pairs = city_milestone_sums(new["orders"], old["customers"].unionByName(new["customers"]), DELIVERY_STEPS)
        late = city_milestone_sums(old["orders"], new["customers"], DELIVERY_STEPS)
        total.update(spark, pairs.unionByName(late), batch_id)

    tagged = [rows.withColumn("arrived_in", F.lit(table)) for table, rows in (("orders", orders), ("customers", customers))]
    both = tagged[0].unionByName(tagged[1], allowMissingColumns=True)
    return (
        both.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )

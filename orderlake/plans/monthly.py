"""Delivered order lines stored by purchase month.

Every month is a folder of its own, and the table's log names the current folder of each. A load writes new folders for
the months that its batches change, and publishes them all at once. Reports open only the months they ask for.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import REPORT_MONEY, total_price
from orderlake.operators.joins import is_small, probe_row_bound
from orderlake.plans.lake import Lake
from orderlake.plans.warehouse import current_states, once
from orderlake.session import list_dirs
from orderlake.specs import DELIVERED, RAW_TABLES

TABLE = "monthly_sales"
#: The month of lines without a purchase time.
UNKNOWN = "unknown"


def delivered_lines(headers: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct lines of orders now delivered, with ``total_price`` and the purchase ``month`` as ``yyyy-MM``."""
    orders = current_states(headers).where(F.col("now.order_status") == DELIVERED).select(
        "order_id", F.coalesce(F.date_format("now.order_purchase_timestamp", "yyyy-MM"), F.lit(UNKNOWN)).alias("month")
    )
    return once(items, "order_items").withColumn("total_price", total_price()).join(orders, "order_id")


def stored(lake: Lake, live, since: str | None = None) -> DataFrame | None:
    """The stored lines of all months, or of those from ``since`` on; None if there is no such month."""
    months = [folder for folder in live if since is None or since <= _month(folder) < UNKNOWN]
    if not months:
        return None
    path = lake.processed_path(TABLE)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TABLES["order_items"].schema.fields if f.name != "load_date")
    reader = lake.spark.read.schema(f"{schema}, total_price decimal(18,2), month string").option("basePath", path)
    return reader.parquet(*[f"{path}/{folder}" for folder in months]).drop("job")


def _month(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def apply_batches(lake: Lake, headers: DataFrame, items: DataFrame, first: dt.date, last: dt.date) -> list[str]:
    """Brings the stored months up to date with the batches from ``first`` to ``last``; returns the months rewritten.

    ``headers`` and ``items`` hold these batches and all earlier ones, later ones are not read. All lines of the orders
    that the batches name are worked out anew. Applying batches again changes nothing.
    """
    headers, items = (rows.where(F.col("load_date") <= F.lit(last)) for rows in (headers, items))
    new = [rows.where(F.col("load_date") >= F.lit(first)).select("order_id") for rows in (headers, items)]
    named = new[0].union(new[1]).distinct()
    if is_small(named, probe_row_bound(named, ["order_id"])):
        named = F.broadcast(named)
    fresh = delivered_lines(headers.join(named, "order_id", "left_semi"), items.join(named, "order_id", "left_semi"))
    while True:
        log = lake.log(TABLE)
        old = stored(lake, log.live)
        lines = fresh
        if old is not None:
            # an order may leave the month that it was stored in; there are as many rows to collect as months
            left = {r.month for r in old.join(named, "order_id", "left_semi").select("month").distinct().collect()}
            joined = {r.month for r in fresh.select("month").distinct().collect()}
            changed = [folder for folder in log.live if _month(folder) in left | joined]
            if changed:
                lines = stored(lake, changed).join(named, "order_id", "left_anti").unionByName(fresh)
        else:
            changed = []
        job = f"job={last.isoformat()}-{uuid.uuid4().hex[:12]}"
        path = f"{lake.processed_path(TABLE)}/{job}"
        # tasks of even size, and few files for each month
        lines.hint("rebalance", "month").write.partitionBy("month").parquet(path)
        written = [f"{job}/{name}" for name in list_dirs(lake.spark, path) if name.startswith("month=")]
        if lake.publish(TABLE, log, [folder for folder in log.live if folder not in changed] + written):
            return sorted({_month(folder) for folder in changed + written})


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Orders, lines and exact sales of each month of ``lines``."""
    per_order = lines.groupBy("month", "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("sales"))
    return per_order.groupBy(F.to_date("month", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("sales").cast(REPORT_MONEY).alias("total_sales")
    )

"""Publishing dashboard reports as CSV files and JSON records.

Each report is computed once and cut from its lineage with a reliable
checkpoint (in the session's checkpoint folder); the CSV file, the JSON records
and the row count then read that copy. Reports are bounded aggregates (days,
cities, categories, months), so each is written as one headed CSV file and one
JSON Lines file, which dashboards open by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import reports as R
from orderlake.session import checkpoint_root, run_concurrently, write_as_file
from orderlake.sources.csv import read_csv_strings, write_csv
from orderlake.sources.json import to_json_records, write_json_records

# Published report names, in publishing order.
REPORT_NAMES = [
    "orders_per_day",
    "order_per_city",
    "categorywise_total_sales",
    "product_category_sales_by_month",
    "city_by_delivery_time_stats",
    "kpis",
]

# The column that names a report's rows; all others are numbers.
LABELS = {"day", "customer_city", "category", "year_month"}


def dashboard_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dashboard reports over processed tables (``customers``, ``orders``, ``order_items``,
    ``order_reviews``, ``products``), keyed by published name."""
    ranked = R.category_sales_ranked(tables["order_items"], tables["products"]).checkpoint(eager=True)
    return {
        "orders_per_day": R.orders_per_day(tables["orders"]),
        "order_per_city": R.top_cities_by_orders(tables["customers"], tables["orders"]),
        "categorywise_total_sales": R.category_sales_with_others(ranked),
        "product_category_sales_by_month": R.category_sales_by_month(
            tables["orders"], tables["order_items"], tables["products"], R.top_categories(ranked)
        ),
        "city_by_delivery_time_stats": R.city_delivery_stats(tables["orders"], tables["customers"]),
        "kpis": R.kpis(tables["products"], tables["customers"], tables["order_reviews"]),
    }


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], presentation_root: str) -> DataFrame:
    """Writes each report as ``<root>/<name>.csv`` and ``<root>/<name>.json``, replacing earlier
    copies; returns the row count of each report."""
    checkpoint_root(spark)
    reports = dashboard_reports(tables)

    def publish(name: str) -> tuple[str, int]:
        fixed = reports[name].checkpoint(eager=True)
        write_as_file(spark, lambda folder: write_csv(fixed, folder, single_file=True), f"{presentation_root}/{name}.csv")
        write_as_file(spark, lambda folder: write_json_records(fixed, folder), f"{presentation_root}/{name}.json")
        return name, fixed.count()

    out = run_concurrently(publish, REPORT_NAMES)
    return spark.createDataFrame(out, "report_name string, rows_written bigint")


def published_cells(spark: SparkSession, presentation_root: str) -> DataFrame:
    """Every number in the published files: ``report_name, file_format, label, measure, value``."""
    parts = []
    for name in REPORT_NAMES:
        table = read_csv_strings(spark, f"{presentation_root}/{name}.csv")
        records = spark.read.schema(table.schema).json(f"{presentation_root}/{name}.json")
        label = next((F.col(c) for c in table.columns if c in LABELS), F.lit(None).cast("string"))
        measures = [c for c in table.columns if c not in LABELS]
        for file_format, rows in (("csv", table), ("json", records)):
            parts.append(
                rows.select(
                    F.lit(name).alias("report_name"), F.lit(file_format).alias("file_format"), label.alias("label"),
                    *[F.col(c).cast("double").alias(c) for c in measures],
                ).unpivot(["report_name", "file_format", "label"], measures, "measure", "value")
            )
    return reduce(DataFrame.unionByName, parts)


def api_records(spark: SparkSession, presentation_root: str, names: list[str]) -> DataFrame:
    """What a web API answers for the published CSV files: a JSON record per row, every value as text."""
    parts = [
        to_json_records(read_csv_strings(spark, f"{presentation_root}/{name}.csv"), as_strings=True)
        .select(F.lit(f"{name}.csv").alias("file_name"), "record")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)

"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

The raw folder holds one Parquet export per source table (``<name>.parquet``).
Jobs that write (loads, exports, publishing) use a fresh folder under the
session's checkpoint root and return their audit rows; report and table jobs
return the lazy result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.aggregates import row_counts
from orderlake.operators.quality import check_constraints
from orderlake.operators.ranking import preview
from orderlake.plans import history, kpi_history, monthly, quarantine, warehouse
from orderlake.plans import reports as R
from orderlake.plans.database import bulk_load, write_source_csv
from orderlake.plans.full_load import export_tables as export_tables_to
from orderlake.plans.full_load import mirror_tables, run_full_load, run_mapped_load
from orderlake.plans.incremental import (
    apply_batch_folder, apply_pending, backfill, batch_sizes, compact, refresh_dimension, stored_table,
)
from orderlake.plans.incremental import incremental_load as run_incremental_load
from orderlake.plans.lake import Lake
from orderlake.plans.publish import REPORT_NAMES, api_records, published_cells
from orderlake.plans.publish import publish_reports as publish_to
from orderlake.plans.reconcile import reconcile
from orderlake.sources.batches import read_load_batch, write_load_batch
from orderlake.sources.csv import read_csv_inferred, read_csv_strings, read_csv_typed, read_raw_csv, write_csv
from orderlake.sources.json import to_json_records
from orderlake.sources.views import register_views
from orderlake.specs import BATCH_TABLES, INCREMENTAL_RULES, PROCESSED_COLUMNS, PROCESSED_TABLES
from orderlake.plans import transforms as TF
from orderlake.session import new_run_folder, path_exists, run_concurrently
from orderlake.sources.parquet import read_raw_table, write_compacted
from orderlake.specs import RAW_TABLES, TRANSLATION


class RawTables:
    """Lazy, typed access to the raw tables of one export folder.

    ``fmt="parquet"`` reads ``<root>/<table>.parquet``; ``fmt="csv"`` reads the
    raw-zone CSV exports ``<root>/<table>.csv`` bound by position to the
    declared schemas.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.fmt == "csv":
                self._cache[name] = read_raw_csv(self.spark, self.root, name)
            else:
                self._cache[name] = read_raw_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None when the export folder lacks it."""
        if name not in self._cache and not path_exists(self.spark, f"{self.root}/{name}.{self.fmt}"):
            return None
        return self[name]

    def all(self) -> dict[str, DataFrame]:
        return {n: self[n] for n in RAW_TABLES}

    def processed(self, name: str, profile: str = "standard") -> DataFrame:
        return TF.clean_table(name, self, profile)


# ---- processed tables -------------------------------------------------------------


def clean_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TF.clean_customers(RawTables(spark, sf_dir)["customers"])


def clean_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TF.clean_order_items(RawTables(spark, sf_dir)["order_items"])


def clean_order_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TF.clean_order_payments(RawTables(spark, sf_dir)["order_payments"])


def clean_order_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TF.clean_order_reviews(RawTables(spark, sf_dir)["order_reviews"])


def clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TF.clean_orders(RawTables(spark, sf_dir)["order_headers"])


def clean_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return TF.clean_products(raw["products"], raw[TRANSLATION])


def clean_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return TF.clean_sellers(RawTables(spark, sf_dir)["sellers"])


# ---- reports over the processed tables ---------------------------------------------


def _ranked(raw: RawTables) -> DataFrame:
    return R.category_sales_ranked(raw.processed("order_items"), raw.processed("products"))


def orders_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.orders_per_day(RawTables(spark, sf_dir).processed("orders"))


def top_cities_by_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.top_cities_by_orders(raw.processed("customers"), raw.processed("orders"))


def category_sales_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ranked(RawTables(spark, sf_dir))


def category_sales_with_others(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.category_sales_with_others(_ranked(RawTables(spark, sf_dir)))


def category_sales_with_others_upper(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.category_sales_with_others_upper(_ranked(RawTables(spark, sf_dir)))


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.top_categories(_ranked(RawTables(spark, sf_dir)))


def category_sales_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.category_sales_by_month(
        raw.processed("orders"), raw.processed("order_items"), raw.processed("products"), R.top_categories(_ranked(raw))
    )


def city_delivery_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.city_delivery_stats(raw.processed("orders"), raw.processed("customers"))


def city_approval_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.city_approval_stats(raw.processed("orders"), raw.processed("customers"))


def top_categories_by_avg_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.top_categories_by_avg_price(raw["order_items"], raw["products"])


def top_categories_by_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.top_categories_by_reviews(raw["order_reviews"], raw["order_items"], raw["products"], raw[TRANSLATION])


def kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.kpis(raw.processed("products"), raw["customers"], raw["order_reviews"])


def kpis_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return R.kpis_approx(raw.processed("products"), raw["customers"], raw["order_reviews"])


# ---- raw-table inspection -----------------------------------------------------------


def table_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First 20 order-header rows ordered by id, buyer, batch date, then the remaining columns."""
    order = [
        "order_id",
        "customer_id",
        "load_date",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ]
    df = RawTables(spark, sf_dir)["order_headers"]
    return preview(df, 20, order).select(*RAW_TABLES["order_headers"].columns)


def batch_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows delivered per batch date for each batch-fed raw table."""
    raw = RawTables(spark, sf_dir)
    tables = {t: raw[t] for t in ("customers", "order_headers", "order_items", "order_payments", "order_reviews")}
    return row_counts(tables, by="load_date").select("table_name", "load_date", F.col("row_count").cast("bigint"))


# Length rules checked by the constraint report: the two-letter state codes.
STATE_LENGTHS = {"customers": {"customer_state": 2}, "sellers": {"seller_state": 2}}


def constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of the source's not-null, primary-key and state-length rules, without loading."""
    raw = RawTables(spark, sf_dir)
    names = ["customers", "order_headers", "order_items", "order_payments", "order_reviews", "products", "sellers"]
    parts = [check_constraints(raw[t], RAW_TABLES[t], STATE_LENGTHS.get(t, {})) for t in names]
    return reduce(DataFrame.unionByName, parts)


def adhoc_sql_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registers the processed tables and category totals as views and lists them with row counts by SQL."""
    raw = RawTables(spark, sf_dir)
    views = {t: raw.processed(t) for t in PROCESSED_TABLES}
    views["category_totals"] = R.category_totals(views["order_items"], views["products"])
    names = register_views(spark, views)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}" for n in names)
    return spark.sql(sql)


def export_report_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The category chart as JSON object texts, one per row, NULL totals kept as null."""
    return to_json_records(category_sales_with_others(spark, sf_dir))


def reviews_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the reviews as raw-zone CSV and reads them back with the declared schema."""
    folder = new_run_folder(spark, "reviews-csv")
    write_csv(RawTables(spark, sf_dir)["order_reviews"], f"{folder}/order_reviews.csv")
    return read_csv_typed(spark, f"{folder}/order_reviews.csv", RAW_TABLES["order_reviews"].schema)


# ---- loads ----------------------------------------------------------------------------


def full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuilds the seven processed tables from the typed raw tables; rows written per table."""
    return run_full_load(spark, RawTables(spark, sf_dir), f"{new_run_folder(spark, 'full-load')}/processed")


def full_load_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full load with timestamps cut to dates, approval time and review message dropped."""
    folder = new_run_folder(spark, "full-load-dates")
    return run_full_load(spark, RawTables(spark, sf_dir), f"{folder}/processed", profile="dates")


def export_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies the eight source tables whole to raw-zone CSV; rows written per table."""
    return export_tables_to(spark, RawTables(spark, sf_dir), f"{new_run_folder(spark, 'export')}/raw")


def full_load_mapped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exports the source tables as CSV, then loads them as text cast by column name."""
    folder = new_run_folder(spark, "mapped-load")
    export_tables_to(spark, RawTables(spark, sf_dir), f"{folder}/raw")
    return run_mapped_load(spark, f"{folder}/raw", f"{folder}/processed")


def mirror_processed_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load, then a whole-table CSV copy of each processed table; rows per copy."""
    folder = new_run_folder(spark, "mirror")
    run_full_load(spark, RawTables(spark, sf_dir), f"{folder}/processed")
    return mirror_tables(spark, f"{folder}/processed", f"{folder}/processed_csv")


def bulk_load_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the source tables as CSV, then loads each into a typed, constrained catalog table."""
    folder = new_run_folder(spark, "bulk-load")
    write_source_csv(spark, RawTables(spark, sf_dir), f"{folder}/csv")
    return bulk_load(spark, f"{folder}/csv", location=f"{folder}/warehouse")


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, new_run_folder(spark, name))


def _incremental(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    lake = _lake(spark, f"incremental-{table}")
    raw = RawTables(spark, sf_dir)
    apply_pending(spark, raw[INCREMENTAL_RULES[table].raw], table, lake)
    return stored_table(lake, table)


def incremental_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyer records stored after every dated batch: only the first batch of each customer_id."""
    return _incremental(spark, sf_dir, "customers")


def incremental_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines stored after every dated batch, with total_price."""
    return _incremental(spark, sf_dir, "order_items")


def incremental_order_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payment rows stored after every dated batch."""
    return _incremental(spark, sf_dir, "order_payments")


def incremental_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered order states stored after every dated batch."""
    return _incremental(spark, sf_dir, "orders")


def incremental_order_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviews stored after every dated batch, compared on all columns but the message."""
    return _incremental(spark, sf_dir, "order_reviews")


def incremental_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every dated batch of the five batch-fed tables in order; one audit row per batch and table."""
    return backfill(spark, RawTables(spark, sf_dir), _lake(spark, "backfill"))


def concurrent_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two loaders apply all batches to the same stored tables at once; the batches and rows that their logs hold, and the rows stored."""
    lake = _lake(spark, "concurrent-loads")
    run_concurrently(lambda _: backfill(spark, RawTables(spark, sf_dir), lake, mirror=False), range(2))
    found = []
    for table in BATCH_TABLES:
        batches = lake.log(table).batches
        found.append((table, len(batches), sum(n for _, _, n, *_ in batches), lake.stored_count(table)))
    return spark.createDataFrame(found, "table_name string, batches_applied bigint, rows_written bigint, stored_rows bigint")


def compact_stored_tables(spark: SparkSession, sf_dir: str, loads: int = 4) -> DataFrame:
    """Merges the files that ``loads`` loads have left in each stored table, while a reader that began before goes on."""
    raw, lake = RawTables(spark, sf_dir), _lake(spark, "compact")

    def load_and_compact(table: str) -> tuple:
        rows = raw[INCREMENTAL_RULES[table].raw]
        sizes = batch_sizes(rows)
        apply_pending(spark, rows, table, lake, dates_per_job=max(1, -(-len(sizes) // loads)), mirror=False, sizes=sizes)
        before, reader = len(lake.stored_or_empty(table).inputFiles()), lake.stored_or_empty(table)
        compact(lake, table)
        return table, lake.stored_count(table), reader.count(), before, len(lake.stored_or_empty(table).inputFiles())

    found = run_concurrently(load_and_compact, BATCH_TABLES)
    schema = "table_name string, stored_rows bigint, reader_rows bigint, files_before bigint, files_after bigint"
    return spark.createDataFrame(found, schema)


def latest_batch_date(raw: RawTables, table: str = "order_headers"):
    """The most recent batch date of a batch-fed raw table (order headers by default)."""
    return raw[table].agg(F.max("load_date")).first()[0]


def latest_full_batch_date(raw: RawTables):
    """The most recent batch date on which every batch-fed raw table received rows, or any did if none has all.

    Tables that the export lacks are left out.
    """
    tables = [t for t in (raw.get(r.raw) for r in INCREMENTAL_RULES.values()) if t is not None]
    dates = [t.select("load_date").distinct() for t in tables]
    common = reduce(DataFrame.intersect, dates).agg(F.max("load_date")).first()[0]
    return common or reduce(DataFrame.union, dates).agg(F.max("load_date")).first()[0]


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the latest batch that carries every batch-fed table on top of all earlier batches.

    One outcome row per processed table.
    """
    raw = RawTables(spark, sf_dir)
    return run_incremental_load(spark, raw, _lake(spark, "incremental-load"), latest_full_batch_date(raw))


def _with_stored_rows(lake: Lake, outcomes: DataFrame) -> list[tuple]:
    """Outcome rows (one per processed table) with the number of rows that each table now holds."""
    return [(*row, lake.stored_count(row.table_name)) for row in outcomes.collect()]


def incremental_load_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lays the latest batch down as a dated folder of CSV files and applies that to the tables stored so far.

    One row per processed table, with its outcome and the rows that it then holds.
    """
    raw, lake = RawTables(spark, sf_dir), _lake(spark, "load-folder")
    day = latest_full_batch_date(raw)
    landing = f"{lake.root}/landing"

    def prepare(name: str) -> None:
        rule = next((t for t, r in INCREMENTAL_RULES.items() if r.raw == name), None)
        rows = raw[name]
        if rule:
            apply_pending(spark, rows.where(F.col("load_date") < F.lit(day)), rule, lake, mirror=False)
            rows = rows.where(F.col("load_date") == F.lit(day))
            if rows.isEmpty():
                return
        write_load_batch(rows, landing, day.isoformat(), name)

    run_concurrently(prepare, RAW_TABLES)
    found = _with_stored_rows(lake, apply_batch_folder(spark, landing, lake, day))
    return spark.createDataFrame(found, "table_name string, status string, rows_written bigint, stored_rows bigint")


def incremental_load_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the latest batch twice; the second run stores nothing again. One row per run and processed table."""
    raw, lake = RawTables(spark, sf_dir), _lake(spark, "load-replay")
    day = latest_full_batch_date(raw)
    found = [
        (run, *row) for run in (1, 2) for row in _with_stored_rows(lake, run_incremental_load(spark, raw, lake, day))
    ]
    return spark.createDataFrame(
        found, "run int, table_name string, status string, rows_written bigint, stored_rows bigint"
    )


def _periods(loads: int, *tables: DataFrame) -> list[tuple]:
    """The first and last date of each of ``loads`` loads that share the batch dates of ``tables``."""
    days = sorted({r[0] for r in reduce(DataFrame.union, [t.select("load_date").distinct() for t in tables]).collect()})
    step = max(1, -(-len(days) // loads))
    return [(days[i], days[min(i + step, len(days)) - 1]) for i in range(0, len(days), step)]


def customer_address_history(spark: SparkSession, sf_dir: str, loads: int = 3) -> DataFrame:
    """Every address that buyer records have had, with its period, after ``loads`` loads of the dated batches."""
    rows, lake = RawTables(spark, sf_dir)["customers"], _lake(spark, "address-history")
    for first, last in _periods(loads, rows) or [(None, None)]:
        history.apply_batches(lake, rows.where(F.col("load_date").between(first, last)))
    return history.valid(history.stored(lake, history.periods(rows.withColumnRenamed("load_date", "valid_from"))))


def load_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loads all rows that keep the source's constraints and sets the others aside; rows per table and outcome."""
    return quarantine.load_with_quarantine(spark, RawTables(spark, sf_dir), new_run_folder(spark, "quarantine"))


# ---- tables for analysts ----------------------------------------------------------------


def order_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per order with its current state and totals, stored as the table's next version."""
    raw = RawTables(spark, sf_dir)
    facts = warehouse.order_facts(raw["order_headers"], raw["order_items"], raw["order_payments"], raw["order_reviews"])
    path = _lake(spark, "order-facts").new_version_path("order_facts")
    facts.write.parquet(path)
    return spark.read.schema(facts.schema).parquet(path)


def seller_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, sales, late deliveries and review scores of every seller."""
    raw = RawTables(spark, sf_dir)
    return warehouse.seller_scorecard(raw["sellers"], raw["order_items"], order_fact_table(spark, sf_dir))


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People of each first-purchase month who ordered again, by months since then."""
    raw = RawTables(spark, sf_dir)
    return warehouse.customer_retention(raw["customers"], raw["order_headers"])


def product_sales_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every product sold by its sales, with the running total of the products up to it."""
    return warehouse.product_sales_ranked(RawTables(spark, sf_dir)["order_items"], new_run_folder(spark, "ranked-sales"))


def monthly_sales_store(spark: SparkSession, sf_dir: str, since: str = "2017-01", loads: int = 3) -> DataFrame:
    """Stores delivered lines by purchase month in ``loads`` loads, then reports the sales of each month from ``since`` on."""
    raw, lake = RawTables(spark, sf_dir), _lake(spark, "monthly-sales")
    headers, items = raw["order_headers"], raw["order_items"]
    for first, last in _periods(loads, headers, items):
        monthly.apply_batches(lake, headers, items, first, last)
    lines = monthly.stored(lake, lake.log(monthly.TABLE).live, since)
    return monthly.monthly_sales(monthly.delivered_lines(headers, items).limit(0) if lines is None else lines)


def kpi_growth(spark: SparkSession, sf_dir: str, loads: int = 3) -> DataFrame:
    """The headline counts after every batch, from summaries that ``loads`` loads have stored."""
    raw, folder = RawTables(spark, sf_dir), f"{new_run_folder(spark, 'kpi-history')}/summaries"
    customers, reviews = raw["customers"], raw["order_reviews"]
    for first, last in _periods(loads, customers, reviews) or [(None, None)]:
        kpi_history.add_batches(folder, *[t.where(F.col("load_date").between(first, last)) for t in (customers, reviews)])
    return kpi_history.growth(spark.read.parquet(folder))


def refresh_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replaces the stored products with the translated snapshot; returns the stored table."""
    raw = RawTables(spark, sf_dir)
    lake = _lake(spark, "refresh-products")
    refresh_dimension(spark, lake, "products", raw["products"], raw.get(TRANSLATION))
    return lake.current_snapshot("products")


def refresh_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replaces the stored sellers with the snapshot; returns the stored table."""
    raw = RawTables(spark, sf_dir)
    lake = _lake(spark, "refresh-sellers")
    refresh_dimension(spark, lake, "sellers", raw["sellers"])
    return lake.current_snapshot("sellers")


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load against the replayed incremental load: rows found in only one of them, per table."""
    raw = RawTables(spark, sf_dir)
    lake = _lake(spark, "reconcile")
    full_root = f"{lake.root}/full"
    run_full_load(spark, raw, full_root)
    backfill(spark, raw, lake, mirror=False)
    pairs = {
        t: (spark.read.parquet(f"{full_root}/{t}"), stored_table(lake, t), PROCESSED_COLUMNS[t])
        for t in ("customers", "order_items", "order_payments", "order_reviews", "orders")
    }
    return reconcile(spark, pairs)


# ---- publishing -------------------------------------------------------------------------


def publish_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publishes the dashboard reports over the full load as CSV files and JSON records."""
    return _publish_full(spark, sf_dir, _lake(spark, "publish"))


def publish_reports_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publishes the dashboard reports and reads every number in both copies of each back."""
    lake = _lake(spark, "publish-files")
    _publish_full(spark, sf_dir, lake)
    return published_cells(spark, lake.presentation_root)


def _publish_full(spark: SparkSession, sf_dir: str, lake: Lake) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    run_full_load(spark, raw, f"{lake.root}/processed")
    tables = {t: spark.read.parquet(f"{lake.root}/processed/{t}") for t in PROCESSED_TABLES}
    return publish_to(spark, tables, lake.presentation_root)


def publish_reports_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publishes the dashboard reports over the incrementally loaded stored tables."""
    return _publish_incremental(spark, sf_dir, _lake(spark, "publish-incremental"))


def dashboard_api_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records that the dashboard's API answers for each published report but the KPIs, all values as text."""
    lake = _lake(spark, "api-records")
    _publish_incremental(spark, sf_dir, lake)
    return api_records(spark, lake.presentation_root, [name for name in REPORT_NAMES if name != "kpis"])


def _publish_incremental(spark: SparkSession, sf_dir: str, lake: Lake) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    backfill(spark, raw, lake, tables=["customers", "orders", "order_items", "order_reviews"], mirror=False)
    tables = {t: stored_table(lake, t) for t in ("customers", "orders", "order_items", "order_reviews")}
    tables["products"] = TF.clean_products(raw["products"], raw[TRANSLATION])
    return publish_to(spark, tables, lake.presentation_root)


# ---- raw-zone readers and writers ----------------------------------------------------


def translation_csv_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The category translation exported as CSV and read back with names and types inferred."""
    folder = new_run_folder(spark, "inferred-csv")
    write_csv(RawTables(spark, sf_dir)[TRANSLATION], f"{folder}/{TRANSLATION}.csv")
    return read_csv_inferred(spark, f"{folder}/{TRANSLATION}.csv")


def customers_csv_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyer records exported as CSV and read back as text, as a managed ETL job sees them."""
    folder = new_run_folder(spark, "text-csv")
    write_csv(RawTables(spark, sf_dir)["customers"], f"{folder}/customers.csv")
    return read_csv_strings(spark, f"{folder}/customers.csv")


def latest_payment_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The payments of the latest full batch, written as a dated batch folder and read back from it."""
    raw = RawTables(spark, sf_dir)
    day = latest_full_batch_date(raw).isoformat()
    folder = new_run_folder(spark, "dated-batch")
    write_load_batch(raw["order_payments"].where(F.col("load_date") == F.lit(day).cast("date")), folder, day,
                     "order_payments")
    return read_load_batch(spark, folder, day, "order_payments")


def compacted_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines rewritten as few zstd-compressed Parquet files of even size and read back."""
    folder = new_run_folder(spark, "compacted")
    write_compacted(RawTables(spark, sf_dir)["order_items"], f"{folder}/order_items", compression="zstd")
    return spark.read.parquet(f"{folder}/order_items")

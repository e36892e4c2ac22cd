"""Folder layout of one lake and typed access to its stored tables.

::

    <root>/processed/<table>/batch=<d>-<id>/     batch-fed tables, one folder per load job
                                                 (<d> = first batch date the job applied)
    <root>/processed/<table>/version=<n>/        snapshot tables (products, sellers)
    <root>/processed/<table>/                    full-load tables (plain Parquet)
    <root>/processed_csv/<table>/batch=<d>-<id>/ CSV mirrors of batch-fed tables, a folder for each load job
    <root>/processed_csv/<table>/                CSV mirrors of the other tables
    <root>/audit/loads/<table>/<n>.json          the table's log: its live folders and one row per applied batch
    <root>/presentation/<report>.csv|.json       published reports
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.session import create_once, is_committed, list_dirs, list_files, path_exists, read_text
from orderlake.specs import PROCESSED_COLUMNS, RAW_TABLES, PROCESSED_FROM_RAW

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("job", T.StringType()),
    ]
)


def processed_schema(table: str, with_load_date: bool = False, with_job: bool = False) -> T.StructType:
    """Schema of a processed table in the standard layout."""
    raw = {f.name: f.dataType for f in RAW_TABLES[PROCESSED_FROM_RAW[table]].schema.fields}
    raw["order_approved_timestamp"] = raw.get("order_approved_at")
    raw["total_price"] = T.DecimalType(18, 2)
    raw["category"] = T.StringType()
    raw["product_weight_g"] = T.IntegerType()
    fields = [T.StructField(c, raw[c]) for c in PROCESSED_COLUMNS[table]]
    if with_load_date:
        fields.append(T.StructField("load_date", T.DateType()))
    if with_job:
        fields.append(T.StructField("batch", T.StringType()))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableLog:
    """What a batch-fed table consists of, and every batch applied to it, as of one version.

    Its size is bounded by the number of batch dates, so each version is stored whole in one small file.
    """

    version: int = 0
    #: Job folders that make up the table.
    live: tuple[str, ...] = ()
    #: ``load_date, status, rows_written, applied_at, job`` of each applied batch, dates and times as ISO text.
    batches: tuple[tuple, ...] = ()

    @property
    def dates(self) -> set[dt.date]:
        return {dt.date.fromisoformat(b[0]) for b in self.batches}


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    def processed_path(self, table: str) -> str:
        return f"{self.root}/processed/{table}"

    def mirror_path(self, table: str) -> str:
        return f"{self.root}/processed_csv/{table}"

    def audit_path(self, table: str) -> str:
        return f"{self.root}/audit/loads/{table}"

    @property
    def presentation_root(self) -> str:
        return f"{self.root}/presentation"

    # ---- batch-fed stored tables ------------------------------------------------

    def log(self, table: str) -> TableLog:
        """The latest version of a table's log; version 0 before the first load."""
        versions = [int(name[:-5]) for name in list_files(self.spark, self.audit_path(table)) if name[:-5].isdigit()]
        if not versions:
            return TableLog()
        found = json.loads(read_text(self.spark, self._version(table, max(versions))))
        return TableLog(max(versions), tuple(found["live"]), tuple(map(tuple, found["batches"])))

    def publish(self, table: str, log: TableLog, live, batches=()) -> bool:
        """Makes ``live`` the table's folders and records ``batches`` besides those of ``log``, both at once.

        False, without any change, if another load or compaction has published a version after ``log``.
        """
        text = json.dumps({"live": list(live), "batches": [*log.batches, *batches]})
        return create_once(self.spark, self._version(table, log.version + 1), text)

    def _version(self, table: str, number: int) -> str:
        return f"{self.audit_path(table)}/{number:010}.json"

    def stored(self, table: str, jobs=None) -> DataFrame | None:
        """Stored rows of a batch-fed table with ``load_date`` and the ``batch`` folder, or None before the first load.

        Only the live folders of the table's log are read: a job's rows become
        visible once its log version is published, so the folder of a job that
        stopped before that point is never read (and never deleted). ``jobs``
        names other folders to read.
        """
        jobs = self.log(table).live if jobs is None else jobs
        if not jobs:
            return None
        path = self.processed_path(table)
        reader = self.spark.read.schema(processed_schema(table, True, True)).option("basePath", path)
        return reader.parquet(*[f"{path}/batch={job}" for job in jobs])

    def stored_or_empty(self, table: str) -> DataFrame:
        df = self.stored(table)
        if df is None:
            df = self.spark.createDataFrame([], processed_schema(table, True, True))
        return df

    def audit(self, table: str) -> DataFrame | None:
        """One row per applied batch, or None before the first load."""
        batches = self.log(table).batches
        if not batches:
            return None
        rows = [(dt.date.fromisoformat(day), table, status, n, dt.datetime.fromisoformat(at), job) for day, status, n, at, job in batches]
        return self.spark.createDataFrame(rows, AUDIT_SCHEMA)

    # ---- snapshot tables -----------------------------------------------------------

    def versions(self, table: str, committed: bool = True) -> list[int]:
        """Snapshot versions of a table, ascending; by default only those whose write committed."""
        path = self.processed_path(table)
        out = []
        for name in list_dirs(self.spark, path):
            if name.startswith("version=") and (not committed or is_committed(self.spark, f"{path}/{name}")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def new_version_path(self, table: str) -> str:
        """Folder of a table's next version, past every existing one: a stopped attempt's is neither reused nor removed."""
        versions = self.versions(table, committed=False)
        return f"{self.processed_path(table)}/version={versions[-1] + 1 if versions else 1}"

    def stored_count(self, table: str) -> int:
        """Rows now stored of a processed table of either kind; 0 before its first load."""
        df = self.current_snapshot(table) if table in ("products", "sellers") else self.stored(table)
        return 0 if df is None else df.count()

    def current_snapshot(self, table: str) -> DataFrame | None:
        v = self.versions(table)
        if not v:
            return None
        return self.spark.read.schema(processed_schema(table)).parquet(f"{self.processed_path(table)}/version={v[-1]}")

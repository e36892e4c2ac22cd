"""Readers and writers: Parquet lake tables, raw-zone CSV, dated batches, JDBC, JSON."""

from orderlake.sources.csv import (
    read_csv_inferred,
    read_csv_strings,
    read_csv_typed,
    write_csv,
)
from orderlake.sources.parquet import (
    read_parquet,
    read_raw_table,
    write_compacted,
    write_parquet_append,
    write_parquet_overwrite,
)
from orderlake.sources.json import to_json_records, write_json_records
from orderlake.sources.views import register_views

__all__ = [
    "read_csv_inferred",
    "read_csv_strings",
    "read_csv_typed",
    "write_csv",
    "read_parquet",
    "read_raw_table",
    "write_compacted",
    "write_parquet_append",
    "write_parquet_overwrite",
    "to_json_records",
    "write_json_records",
    "register_views",
]

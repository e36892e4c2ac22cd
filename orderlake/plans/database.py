"""Bulk load of raw CSV into typed, constrained source tables.

Each table is created in the session catalog with its declared column types
(``VARCHAR(n)`` lengths are enforced by Spark on insert) and loaded from CSV
only when the whole file parses and no row breaks a declared constraint
(not-null, primary key, maximum length); otherwise it is rejected and loads
nothing. Spark's file tables do not enforce primary keys or NOT NULL, so both
are checked here before the insert. A JDBC target can be given instead of the
catalog to load an external database with the same checks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.quality import check_constraints
from orderlake.session import new_run_folder
from orderlake.sources.csv import read_csv_typed, write_csv
from orderlake.sources.jdbc import write_jdbc_table
from orderlake.specs import RAW_TABLES, RawTable


def source_schema(spec: RawTable) -> T.StructType:
    """Source columns of a raw table, without the batch date."""
    return T.StructType([f for f in spec.schema.fields if f.name != "load_date"])


def column_ddl(spec: RawTable) -> str:
    """Declared database types: ``VARCHAR(n)`` for bounded text, NOT NULL where declared."""
    parts = []
    for f in source_schema(spec).fields:
        if isinstance(f.dataType, T.StringType) and f.name in spec.max_length:
            t = f"VARCHAR({spec.max_length[f.name]})"
        else:
            t = f.dataType.simpleString().upper()
        parts.append(f"`{f.name}` {t}" + (" NOT NULL" if f.name in spec.not_null else ""))
    return ", ".join(parts)


def write_source_csv(spark: SparkSession, tables, csv_root: str) -> None:
    """Writes each source table, without ``load_date``, as headed CSV."""
    for name, spec in RAW_TABLES.items():
        write_csv(tables[name].select(*spec.source_columns), f"{csv_root}/{name}.csv")


def _violations(df: DataFrame, spec: RawTable) -> int:
    """Rows breaking a constraint; every cell is parsed, so a bad one raises under FAILFAST."""
    v = check_constraints(df, spec, include_zero=False).agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0]
    df.agg(F.max(F.xxhash64(*df.columns))).first()
    return int(v)


#: Conditions of errors that the data causes, not the cluster.
_DATA_ERRORS = ("MALFORMED_RECORD", "EXCEED_LIMIT_LENGTH", "NOT_NULL_ASSERT_VIOLATION", "CAST_INVALID_INPUT", "NUMERIC_VALUE_OUT_OF_RANGE")


def _raise_unless_data(exc: Exception) -> None:
    if not any(name in str(exc) for name in _DATA_ERRORS):
        raise exc


def bulk_load(spark: SparkSession, csv_root: str, database: str | None = None, location: str | None = None,
              jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Loads ``<csv_root>/<table>.csv`` for every source table; returns ``(table_name, status, rows_loaded)``."""
    database = database or f"source_{uuid.uuid4().hex[:8]}"
    if jdbc_url is None:
        location = location or new_run_folder(spark, "warehouse")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    out = []
    for name, spec in RAW_TABLES.items():
        df = read_csv_typed(spark, f"{csv_root}/{name}.csv", source_schema(spec), mode="FAILFAST")
        try:
            bad = _violations(df, spec)
        except Exception as exc:  # an unparsable value rejects the table
            _raise_unless_data(exc)
            bad = -1
        if bad != 0:
            out.append((name, "rejected", 0))
            continue
        try:
            if jdbc_url is not None:
                write_jdbc_table(df, jdbc_url, name, properties=jdbc_properties)
                n = df.count()
            else:
                spark.sql(f"CREATE TABLE `{database}`.`{name}` ({column_ddl(spec)}) USING parquet")
                df.write.insertInto(f"`{database}`.`{name}`")
                n = spark.table(f"`{database}`.`{name}`").count()
        except Exception as exc:  # a value the database type rejects fails the whole table
            if jdbc_url is None:
                _raise_unless_data(exc)
            out.append((name, "rejected", 0))
            continue
        out.append((name, "loaded", n))
    return spark.createDataFrame(out, "table_name string, status string, rows_loaded bigint")

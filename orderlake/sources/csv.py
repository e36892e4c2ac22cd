"""Raw-zone CSV: headed, comma-separated, UTF-8, RFC 4180 quoting.

Free text (review messages) holds commas, doubled quotes, CR/LF line breaks and
leading or trailing spaces, so the writer quotes such fields with doubled quotes
and keeps whitespace, and the reader parses quoted line breaks. A NULL is an
unquoted empty field and an empty string is ``""``; the reader keeps the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.specs import RAW_TABLES

# Shared by writer and reader: RFC 4180 quote escaping and untrimmed text.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Timestamps are written without the ISO 'T', as the source database exports them.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"

# A file with quoted line breaks is read by one task, so tables are written in files of at most this many rows.
ROWS_PER_FILE = 500_000

# On read an unquoted empty field is NULL, a quoted empty field stays "".
_NULL_ON_READ = "\u0000"


def _read_options(multiline: bool) -> dict[str, str]:
    return {
        **CSV_TEXT_OPTIONS,
        "nullValue": _NULL_ON_READ,
        "emptyValue": "",
        "multiLine": "true" if multiline else "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
    }


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "PERMISSIVE",
    multiline: bool = True,
) -> DataFrame:
    """Headed CSV bound by position to ``schema``.

    In PERMISSIVE mode a bad cell becomes NULL; FAILFAST raises on the first one.
    Any text may hold a quoted line break. Turn ``multiline`` off only for files
    known to have none: tasks can then share a large file.
    """
    opts = _read_options(multiline)
    opts["mode"] = mode
    opts["enforceSchema"] = "true"
    return spark.read.schema(schema).options(**opts).csv(path)


#: Added by ``read_csv_with_rejects``: a bad record's text and its file.
REJECTED = ("rejected_record", "rejected_file")


def read_csv_with_rejects(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Headed CSV bound by position to ``schema``, with every record that does not fit it kept as text.

    A record is rejected if a field is missing or does not fit its type. Its columns are then NULL, and ``rejected_record`` and
    ``rejected_file`` hold its text, without the line break that ends it, and its file; they are NULL for all others. Columns of ``schema`` that ``path``
    has as folders ``<column>=<value>`` keep their values.
    """
    record, file = REJECTED
    options = {**_read_options(multiline), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": record, "enforceSchema": "true", "columnPruning": "false"}
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(record, T.StringType())])).options(**options).csv(path)
    in_folders = set(spark.read.format("text").load(path).columns) - {"value"}
    bad = F.col(record).isNotNull()
    return rows.select(
        *[F.col(c) if c in in_folders else F.when(~bad, F.col(c)).alias(c) for c in schema.names],
        F.regexp_replace(record, "\r?\n$", "").alias(record), F.when(bad, F.col("_metadata.file_path")).alias(file),
    )


def load_csv_with_rejects(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Loads the readable records of ``path`` into ``<target>/rejected=false`` and the others into ``<target>/rejected=true``, in one pass.

    Returns both, as ``read_csv_with_rejects`` does.
    """
    rows = read_csv_with_rejects(spark, path, schema)
    rows.withColumn("rejected", F.col(REJECTED[0]).isNotNull()).write.partitionBy("rejected").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def read_raw_csv(spark: SparkSession, root: str, table: str, mode: str = "PERMISSIVE") -> DataFrame:
    """One raw-zone table, ``<root>/<table>.csv``, with its declared schema."""
    return read_csv_typed(spark, f"{root}/{table}.csv", RAW_TABLES[table].schema, mode=mode)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header, types inferred from the data (small lookup files only)."""
    opts = _read_options(True)
    opts["inferSchema"] = "true"
    return spark.read.options(**opts).csv(path)


def read_csv_strings(spark: SparkSession, paths: str | list[str], multiline: bool = True) -> DataFrame:
    """Names from the header, every column read as text."""
    return spark.read.options(**_read_options(multiline)).csv(paths)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    mode: str = "overwrite",
    quote_all: bool = False,
    parts_by: str | None = None,
) -> None:
    """Headed CSV with RFC 4180 quoting, replacing what ``path`` held.

    ``single_file`` funnels the rows through one task and is meant for small,
    bounded report outputs only; tables are written by all tasks in parallel.
    ``parts_by`` names a column whose values each get a folder ``<column>=<value>``;
    only the folders of values in ``df`` are replaced then.
    """
    # Times as "yyyy-MM-dd HH:mm:ss" with a fraction only when there is one.
    out = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name)
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out = out.coalesce(1) if single_file else out
    opts = {
        **CSV_TEXT_OPTIONS,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
        "quoteAll": "true" if quote_all else "false",
    }
    if not single_file:
        opts["maxRecordsPerFile"] = str(ROWS_PER_FILE)
    writer = out.write.mode(mode).options(**opts)
    if parts_by:
        writer = writer.partitionBy(parts_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)

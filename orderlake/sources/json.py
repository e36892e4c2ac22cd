"""JSON records of reports: one object per row, NULL values kept as ``null``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def to_json_records(df: DataFrame, as_strings: bool = False, column: str = "record") -> DataFrame:
    """One JSON object text per row, with every key present even when NULL.

    ``as_strings`` renders every value as a JSON string and NULL as an empty one, as a string-typed API does.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns] if as_strings else [F.col(c) for c in df.columns]
    return df.select(F.to_json(F.struct(*cols), _JSON_OPTIONS).alias(column))


def write_json_records(df: DataFrame, path: str, single_file: bool = True) -> None:
    """JSON Lines with explicit nulls, replacing what ``path`` held."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)

"""Compare a Spark result with a DuckDB statement over the same raw Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

RAW = [
    "customers",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "product_category_name_translation",
]


def data_dir(scale: str) -> str:
    """Folder of one scale's raw tables under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in values]


def assert_same(spark_rows, duck_rows, ordered: bool = False) -> None:
    a, b = rows(spark_rows), rows(duck_rows)
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        assert ca == cb, (list((ca - cb).items())[:5], list((cb - ca).items())[:5])

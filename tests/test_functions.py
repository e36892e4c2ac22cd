"""Column helpers: dates, rounding, parsing, labels and conditional values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions import (
    case_when,
    format_month,
    month_start,
    parse_number,
    round_money,
    to_day,
    upper_label,
)
from orderlake.operators.aggregates import conditional_sums, global_sum, group_count
from orderlake.operators.ranking import preview, top_k
from orderlake.operators.setops import union_all, union_distinct


def test_dates_and_months(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 11, 24, 23, 59, 59),), (None,)], "ts timestamp_ntz")
    got = df.select(to_day("ts"), format_month("ts"), month_start("ts")).collect()
    assert tuple(got[0]) == (dt.date(2017, 11, 24), "2017-11", dt.date(2017, 11, 1))
    assert tuple(got[1]) == (None, None, None)


def test_money_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-2.675"),), (Decimal("0.004"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(round_money(F.col("x"))).collect()] == [
        Decimal("1.01"), Decimal("-2.68"), Decimal("0.00")]


def test_parse_number_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("12.50",), ("abc",), (None,), (" 7",)], "s string")
    assert [r[0] for r in df.select(parse_number("s")).collect()] == [12.5, None, None, 7.0]


def test_upper_label_is_unicode_aware(spark):
    # made-up labels with non-ASCII letters
    df = spark.createDataFrame([("cama_mesa_banho",), ("eletrônicos",), ("straße",)], "c string")
    assert [r[0] for r in df.select(upper_label("c")).collect()] == ["CAMA_MESA_BANHO", "ELETRÔNICOS", "STRASSE"]


def test_case_without_else_and_conditional_sums(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, None), ("b", 1, 5)], "k string, m int, v int")
    assert [r[0] for r in df.select(case_when(F.col("m") == 1, F.col("v"))).collect()] == [10, None, 5]
    sums = {r.k: (r.one, r.two) for r in conditional_sums(
        df, ["k"], F.col("v"), {"one": F.col("m") == 1, "two": F.col("m") == 2}).collect()}
    assert sums == {"a": (10, None), "b": (5, None)}


def test_counts_sums_and_set_operations(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), ("y", 3)], "k string, v int")
    assert {r.k: r["count"] for r in group_count(df, ["k"], "v").collect()} == {"x": 1, "y": 1}
    assert global_sum(df.where("v > 100"), "v").first()[0] is None
    assert union_distinct(df, df).count() == 3 and union_all(df, df).count() == 6


def test_top_k_and_preview_are_deterministic(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", None), ("d", 1)], "k string, v int")
    assert [r.k for r in top_k(df, "v", 3, [F.col("k").asc()]).collect()] == ["a", "b", "d"]
    assert [r.k for r in preview(df, 2, ["v", "k"]).collect()] == ["c", "d"]

"""Streaming ingest: equality with the batch loader, split dates, restarts and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.plans.incremental import apply_pending, stored_table
from orderlake.plans.lake import Lake
from orderlake.session import new_run_folder
from orderlake.specs import RAW_TABLES
from orderlake.streaming.ingest import (
    StreamIngest,
    orders_per_day_result,
    orders_per_day_total,
    read_batch_stream,
    start_ingest,
    stored_stream_table,
)

from oracle import assert_same

TS = dt.datetime(2018, 4, 1, 9)


def _orders(spark, rows):
    return spark.createDataFrame(rows, RAW_TABLES["order_headers"].schema)


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, stored, ckpt, totals=None):
    q = start_ingest(read_batch_stream(spark, landing, "order_headers"), "orders", stored, ckpt, totals=totals)
    q.awaitTermination()


def test_date_split_over_two_parts_keeps_all_its_rows(spark):
    d1, d2 = dt.date(2018, 4, 1), dt.date(2018, 4, 2)
    folder = new_run_folder(spark, "split")
    landing, stored, ckpt = f"{folder}/landing", f"{folder}/stored", f"{folder}/ckpt"
    total = orders_per_day_total(f"{folder}/totals")
    # made-up order states
    row = ("o1", "c1", "delivered", TS, TS, TS, TS, TS)
    # first part of batch d1, then its second part with a repeat, then a replay on d2
    _land(_orders(spark, [row + (d1,)]), landing)
    _run(spark, landing, stored, ckpt, [total])
    _land(_orders(spark, [row + (d1,), ("o2", "c2", "delivered", None, TS, TS, TS, TS, d1)]), landing)
    _run(spark, landing, stored, ckpt, [total])
    _land(_orders(spark, [row + (d2,), ("o3", "c3", "shipped", TS, TS, TS, None, TS, d2)]), landing)
    _run(spark, landing, stored, ckpt, [total])
    got = sorted(r.order_id for r in stored_stream_table(spark, stored, "orders").collect())
    assert got == ["o1", "o1", "o2"]
    days = {r.day: r.orders for r in orders_per_day_result(total, spark).collect()}
    assert days == {TS.date(): 2, None: 1}


def test_replayed_micro_batch_replaces_its_own_output(spark):
    d1 = dt.date(2018, 4, 1)
    folder = new_run_folder(spark, "replay")
    stored = f"{folder}/stored"
    handler = StreamIngest("orders", stored)
    batch = _orders(spark, [("o1", "c1", "delivered", TS, TS, TS, TS, TS, d1)] * 2)
    handler(batch, 0)
    handler(batch, 0)  # the same micro-batch delivered again after a failure
    assert stored_stream_table(spark, stored, "orders").count() == 2
    handler(batch, 1)  # the same rows in a later micro-batch of the same date are repeats of that date
    assert stored_stream_table(spark, stored, "orders").count() == 4


def test_stream_equals_batch_loader_on_odd_tables(spark, odd):
    from orderlake.plans.jobs import RawTables

    raw = RawTables(spark, odd)["order_reviews"]
    folder = new_run_folder(spark, "odd-stream")
    landing, stored, ckpt = f"{folder}/landing", f"{folder}/stored", f"{folder}/ckpt"
    dates = sorted(r[0] for r in raw.select("load_date").distinct().collect())
    cuts = [dates[0], dates[len(dates) // 3], dates[2 * len(dates) // 3], dates[-1] + dt.timedelta(days=1)]
    for lo, hi in zip(cuts, cuts[1:]):
        _land(raw.where((F.col("load_date") >= lo) & (F.col("load_date") < hi)), landing)
        q = start_ingest(read_batch_stream(spark, landing, "order_reviews"), "order_reviews", stored, ckpt)
        q.awaitTermination()
    lake = Lake(spark, new_run_folder(spark, "odd-batch"))
    apply_pending(spark, raw, "order_reviews", lake, mirror=False)
    assert_same(
        stored_stream_table(spark, stored, "order_reviews").collect(),
        stored_table(lake, "order_reviews").collect(),
    )


def test_csv_landing_stream_keeps_messages_whole(spark, odd):
    from orderlake.plans.jobs import RawTables
    from orderlake.sources.csv import write_csv

    raw = RawTables(spark, odd)["order_reviews"]
    folder = new_run_folder(spark, "csv-stream")
    landing, stored, ckpt = f"{folder}/landing", f"{folder}/stored", f"{folder}/ckpt"
    cut = dt.date(2018, 1, 1)
    for i, part in enumerate([raw.where(F.col("load_date") < cut), raw.where(F.col("load_date") >= cut)]):
        # each arrival lands as a new sub-folder of headed CSV files
        write_csv(part, f"{landing}/part-{i}")
        q = start_ingest(read_batch_stream(spark, f"{landing}/*", "order_reviews", fmt="csv"), "order_reviews",
                         stored, ckpt)
        q.awaitTermination()
    lake = Lake(spark, new_run_folder(spark, "csv-batch"))
    apply_pending(spark, raw, "order_reviews", lake, mirror=False)
    assert_same(
        stored_stream_table(spark, stored, "order_reviews").collect(),
        stored_table(lake, "order_reviews").collect(),
    )

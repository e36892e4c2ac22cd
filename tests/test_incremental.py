"""Incremental loading: date-ordered semantics, replays, restarts and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.plans import jobs
from orderlake.plans.incremental import apply_pending, backfill, incremental_load, stored_table
from orderlake.plans.lake import Lake
from orderlake.plans.report_sql import BY_QUERY
from orderlake.session import new_run_folder
from orderlake.specs import INCREMENTAL_RULES, RAW_TABLES

from oracle import assert_same, duck

TABLES = ["customers", "order_items", "order_payments", "orders", "order_reviews"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", TABLES)
def test_incremental_matches_first_arrival_sql(spark, table, scale):
    from oracle import data_dir

    folder = data_dir(scale)
    got = getattr(jobs, f"incremental_{table}")(spark, folder).collect()
    assert_same(got, duck(folder, BY_QUERY[f"incremental_{table}"]))


@pytest.mark.parametrize("table", ["order_reviews", "orders", "customers"])
def test_stopped_load_resumes_to_same_result(spark, odd, table):
    raw = jobs.RawTables(spark, odd)[INCREMENTAL_RULES[table].raw]
    one_shot = Lake(spark, new_run_folder(spark, "one-shot"))
    apply_pending(spark, raw, table, one_shot, mirror=False)
    stepped = Lake(spark, new_run_folder(spark, "stepped"))
    # stop after two jobs of 100 batches, then restart with another job size
    assert apply_pending(spark, raw, table, stepped, dates_per_job=100, max_jobs=2, mirror=False) == 2
    apply_pending(spark, raw, table, stepped, dates_per_job=250, mirror=False)
    assert_same(stored_table(stepped, table).collect(), stored_table(one_shot, table).collect())
    # a rerun finds nothing pending and changes nothing
    assert apply_pending(spark, raw, table, stepped, mirror=False) == 0
    assert stored_table(stepped, table).count() == stored_table(one_shot, table).count()


def test_stopped_job_folder_is_never_read(spark, odd):
    table = "order_payments"
    raw = jobs.RawTables(spark, odd)["order_payments"]
    lake = Lake(spark, new_run_folder(spark, "crash"))
    apply_pending(spark, raw, table, lake, dates_per_job=200, max_jobs=1, mirror=False)
    before = stored_table(lake, table).count()
    # a job that wrote its rows but stopped before its audit rows: simulate by
    # writing the next job's folder by hand, then restarting
    from orderlake.plans.incremental import applied_dates, batch_sizes, job_id, new_rows, stored_rows

    pending = [d for d in batch_sizes(raw) if d not in applied_dates(lake, table)]
    part = stored_rows(table, raw.where(F.col("load_date").between(pending[0], pending[9])))
    new_rows(part, lake.stored(table).drop("batch"), INCREMENTAL_RULES[table].compare).write.parquet(
        f"{lake.processed_path(table)}/batch={job_id(pending[0])}"
    )
    assert stored_table(lake, table).count() == before
    apply_pending(spark, raw, table, lake, mirror=False)
    want = duck(odd, BY_QUERY["incremental_order_payments"])
    assert_same(stored_table(lake, table).collect(), want)


def _rows(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_null_title_replay_is_not_new(spark):
    schema = RAW_TABLES["order_reviews"].schema
    d1, d2 = dt.date(2018, 1, 1), dt.date(2018, 1, 5)
    ts = dt.datetime(2018, 1, 1)
    # made-up review rows: the same review sent twice, title NULL, message changed
    raw = _rows(spark, schema, [
        ("r1", "o1", 5, None, "ok", ts, ts, d1),
        ("r1", "o1", 5, None, "ok, edited", ts, ts, d2),
        ("r2", "o2", None, None, None, ts, ts, d2),
        ("r2", "o2", None, None, None, ts, ts, d2),
    ])
    lake = Lake(spark, new_run_folder(spark, "null-title"))
    apply_pending(spark, raw, "order_reviews", lake, dates_per_job=1, mirror=False)
    got = sorted((r.review_id, r.review_comment_message) for r in stored_table(lake, "order_reviews").collect())
    assert got == [("r1", "ok"), ("r2", None), ("r2", None)]


def test_orders_keep_only_exact_delivered_and_first_batch_is_filtered(spark):
    schema = RAW_TABLES["order_headers"].schema
    ts = dt.datetime(2018, 2, 1, 10)
    d1, d2 = dt.date(2018, 2, 1), dt.date(2018, 2, 9)
    raw = _rows(spark, schema, [
        ("o1", "c1", "shipped", ts, ts, ts, None, ts, d1),
        ("o2", "c2", "delivered", ts, ts, ts, ts, ts, d1),
        ("o1", "c1", "delivered", ts, ts, ts, ts, ts, d2),
        ("o3", "c3", "Delivered", ts, ts, ts, ts, ts, d2),
        ("o4", "c4", "delivered ", ts, ts, ts, ts, ts, d2),
        # same state again, only the carrier time differs: not new
        ("o2", "c2", "delivered", ts, ts, None, ts, ts, d2),
    ])
    lake = Lake(spark, new_run_folder(spark, "orders"))
    apply_pending(spark, raw, "orders", lake, mirror=False)
    assert sorted(r.order_id for r in stored_table(lake, "orders").collect()) == ["o1", "o2"]


def test_customer_address_change_is_ignored(spark):
    schema = RAW_TABLES["customers"].schema
    d1, d2 = dt.date(2018, 3, 1), dt.date(2018, 3, 2)
    raw = _rows(spark, schema, [
        ("c1", "u1", "01310", "a", "SP", d1),
        ("c1", "u1", "01310", "b", "SP", d2),
        ("c2", "u2", "1310", "x", "RJ", d2),
        ("c2", "u2", "1310", "y", "RJ", d2),
    ])
    lake = Lake(spark, new_run_folder(spark, "customers"))
    apply_pending(spark, raw, "customers", lake, dates_per_job=1, mirror=False)
    got = sorted((r.customer_id, r.customer_city) for r in stored_table(lake, "customers").collect())
    assert got == [("c1", "a"), ("c2", "x"), ("c2", "y")]


def test_incremental_load_statuses_and_replay(spark, sf001):
    raw = jobs.RawTables(spark, sf001)
    lake = Lake(spark, new_run_folder(spark, "one-batch"))
    day = jobs.latest_batch_date(raw)
    first = {r.table_name: r for r in incremental_load(spark, raw, lake, day, mirror=False).collect()}
    assert first["orders"].status == "appended"
    assert first["products"].status == "replaced" and first["sellers"].status == "replaced"
    again = {r.table_name: r for r in incremental_load(spark, raw, lake, day, mirror=False).collect()}
    for t in TABLES:
        assert again[t].rows_written == 0, t
    assert_same(stored_table(lake, "orders").collect(), duck(sf001, BY_QUERY["incremental_orders"]))


def test_products_untouched_without_translation(spark, sf001):
    from orderlake.plans.incremental import refresh_dimension

    raw = jobs.RawTables(spark, sf001)
    lake = Lake(spark, new_run_folder(spark, "dims"))
    assert refresh_dimension(spark, lake, "products", raw["products"], raw["product_category_name_translation"])[0] == "replaced"
    before = lake.current_snapshot("products").count()
    assert refresh_dimension(spark, lake, "products", raw["products"].limit(5), None) == ("failed", 0)
    assert lake.current_snapshot("products").count() == before


def test_backfill_audit_counts_every_batch(spark, sf001):
    raw = jobs.RawTables(spark, sf001)
    lake = Lake(spark, new_run_folder(spark, "audit"))
    audit = backfill(spark, raw, lake, mirror=False)
    for table in TABLES:
        rows = audit.where(F.col("table_name") == table).collect()
        src = raw[INCREMENTAL_RULES[table].raw]
        assert len(rows) == src.select("load_date").distinct().count()
        assert sum(r.rows_written for r in rows) == stored_table(lake, table).count()
        assert sum(r.status == "created" for r in rows) == 1


def test_dated_folders_apply_like_the_history_tables(spark, sf001):
    from orderlake.plans.incremental import apply_batch_folder
    from orderlake.sources.batches import write_load_batch

    raw = jobs.RawTables(spark, sf001)
    days = sorted(r[0] for r in raw["order_headers"].select("load_date").distinct().collect())[:3]
    root = new_run_folder(spark, "dated")
    for d in days:
        for t in ["customers", "order_headers", "order_items", "order_reviews"]:
            write_load_batch(raw[t].where(F.col("load_date") == d), f"{root}/raw", d.isoformat(), t)
    # the middle batch lacks the translation, so products cannot be refreshed from it
    for t in ["products", "sellers", "product_category_name_translation"]:
        for d in (days[0], days[2]):
            write_load_batch(raw[t], f"{root}/raw", d.isoformat(), t)
    write_load_batch(raw["products"], f"{root}/raw", days[1].isoformat(), "products")
    lake = Lake(spark, f"{root}/lake")
    outcomes = [{r.table_name: (r.status, r.rows_written) for r in
                 apply_batch_folder(spark, f"{root}/raw", lake, d, mirror=False).collect()} for d in days]
    assert outcomes[0]["order_payments"] == ("skipped", 0)
    assert outcomes[0]["orders"][0] == "created" and outcomes[1]["orders"][0] == "appended"
    assert outcomes[1]["products"] == ("failed", 0) and outcomes[2]["products"][0] == "replaced"
    replay = apply_batch_folder(spark, f"{root}/raw", lake, days[2], mirror=False).collect()
    assert all(r.rows_written == 0 for r in replay if r.table_name in TABLES)
    history = Lake(spark, new_run_folder(spark, "dated-history"))
    part = raw["order_headers"].where(F.col("load_date") <= days[-1])
    apply_pending(spark, part, "orders", history, mirror=False)
    assert_same(stored_table(lake, "orders").collect(), stored_table(history, "orders").collect())


@pytest.mark.parametrize("probe_rows", [0, 1_000_000])
def test_broadcast_probe_and_shuffle_paths_agree(spark, odd, probe_rows):
    from orderlake.operators.joins import anti_join_history

    raw = jobs.RawTables(spark, odd)["order_items"]
    from orderlake.plans.incremental import stored_rows

    cut = dt.date(2018, 3, 1)
    batch = stored_rows("order_items", raw.where(F.col("load_date") >= cut))
    history = stored_rows("order_items", raw.where(F.col("load_date") < cut))
    cols = INCREMENTAL_RULES["order_items"].compare
    got = anti_join_history(batch, history, cols, max_probe_rows=probe_rows).collect()
    from orderlake.operators.joins import anti_join_columns

    want = anti_join_columns(batch, history, cols).collect()
    assert_same(got, want)


def test_hot_key_holding_a_third_of_rows(spark):
    schema = RAW_TABLES["customers"].schema
    days = [dt.date(2018, 6, d) for d in range(1, 7)]
    # made-up buyer records: one customer_id sent 300 times over six batches among 600 distinct ones
    rows = [("hot", "u0", "1", "city", "SP", days[i % 6]) for i in range(300)]
    rows += [(f"c{i}", f"u{i}", "1", "city", "SP", days[i % 6]) for i in range(600)]
    raw = spark.createDataFrame(rows, schema)
    lake = Lake(spark, new_run_folder(spark, "hot"))
    apply_pending(spark, raw, "customers", lake, dates_per_job=2, mirror=False)
    stored = stored_table(lake, "customers")
    assert stored.where(F.col("customer_id") == "hot").count() == 50
    assert stored.count() == 650


def test_failing_table_is_reported_and_keeps_its_rows(spark, sf001):
    raw = jobs.RawTables(spark, sf001)
    tables = {name: raw[name] for name in RAW_TABLES}
    lake = Lake(spark, new_run_folder(spark, "failing"))
    day = jobs.latest_full_batch_date(raw)
    before = day - dt.timedelta(days=30)
    earlier = {n: (df.where(F.col("load_date") <= before) if "load_date" in df.columns else df)
               for n, df in tables.items()}
    incremental_load(spark, earlier, lake, max(r[0] for r in earlier["order_payments"].select("load_date")
                                                .distinct().collect()), mirror=False)
    stored_before = stored_table(lake, "order_payments").count()
    # the payments export of the new batch lost a column the loader needs
    broken = dict(tables, order_payments=tables["order_payments"].drop("payment_value"))
    out = {r.table_name: (r.status, r.rows_written) for r in incremental_load(spark, broken, lake, day, mirror=False).collect()}
    assert out["order_payments"] == ("failed", 0)
    assert out["orders"][0] == "appended" and out["products"][0] == "replaced"
    assert stored_table(lake, "order_payments").count() == stored_before


def test_time_pruning_keeps_null_and_edge_values(spark):
    schema = RAW_TABLES["order_items"].schema
    d1, d2 = dt.date(2018, 7, 1), dt.date(2018, 7, 2)
    t1, t2 = dt.datetime(2018, 7, 1, 10), dt.datetime(2018, 7, 9, 10)
    price = Decimal("9.90")
    # made-up order lines: replays with a NULL shipping time and at both ends of the batch's time range
    rows = [("o1", 1, "p", "s", None, price, price, d1), ("o2", 1, "p", "s", t1, price, price, d1),
            ("o3", 1, "p", "s", t2, price, price, d1),
            ("o1", 1, "p", "s", None, price, price, d2), ("o2", 1, "p", "s", t1, price, price, d2),
            ("o3", 1, "p", "s", t2, price, price, d2), ("o4", 1, "p", "s", t2, None, price, d2)]
    lake = Lake(spark, new_run_folder(spark, "prune"))
    apply_pending(spark, spark.createDataFrame(rows, schema), "order_items", lake, dates_per_job=1, mirror=False)
    assert sorted(r.order_id for r in stored_table(lake, "order_items").collect()) == ["o1", "o2", "o3", "o4"]


def test_pending_dates_around_an_applied_one_are_loaded_in_separate_jobs(spark, odd):
    from orderlake.plans.incremental import apply_range

    raw = jobs.RawTables(spark, odd)["order_reviews"]
    lake = Lake(spark, new_run_folder(spark, "gap"))
    dates = sorted(r[0] for r in raw.select("load_date").distinct().collect())
    middle = dates[len(dates) // 2]
    # the middle batch is applied on its own first, out of order
    apply_range(spark, raw, "order_reviews", lake, [middle], dates[0])
    assert apply_pending(spark, raw, "order_reviews", lake, mirror=False) == 2
    stored = lake.stored("order_reviews")
    keys = list(INCREMENTAL_RULES["order_reviews"].compare)
    at_middle = stored.where(F.col("load_date") == middle).select(*keys)
    later = stored.where(F.col("load_date") > middle).select(*keys)
    assert later.join(at_middle, [later[k].eqNullSafe(at_middle[k]) for k in keys], "left_semi").count() == 0


def test_mirror_grows_with_each_job_and_catches_up_after_a_failure(spark, odd, monkeypatch):
    from orderlake.plans import incremental
    from orderlake.plans.lake import processed_schema
    from orderlake.sources.csv import read_csv_typed

    raw = jobs.RawTables(spark, odd)["order_reviews"]
    lake = Lake(spark, new_run_folder(spark, "mirror"))

    def mirrored():
        back = read_csv_typed(spark, lake.mirror_path("order_reviews"), processed_schema("order_reviews"), mode="FAILFAST")
        return back.drop("batch")

    apply_pending(spark, raw, "order_reviews", lake, dates_per_job=150, max_jobs=1)
    earlier = set(mirrored().inputFiles())
    assert_same(mirrored().collect(), stored_table(lake, "order_reviews").collect())
    with monkeypatch.context() as broken:  # the next job's rows are stored, but not mirrored
        broken.setattr(incremental, "write_csv", lambda *args, **kwargs: 1 / 0)
        apply_pending(spark, raw, "order_reviews", lake, dates_per_job=150, max_jobs=1)
    assert mirrored().count() < stored_table(lake, "order_reviews").count()
    apply_pending(spark, raw, "order_reviews", lake)
    assert_same(mirrored().collect(), stored_table(lake, "order_reviews").collect())
    assert earlier < set(mirrored().inputFiles())


def test_overlapping_batches_equal_one_full_load(spark, sf001):
    from orderlake.plans.transforms import clean_order_payments

    source = jobs.RawTables(spark, sf001)["order_payments"].drop("load_date").distinct()
    bucket = F.abs(F.xxhash64(*source.columns)) % 10
    first = source.where(bucket < 6).withColumn("load_date", F.lit(dt.date(2019, 1, 1)))
    second = source.where(bucket >= 4).withColumn("load_date", F.lit(dt.date(2019, 1, 2)))
    lake = Lake(spark, new_run_folder(spark, "overlap"))
    apply_pending(spark, first.unionByName(second), "order_payments", lake, dates_per_job=1, mirror=False)
    audit = {r.load_date: r.rows_written for r in lake.audit("order_payments").collect()}
    assert audit[dt.date(2019, 1, 2)] == source.where(bucket >= 6).count()
    assert_same(stored_table(lake, "order_payments").collect(), clean_order_payments(source).collect())


def test_repeated_new_row_in_one_batch_is_stored_twice_and_replay_adds_none(spark):
    schema = RAW_TABLES["order_payments"].schema
    d1 = dt.date(2018, 9, 1)
    row = ("o1", 1, "voucher", 1, Decimal("15.00"), d1)
    raw = spark.createDataFrame([row, row], schema)
    lake = Lake(spark, new_run_folder(spark, "repeat"))
    apply_pending(spark, raw, "order_payments", lake, mirror=False)
    from orderlake.plans.incremental import replay_batch

    assert stored_table(lake, "order_payments").count() == 2
    assert replay_batch(spark, raw, "order_payments", lake, d1, d1) == 0
    assert stored_table(lake, "order_payments").count() == 2


def test_corrupt_stored_file_fails_that_table_and_keeps_its_files(spark, sf001):
    import glob
    import os

    raw = jobs.RawTables(spark, sf001)
    lake = Lake(spark, new_run_folder(spark, "corrupt"))
    day = jobs.latest_full_batch_date(raw)
    earlier = {n: (raw[n].where(F.col("load_date") < day) if "load_date" in raw[n].columns else raw[n])
               for n in RAW_TABLES}
    prev = max(r[0] for r in earlier["order_items"].select("load_date").distinct().collect())
    incremental_load(spark, earlier, lake, prev, mirror=False)
    folder = lake.processed_path("order_items")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    job = sorted(glob.glob(os.path.join(local, "batch=*")))[0]
    # deliberately corrupted file, made up for the test
    with open(os.path.join(job, "part-corrupt.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    before = sorted(glob.glob(os.path.join(local, "batch=*", "*")))
    out = {r.table_name: r.status for r in incremental_load(spark, raw, lake, day, mirror=False).collect()}
    assert out["order_items"] == "failed" and out["orders"] == "appended"
    assert sorted(glob.glob(os.path.join(local, "batch=*", "*"))) == before


def test_snapshot_refresh_skips_a_stopped_attempts_folder(spark, sf001):
    import os

    from orderlake.plans.incremental import refresh_dimension

    raw = jobs.RawTables(spark, sf001)
    lake = Lake(spark, new_run_folder(spark, "stopped-refresh"))
    refresh_dimension(spark, lake, "sellers", raw["sellers"], mirror=False)
    path = lake.processed_path("sellers")
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(os.path.join(local, "version=2"))  # a stopped write: folder without a commit marker
    assert refresh_dimension(spark, lake, "sellers", raw["sellers"], mirror=False)[0] == "replaced"
    assert lake.versions("sellers") == [1, 3]
    assert lake.current_snapshot("sellers").count() == raw["sellers"].count()


def test_daily_load_appends_a_job_of_its_own(spark, sf001):
    raw = jobs.RawTables(spark, sf001)
    day = jobs.latest_full_batch_date(raw)
    lake = Lake(spark, new_run_folder(spark, "daily"))
    before = day - dt.timedelta(days=1)
    apply_pending(spark, raw["order_payments"], "order_payments", lake, through=before, mirror=False)
    earlier = set(lake.stored("order_payments").inputFiles())
    audit = incremental_load(spark, raw, lake, day, mirror=False).collect()
    assert {r.status for r in audit} <= {"appended", "replaced"}
    after = set(lake.stored("order_payments").inputFiles())
    assert earlier < after
    assert all(f"batch={day.isoformat()}-" in f for f in after - earlier)


def test_replay_keeps_the_audited_count_and_a_failed_mirror_the_status(spark, sf001, monkeypatch):
    from orderlake.plans import incremental

    def fail(*args, **kwargs):
        raise OSError("no space")

    monkeypatch.setattr(incremental, "write_csv", fail)
    raw = jobs.RawTables(spark, sf001)
    day = jobs.latest_full_batch_date(raw)
    lake = Lake(spark, new_run_folder(spark, "replay"))
    first = {r.table_name: r for r in incremental_load(spark, raw, lake, day).collect()}
    assert first["orders"].status == "appended"
    counted = {r.table_name: r.rows_written for r in incremental.load_audit(lake).where(F.col("load_date") == day).collect()}
    incremental_load(spark, raw, lake, day, mirror=False)
    again = {r.table_name: r.rows_written for r in incremental.load_audit(lake).where(F.col("load_date") == day).collect()}
    assert counted == again and counted["orders"] == first["orders"].rows_written


def test_two_loaders_store_every_batch_once(spark, odd):
    got = {r.table_name: tuple(r)[1:] for r in jobs.concurrent_loads(spark, odd).collect()}
    for table in TABLES:
        dates = duck(odd, f"SELECT count(DISTINCT load_date) FROM {INCREMENTAL_RULES[table].raw}")[0][0]
        rows = duck(odd, f"SELECT count(*) FROM ({BY_QUERY[f'incremental_{table}']})")[0][0]
        assert got[table] == (dates, rows, rows)


def test_a_load_that_another_one_overtook_stores_nothing(spark, odd):
    from orderlake.plans.incremental import apply_range

    raw = jobs.RawTables(spark, odd)["order_payments"]
    lake = Lake(spark, new_run_folder(spark, "overtaken"))
    before = lake.log("order_payments")
    apply_pending(spark, raw, "order_payments", lake, mirror=False)
    after = lake.log("order_payments")
    dates = sorted(after.dates)
    assert not apply_range(spark, raw, "order_payments", lake, dates, dates[0], before)
    assert lake.log("order_payments") == after


def test_an_old_claim_of_a_stopped_load_does_not_block(spark, odd):
    from orderlake.session import create_once

    raw = jobs.RawTables(spark, odd)["order_payments"]
    lake = Lake(spark, new_run_folder(spark, "claim"))
    assert create_once(spark, f"{lake.audit_path('order_payments')}/claims/1", "")
    assert not create_once(spark, f"{lake.audit_path('order_payments')}/claims/1", "")
    assert apply_pending(spark, raw, "order_payments", lake, mirror=False, patience=0) == 1


def test_compaction_keeps_rows_readers_and_later_loads(spark, odd):
    from orderlake.plans.incremental import compact, replay_batch

    table = "order_items"
    raw = jobs.RawTables(spark, odd)[table]
    lake = Lake(spark, new_run_folder(spark, "compact"))
    compact(lake, table)  # nothing stored yet
    apply_pending(spark, raw, table, lake, dates_per_job=150, max_jobs=3, mirror=False)
    rows, reader, before = stored_table(lake, table).collect(), stored_table(lake, table), lake.log(table)
    compact(lake, table)
    assert_same(stored_table(lake, table).collect(), rows)
    assert_same(reader.collect(), rows)
    assert len(lake.stored(table).inputFiles()) == 1 < len(before.live)
    assert lake.log(table).batches == before.batches
    day = max(before.dates)
    assert replay_batch(spark, raw, table, lake, day, day) == 0
    apply_pending(spark, raw, table, lake)
    want = duck(odd, BY_QUERY["incremental_order_items"])
    assert_same(stored_table(lake, table).collect(), want)


def test_a_missing_raw_table_is_skipped_and_the_others_load(spark, sf001, tmp_path):
    import os

    for name in RAW_TABLES:
        if name not in ("order_reviews", "sellers"):
            os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    out = {r.table_name: r.status for r in jobs.incremental_load(spark, str(tmp_path)).collect()}
    assert (out["order_reviews"], out["sellers"], out["orders"], out["products"]) == ("skipped", "skipped", "appended", "replaced")

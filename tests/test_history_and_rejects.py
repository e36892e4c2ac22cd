"""Address history and rejected CSV records, on made-up rows and against a plain reading of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.plans import history, jobs
from orderlake.plans.lake import Lake
from orderlake.session import new_run_folder
from orderlake.sources.csv import load_csv_with_rejects
from orderlake.specs import RAW_TABLES


def expected_history(rows: list[tuple]) -> set[tuple]:
    """Walks through every record's versions in turn."""
    first: dict[tuple, dt.date] = {}
    for *version, day in rows:
        first[tuple(version)] = min(day, first.get(tuple(version), day))
    greatest: dict[tuple, tuple] = {}
    order = lambda version: [(v is not None, v or "") for v in version]
    for version, day in first.items():
        known = greatest.get((version[0], day))
        greatest[version[0], day] = version if known is None else max(known, version, key=order)
    days = {key: sorted(d for k, d in greatest if k == key) for key, _ in greatest}
    return {(*v, day, next((d for d in days[key] if d > day), None)) for (key, day), v in greatest.items()}


def test_history_after_several_loads_and_a_replay(spark):
    d = [dt.date(2018, 3, k) for k in range(1, 8)]
    rows = [  # made-up buyer records that move, return, and have two addresses in one batch
        ("c1", "u1", "01", "a", "SP", d[0]), ("c1", "u1", "01", "b", "SP", d[2]), ("c1", "u1", "01", "a", "SP", d[4]), ("c1", "u1", None, "b", "SP", d[5]),
        ("c2", "u2", "1", "x", "RJ", d[1]), ("c2", "u2", "1", "y", "RJ", d[1]), ("c2", "u2", "1", "x", "RJ", d[3]), ("c3", "u3", None, None, None, d[6]),
    ]
    raw = spark.createDataFrame(rows, RAW_TABLES["customers"].schema)
    lake = Lake(spark, new_run_folder(spark, "history"))
    for day in [*d, d[3], d[0]]:  # the last two are sent again
        history.apply_batches(lake, raw.where(raw.load_date == day))
    got = history.valid(history.stored(lake, history.periods(raw.withColumnRenamed("load_date", "valid_from"))))
    assert {tuple(r) for r in got.collect()} == expected_history(rows)
    assert len(lake.versions(history.TABLE)) == 9


def test_history_of_the_exported_customers(spark, odd):
    rows = [tuple(r) for r in jobs.RawTables(spark, odd)["customers"].collect()]
    got = [tuple(r) for r in jobs.customer_address_history(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_history(rows)


def test_bad_records_are_kept_with_their_text_and_file(spark, tmp_path):
    # deliberately damaged records, made up for the test
    good = ['"o1",1,"p ""x"", y","",2018-01-31 09:05:00.000000,10.00,1.50', '"o2",,"line\nbreak",,,,']
    bad = ['"o3",1,"p","s",2018-01-31 09:05:00.000000,R$ 10.00,1.50', '"o4",1,"p","s",,10.00', '"o5",x,"p","s",,1.00,1.00']
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"
    for day, lines in (("2018-02-01", [good[0], bad[0], good[1]]), ("2018-02-02", [bad[1], bad[2]])):
        folder = tmp_path / "in" / f"load_date={day}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text("\n".join([header, *lines]) + "\n")
    schema, target = RAW_TABLES["order_items"].schema, f"{tmp_path}/out"
    found = load_csv_with_rejects(spark, f"{tmp_path}/in", schema, target).collect()
    assert {r.rejected_record for r in found} == {None, *bad}
    assert all(r.order_id is None and r.price is None and f"load_date={r.load_date}/part.csv" in r.rejected_file for r in found if r.rejected_record)
    loaded = {tuple(r)[:7] for r in spark.read.schema(schema).parquet(f"{target}/rejected=false").collect()}
    assert loaded == {
        ("o1", 1, 'p "x", y', "", dt.datetime(2018, 1, 31, 9, 5), Decimal("10.00"), Decimal("1.50")), ("o2", None, "line\nbreak", None, None, None, None)
    }
    assert spark.read.parquet(f"{target}/rejected=true").count() == 3

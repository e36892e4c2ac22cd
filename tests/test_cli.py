"""The command line runs jobs by name and writes their results."""

from __future__ import annotations

from orderlake.__main__ import job_names, main
from orderlake.session import new_run_folder


def test_lists_batch_jobs():
    names = job_names()
    assert "orders_per_day" in names and "incremental_load" in names and "RawTables" not in names


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = new_run_folder(spark, "cli")
    assert main(["orders_per_day", sf001, "--output", out, "--format", "json"], spark=spark) == 0
    from orderlake.plans import jobs

    assert spark.read.json(out).count() == jobs.orders_per_day(spark, sf001).count()

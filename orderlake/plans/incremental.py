"""Replay-safe incremental loading of dated batches into stored Parquet tables.

A batch-fed table receives rows in dated batches (``load_date``). Applying the
batches in date order to an initially empty table stores a batch row when no
row of an earlier batch equals it on the table's compared columns (NULL equal
to NULL); repeats inside a batch are all stored and stored rows never change.

Rather than looping over batches, a range of pending batches is applied in one
Spark job with the same result: a row is new when its ``load_date`` is the
earliest among equal rows of the range (``first_arrivals``) and no stored row
of an earlier batch equals it (null-safe anti-join).

Each load job writes its rows into its own new folder
``batch=<first date>-<job id>``, then publishes the next version of the table's log,
which names the live folders and every applied batch. Readers see only live
folders, so the rows of a job become visible at once, and
the folder of a job that stopped earlier is never read. A restarted load
resumes at the first date that the log lacks, so no batch is appended
twice. Re-applying a done batch appends nothing, because its rows equal
stored rows.

Several loads may run on the same tables. A version can be published once only: a
load that finds its version taken drops its folder and goes on from the new state. So
that this rarely costs work, a load claims its version first, and others wait for it
as long as the claim is fresh. ``compact`` merges folders by the same log.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import total_price
from orderlake.operators.joins import anti_join_history, first_arrivals, is_small, probe_row_bound
from orderlake.plans import transforms as TF
from orderlake.plans.lake import AUDIT_SCHEMA, Lake, TableLog
from orderlake.sources.csv import write_csv
from orderlake.session import create_once, file_age, list_dirs, list_files, move_once, remove_own, run_concurrently
from orderlake.specs import BATCH_TABLES, DELIVERED, INCREMENTAL_RULES, PROCESSED_COLUMNS


def stored_rows(table: str, raw: DataFrame) -> DataFrame:
    """Raw batch rows in the stored layout: processed columns plus ``load_date``.

    Orders keep only rows whose status is exactly ``delivered``, on every batch
    including the first; order lines gain ``total_price``.
    """
    df = raw
    if table == "orders":
        df = df.where(F.col("order_status") == F.lit(DELIVERED)).withColumnRenamed(
            "order_approved_at", "order_approved_timestamp"
        )
    elif table == "order_items":
        df = df.withColumn("total_price", total_price())
    return df.select(*PROCESSED_COLUMNS[table], "load_date")


def range_of(batch: DataFrame, col: str):
    """(rows, predicate) for a batch: its row count, and ``col`` inside the batch's [min, max] of it
    or NULL when the batch has NULLs there - one aggregate pass.

    Rows outside the predicate cannot equal a batch row on ``col``; it reaches
    Parquet row-group statistics, so such history is not even read.
    """
    n, lo, hi, nulls = batch.agg(
        F.count(F.lit(1)), F.min(col), F.max(col), F.count_if(F.col(col).isNull())
    ).first()
    cond = F.lit(False) if lo is None else F.col(col).between(F.lit(lo), F.lit(hi))
    return n, (cond | F.col(col).isNull() if nulls else cond)


def new_rows(batch: DataFrame, history: DataFrame | None, compare, strictly_earlier: bool = False,
             single_date: bool = False, prune_on: str | None = None, probe_on=None) -> DataFrame:
    """Rows of ``batch`` (stored layout, any number of dates) that a date-ordered load appends.

    ``history`` holds stored rows that precede the batch. With
    ``strictly_earlier`` only history rows of an earlier ``load_date`` than the
    batch row count, for streams in which one date arrives in several parts.
    A ``single_date`` batch is its own first arrival, which saves two shuffles.
    ``prune_on`` (a compared column) restricts history to the batch's range of it, and
    ``probe_on`` names the compared columns that may be broadcast (default: all).
    """
    firsts = batch if single_date else first_arrivals(batch, compare)
    if history is None:
        return firsts
    bound = probe_row_bound(batch, probe_on or compare)
    if prune_on is not None:
        n, in_range = range_of(batch, prune_on)
        history = history.where(in_range)
        small = n <= bound
    else:
        # the raw batch bounds its first arrivals, and counting it stops at the scan
        small = is_small(batch, bound)
    extra = (lambda b, h: h["_x_load_date"] < b["load_date"]) if strictly_earlier else None
    return anti_join_history(firsts, history, compare, extra=extra, small=small, probe_on=probe_on)


def batch_sizes(raw: DataFrame) -> dict[dt.date, int]:
    """Rows of each batch date of a raw table, in ascending order (bounded by the calendar, not the data)."""
    counts = raw.where("load_date is not null").groupBy("load_date").count()
    return dict(sorted(tuple(r) for r in counts.collect()))


def applied_dates(lake: Lake, table: str) -> set[dt.date]:
    return lake.log(table).dates


def _mirror(lake: Lake, table: str) -> None:
    """Adds the rows (processed columns) of every job that the table's CSV mirror lacks, in a folder for each."""
    spark, path = lake.spark, lake.mirror_path(table)
    try:
        there = set(list_dirs(spark, path))
        missing = sorted({job for *_, n, _, job in lake.log(table).batches if n} - {name.removeprefix("batch=") for name in there})
        if missing:
            new = f"{path}/_new-{uuid.uuid4().hex[:12]}"
            rows = lake.stored(table, missing).select(*PROCESSED_COLUMNS[table], "batch")
            write_csv(rows, new, parts_by="batch")
            for name in list_dirs(spark, new):
                move_once(spark, f"{new}/{name}", f"{path}/{name}")  # another load may have added it meanwhile
            remove_own(spark, new)
    except Exception as exc:
        # the rows are stored and audited by now; the table's next load adds them to the mirror
        _log_failure(f"the CSV mirror of {table}", exc)


def _publish(lake: Lake, table: str, log: TableLog, job: str, written: dict[dt.date, int], first: dt.date | None) -> bool:
    """Publishes a job's folder and a row for each of its batches; removes the folder if another load was faster."""
    now = dt.datetime.now().isoformat()
    batches = [(d.isoformat(), "created" if d == first else "appended", n, now, job) for d, n in written.items()]
    live = [*log.live, job] if sum(written.values()) else log.live
    if lake.publish(table, log, live, batches):
        return True
    remove_own(lake.spark, f"{lake.processed_path(table)}/batch={job}")
    return False


def job_id(first: dt.date) -> str:
    """A new, unique name for a load job whose first batch date is ``first``."""
    return f"{first.isoformat()}-{uuid.uuid4().hex[:8]}"


def apply_range(spark: SparkSession, raw: DataFrame, table: str, lake: Lake, dates: list[dt.date],
                first: dt.date | None, log: TableLog | None = None) -> bool:
    """Applies the consecutive pending batches ``dates`` of one table in one job, to the state that ``log`` describes.

    False if another load has changed the table meanwhile; nothing is stored then.
    """
    rule = INCREMENTAL_RULES[table]
    lo, hi = dates[0], dates[-1]
    in_range = (F.col("load_date") >= F.lit(lo)) & (F.col("load_date") <= F.lit(hi))
    batch = stored_rows(table, raw.where(in_range))
    log = log or lake.log(table)
    stored = lake.stored(table, log.live)
    history = None if stored is None else stored.where(F.col("load_date") < F.lit(lo)).drop("batch")
    rows = new_rows(batch, history, rule.compare, single_date=lo == hi, prune_on=rule.prune_on,
                    probe_on=rule.probe_on)
    job = job_id(lo)
    if rule.prune_on:
        # narrow row groups on the pruning column keep later range filters selective
        rows = rows.sortWithinPartitions(rule.prune_on)
    rows.write.mode("errorifexists").parquet(f"{lake.processed_path(table)}/batch={job}")
    counts = lake.stored(table, [job]).groupBy("load_date").count()
    written = dict.fromkeys(dates, 0) | dict(tuple(r) for r in counts.collect())
    return _publish(lake, table, log, job, written, first)


def replay_batch(spark: SparkSession, raw: DataFrame, table: str, lake: Lake, load_date: dt.date,
                 first: dt.date) -> int:
    """Re-applies an already applied batch: only rows equal to no stored row are added (normally none)."""
    rule = INCREMENTAL_RULES[table]
    batch = stored_rows(table, raw.where(F.col("load_date") == F.lit(load_date)))
    while True:
        log = lake.log(table)
        stored = lake.stored(table, log.live)
        rows = new_rows(batch, None if stored is None else stored.drop("batch"), rule.compare, single_date=True,
                        prune_on=rule.prune_on, probe_on=rule.probe_on)
        obs = Observation(f"replay_{table}_{uuid.uuid4().hex[:8]}")
        job = job_id(load_date)
        rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
            f"{lake.processed_path(table)}/batch={job}"
        )
        n = int(obs.get["n"])
        if _publish(lake, table, log, job, {load_date: n}, first):
            return n


def _next_range(sizes: dict[dt.date, int], done: set[dt.date], through: dt.date | None, most_dates: int | None,
                most_rows: int | None) -> list[dt.date]:
    """The first pending dates that one job may take.

    A job never spans a date applied earlier, so its history (everything before its first date) is complete.
    """
    out, rows = [], 0
    for day, n in sizes.items():
        if through is not None and day > through:
            break
        if day in done:
            if out:
                break
            continue
        rows += n
        if out and ((most_dates and len(out) == most_dates) or (most_rows and rows > most_rows)):
            break
        out.append(day)
    return out


def apply_pending(spark: SparkSession, raw: DataFrame, table: str, lake: Lake, through: dt.date | None = None,
                  dates_per_job: int | None = None, max_jobs: int | None = None, mirror: bool = True,
                  sizes: dict[dt.date, int] | None = None, rows_per_job: int | None = None, patience: float = 300) -> int:
    """Applies every batch not applied yet (up to ``through``) in date order; returns the jobs that stored them.

    ``dates_per_job`` and ``rows_per_job`` bound what one job takes (None: all pending);
    a stop between jobs loses no work, because each finished job is in the table's
    log. ``max_jobs`` stops early, as an interrupted run would. While another load's claim on the
    table is younger than ``patience`` seconds, this one waits for its result.
    """
    sizes = batch_sizes(raw) if sizes is None else sizes
    first = next(iter(sizes), None)
    jobs = 0
    while max_jobs is None or jobs < max_jobs:
        log = lake.log(table)
        dates = _next_range(sizes, log.dates, through, dates_per_job, rows_per_job)
        if not dates:
            break
        claim = f"{lake.audit_path(table)}/claims/{log.version + 1}"
        own = create_once(spark, claim, "")
        if not own and _is_younger(spark, claim, patience):
            time.sleep(0.2)
            continue
        try:
            jobs += apply_range(spark, raw, table, lake, dates, first, log)
        finally:
            if own:
                remove_own(spark, claim)
    if mirror:
        _mirror(lake, table)
    return jobs


def _is_younger(spark: SparkSession, path: str, seconds: float) -> bool:
    try:
        return file_age(spark, path) < seconds
    except Exception:  # its owner has just removed it
        return True


def compact(lake: Lake, table: str, file_bytes: int = 128 << 20) -> None:
    """Rewrites a batch-fed table as few files of about ``file_bytes``, with the same rows.

    The new folder takes the place of the old ones in the table's log at once. These stay
    on storage, so readers that began earlier still end with the same rows. Batches that
    are applied meanwhile stay live beside the new folder.
    """
    log = lake.log(table)
    old = log.live
    if not old:
        return
    path = lake.processed_path(table)
    size = sum(n for job in old for name, n in list_files(lake.spark, f"{path}/batch={job}").items() if name.endswith(".parquet"))
    job = f"compacted-{uuid.uuid4().hex[:8]}"
    rows = lake.stored(table, old).drop("batch")
    order = INCREMENTAL_RULES[table].prune_on or "load_date"
    # the hash spreads rows that share one value; narrow files keep later range filters selective
    spread = rows.repartitionByRange(-(-size // file_bytes), order, F.xxhash64(*rows.columns)).sortWithinPartitions(order)
    spread.write.mode("errorifexists").parquet(f"{path}/batch={job}")
    while not lake.publish(table, log, [job, *(j for j in log.live if j not in old)]):
        log = lake.log(table)
        if not set(old) <= set(log.live):  # another compaction was faster
            remove_own(lake.spark, f"{path}/batch={job}")
            return


def load_audit(lake: Lake, tables: list[str] | None = None) -> DataFrame:
    """One row per (table, batch date): ``load_date, table_name, status, rows_written``.

    A batch applied again keeps its first status and adds the rows that this appended, normally none.
    """
    parts = [lake.audit(t) for t in (tables or BATCH_TABLES)]
    parts = [p for p in parts if p is not None]
    if not parts:
        return lake.spark.createDataFrame([], AUDIT_SCHEMA).drop("applied_at", "job")
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return (
        df.groupBy("table_name", "load_date")
        .agg(F.min_by("status", "applied_at").alias("status"), F.sum("rows_written").alias("rows_written"))
        .select("load_date", "table_name", "status", "rows_written")
        .orderBy("load_date", "table_name")
    )


def backfill(spark: SparkSession, raw_tables, lake: Lake, tables: list[str] | None = None,
             rows_per_job: int | None = 100_000_000, max_jobs: int | None = None, mirror: bool = True) -> DataFrame:
    """Applies every dated batch of each batch-fed table in date order; returns the audit rows.

    A stop loses at most the job at hand, of about ``rows_per_job`` rows.
    """
    run_concurrently(
        lambda table: apply_pending(spark, raw_tables[INCREMENTAL_RULES[table].raw], table, lake,
                                    rows_per_job=rows_per_job, max_jobs=max_jobs, mirror=mirror),
        tables or BATCH_TABLES,
    )
    return load_audit(lake, tables)


def stored_table(lake: Lake, table: str) -> DataFrame:
    """The stored rows of a batch-fed table in the processed layout (without ``load_date``)."""
    return lake.stored_or_empty(table).select(*PROCESSED_COLUMNS[table])


# ---- snapshot tables --------------------------------------------------------------


def refresh_dimension(spark: SparkSession, lake: Lake, table: str, snapshot: DataFrame | None,
                      translation: DataFrame | None = None, mirror: bool = True) -> tuple[str, int]:
    """Replaces a snapshot table (products or sellers) by the batch's snapshot.

    The new copy is written as the next ``version=<n>`` folder and becomes
    current only once its write has committed, so readers never see a partial
    table. Products need the translation of the same batch; without it the
    table is left untouched and the status is ``failed``. Returns (status, rows).
    """
    if snapshot is None:
        return "skipped", 0
    if table == "products":
        if translation is None:
            return "failed", 0
        new = TF.clean_products(snapshot, translation)
    else:
        new = TF.clean_sellers(snapshot)
    target = lake.new_version_path(table)
    obs = Observation(f"refresh_{table}_{uuid.uuid4().hex[:8]}")
    new.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(target)
    rows = int(obs.get["n"])
    if mirror:
        write_csv(lake.current_snapshot(table), lake.mirror_path(table))
    return "replaced", rows


def _rows_written(lake: Lake, table: str, load_date: dt.date) -> int:
    return max(n for day, _, n, *_ in lake.log(table).batches if day == load_date.isoformat())


def incremental_load(spark: SparkSession, raw_tables, lake: Lake, load_date: dt.date,
                     mirror: bool = True) -> DataFrame:
    """Applies the batch of ``load_date`` to every processed table; one outcome row per table.

    Batches before ``load_date`` that are not applied yet are applied first.
    Status is ``skipped`` (the batch or the whole export lacks the table), ``created`` (no earlier
    batch had it), ``appended``, ``replaced`` (snapshot tables) or ``failed``
    (the table keeps its stored rows and the others go on).
    """
    def batch_table(table: str) -> tuple[str, str, int]:
        try:
            raw = raw_tables.get(INCREMENTAL_RULES[table].raw)
            if raw is None:
                return table, "skipped", 0
            sizes = batch_sizes(raw)
            first = next(iter(sizes), None)
            if load_date in applied_dates(lake, table):
                apply_pending(spark, raw, table, lake, through=load_date, mirror=False, sizes=sizes)
                n = replay_batch(spark, raw, table, lake, load_date, first)
                if mirror:
                    _mirror(lake, table)
                return table, "appended", n
            earlier = [d for d in sizes if d < load_date]
            if earlier:  # the batch itself is then appended to what these have stored
                apply_pending(spark, raw, table, lake, through=earlier[-1], mirror=False, sizes=sizes)
            apply_pending(spark, raw, table, lake, through=load_date, mirror=mirror, sizes=sizes)
            if load_date not in sizes:
                return table, "skipped", 0
            return table, ("created" if load_date == first else "appended"), _rows_written(lake, table, load_date)
        except Exception as exc:  # a failing table is reported and the others go on
            _log_failure(table, exc)
            return table, "failed", 0

    def snapshot_table(table: str) -> tuple[str, str, int]:
        try:
            translation = raw_tables.get("product_category_name_translation")
            status, n = refresh_dimension(spark, lake, table, raw_tables.get(table), translation, mirror=mirror)
        except Exception as exc:
            _log_failure(table, exc)
            status, n = "failed", 0
        return table, status, n

    out = run_concurrently(
        lambda t: batch_table(t) if t in INCREMENTAL_RULES else snapshot_table(t),
        BATCH_TABLES + ["products", "sellers"],
    )
    return spark.createDataFrame(out, "table_name string, status string, rows_written bigint")


def _log_failure(table: str, exc: Exception) -> None:
    import logging

    logging.getLogger("orderlake").error("load of %s failed: %r", table, exc, exc_info=exc)


def apply_batch_folder(spark: SparkSession, batch_root: str, lake: Lake, load_date: dt.date,
                       mirror: bool = True) -> DataFrame:
    """Applies the dated raw-zone folder ``<batch_root>/<load_date>/`` to the stored tables.

    A batch folder holds any subset of the tables as ``<table>.csv``. A missing
    file leaves that table untouched (``skipped``); products are refreshed
    only when the folder also holds the translation (else ``failed``).
    Batches must be applied in date order; re-applying one appends nothing.
    """
    from orderlake.sources.batches import read_load_batch

    day = load_date.isoformat()

    def batch_table(table: str) -> tuple[str, str, int]:
        try:
            raw = read_load_batch(spark, batch_root, day, INCREMENTAL_RULES[table].raw)
            if raw is None:
                return table, "skipped", 0
            dates = applied_dates(lake, table)
            first = None if dates else load_date
            if load_date in dates:
                n = replay_batch(spark, raw, table, lake, load_date, first)
            else:
                apply_pending(spark, raw, table, lake, mirror=False, sizes=dict.fromkeys(sorted({*dates, load_date}), 0))
                n = _rows_written(lake, table, load_date)
            if mirror:
                _mirror(lake, table)
            return table, "appended" if dates else "created", n
        except Exception as exc:  # a failing table is reported and the others go on
            _log_failure(table, exc)
            return table, "failed", 0

    def snapshot_table(table: str) -> tuple[str, str, int]:
        try:
            snapshot = read_load_batch(spark, batch_root, day, table)
            translation = read_load_batch(spark, batch_root, day, "product_category_name_translation")
            status, n = refresh_dimension(spark, lake, table, snapshot, translation, mirror=mirror)
        except Exception as exc:
            _log_failure(table, exc)
            status, n = "failed", 0
        return table, status, n

    out = run_concurrently(
        lambda t: batch_table(t) if t in INCREMENTAL_RULES else snapshot_table(t),
        BATCH_TABLES + ["products", "sellers"],
    )
    return spark.createDataFrame(out, "table_name string, status string, rows_written bigint")

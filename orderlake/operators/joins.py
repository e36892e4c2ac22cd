"""Join operators: size-checked broadcast lookups, null-safe anti-joins, first arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup (a narrow name table) is broadcast only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when a bounded count proves it small.

    The count stops after ``max_rows + 1`` rows, so the check is cheap even on a
    large table; a larger side is left to the planner's shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_condition(left: DataFrame, right: DataFrame, left_cols, right_cols=None) -> Column:
    """Conjunction of ``left.c <=> right.c`` over the column pairs."""
    right_cols = right_cols or left_cols
    conds = [left[a].eqNullSafe(right[b]) for a, b in zip(left_cols, right_cols)]
    return reduce(lambda x, y: x & y, conds)


def _renamed(df: DataFrame, cols, prefix: str) -> tuple[DataFrame, list[str]]:
    names = [f"{prefix}{c}" for c in cols]
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)]), names


def anti_join_columns(batch: DataFrame, existing: DataFrame, cols, null_safe: bool = True,
                      extra: callable = None) -> DataFrame:
    """Rows of ``batch`` that equal no row of ``existing`` on ``cols``.

    With ``null_safe`` a NULL equals a NULL, so a replayed row with a NULL in a
    compared column is recognised. ``extra(batch, existing_renamed)`` may add a
    further condition on ``load_date``, which is then compared with the earliest
    ``load_date`` of each group of equal existing rows. Column order of
    ``batch`` is kept.
    """
    cols = list(cols)
    keep = list(cols) + ([c for c in ("load_date",) if extra is not None and c in existing.columns])
    # Repeats on the right never change an anti-join; collapsing them in a partially
    # aggregated distinct keeps a hot key from being copied to every skew-split task.
    existing = existing.select(*keep)
    existing = existing.groupBy(*cols).agg(F.min(keep[-1]).alias(keep[-1])) if len(keep) > len(cols) \
        else existing.distinct()
    right, rnames = _renamed(existing, keep, "_x_")
    if null_safe:
        cond = null_safe_condition(batch, right, cols, rnames[: len(cols)])
    else:
        cond = reduce(lambda x, y: x & y, [batch[a] == right[b] for a, b in zip(cols, rnames)])
    if extra is not None:
        cond = cond & extra(batch, right)
    return batch.join(right, cond, "left_anti")


# A batch is probed against history through a broadcast of its keys only when
# its compared columns fit this budget.
PROBE_MAX_BYTES = 64 * 1024 * 1024

# Bytes counted per value by type when sizing a broadcast; text is counted
# generously (ids here are 32 characters), other types at their binary width.
VALUE_BYTES = {"string": 64, "integer": 4, "long": 8, "date": 4, "timestamp_ntz": 8, "timestamp": 8,
               "decimal": 16, "double": 8, "boolean": 1}


def probe_row_bound(df: DataFrame, cols, max_bytes: int = PROBE_MAX_BYTES) -> int:
    """Rows of ``cols`` that fit ``max_bytes`` when broadcast, from their types' widths."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    width = sum(VALUE_BYTES.get(types[c], 16) for c in cols)
    return max(1, max_bytes // max(width, 1))



def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; the count stops after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def anti_join_history(batch: DataFrame, history: DataFrame, cols, extra: callable = None,
                      small: bool | None = None, max_probe_rows: int | None = None, probe_on=None) -> DataFrame:
    """Null-safe anti-join of a batch against a (much larger) history.

    When the batch is small (``small``, or a bounded count of ``batch`` against
    ``max_probe_rows``, by default what fits the broadcast budget), its
    distinct keys are broadcast and history is reduced to the rows matching
    them by a broadcast semi-join - history is scanned but never shuffled -
    and the batch is anti-joined against that small subset. A larger batch
    takes the shuffle anti-join. ``probe_on`` restricts the broadcast keys to some of
    ``cols``, so that free text stays out of them; the anti-join compares all.
    """
    cols = list(cols)
    probe_on = list(probe_on or cols)
    if small is None:
        bound = probe_row_bound(batch, probe_on) if max_probe_rows is None else max_probe_rows
        small = is_small(batch, bound)
    if not small:
        return anti_join_columns(batch, history, cols, extra=extra)
    keys, knames = _renamed(batch.select(*probe_on).distinct(), probe_on, "_k_")
    relevant = history.join(F.broadcast(keys), null_safe_condition(history, keys, probe_on, knames), "left_semi")
    return anti_join_columns(batch, relevant, cols, extra=extra)


def anti_join_key(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not stored yet (NULL keys never match)."""
    right = existing.select(F.col(key).alias("_x_key"))
    return batch.join(right, batch[key] == right["_x_key"], "left_anti")


def semi_join_in(df: DataFrame, subquery: DataFrame, key: str, sub_key: str | None = None,
                 bounded: bool = False) -> DataFrame:
    """``key IN (SELECT sub_key ...)``; ``bounded`` broadcasts a subquery of proven size."""
    sub = subquery.select(F.col(sub_key or key).alias("_in_key"))
    if bounded:
        sub = F.broadcast(sub)
    return df.join(sub, df[key] == sub["_in_key"], "left_semi")


def broadcast_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner lookup join; unmatched and NULL keys are dropped.

    The lookup side is broadcast when its size check passes.
    """
    right = broadcast_if_small(lookup, max_rows)
    return df.join(right, df[key] == right[lookup_key], "inner")


def first_arrivals(rows: DataFrame, cols, order_col: str = "load_date") -> DataFrame:
    """Rows whose ``order_col`` is the earliest among rows equal on ``cols``.

    Equal means NULL-safe equality on every column in ``cols``. All rows of the
    earliest value are kept, repeats included. The earliest value per group is
    found with a partially aggregated group-by (a hot group collapses before the
    shuffle) and joined back with a semi-join on the group and its date.
    """
    cols = list(cols)
    firsts = rows.groupBy(*cols).agg(F.min(order_col).alias("_first"))
    right, rnames = _renamed(firsts, cols + ["_first"], "_f_")
    cond = null_safe_condition(rows, right, cols, rnames[:-1]) & (rows[order_col] == right[rnames[-1]])
    return rows.join(right, cond, "left_semi")

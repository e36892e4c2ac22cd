"""Column expressions shared by transforms and reports (all JVM built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(18,2)"
REPORT_MONEY = "decimal(38,2)"


def total_price(price: str = "price", freight: str = "freight_value", item: str = "order_item_id",
                multiply_by_item_id: bool = True) -> Column:
    """Line value: ``price*order_item_id + freight_value*order_item_id`` in exact decimal.

    The source multiplies by the line number as if it were a quantity; the
    monthly sales report depends on that. ``multiply_by_item_id=False`` gives
    ``price + freight_value``. NULL when an operand is NULL.
    """
    p, f, n = F.col(price), F.col(freight), F.col(item)
    value = p * n + f * n if multiply_by_item_id else p + f
    return value.cast(MONEY_TOTAL)


def to_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def format_month(ts: str | Column) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(to_day(ts), "month")


def day_diff(end: str, start: str) -> Column:
    """Calendar days crossed from ``start`` to ``end`` (23:59 to 00:01 next day is 1)."""
    return F.datediff(to_day(end), to_day(start))


def round_money(x: Column, places: int = 2) -> Column:
    """Half-up rounding of an exact decimal to cents, typed as report money."""
    return F.round(x, places).cast(REPORT_MONEY)


def upper_label(c: str | Column) -> Column:
    """Upper-cased label (Unicode-aware)."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def case_when(predicate: Column, value: Column) -> Column:
    """``CASE WHEN p THEN v END``: NULL where the predicate does not hold."""
    return F.when(predicate, value)


def parse_number(c: str | Column, to: str = "double") -> Column:
    """Text to number; unparsable text becomes NULL instead of failing."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(to)


def like(c: str | Column, pattern: str) -> Column:
    """SQL ``LIKE``: ``_`` matches one character and ``%`` any run; case-sensitive."""
    return (F.col(c) if isinstance(c, str) else c).like(pattern)

"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so the expressions stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day(c: str | Column) -> Column:
    """Calendar date of a timestamp (time-zone independent for timestamp_ntz)."""
    return F.to_date(col_or(c))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end``: 23:59 to 00:01 the next day is 1.

    Negative when ``end`` precedes ``start``; NULL when either is NULL.
    """
    return F.datediff(day(end), day(start))


def midnight(d: Column) -> Column:
    """A date as the timestamp_ntz of its midnight."""
    return d.cast("timestamp_ntz")


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The reference date of a query: a literal date, or today's date when ``None``."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def money(c: str | Column) -> Column:
    """Exact decimal sum of a money column, returned as double.

    Summing decimals keeps the result independent of row order and
    partitioning; only the final value is converted.
    """
    return F.sum(col_or(c)).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``num / den * 100`` (divide first, then scale), NULL when ``den`` is zero."""
    return ratio(num, den) * F.lit(100.0)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(cond)

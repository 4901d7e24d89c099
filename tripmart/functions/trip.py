"""Trip value expressions: durations, money, narrowed numbers and load clocks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
# Sums of money over many facts.
MONEY_SUM_TYPE = "decimal(20,2)"


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp with the fraction dropped."""
    return F.unix_timestamp(ts)


def duration_minutes(start: Column, end: Column) -> Column:
    """Difference of whole epoch seconds divided by 60, as a 32-bit float."""
    return ((whole_seconds(end) - whole_seconds(start)) / F.lit(60.0)).cast("float")


def to_money(c: Column) -> Column:
    """Cents, rounding the double's decimal form half away from zero.

    NaN and values that do not fit ``decimal(10,2)`` become NULL.
    """
    return c.try_cast(MONEY_TYPE)


def truncate_int(c: Column) -> Column:
    """Truncate toward zero to int; NaN or out-of-range values become NULL."""
    return c.try_cast("int")


def to_float(c: Column) -> Column:
    """Narrow to a 32-bit float; NaN stays NaN."""
    return c.cast("float")


def money_sum(c: Column) -> Column:
    """Sum of a money column as ``decimal(20,2)``."""
    return F.sum(c).cast(MONEY_SUM_TYPE)


def batch_timestamp(now: _dt.datetime | None = None) -> _dt.datetime:
    """The run's UTC clock truncated to whole seconds, as a naive UTC datetime."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=0)


def batch_timestamp_col(now: _dt.datetime | None = None) -> Column:
    """Literal timestamp column of :func:`batch_timestamp` (session must be UTC)."""
    return F.lit(batch_timestamp(now).isoformat(sep=" ")).cast("timestamp")

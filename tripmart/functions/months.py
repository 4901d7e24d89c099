"""Month strings (``YYYY-MM``): validation, windows and lags.

A month is the unit of work and of lineage.  Windows are inclusive and are
expanded on the driver only as a short list of month strings (one per month),
never as data.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_RE = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")
# The same rule as a Spark/Java regular expression, for checks on columns.
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
# Raw monthly files are named trips_YYYY-MM.parquet.
FILE_NAME_PATTERN = r"^trips_([0-9]{4}-[0-9]{2})\.parquet$"
DEFAULT_LAG_MONTHS = 3


def check_month(value: str, name: str = "month") -> str:
    """Return ``value`` when it is a strict ``YYYY-MM`` month, else raise."""
    if not isinstance(value, str) or not MONTH_RE.fullmatch(value):
        raise ValueError(f"{name} must be a YYYY-MM month with a two-digit month 01-12, got {value!r}")
    return value


def check_window(start: str, end: str) -> tuple[str, str]:
    """Validate an inclusive month window; a reversed window is an error."""
    check_month(start, "start month")
    check_month(end, "end month")
    if start > end:
        raise ValueError(f"reversed month window: {start} > {end}")
    return start, end


def add_months(month: str, n: int) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    index = year * 12 + (mon - 1) + n
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def month_window(start: str, end: str) -> list[str]:
    """Months of the inclusive window ``[start, end]`` in order."""
    check_window(start, end)
    months, current = [], start
    while current <= end:
        months.append(current)
        current = add_months(current, 1)
    return months


def lagged_month(as_of: _dt.date, lag: int = DEFAULT_LAG_MONTHS) -> str:
    """The month ``lag`` months before ``as_of``'s calendar month."""
    return add_months(f"{as_of.year:04d}-{as_of.month:02d}", -lag)


def month_start(month: str) -> _dt.datetime:
    """First instant of a month as a naive UTC datetime."""
    check_month(month)
    return _dt.datetime(int(month[:4]), int(month[5:7]), 1)


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open ``[start, next start)`` bounds of a month."""
    return month_start(month), month_start(add_months(month, 1))


def month_of(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp column's wall clock in the session zone."""
    return F.date_format(ts, "yyyy-MM")


def lagged_month_col(ts: Column, lag: int = DEFAULT_LAG_MONTHS) -> Column:
    """Column form of :func:`lagged_month` for a date or timestamp column."""
    return F.date_format(F.add_months(F.trunc(ts, "month"), -lag), "yyyy-MM")


def file_month(source_file: Column) -> Column:
    """The ``YYYY-MM`` inside a raw file name, NULL when the name does not match."""
    return F.when(source_file.rlike(FILE_NAME_PATTERN), month_in_name(source_file))


def month_in_name(source_file: Column) -> Column:
    """:func:`file_month` of names known to match: no pattern is searched for in every row."""
    return F.substring(source_file, len("trips_") + 1, len("YYYY-MM"))


def file_name(month: str) -> str:
    return f"trips_{check_month(month)}.parquet"


def month_start_col(month: Column) -> Column:
    """First instant of a ``YYYY-MM`` column, as a timestamp."""
    return F.to_timestamp(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def in_month(ts: Column, month: Column | str) -> Column:
    """True when ``ts`` lies in ``[first instant of month, first instant of next)``.

    With a literal month the bounds are literals, so the range reaches the
    Parquet scan as a pushed filter.  A month column is named once: Spark works
    out its expression again, for every row, wherever it stands.
    """
    if isinstance(month, str):
        start, end = month_bounds(month)
        return (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))
    return F.trunc(ts.cast("date"), "month") == F.concat(month, F.lit("-01")).cast("date")


def months_between_inclusive(start: Column, end: Column) -> Column:
    """Number of months in the inclusive window of two ``YYYY-MM`` columns."""
    s_index = F.substring(start, 1, 4).cast("int") * 12 + F.substring(start, 6, 2).cast("int")
    e_index = F.substring(end, 1, 4).cast("int") * 12 + F.substring(end, 6, 2).cast("int")
    return (e_index - s_index + 1).cast("int")

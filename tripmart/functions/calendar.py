"""Calendar expressions for date keys and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column) -> Column:
    """Integer ``YYYYMMDD`` of a date or timestamp (session time zone)."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def event_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session time zone."""
    return F.to_date(ts)


def day_of_week(d: Column) -> Column:
    """Sunday = 1 through Saturday = 7."""
    return F.dayofweek(d).cast("int")


def week_of_year(d: Column) -> Column:
    """ISO-8601 week number (kept beside the calendar year, not the ISO year)."""
    return F.weekofyear(d).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, such as ``September``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, such as ``Wednesday``."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday, false otherwise; never NULL."""
    return F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False))


def calendar_columns(d: Column) -> list[Column]:
    """The eleven date-dimension attributes of a date column, in table order."""
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        week_of_year(d).alias("week_of_year"),
        F.quarter(d).cast("int").alias("quarter"),
        is_weekend(d).alias("is_weekend"),
    ]

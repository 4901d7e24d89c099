"""The calendar dimension, built from the dates bronze trips were observed on.

Dates come from bronze *before* the validity filter, so a rejected trip's
dates still appear.  One scan emits both clocks of a row
(``explode(array(pickup, dropoff))``), and the distinct is a partial plus a
final hash aggregate: each task reduces its rows to the few dates it saw
before anything is shuffled, so a hot date costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import calendar_columns, event_date


def trip_dates(bronze: DataFrame) -> DataFrame:
    """Pickup and dropoff dates of every bronze row (``UNION ALL``), NULLs dropped."""
    both = F.explode(F.array(event_date(F.col("tpep_pickup_datetime")),
                             event_date(F.col("tpep_dropoff_datetime"))))
    return bronze.select(both.alias("full_date")).where(F.col("full_date").isNotNull())


def distinct_dates(dates: DataFrame) -> DataFrame:
    return dates.distinct()


def calendar_rows(dates: DataFrame) -> DataFrame:
    """The eleven calendar attributes of each row's ``full_date``."""
    return dates.select(*calendar_columns(F.col("full_date")))


def dim_date(bronze: DataFrame) -> DataFrame:
    """One calendar row per distinct observed date of ``bronze``."""
    return calendar_rows(distinct_dates(trip_dates(bronze)))


def new_dates(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Calendar rows whose ``date_id`` is not stored yet (a left anti join)."""
    if existing is None:
        return candidates
    return candidates.join(existing.select("date_id"), "date_id", "left_anti").select(*candidates.columns)


def repair_dim_date(calendar: DataFrame) -> DataFrame:
    """One row per ``date_id`` of a calendar table that repeated appends filled with copies.

    Attributes are recomputed from ``full_date``, so the result equals a
    calendar built once.
    """
    return calendar_rows(calendar.select("full_date").where(F.col("full_date").isNotNull()).distinct())

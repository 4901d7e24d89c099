"""Raw rows to bronze rows: conform the layout, keep in-month rows, stamp lineage.

Each raw layout is conformed on its own before layouts are combined, because
Spark cannot merge files whose column types drift (``bigint`` in one month,
``double`` in the next).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import months
from tripmart.functions.trip import batch_timestamp_col
from tripmart.sources.contracts import TRIP_COLUMNS


class AmbiguousColumn(ValueError):
    """Two source columns differ from a target column only by case."""


def resolve_column(source_names: Sequence[str], target: str) -> str | None:
    """The source column feeding ``target``: exact name first, else the one case-only match."""
    if target in source_names:
        return target
    matches = [n for n in source_names if n.lower() == target.lower()]
    if len(matches) > 1:
        raise AmbiguousColumn(f"columns {matches} all match {target!r} ignoring case")
    return matches[0] if matches else None


def select_sources(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """``df`` with only the columns that feed ``targets``, when some of its names differ only by case.

    Spark resolves names ignoring case, so such columns are told apart by
    their place before any is named.
    """
    names = df.columns
    if len({n.lower() for n in names}) == len(names):
        return df
    wanted = [s for s in dict.fromkeys(resolve_column(names, t) for t in targets) if s is not None]
    by_place = df.toDF(*[f"column_{i}" for i in range(len(names))])
    return by_place.select(*[F.col(f"column_{names.index(s)}").alias(s) for s in wanted])


def conform_columns(df: DataFrame, columns: Sequence[tuple[str, str]] = TRIP_COLUMNS) -> list[Column]:
    """Typed column expressions for ``columns`` out of ``df``'s own layout.

    An absent column becomes a typed NULL; a value its type cannot hold
    becomes NULL.
    """
    names = df.columns
    out = []
    for target, dtype in columns:
        source = resolve_column(names, target)
        if source is None:
            out.append(F.lit(None).cast(dtype).alias(target))
        else:
            out.append(F.col(f"`{source}`").try_cast(dtype).alias(target))
    return out


def conform_schema(df: DataFrame, carry: Iterable[str] = ("source_file",),
                   columns: Sequence[tuple[str, str]] = TRIP_COLUMNS) -> DataFrame:
    """Bring one raw layout to the typed trip columns (plus ``carry``), dropping the rest."""
    carry = list(carry)
    df = select_sources(df, [target for target, _ in columns] + carry)
    return df.select(*conform_columns(df, columns), *[F.col(f"`{c}`") for c in carry])


def conform_layouts(layouts: Sequence[DataFrame], carry: Iterable[str] = ("source_file",)) -> DataFrame:
    """Conform each raw layout separately, then combine them by name."""
    carry = list(carry)
    conformed = [conform_schema(df, carry) for df in layouts]
    result = conformed[0]
    for other in conformed[1:]:
        result = result.unionByName(other)
    return result


def with_file_month(df: DataFrame, name: str = "ingestion_month") -> DataFrame:
    """Add the ``YYYY-MM`` of each row's raw file name."""
    return df.withColumn(name, months.file_month(F.col("source_file")))


def in_file_month(pickup: Column, month: Column | str) -> Column:
    """Picked up in ``[first instant of month, first instant of next month)``; NULL is false."""
    return F.coalesce(months.in_month(pickup, month), F.lit(False))


def filter_event_month(df: DataFrame, month: Column | str | None = None,
                       pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Keep rows picked up in their file's month and add ``ingestion_month``.

    ``month`` is a literal ``YYYY-MM`` (one file) or a column; by default it is
    the month in each row's ``source_file``.  NULL pickups and strays from
    other months are dropped, not moved.  Dropoff is not checked.
    """
    if month is None:
        month_col = months.file_month(F.col("source_file"))
    elif isinstance(month, str):
        month_col = F.lit(months.check_month(month))
    else:
        month_col = month
    cond = months.in_month(F.col(pickup), month if isinstance(month, str) else month_col)
    # Said on its own, the first condition reaches the Parquet scan.
    return df.where(F.col(pickup).isNotNull() & cond).withColumn("ingestion_month", month_col)


def add_lineage(df: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """Stamp bronze lineage: one load time per run, the file name and the month.

    ``df`` already carries ``source_file`` and ``ingestion_month``; the columns
    come out in bronze order.
    """
    from tripmart.sources.contracts import BRONZE

    stamped = df.withColumn("ingestion_timestamp", batch_timestamp_col(load_time))
    return stamped.select(*BRONZE.names)


def to_bronze(raw: DataFrame, load_time: _dt.datetime | None = None,
              month: str | None = None) -> DataFrame:
    """Conformed raw rows (with ``source_file``) to bronze rows: month filter, then lineage."""
    return add_lineage(filter_event_month(raw, month), load_time)

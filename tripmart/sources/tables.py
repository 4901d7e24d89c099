"""Named tables of one warehouse folder, and the month scans over bronze.

A warehouse folder holds one Parquet table per name (``<root>/<name>.parquet``
or ``<root>/<name>``).  Raw trip files come in layouts: ``trip_records`` (the
current layout) and ``trip_records_v1`` (an older one); each row names its
monthly file in ``source_file``.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripmart.functions import months
from tripmart.session import use_utc
from tripmart.sources.catalog import TableName, read_named

RAW_LAYOUTS = ("trip_records", "trip_records_v1")


def table_paths(root: str, name: str) -> list[str]:
    """Where a named table may be stored: ``<root>/<name>.parquet``, then ``<root>/<name>``."""
    root = root.rstrip("/")
    return [f"{root}/{name}.parquet", f"{root}/{name}"]


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole stored table, by path or by catalog name."""
    if isinstance(path, TableName):
        return spark.table(path)
    return spark.read.format(fmt).load(path)


def try_scan_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing is stored at ``path`` yet."""
    if isinstance(path, TableName):
        return read_named(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class TripTables:
    """The trip tables of one warehouse folder, read in a UTC session."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = use_utc(spark)
        self.root = os.fspath(root)

    def table(self, name: str) -> DataFrame:
        """The named table, read from the first of its possible locations that exists."""
        paths = table_paths(self.root, name)
        for path in paths:
            found = try_scan_table(self.spark, path)
            if found is not None:
                return found
        raise FileNotFoundError(f"no table {name!r} under {self.root} (looked for {paths})")

    def raw_layouts(self) -> list[DataFrame]:
        """One DataFrame per raw file layout, each with its own schema."""
        return [self.table(name) for name in RAW_LAYOUTS]

    def bronze(self) -> DataFrame:
        return self.table("bronze_trips")

    def zone_lookup(self) -> DataFrame:
        return self.table("zone_lookup")

    def run_requests(self) -> DataFrame:
        return self.table("run_requests")


def month_range_filter(start: str, end: str, month_col: str = "ingestion_month") -> Column:
    """Inclusive ``start <= month <= end`` on the string month column."""
    months.check_window(start, end)
    return F.col(month_col).between(start, end)


def scan_month_range(bronze: DataFrame, start: str, end: str) -> DataFrame:
    """Bronze rows of the inclusive window; on a partitioned table only its partitions are read."""
    return bronze.where(month_range_filter(start, end))


def slice_month(bronze: DataFrame, month: str) -> DataFrame:
    """Bronze rows of one ingestion month."""
    return bronze.where(F.col("ingestion_month") == months.check_month(month))


def select_lagged_month(bronze: DataFrame, as_of: _dt.date, lag: int = months.DEFAULT_LAG_MONTHS) -> DataFrame:
    """Bronze rows of the default month: ``lag`` months before ``as_of``'s month."""
    return slice_month(bronze, months.lagged_month(as_of, lag))


def raw_files_of(layouts: list[DataFrame], window: list[str]) -> list[DataFrame]:
    """Each layout restricted to the files of the given months (a pushed-down filter).

    Files read one by one may have any name; their rows carry ``file_month``, which decides then.
    """
    names = [months.file_name(m) for m in window]
    return [df.where(F.col("file_month").isin(window) if "file_month" in df.columns
                     else F.col("source_file").isin(names)) for df in layouts]

"""Folder layout of a tripmart warehouse: bronze, gold and data-quality tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.catalog import TableName
from tripmart.sources.contracts import BRONZE
from tripmart.sources.tables import try_scan_table

GOLD_TABLES = ("dim_vendor", "dim_payment_type", "dim_rate_code", "dim_location", "dim_date", "fact_trips")


class MonthsAlreadyStored(ValueError):
    """A load that may only add new months met months that hold rows."""


def months_to_load(stored: DataFrame | None, window: Sequence[str], mode: str) -> tuple[list[str], str]:
    """The window months that ``mode`` loads, and the mode to write them with.

    ``ignore`` leaves months that hold rows as they are, and ``errorifexists``
    refuses the whole window before any write if one does.  What they let
    through is new, so it is written like replaced months.
    """
    if mode not in ("ignore", "errorifexists"):
        return list(window), mode
    held = set()
    if stored is not None:
        found = stored.where(F.col("ingestion_month").isin(list(window))).select("ingestion_month").distinct()
        held = {r.ingestion_month for r in found.collect()}
    if held and mode == "errorifexists":
        raise MonthsAlreadyStored(f"already stored: {', '.join(sorted(held))}; nothing was written")
    return [m for m in window if m not in held], "replace_months"


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse rooted at ``root`` (any Hadoop-compatible URI)."""

    root: str

    @property
    def bronze_table(self) -> str:
        """Bronze trips partitioned by ``ingestion_month``."""
        return f"{self.root}/bronze/trips"

    @property
    def bronze_stream(self) -> str:
        """Bronze trips appended by a stream, apart from those of batch loads."""
        return f"{self.root}/bronze/stream"

    @property
    def bronze_files(self) -> str:
        """The same bronze rows laid out as ``year=YYYY/month=MM`` files."""
        return f"{self.root}/bronze/files"

    @property
    def quarantine(self) -> str:
        """Raw rows rejected on the way to gold, with their reason."""
        return f"{self.root}/bronze/rejected"

    def gold(self, name: str) -> str:
        if name not in GOLD_TABLES:
            raise KeyError(name)
        return f"{self.root}/gold/{name}"

    def quality(self, name: str) -> str:
        return f"{self.root}/quality/{name}"

    def read_bronze(self, spark: SparkSession) -> DataFrame | None:
        return try_scan_table(spark, self.bronze_table)

    def read_all_bronze(self, spark: SparkSession) -> DataFrame:
        """All bronze rows, batch-loaded and streamed; a file loaded both ways counts twice."""
        rows = spark.createDataFrame([], ", ".join(f"{name} {dtype}" for name, dtype, _ in BRONZE.columns))
        for path in (self.bronze_table, self.bronze_stream):
            stored = try_scan_table(spark, path)
            if stored is not None:
                rows = rows.unionByName(stored.select(*BRONZE.names))
        return rows

    def read_gold(self, spark: SparkSession, name: str) -> DataFrame | None:
        return try_scan_table(spark, self.gold(name))


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """A warehouse whose tables are catalog tables in two namespaces.

    ``root`` is only used for what is no table: it may name a folder for the
    ``year=/month=`` file copies of bronze, or be empty for none.
    """

    root: str = ""
    bronze_namespace: str = "bronze"
    gold_namespace: str = "gold"

    @property
    def bronze_table(self) -> str:
        return TableName(f"{self.bronze_namespace}.trips")

    @property
    def bronze_stream(self) -> str:
        return TableName(f"{self.bronze_namespace}.streamed_trips")

    @property
    def bronze_files(self) -> str | None:
        return super().bronze_files if self.root else None

    @property
    def zone_lookup(self) -> str:
        return TableName(f"{self.bronze_namespace}.taxi_zone_lookup")

    def gold(self, name: str) -> str:
        if name not in GOLD_TABLES:
            raise KeyError(name)
        return TableName(f"{self.gold_namespace}.{name}")

    def quality(self, name: str) -> str:
        return TableName(f"{self.gold_namespace}.quality_{name}")

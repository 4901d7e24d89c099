"""The whole warehouse as named catalog tables: load every raw file, build gold, summarise all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.trip import MONEY_SUM_TYPE
from tripmart.plans.bronze import ingest_months
from tripmart.plans.catch_up import months_with_files
from tripmart.plans.gold import load_gold_months
from tripmart.sources.tables import scan_table
from tripmart.sources.warehouse import GOLD_TABLES, CatalogWarehouse


def load_catalog_warehouse(spark: SparkSession, layouts: list[DataFrame], warehouse: CatalogWarehouse) -> DataFrame:
    """Load every month that has a raw file into the named bronze table, then build gold from all of bronze.

    Returns :func:`catalog_summary`.  A second run replaces the same months by
    the same rows, so it gives the same summary.
    """
    ingest_months(spark, layouts, warehouse, months_with_files(layouts))
    bronze = scan_table(spark, warehouse.bronze_table)
    stored = [r[0] for r in bronze.select("ingestion_month").distinct().collect()]
    load_gold_months(spark, bronze, scan_table(spark, warehouse.zone_lookup), warehouse, sorted(stored))
    return catalog_summary(spark, warehouse)


def catalog_summary(spark: SparkSession, warehouse: CatalogWarehouse) -> DataFrame:
    """Rows, months and fact revenue of every table, as read back by name."""
    tables = [("bronze", warehouse.bronze_table), ("bronze", warehouse.zone_lookup),
              *[("gold", warehouse.gold(name)) for name in GOLD_TABLES]]
    parts = []
    for layer, name in tables:
        df = scan_table(spark, name)
        months = F.count_distinct("ingestion_month") if "ingestion_month" in df.columns else F.lit(None)
        total = F.sum("total_amount") if name == warehouse.gold("fact_trips") else F.lit(None)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), months.cast("bigint").alias("months"),
                            total.cast(MONEY_SUM_TYPE).alias("total_amount"))
                     .select(F.lit(layer).alias("layer"), F.lit(name.rpartition(".")[2]).alias("table_name"), "*"))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary

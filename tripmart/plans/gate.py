"""Publish to gold only the bronze months that pass the data-quality limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.quality import dq_threshold_breaches
from tripmart.plans.bronze import month_rows
from tripmart.plans.catch_up import with_fact_totals
from tripmart.plans.gold import load_gold_months
from tripmart.sources import sinks
from tripmart.sources.tables import scan_month_range, scan_table
from tripmart.sources.warehouse import Warehouse


def publish_checked_months(spark: SparkSession, zone_lookup: DataFrame, warehouse: Warehouse, start: str, end: str,
                           max_reject_rate: float, max_null_rate: float) -> DataFrame:
    """Check every bronze month of a window; load those within the limits into gold, and report all.

    A month breaks a limit if the share of its rows that become no facts, or the
    share of NULLs in a trip column, is above it.  All breaches are stored in the
    quality table ``breaches`` before gold changes.  A month with breaches is
    ``held``: gold keeps the facts it had.  The others are ``published``: their
    facts come from the new bronze rows.
    """
    bronze = scan_month_range(scan_table(spark, warehouse.bronze_table), start, end)
    checked = sorted(month_rows(bronze))
    results = warehouse.quality("breaches")
    found = sinks.store_aside(dq_threshold_breaches(bronze, max_reject_rate, max_null_rate), "breaches")
    breaches = month_rows(found)
    passed = [m for m in checked if m not in breaches]
    sinks.write_partitions(found, results, ["ingestion_month"], "replace_months", [{"ingestion_month": m} for m in passed])
    load_gold_months(spark, bronze, zone_lookup, warehouse, passed)
    report = spark.createDataFrame(
        [(m, "held" if m in breaches else "published", breaches.get(m, 0)) for m in checked],
        "ingestion_month string, status string, breaches bigint")
    return with_fact_totals(report, warehouse.read_gold(spark, "fact_trips"))

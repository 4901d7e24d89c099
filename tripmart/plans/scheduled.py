"""The default monthly run: with no window given, load the month three months back.

Bronze is written (and committed) for the target month before gold reads it
back from storage, so gold always sees the bronze rows just written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.months import DEFAULT_LAG_MONTHS, lagged_month
from tripmart.plans.bronze import ingest_window
from tripmart.plans.gold import load_gold_window
from tripmart.sources.warehouse import Warehouse


def lagged_run(spark: SparkSession, raw_layouts: list[DataFrame], zone_lookup: DataFrame, warehouse: Warehouse,
               as_of: _dt.date, lag: int = DEFAULT_LAG_MONTHS, empty_means_missing: bool = True) -> DataFrame:
    """Bronze then gold for the window ``[T, T]``, T being ``lag`` months before ``as_of``'s month.

    With each month in a file of its own, pass ``empty_means_missing=False``:
    an empty file is then skipped, and gold is built from what bronze holds.
    """
    target = lagged_month(as_of, lag)
    bronze_report = ingest_window(spark, raw_layouts, warehouse, target, target,
                                  empty_means_missing=empty_means_missing)
    bronze = warehouse.read_all_bronze(spark)
    gold_report = load_gold_window(spark, bronze, zone_lookup, warehouse, target, target)
    return (bronze_report.join(gold_report.select("ingestion_month", "fact_rows", "total_amount"), "ingestion_month")
            .select("ingestion_month", "raw_rows", "bronze_rows", "outcome", "fact_rows", "total_amount"))

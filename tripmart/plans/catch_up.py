"""Keep bronze and gold current with the delivered files, and recover trips that came in the wrong file.

Both jobs compare trips exactly, as multisets: all 19 trip columns count, NULL
equals NULL, NaN equals NaN, and repeated trips must be repeated as often.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import months
from tripmart.functions.trip import MONEY_SUM_TYPE
from tripmart.operators.conform import add_lineage, filter_event_month
from tripmart.plans.bronze import conformed_files, ingest_months, month_rows
from tripmart.plans.gold import load_gold_months
from tripmart.sources import contracts, sinks
from tripmart.sources.contracts import BRONZE, TRIP_COLUMN_NAMES
from tripmart.sources.tables import scan_table
from tripmart.sources.warehouse import Warehouse


def months_with_files(layouts: list[DataFrame]) -> list[str]:
    """Months that have a raw file, in order."""
    found = set()
    for df in layouts:
        month = F.col("file_month") if "file_month" in df.columns else months.file_month(F.col("source_file"))
        found |= {r[0] for r in df.select(month.alias("m")).distinct().collect()}
    return sorted(found - {None})


def changed_months(file_rows: DataFrame, stored: DataFrame) -> list[str]:
    """Months whose trips in ``file_rows`` and ``stored`` differ in any value or in how often they occur.

    File rows count +1 and stored rows -1; a trip whose sum is not 0 differs.
    Equal trips are combined per task before the shuffle.  Months whose row
    counts differ are settled by the counts, and not compared trip by trip.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select("ingestion_month", *TRIP_COLUMN_NAMES, F.lit(sign).alias("sign"))

    both = signed(file_rows, 1).unionByName(signed(stored, -1))
    balance = both.groupBy("ingestion_month").agg(F.sum("sign").alias("n")).collect()
    uneven = {r["ingestion_month"] for r in balance if r["n"] != 0}
    even = [r["ingestion_month"] for r in balance if r["n"] == 0]
    if not even:
        return sorted(uneven)
    differing = (both.where(F.col("ingestion_month").isin(even))
                 .groupBy("ingestion_month", *TRIP_COLUMN_NAMES).agg(F.sum("sign").alias("n"))
                 .where(F.col("n") != 0).select("ingestion_month").distinct().collect())
    return sorted(uneven | {r["ingestion_month"] for r in differing})


def due_months(layouts: list[DataFrame], bronze: DataFrame | None, delivered: list[str]) -> list[str]:
    """Delivered months whose file differs from the rows that bronze took from it."""
    raw = conformed_files(layouts, delivered)
    rows = filter_event_month(raw, F.col("file_month"))
    if bronze is None:
        return sorted(r[0] for r in rows.select("ingestion_month").distinct().collect())
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    return changed_months(rows, bronze.where(F.col("ingestion_month").isin(delivered)
                                             & F.col("source_file").isin(files)))


def catch_up(spark: SparkSession, layouts: list[DataFrame], zone_lookup: DataFrame, warehouse: Warehouse,
             load_time: _dt.datetime | None = None) -> DataFrame:
    """Reload the months whose files are new or changed, first in bronze, then in gold; report every month.

    ``action`` is ``loaded`` or ``cleared`` for due months (the latter hold no
    rows afterwards), ``current`` for files that bronze already matches and
    ``no_file`` for other months of bronze.  Months that are not due keep their
    rows, load times and trip ids.  A second run finds no month due.
    """
    delivered = months_with_files(layouts)
    due = due_months(layouts, warehouse.read_bronze(spark), delivered)
    if due:
        ingest_months(spark, layouts, warehouse, due, load_time=load_time)
    rows = month_rows(warehouse.read_bronze(spark))
    if due:
        load_gold_months(spark, scan_table(spark, warehouse.bronze_table), zone_lookup, warehouse, due)
        cleared = [{"ingestion_month": m} for m in due if m not in rows]
        facts = warehouse.read_gold(spark, "fact_trips")
        if cleared and facts is not None:
            sinks.clear_partitions(facts, warehouse.gold("fact_trips"), ["ingestion_month"], cleared)

    def action(month: str) -> str:
        if month in due:
            return "loaded" if month in rows else "cleared"
        return "current" if month in delivered else "no_file"

    report = spark.createDataFrame(
        [(m, action(m), rows.get(m, 0)) for m in sorted({*delivered, *rows})],
        "ingestion_month string, action string, bronze_rows bigint")
    return with_fact_totals(report, warehouse.read_gold(spark, "fact_trips"))


def with_fact_totals(report: DataFrame, facts: DataFrame | None) -> DataFrame:
    """``report`` with each month's stored facts and their revenue (NULL without facts)."""
    if facts is None:
        return report.withColumns({"fact_rows": F.lit(0).cast("bigint"),
                                   "total_amount": F.lit(None).cast(MONEY_SUM_TYPE)})
    totals = facts.groupBy("ingestion_month").agg(F.count(F.lit(1)).alias("fact_rows"),
                                                  F.sum("total_amount").cast(MONEY_SUM_TYPE).alias("total_amount"))
    return (report.join(totals, "ingestion_month", "left")
            .withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0).cast("bigint")))
            .select(*report.columns, "fact_rows", "total_amount"))


def recover_misfiled_trips(spark: SparkSession, layouts: list[DataFrame], warehouse: Warehouse,
                           load_time: _dt.datetime | None = None) -> DataFrame:
    """Add trips that arrived in another month's file to their own month in bronze; returns them.

    A trip is recovered if bronze holds rows of its pickup month but no
    identical trip.  The few misfiled trips are stored first; bronze is then
    searched for them, in their months only, so that they are what moves.
    Trips that repeat each other stay repeated, and rows already in bronze stay
    as they are.  A second run recovers nothing.
    """
    before = scan_table(spark, warehouse.bronze_table).select(*BRONZE.names)
    held = list(month_rows(before))
    pickup = months.month_of(F.col("tpep_pickup_datetime"))
    files = conformed_files(layouts, months_with_files(layouts))
    strays = sinks.store_aside(
        files.withColumn("ingestion_month", pickup)
        .where((F.col("ingestion_month") != F.col("file_month")) & F.col("ingestion_month").isin(held)), "strays")
    touched = [r[0] for r in strays.select("ingestion_month").distinct().collect()]

    def same_trip(a: DataFrame, b: DataFrame):
        condition = F.lit(True)
        for name in TRIP_COLUMN_NAMES:
            condition = condition & a[name].eqNullSafe(b[name])
        return condition

    distinct_strays = strays.select(*TRIP_COLUMN_NAMES).distinct()
    in_months = before.where(F.col("ingestion_month").isin(touched)).select(*TRIP_COLUMN_NAMES)
    known = sinks.store_aside(
        in_months.join(distinct_strays, same_trip(in_months, distinct_strays), "left_semi").distinct(), "known-strays")
    missing = strays.join(known, same_trip(strays, known), "left_anti")
    recovered = sinks.store_aside(contracts.enforce_contract(add_lineage(missing, load_time), BRONZE), "recovered")
    sinks.write_month_table(recovered, warehouse.bronze_table, "append")
    if warehouse.bronze_files is not None:
        sinks.write_month_files(recovered, warehouse.bronze_files, "append")
    return recovered

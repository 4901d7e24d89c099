"""Jobs over a warehouse folder: conformed raw rows, bronze scans, dimensions and checks.

Jobs whose contract asks for a stored result (quarantine, data-quality
results, dimensions) write it to a fresh folder under the session's
checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import dimensions, quality, requests
from tripmart.operators.conform import conform_layouts, filter_event_month
from tripmart.operators.dates import dim_date
from tripmart.operators.facts import assign_trip_ids, project_fact, valid_facts
from tripmart.plans.gold import extend_dim_date
from tripmart.session import fresh_location
from tripmart.sources import contracts, sinks
from tripmart.sources.contracts import TRIP_COLUMN_NAMES
from tripmart.sources.tables import TripTables, scan_month_range, select_lagged_month
from tripmart.sources.warehouse import Warehouse

# Example parameters of the parameterised jobs.
EXAMPLE_WINDOW = ("2023-07", "2023-09")
EXAMPLE_AS_OF = _dt.date(2024, 2, 10)
EXAMPLE_MAX_REJECT_RATE = 0.02
EXAMPLE_MAX_NULL_RATE = 0.02


def run_conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return conform_layouts(TripTables(spark, root).raw_layouts())


def run_filter_event_month(spark: SparkSession, root: str) -> DataFrame:
    kept = filter_event_month(conform_layouts(TripTables(spark, root).raw_layouts()))
    return kept.select(*TRIP_COLUMN_NAMES, "source_file", "ingestion_month")


def run_stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.stage_row_counts(conform_layouts(TripTables(spark, root).raw_layouts()))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(conform_layouts(TripTables(spark, root).raw_layouts()))


def run_rejected_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows, written to a quarantine table and read back."""
    rejected = quality.rejected_trip_report(conform_layouts(TripTables(spark, root).raw_layouts()))
    warehouse = Warehouse(fresh_location(spark, "quarantine"))
    sinks.write_table(rejected, warehouse.quarantine, "overwrite")
    return spark.read.parquet(warehouse.quarantine)


def run_monthly_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.monthly_load_audit(conform_layouts(TripTables(spark, root).raw_layouts()))


def run_pending_months(spark: SparkSession, root: str) -> DataFrame:
    tables = TripTables(spark, root)
    return quality.pending_months(conform_layouts(tables.raw_layouts()), tables.bronze())


def run_column_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Null rates, stored in a data-quality results table and read back."""
    rates = quality.column_null_rates(TripTables(spark, root).bronze())
    warehouse = Warehouse(fresh_location(spark, "quality"))
    path = warehouse.quality("column_null_rates")
    sinks.write_table(rates, path, "overwrite")
    return spark.read.parquet(path)


def run_dq_threshold_breaches(spark: SparkSession, root: str,
                              max_reject_rate: float = EXAMPLE_MAX_REJECT_RATE,
                              max_null_rate: float = EXAMPLE_MAX_NULL_RATE) -> DataFrame:
    return quality.dq_threshold_breaches(TripTables(spark, root).bronze(), max_reject_rate, max_null_rate)


def run_duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_trip_report(TripTables(spark, root).bronze())


def run_enforce_contract(spark: SparkSession, root: str) -> DataFrame:
    tables = TripTables(spark, root)
    return (contracts.check_contract(tables.bronze(), contracts.BRONZE)
            .unionByName(contracts.check_contract(tables.zone_lookup(), contracts.ZONE_LOOKUP)))


def run_zone_lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_lookup_audit(TripTables(spark, root).zone_lookup())


def run_validate_run_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate_run_requests(TripTables(spark, root).run_requests())


def run_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension, replaced whole in a fresh gold folder and read back."""
    location = contracts.enforce_contract(dimensions.dim_location(TripTables(spark, root).zone_lookup()),
                                          contracts.DIM_LOCATION)
    warehouse = Warehouse(fresh_location(spark, "gold"))
    sinks.write_table(location, warehouse.gold("dim_location"), "overwrite")
    return spark.read.parquet(warehouse.gold("dim_location"))


def run_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, its unseen dates appended in a fresh gold folder and read back."""
    warehouse = Warehouse(fresh_location(spark, "gold"))
    extend_dim_date(spark, dim_date(TripTables(spark, root).bronze()), warehouse, "append")
    return spark.read.parquet(warehouse.gold("dim_date"))


def run_scan_month_range(spark: SparkSession, root: str, start: str = EXAMPLE_WINDOW[0],
                         end: str = EXAMPLE_WINDOW[1]) -> DataFrame:
    return scan_month_range(TripTables(spark, root).bronze(), start, end)


def run_select_lagged_month(spark: SparkSession, root: str, as_of: _dt.date = EXAMPLE_AS_OF) -> DataFrame:
    return select_lagged_month(TripTables(spark, root).bronze(), as_of)


def run_project_fact(spark: SparkSession, root: str) -> DataFrame:
    return project_fact(TripTables(spark, root).bronze())


def run_filter_valid_trips(spark: SparkSession, root: str) -> DataFrame:
    return valid_facts(TripTables(spark, root).bronze())


def run_assign_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    return assign_trip_ids(valid_facts(TripTables(spark, root).bronze())).select("trip_id", "ingestion_month")


def run_request_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Load requests that only repeat the one before them, and the request to run instead."""
    return requests.request_retries(TripTables(spark, root).run_requests())

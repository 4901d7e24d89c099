"""Raw, bronze, dimension, star and graph jobs against their expected-result SQL."""

import pytest

from tests.compare import assert_same_rows
from tripmart.plans import checks, gold, graph, star
from tripmart.sqltext import dq_threshold_breaches_sql, sql_file, with_conformed_raw, with_star_keys, with_valid_facts

CASES = {
    "conform_schema": (checks.run_conform_schema, lambda: with_conformed_raw(sql_file("operators/conform_schema.sql"))),
    "filter_event_month": (checks.run_filter_event_month,
                           lambda: with_conformed_raw(sql_file("operators/filter_event_month.sql"))),
    "stage_row_counts": (checks.run_stage_row_counts,
                         lambda: with_conformed_raw(sql_file("operators/stage_row_counts.sql"))),
    "late_arrival_report": (checks.run_late_arrival_report,
                            lambda: with_conformed_raw(sql_file("operators/late_arrival_report.sql"))),
    "rejected_trip_report": (checks.run_rejected_trip_report,
                             lambda: with_conformed_raw(sql_file("operators/rejected_trip_report.sql"))),
    "monthly_load_audit": (checks.run_monthly_load_audit,
                           lambda: with_conformed_raw(sql_file("operators/monthly_load_audit.sql"))),
    "pending_months": (checks.run_pending_months, lambda: with_conformed_raw(sql_file("operators/pending_months.sql"))),
    "column_null_rates": (checks.run_column_null_rates, lambda: sql_file("operators/column_null_rates.sql")),
    "dq_threshold_breaches": (checks.run_dq_threshold_breaches, dq_threshold_breaches_sql),
    "duplicate_trip_report": (checks.run_duplicate_trip_report, lambda: sql_file("operators/duplicate_trip_report.sql")),
    "zone_lookup_audit": (checks.run_zone_lookup_audit, lambda: sql_file("operators/zone_lookup_audit.sql")),
    "dim_date": (checks.run_dim_date, lambda: sql_file("operators/dim_date.sql")),
    "enforce_contract": (checks.run_enforce_contract, lambda: sql_file("operators/check_contract.sql")),
    "validate_run_requests": (checks.run_validate_run_requests,
                              lambda: sql_file("operators/validate_run_requests.sql")),
    "scan_month_range": (checks.run_scan_month_range, lambda: sql_file("plans/scan_month_range.sql")),
    "select_lagged_month": (checks.run_select_lagged_month, lambda: sql_file("plans/select_lagged_month.sql")),
    "project_fact": (checks.run_project_fact, lambda: sql_file("operators/project_fact.sql")),
    "filter_valid_trips": (checks.run_filter_valid_trips,
                           lambda: with_valid_facts(sql_file("operators/filter_valid_trips.sql"))),
    "star_integrity_check": (star.run_star_integrity_check,
                             lambda: with_star_keys(sql_file("plans/star_integrity_check.sql"))),
    "orphan_dimension_keys": (star.run_orphan_dimension_keys,
                              lambda: with_star_keys(sql_file("plans/orphan_dimension_keys.sql"))),
    "backfill_gold_window": (gold.run_backfill_gold_window,
                             lambda: with_valid_facts(sql_file("plans/backfill_gold_window.sql"))),
    "zone_connected_components": (graph.run_zone_connected_components,
                                  lambda: with_valid_facts(sql_file("plans/zone_connected_components.sql"))),
}


def test_dim_location_matches_sql(spark, sf001):
    assert assert_same_rows(checks.run_dim_location(spark, sf001), sql_file("operators/dim_location.sql"), sf001) == 266

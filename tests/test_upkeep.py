"""Write modes, catching up with changed files, misfiled trips and named tables, on small made-up files."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import NAN, at, raw_frame, raw_row
from tests.test_pipelines import T1, T2, layouts, loaded_bronze, zones
from tripmart.operators.conform import conform_schema
from tripmart.plans.bronze import ingest_effects, ingest_window, scan_monthly_files
from tripmart.plans.catalog_run import load_catalog_warehouse
from tripmart.plans.catch_up import catch_up, changed_months, recover_misfiled_trips
from tripmart.plans.gate import publish_checked_months
from tripmart.plans.gold import load_gold_window, stored_facts
from tripmart.plans.replay import replay_run_requests
from tripmart.sources.catalog import create
from tripmart.sources.warehouse import CatalogWarehouse, Warehouse

MODES = ("replace_months", "overwrite", "append", "ignore", "errorifexists")


@pytest.fixture
def warehouse():
    return Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-"))


def stored(spark, warehouse):
    return sorted(map(str, spark.read.parquet(warehouse.bronze_table).collect()))


def month_file(spark, folder, month, rows):
    df = raw_frame(spark, rows).drop("source_file")
    df.write.parquet(f"{folder}/yellow_{month}.parquet")


@pytest.mark.parametrize("mode", MODES)
def test_empty_files_change_nothing(spark, warehouse, tmp_path, mode):
    ingest_window(spark, layouts(spark), warehouse, "2023-12", "2024-01", load_time=T1)
    before = stored(spark, warehouse)
    month_file(spark, tmp_path, "2024-02", [])
    files = scan_monthly_files(spark, str(tmp_path) + "/yellow_{month}.parquet", ["2024-02"])
    report = ingest_window(spark, files, warehouse, "2024-02", "2024-02", mode, empty_means_missing=False)
    assert [r.outcome for r in report.collect()] == ["skipped"]
    assert stored(spark, warehouse) == before


def test_overwrite_keeps_months_whose_file_is_empty(spark, warehouse, tmp_path):
    ingest_window(spark, layouts(spark), warehouse, "2023-12", "2024-02", load_time=T1)
    month_file(spark, tmp_path, "2024-01", [raw_row(), raw_row()])
    month_file(spark, tmp_path, "2024-02", [])
    files = scan_monthly_files(spark, str(tmp_path) + "/yellow_{month}.parquet", ["2024-01", "2024-02"])
    ingest_window(spark, files, warehouse, "2024-01", "2024-02", "overwrite", load_time=T2, empty_means_missing=False)
    for path in (warehouse.bronze_table, warehouse.bronze_files):
        rows = spark.read.parquet(path).collect()
        assert sorted((r.source_file, r.ingestion_timestamp) for r in rows) == [
            ("trips_2024-02.parquet", T1)] * 2 + [("yellow_2024-01.parquet", T2)] * 2


def test_every_write_mode(spark):
    got = {}
    for mode in MODES:
        wh = Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-"))
        ingest_window(spark, layouts(spark), wh, "2023-12", "2024-01", load_time=T1)
        effects = ingest_effects(spark, layouts(spark), wh, "2024-01", "2024-03", mode).collect()
        got[mode] = [(r.rows_before, r.rows_after, r.loaded) for r in effects]
        assert [r.ingestion_month for r in effects] == ["2023-12", "2024-01", "2024-02", "2024-03"]
        files = spark.read.parquet(wh.bronze_files).drop("year", "month")
        assert sorted(map(str, files.collect())) == sorted(
            map(str, spark.read.parquet(wh.bronze_table).select(*files.columns).collect()))
    assert got == {
        "replace_months": [(2, 2, False), (2, 2, True), (0, 2, True), (0, 0, False)],
        "overwrite": [(2, 0, False), (2, 2, True), (0, 2, True), (0, 0, False)],
        "append": [(2, 2, False), (2, 4, True), (0, 2, True), (0, 0, False)],
        "ignore": [(2, 2, False), (2, 2, False), (0, 2, True), (0, 0, False)],
        "errorifexists": [(2, 2, False), (2, 2, False), (0, 0, False), (0, 0, False)]}


def test_changed_months_see_values_and_repeats(spark):
    def trips(month, *changes):
        rows = raw_frame(spark, [raw_row(**c) for c in changes])
        return conform_schema(rows).withColumn("ingestion_month", F.lit(month))

    odd = dict(passenger_count=NAN, RatecodeID=None)
    a = trips("same", {}, {}, odd).union(trips("value", {}, odd)).union(trips("repeats", {}, {}, odd)).union(trips("new", {}))
    b = trips("same", odd, {}, {}).union(trips("value", {}, dict(odd, extra=1.01))).union(trips("repeats", {}, odd, odd))
    assert changed_months(a, b) == changed_months(b, a) == ["new", "repeats", "value"]
    assert changed_months(a, a) == changed_months(a.limit(0), b.limit(0)) == []


def test_catch_up_reloads_only_what_changed(spark, warehouse):
    ingest_window(spark, layouts(spark), warehouse, "2023-12", "2024-02", load_time=T1)
    bronze = spark.read.parquet(warehouse.bronze_table)
    load_gold_window(spark, bronze, zones(spark), warehouse, "2023-12", "2024-02")
    kept = {r.trip_id for r in stored_facts(spark, warehouse).where("ingestion_month = '2024-01'").collect()}
    current, older = layouts(spark)
    dearer = F.when(F.col("PULocationID") == 7, F.lit(99.0)).otherwise(F.col("total_amount"))
    older = older.withColumn("tpep_pickup_datetime", F.lit(dt.datetime(2023, 1, 1)))
    files = [current.withColumn("total_amount", dearer), older]
    report = catch_up(spark, files, zones(spark), warehouse, load_time=T2).collect()
    assert [(r.ingestion_month, r.action, r.bronze_rows, r.fact_rows, r.total_amount and float(r.total_amount)) for r in report] == [
        ("2023-12", "cleared", 0, 0, None), ("2024-01", "current", 2, 2, 36.8), ("2024-02", "loaded", 2, 1, 99.0),
        ("2024-03", "current", 0, 0, None)]
    stamps = {(r.ingestion_month, r.ingestion_timestamp) for r in spark.read.parquet(warehouse.bronze_table).collect()}
    assert stamps == {("2024-01", T1), ("2024-02", T2)}
    assert kept == {r.trip_id for r in stored_facts(spark, warehouse).where("ingestion_month = '2024-01'").collect()}
    again = catch_up(spark, files, zones(spark), warehouse).collect()
    assert {r.action for r in again} == {"current"}


def test_misfiled_trips_are_recovered_once(spark, warehouse):
    stray = dict(source_file="trips_2024-02.parquet", passenger_count=NAN)
    rows = [raw_row(), raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=at(2024, 2, 3)),
            raw_row(source_file="trips_2024-02.parquet"), raw_row(**stray), raw_row(**stray),
            raw_row(**dict(stray, tpep_pickup_datetime=at(2009, 1, 1))), raw_row(**dict(stray, tpep_pickup_datetime=None))]
    files = [raw_frame(spark, rows)]
    ingest_window(spark, files, warehouse, "2024-01", "2024-02", load_time=T1)
    before = stored(spark, warehouse)
    found = recover_misfiled_trips(spark, files, warehouse, load_time=T2).collect()
    assert [(r.ingestion_month, r.source_file, r.ingestion_timestamp) for r in found] == [
        ("2024-01", "trips_2024-02.parquet", T2)] * 2
    assert sorted(before + [str(r) for r in found]) == stored(spark, warehouse)
    assert recover_misfiled_trips(spark, files, warehouse).count() == 0
    assert len(stored(spark, warehouse)) == spark.read.parquet(warehouse.bronze_files).count() == 4


def test_named_tables_give_the_same_summary_twice(spark, tmp_path):
    wh = CatalogWarehouse(bronze_namespace="test_bronze", gold_namespace="test_gold")
    for namespace in (wh.bronze_namespace, wh.gold_namespace):
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{tmp_path}/{namespace}'")
    old = Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-"))
    ingest_window(spark, layouts(spark), old, "2023-12", "2024-01", load_time=T1)
    seed = spark.read.parquet(old.bronze_table)
    earlier = seed.where("ingestion_month = '2024-01'").withColumns(
        {"ingestion_month": F.lit("2023-05"), "tpep_pickup_datetime": F.lit(at(2023, 5, 5))})
    stray = seed.limit(1).withColumn("ingestion_month", F.lit("2024-03"))
    create(seed.unionByName(earlier).unionByName(stray), wh.bronze_table, ["ingestion_month"])
    create(zones(spark), wh.zone_lookup)
    first = load_catalog_warehouse(spark, layouts(spark), wh).collect()
    assert [(r.layer, r.table_name, r.row_count, r.months) for r in first] == [
        ("bronze", "trips", 8, 4), ("bronze", "taxi_zone_lookup", 4, None), ("gold", "dim_vendor", 4, None),
        ("gold", "dim_payment_type", 7, None), ("gold", "dim_rate_code", 7, None), ("gold", "dim_location", 4, None),
        ("gold", "dim_date", 6, None), ("gold", "fact_trips", 7, 4)]
    assert load_catalog_warehouse(spark, layouts(spark), wh).collect() == first
    dates = spark.table(wh.gold("dim_date"))
    assert dates.count() == dates.select("date_id").distinct().count()


def test_only_clean_months_are_published(spark, warehouse):
    load_gold_window(spark, loaded_bronze(spark, warehouse), zones(spark), warehouse, "2023-12", "2024-01")
    kept = {r.trip_id for r in stored_facts(spark, warehouse).collect()}
    # December's older layout lacks a column; half of February's trips are no valid facts.
    report = publish_checked_months(spark, zones(spark), warehouse, "2023-12", "2024-03", 0.4, 0.1).collect()
    assert [(r.ingestion_month, r.status, r.breaches, r.fact_rows) for r in report] == [
        ("2023-12", "held", 1, 2), ("2024-01", "published", 0, 2), ("2024-02", "held", 1, 0)]
    breaches = {(r.ingestion_month, r.metric) for r in spark.read.parquet(warehouse.quality("breaches")).collect()}
    assert breaches == {("2023-12", "null_rate:congestion_surcharge"), ("2024-02", "reject_rate")}
    assert len(kept & {r.trip_id for r in stored_facts(spark, warehouse).collect()}) == 2
    limits = publish_checked_months(spark, zones(spark), warehouse, "2024-02", "2024-02", 0.5, 0.1).collect()
    assert [(r.status, r.fact_rows) for r in limits] == [("published", 1)]


def test_replay_equals_running_every_request(spark, warehouse):
    """Made-up requests; the plain way loads a second warehouse once per request."""
    bodies = ['{"start_date": "2024-01", "end_date": "2024-02"}', '{"start_date": "2024-01", "end_date": "2024-02"}',
              '{"start_date": "2024-02", "end_date": "2024-03", "write_mode": "append"}', '{"start_date": "x"}',
              '{"start_date": "2023-12", "end_date": "2024-01", "write_mode": "ignore"}',
              '{"start_date": "2024-03", "end_date": "2024-03", "write_mode": "errorifexists"}',
              '{"start_date": "2024-02", "end_date": "2024-02", "write_mode": "errorifexists"}',
              '{"start_date": "2024-04", "end_date": "2024-04"}',
              '{"start_date": "2023-12", "end_date": "2024-02", "write_mode": "overwrite"}',
              '{"start_date": "2024-02", "end_date": "2024-02", "write_mode": "append"}']
    expected = ["done", "retry", "done", "invalid", "done", "done", "exists", "missing_file", "done", "done"]
    rows = [(i, at(2024, 6, 1, 0, 0, i), b) for i, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    plain = Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-"))
    for wh in (warehouse, plain):
        ingest_window(spark, layouts(spark), wh, "2023-12", "2023-12", load_time=T1)
    report = replay_run_requests(spark, requests, layouts(spark), warehouse, load_time=T2).orderBy("request_id").collect()
    assert [r.outcome for r in report] == expected
    for body, row in zip(bodies, report):
        if row.outcome == "done":
            wanted = json.loads(body)
            effects = ingest_effects(spark, layouts(spark), plain, wanted["start_date"], wanted["end_date"],
                                     wanted.get("write_mode", "replace_months")).collect()
            assert row.months_loaded == sum(e.loaded for e in effects)
        assert row.bronze_rows == spark.read.parquet(plain.bronze_table).count()
    for path in ("bronze_table", "bronze_files"):
        a, b = (spark.read.parquet(getattr(wh, path)).drop("ingestion_timestamp") for wh in (warehouse, plain))
        assert sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))

"""Bronze and gold loads on small raw files built by the tests, in a fresh warehouse."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tests.rows import at, raw_frame, raw_row
from tripmart.operators.dates import dim_date
from tripmart.operators.facts import fact_trips
from tripmart.plans.bronze import MissingMonthFile, ingest_window
from tripmart.plans.gold import compact_fact_months, extend_dim_date, load_gold_window, stored_facts
from tripmart.plans.scheduled import lagged_run
from tripmart.plans.star import star_dimensions, trip_wide_view
from tripmart.sources import contracts, sinks
from tripmart.sources.warehouse import Warehouse

T1 = dt.datetime(2024, 5, 1, 1, 0, 0)
T2 = dt.datetime(2024, 6, 1, 1, 0, 0)


def layouts(spark):
    current = raw_frame(spark, [
        raw_row(),
        raw_row(tpep_pickup_datetime=at(2024, 1, 31, 23, 50), tpep_dropoff_datetime=at(2024, 2, 1, 0, 10)),
        raw_row(tpep_pickup_datetime=at(2023, 12, 20)),
        raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=at(2024, 2, 1, 9),
                tpep_dropoff_datetime=at(2024, 2, 1, 9, 30), PULocationID=7),
        raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=at(2024, 2, 3, 9),
                tpep_dropoff_datetime=at(2024, 2, 3, 9, 30), total_amount=-1.0),
        raw_row(source_file="trips_2024-03.parquet", tpep_pickup_datetime=at(2024, 2, 28)),
        raw_row(source_file="trips_2024-03.parquet", tpep_pickup_datetime=None),
    ])
    older = (raw_frame(spark, [raw_row(source_file="trips_2023-12.parquet", tpep_pickup_datetime=at(2023, 12, 5, 8),
                                       tpep_dropoff_datetime=at(2023, 12, 5, 8, 20))] * 2)
             .withColumn("passenger_count", F.lit(2).cast("bigint"))
             .withColumnRenamed("Airport_fee", "airport_fee").drop("congestion_surcharge"))
    return [current, older]


@pytest.fixture
def warehouse():
    return Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-"))


def bronze_rows(spark, wh):
    return spark.read.parquet(wh.bronze_table)


def test_backfill_counts_clears_stray_months_and_keeps_others(spark, warehouse):
    ingest_window(spark, layouts(spark), warehouse, "2023-12", "2023-12", load_time=T1)
    report = ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-03", load_time=T2, files_per_month=4)
    got = {r.ingestion_month: (r.raw_rows, r.bronze_rows, r.outcome) for r in report.collect()}
    assert got == {"2024-01": (3, 2, "loaded"), "2024-02": (2, 2, "loaded"), "2024-03": (2, 0, "cleared")}
    bronze = bronze_rows(spark, warehouse)
    by_month = {r.ingestion_month: (r.n, r.t) for r in
                bronze.groupBy("ingestion_month").agg(F.count("*").alias("n"), F.max("ingestion_timestamp").alias("t")).collect()}
    assert by_month == {"2023-12": (2, T1), "2024-01": (2, T2), "2024-02": (2, T2)}
    assert dict(bronze.dtypes)["passenger_count"] == "double"
    files = bronze_rows(spark, Warehouse(warehouse.root)).count()
    assert files == 6
    laid_out = spark.read.parquet(warehouse.bronze_files)
    assert {(r.year, r.month) for r in laid_out.select("year", "month").distinct().collect()} == \
           {(2023, 12), (2024, 1), (2024, 2)}
    for month_dir in glob.glob(os.path.join(warehouse.bronze_files, "year=*", "month=*")):
        assert len(glob.glob(os.path.join(month_dir, "*.parquet"))) <= 4


def test_rerun_replaces_only_its_months(spark, warehouse):
    ingest_window(spark, layouts(spark), warehouse, "2023-12", "2024-02", load_time=T1)
    before = sorted(tuple(r) for r in bronze_rows(spark, warehouse).drop("ingestion_timestamp").collect())
    ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-02", load_time=T2)
    after = bronze_rows(spark, warehouse)
    assert sorted(tuple(r) for r in after.drop("ingestion_timestamp").collect()) == before
    stamps = {r.ingestion_month: r.ingestion_timestamp for r in after.select("ingestion_month", "ingestion_timestamp").distinct().collect()}
    assert stamps == {"2023-12": T1, "2024-01": T2, "2024-02": T2}


def test_missing_file_or_bad_window_fails_before_any_write(spark, warehouse):
    ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-01", load_time=T1)
    with pytest.raises(MissingMonthFile):
        ingest_window(spark, layouts(spark), warehouse, "2024-02", "2024-04", load_time=T2)
    assert {r.ingestion_month for r in bronze_rows(spark, warehouse).select("ingestion_month").distinct().collect()} == {"2024-01"}
    for start, end in [("2024-03", "2024-01"), ("2024-13", "2024-13"), ("2024-1", "2024-02")]:
        with pytest.raises(ValueError):
            ingest_window(spark, layouts(spark), warehouse, start, end)


def zones(spark, with_null=False):
    rows = [(132, "Queens", "JFK Airport", "Airports"), (236, "Manhattan", "Upper East Side", "Yellow Zone"),
            (7, "Queens", "Astoria", "Boro Zone"), (7, "Queens", "ASTORIA", "Boro Zone")]
    if with_null:
        rows.append((None, "Nowhere", None, None))
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")


def loaded_bronze(spark, warehouse):
    ingest_window(spark, layouts(spark), warehouse, "2023-12", "2024-03", load_time=T1)
    return spark.read.parquet(warehouse.bronze_table)


def test_gold_month_by_month_keeps_dates_unique(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    load_gold_window(spark, bronze, zones(spark), warehouse, "2024-01", "2024-01")
    load_gold_window(spark, bronze, zones(spark), warehouse, "2024-02", "2024-02")
    dates = spark.read.parquet(warehouse.gold("dim_date"))
    assert dates.count() == dates.select("date_id").distinct().count()
    assert dates.where(F.col("date_id") == 20240201).count() == 1
    assert stored_facts(spark, warehouse).count() == 3


def test_gold_modes(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    report = load_gold_window(spark, bronze, zones(spark), warehouse, "2023-12", "2024-03")
    got = {r.ingestion_month: (r.bronze_rows, r.fact_rows, r.skipped) for r in report.collect()}
    assert got == {"2023-12": (2, 2, False), "2024-01": (2, 2, False), "2024-02": (2, 1, False),
                   "2024-03": (0, 0, True)}
    first_ids = {r.trip_id for r in stored_facts(spark, warehouse).where(F.col("ingestion_month") == "2023-12").collect()}
    load_gold_window(spark, bronze, zones(spark), warehouse, "2024-01", "2024-02")
    facts = stored_facts(spark, warehouse)
    assert facts.count() == 5
    assert {r.trip_id for r in facts.where(F.col("ingestion_month") == "2023-12").collect()} == first_ids
    load_gold_window(spark, bronze, zones(spark), warehouse, "2024-01", "2024-01", mode="append")
    assert stored_facts(spark, warehouse).count() == 7
    load_gold_window(spark, bronze, zones(spark), warehouse, "2024-01", "2024-02", mode="overwrite")
    facts = stored_facts(spark, warehouse)
    assert sorted(r.ingestion_month for r in facts.collect()) == ["2024-01", "2024-01", "2024-02"]
    dates = {r.date_id for r in spark.read.parquet(warehouse.gold("dim_date")).collect()}
    assert dates == {20240115, 20240131, 20240201, 20240203}
    assert spark.read.parquet(warehouse.gold("dim_location")).count() == 4
    assert spark.read.parquet(warehouse.gold("dim_vendor")).count() == 4


def test_facts_are_clustered_one_month_per_file(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    load_gold_window(spark, bronze, zones(spark), warehouse, "2023-12", "2024-02")
    keys = ["pickup_location_id", "dropoff_location_id", "vendor_id"]
    for path in glob.glob(os.path.join(warehouse.gold("fact_trips"), "ingestion_month=*", "*.parquet")):
        table = pq.read_table(path).to_pandas()
        rows = list(table[keys].itertuples(index=False, name=None))
        assert rows == sorted(rows)


def test_null_zone_id_fails_the_write_and_writes_nothing(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    with pytest.raises(Exception, match="required column dim_location.location_id is NULL"):
        load_gold_window(spark, bronze, zones(spark, with_null=True), warehouse, "2024-01", "2024-01")
    with pytest.raises(AnalysisException):
        spark.read.parquet(warehouse.gold("dim_location")).count()


def test_contract_rejects_missing_or_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "vendor_id bigint, vendor_name string")
    with pytest.raises(contracts.ContractViolation, match="vendor_id is bigint"):
        contracts.enforce_contract(df, contracts.DIM_VENDOR)
    with pytest.raises(contracts.ContractViolation, match="missing"):
        contracts.enforce_contract(df.select("vendor_name"), contracts.DIM_VENDOR)
    report = {r.column_name: (r.null_rows, r.type_ok, r.ok) for r in
              contracts.check_contract(df.select(F.lit(None).cast("int").alias("vendor_id")), contracts.DIM_VENDOR).collect()}
    assert report == {"vendor_id": (1, True, False), "vendor_name": (0, False, False)}


def test_write_modes_on_partitions(spark):
    root = tempfile.mkdtemp(prefix="tripmart-parts-")
    df = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "x int, ingestion_month string")
    sinks.write_month_table(df, root + "/t")
    sinks.write_month_table(spark.createDataFrame([(3, "2024-02")], "x int, ingestion_month string"), root + "/t")
    assert sorted(tuple(r) for r in spark.read.parquet(root + "/t").collect()) == [(1, "2024-01"), (3, "2024-02")]
    sinks.write_month_table(df.where("false"), root + "/t", clear_months=["2024-01"])
    assert [tuple(r) for r in spark.read.parquet(root + "/t").collect()] == [(3, "2024-02")]
    with pytest.raises(ValueError):
        sinks.write_month_table(df, root + "/t", mode="upsert")


def test_gold_window_without_bronze_rows_writes_nothing(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    report = load_gold_window(spark, bronze, zones(spark), warehouse, "2024-03", "2024-04").collect()
    assert [(r.ingestion_month, r.skipped, r.total_amount) for r in report] == [("2024-03", True, None),
                                                                               ("2024-04", True, None)]
    assert warehouse.read_gold(spark, "dim_vendor") is None
    assert stored_facts(spark, warehouse).count() == 0


def test_compaction_keeps_rows_and_ids_and_clusters_files(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    load_gold_window(spark, bronze, zones(spark), warehouse, "2023-12", "2024-02")
    load_gold_window(spark, bronze, zones(spark), warehouse, "2024-01", "2024-02", mode="append")
    before = sorted(tuple(r) for r in stored_facts(spark, warehouse).collect())
    compacted = compact_fact_months(spark, warehouse, "2024-01", "2024-02")
    assert compacted.count() == 6
    assert sorted(tuple(r) for r in stored_facts(spark, warehouse).collect()) == before
    keys = ["pickup_location_id", "dropoff_location_id", "vendor_id"]
    for path in glob.glob(os.path.join(warehouse.gold("fact_trips"), "ingestion_month=2024-0*", "*.parquet")):
        rows = list(pq.read_table(path).to_pandas()[keys].itertuples(index=False, name=None))
        assert rows == sorted(rows)


def test_month_by_month_equals_one_window(spark):
    by_month, whole = (Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-")) for _ in range(2))
    for month in ("2023-12", "2024-01", "2024-02", "2024-03"):
        ingest_window(spark, layouts(spark), by_month, month, month, load_time=T1)
    ingest_window(spark, layouts(spark), whole, "2023-12", "2024-03", load_time=T1)
    a, b = (sorted(map(str, spark.read.parquet(w.bronze_table).collect())) for w in (by_month, whole))
    assert a == b
    for wh in (by_month, whole):
        bronze = spark.read.parquet(wh.bronze_table)
        if wh is by_month:
            for month in ("2023-12", "2024-01", "2024-02"):
                load_gold_window(spark, bronze, zones(spark), wh, month, month)
        else:
            load_gold_window(spark, bronze, zones(spark), wh, "2023-12", "2024-02")
    facts = [sorted(map(str, stored_facts(spark, w).drop("trip_id").collect())) for w in (by_month, whole)]
    assert facts[0] == facts[1]
    for wh in (by_month, whole):
        dates = spark.read.parquet(wh.gold("dim_date"))
        assert dates.count() == dates.select("date_id").distinct().count()
        keys = {r.date_id for r in dates.collect()}
        stored = stored_facts(spark, wh).collect()
        assert all(r.pickup_date_id in keys and r.dropoff_date_id in keys for r in stored)
        assert len({r.trip_id for r in stored}) == len(stored)


def without_ids(rows):
    return sorted(str(tuple(r)[1:]) for r in rows)


def test_repeated_gold_load_changes_only_ids(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    load_gold_window(spark, bronze, zones(spark), warehouse, "2023-12", "2024-02")
    first = stored_facts(spark, warehouse).collect()
    load_gold_window(spark, bronze, zones(spark), warehouse, "2023-12", "2024-02")
    second = stored_facts(spark, warehouse).collect()
    assert without_ids(first) == without_ids(second)
    assert not {r.trip_id for r in first} & {r.trip_id for r in second}


def test_failed_replace_keeps_the_stored_table(spark, tmp_path):
    from pyspark.sql import functions as F

    from tripmart.sources.sinks import write_table
    path = f"{tmp_path}/table"
    write_table(spark.range(5), path, "overwrite")
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="bad row"):
        write_table(broken, path, "overwrite")
    assert spark.read.parquet(path).count() == 5


def test_each_write_mode_keeps_table_and_files_alike(spark, tmp_path):
    from tripmart.sources.warehouse import MonthsAlreadyStored, Warehouse
    warehouse = Warehouse(f"{tmp_path}/wh")

    def stored():
        table = {r[0]: r[1] for r in spark.read.parquet(warehouse.bronze_table).groupBy("ingestion_month").count().collect()}
        assert spark.read.parquet(warehouse.bronze_files).count() == sum(table.values())
        return table

    ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-01", load_time=T1)
    once = stored()
    ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-01", "append", T1)
    twice = stored()
    assert twice == {"2024-01": 2 * once["2024-01"]}
    report = ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-02", "ignore", T2).collect()
    assert stored()["2024-01"] == twice["2024-01"] and stored().get("2024-02", 0) == report[1].bronze_rows
    assert report[0].outcome == "skipped"
    before = stored()
    with pytest.raises(MonthsAlreadyStored):
        ingest_window(spark, layouts(spark), warehouse, "2024-01", "2024-03", "errorifexists", T2)
    assert stored() == before


def test_second_calendar_load_adds_no_repeated_date(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    for _ in range(2):
        extend_dim_date(spark, dim_date(bronze), warehouse, "append")
    dates = [r.date_id for r in spark.read.parquet(warehouse.gold("dim_date")).collect()]
    assert len(dates) == len(set(dates)) == dim_date(bronze).count()


def test_scheduled_run_skips_an_empty_file(spark, warehouse):
    empty = raw_frame(spark, [])
    report = lagged_run(spark, [empty], zones(spark), warehouse, dt.date(2024, 4, 2), empty_means_missing=False)
    assert [(r.ingestion_month, r.outcome, r.fact_rows) for r in report.collect()] == [("2024-01", "skipped", 0)]


def test_wide_view_labels_each_fact_once(spark, warehouse):
    bronze = loaded_bronze(spark, warehouse)
    facts = fact_trips(bronze)
    rows = trip_wide_view(facts, star_dimensions(spark, bronze, zones(spark))).collect()
    assert len(rows) == facts.count() == 5
    repeated = [r for r in rows if r.pickup_location_id == 7]
    assert [(r.pickup_zone, r.pickup_borough, r.dropoff_zone) for r in repeated] == [("ASTORIA", "Queens", "Upper East Side")]
    january = [r for r in rows if r.pickup_date_id == 20240115]
    assert [(r.pickup_zone, r.pickup_day_name, r.pickup_is_weekend) for r in january] == [("JFK Airport", "Monday", False)]

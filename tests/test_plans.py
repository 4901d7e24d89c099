"""Physical plans: pushed filters, pruned partitions and columns, no Python on the row path."""

import contextlib
import io
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame, raw_row
from tripmart.plans import checks, reports, star
from tripmart.plans.bronze import MissingMonthFile, ingest_window, scan_monthly_files
from tripmart.operators.conform import conform_layouts
from tripmart.sources.tables import scan_month_range, select_lagged_month
from tripmart.sources.warehouse import Warehouse


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


REPORTS = [n for n in dir(reports) if n.startswith("run_")]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_python_in_the_row_path(spark, sf001, name):
    text = plan(getattr(reports, name)(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in text


def test_fact_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    text = plan(reports.run_zone_pair_flows(spark, sf001))
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(total_amount)" in text
    read = text[text.index("ReadSchema: struct<"):].split("\n")[0]
    assert "fare_amount" not in read and "store_and_fwd_flag" not in read and "PULocationID" in read


def test_wide_view_broadcasts_every_dimension(spark, sf001):
    text = plan(star.run_trip_wide_view(spark, sf001))
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in text


def partitioned_bronze(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="tripmart-plan-"))
    rows = [raw_row(), raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=dt.datetime(2024, 2, 2),
                                tpep_dropoff_datetime=dt.datetime(2024, 2, 2, 0, 30)),
            raw_row(source_file="trips_2024-03.parquet", tpep_pickup_datetime=dt.datetime(2024, 3, 2),
                    tpep_dropoff_datetime=dt.datetime(2024, 3, 2, 0, 30))]
    ingest_window(spark, [raw_frame(spark, rows)], wh, "2024-01", "2024-03")
    return spark.read.parquet(wh.bronze_table)


def test_month_scans_prune_partitions(spark):
    bronze = partitioned_bronze(spark)
    window = scan_month_range(bronze, "2024-02", "2024-03")
    text = plan(window)
    assert "PartitionFilters: [isnotnull(ingestion_month" in text
    assert "(ingestion_month#" in text and ">= 2024-02" in text and "<= 2024-03" in text
    assert window.count() == 2
    lagged = select_lagged_month(bronze, dt.date(2024, 5, 20))
    assert "= 2024-02)]" in plan(lagged) and lagged.count() == 1
    with pytest.raises(ValueError):
        scan_month_range(bronze, "2024-03", "2024-02")
    with pytest.raises(ValueError):
        scan_month_range(bronze, "2024-3", "2024-04")


def test_raw_filters_reach_the_scan(spark, sf001):
    text = plan(checks.run_filter_event_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    from tripmart.sources.tables import TripTables, raw_files_of
    window = conform_layouts(raw_files_of(TripTables(spark, sf001).raw_layouts(), ["2024-01", "2024-02"]))
    assert "PushedFilters: [In(source_file, [trips_2024-01.parquet,trips_2024-02.parquet])]" in plan(window)


def test_monthly_files_read_by_name_template(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-files-")
    jan = raw_frame(spark, [raw_row()]).drop("source_file")
    feb = (raw_frame(spark, [raw_row(tpep_pickup_datetime=dt.datetime(2024, 2, 5))]).drop("source_file")
           .withColumn("passenger_count", F.lit(4).cast("bigint")))
    jan.write.parquet(f"{folder}/trips_2024-01.parquet")
    feb.write.parquet(f"{folder}/trips_2024-02.parquet")
    layouts = scan_monthly_files(spark, folder + "/trips_{month}.parquet", ["2024-01", "2024-02"])
    rows = conform_layouts(layouts).collect()
    assert sorted((r.source_file, r.passenger_count) for r in rows) == \
           [("trips_2024-01.parquet", 1.0), ("trips_2024-02.parquet", 4.0)]
    with pytest.raises(Exception):
        scan_monthly_files(spark, folder + "/trips_{month}.parquet", ["2024-03"])
    wh = Warehouse(tempfile.mkdtemp(prefix="tripmart-wh-"))
    report = ingest_window(spark, layouts, wh, "2024-01", "2024-02").collect()
    assert [(r.ingestion_month, r.bronze_rows) for r in report] == [("2024-01", 1), ("2024-02", 1)]
    with pytest.raises(MissingMonthFile):
        ingest_window(spark, layouts, wh, "2024-01", "2024-03")
    spark.createDataFrame([], jan.schema).write.parquet(f"{folder}/trips_2024-03.parquet")
    jan.write.parquet(f"{folder}/trips_2024-04.parquet")
    ingest_window(spark, scan_monthly_files(spark, folder + "/trips_{month}.parquet", ["2024-01"]), wh,
                  "2024-01", "2024-01", empty_means_missing=False)
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    with_empty = scan_monthly_files(spark, folder + "/trips_{month}.parquet", months)
    report = ingest_window(spark, with_empty, wh, "2024-02", "2024-04", empty_means_missing=False).collect()
    assert [(r.ingestion_month, r.raw_rows, r.bronze_rows, r.outcome) for r in report] == [
        ("2024-02", 1, 1, "loaded"), ("2024-03", 0, 0, "skipped"), ("2024-04", 1, 0, "cleared")]
    stored = spark.read.parquet(wh.bronze_table)
    assert sorted(r.ingestion_month for r in stored.collect()) == ["2024-01", "2024-02"]

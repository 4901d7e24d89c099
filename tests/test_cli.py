"""The command line: bronze, gold and report commands over small tables written by the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import at, raw_frame, raw_row
from tripmart.cli import build_parser, run


def test_parser_checks_modes():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["bronze", "--raw", "x", "--warehouse", "w", "--start", "2024-01",
                                   "--end", "2024-01", "--mode", "upsert"])


def test_bronze_gold_and_report_commands(spark):
    root = tempfile.mkdtemp(prefix="tripmart-cli-")
    rows = [raw_row(), raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=at(2024, 2, 3, 9),
                               tpep_dropoff_datetime=at(2024, 2, 3, 9, 25))]
    raw_frame(spark, rows).write.parquet(f"{root}/trip_records.parquet")
    (raw_frame(spark, [raw_row(source_file="trips_2023-12.parquet", tpep_pickup_datetime=at(2023, 12, 1, 7),
                               tpep_dropoff_datetime=at(2023, 12, 1, 7, 30))])
     .withColumn("VendorID", F.col("VendorID").cast("bigint")).write.parquet(f"{root}/trip_records_v1.parquet"))
    spark.createDataFrame([(132, "Queens", "JFK Airport", "Airports")],
                          "LocationID int, Borough string, Zone string, service_zone string").write.parquet(
        f"{root}/zone_lookup.parquet")
    wh = tempfile.mkdtemp(prefix="tripmart-cli-wh-")
    report = run(spark, ["bronze", "--raw", root, "--warehouse", wh, "--start", "2023-12", "--end", "2024-02"])
    assert [(r.ingestion_month, r.bronze_rows) for r in report.collect()] == [("2023-12", 1), ("2024-01", 1),
                                                                              ("2024-02", 1)]
    gold = run(spark, ["gold", "--warehouse", wh, "--zones", root, "--start", "2023-12", "--end", "2024-02"])
    assert [r.fact_rows for r in gold.collect()] == [1, 1, 1]
    spark.read.parquet(f"{wh}/bronze/trips").write.parquet(f"{root}/bronze_trips.parquet")
    out = tempfile.mkdtemp(prefix="tripmart-cli-out-") + "/summary"
    summary = run(spark, ["report", "monthly_trip_summary", "--root", root, "--out", out])
    assert summary.count() == 3
    lagged = run(spark, ["scheduled", "--raw", root, "--warehouse", wh, "--zones", root, "--as-of", "2024-05-02"])
    assert [(r.ingestion_month, r.fact_rows) for r in lagged.collect()] == [("2024-02", 1)]

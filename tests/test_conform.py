"""Layout drift: missing, extra, case-renamed and retyped columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame, raw_row
from tripmart.functions import months
from tripmart.operators.conform import AmbiguousColumn, conform_layouts, conform_schema, filter_event_month
from tripmart.session import use_utc
from tripmart.sources.contracts import TRIP_COLUMNS


def test_absent_column_is_typed_null_and_extra_column_dropped(spark):
    df = raw_frame(spark, [raw_row()]).drop("Airport_fee").withColumn("ehail_fee", F.lit(None).cast("double"))
    out = conform_schema(df)
    assert [c for c, _ in TRIP_COLUMNS] + ["source_file"] == out.columns
    assert dict(out.dtypes)["airport_fee"] == "double"
    assert out.first().airport_fee is None


def test_case_only_match_feeds_the_column(spark):
    out = conform_schema(raw_frame(spark, [raw_row(Airport_fee=1.75)]))
    assert out.first().airport_fee == 1.75


def test_exact_name_wins_and_two_case_matches_fail(spark):
    df = raw_frame(spark, [raw_row(Airport_fee=1.75)])
    both = df.withColumn("airport_fee", F.lit(2.5))
    assert conform_schema(both).first().airport_fee == 2.5
    ambiguous = spark.createDataFrame([(1.75, 2.5, "trips_2024-01.parquet")],
                                      "Airport_fee double, AIRPORT_FEE double, source_file string")
    with pytest.raises(AmbiguousColumn):
        conform_schema(ambiguous)


def test_exact_name_beside_a_case_variant(spark):
    both = raw_frame(spark, [raw_row(Airport_fee=1.75)]).select("*", F.lit(2.5).alias("airport_fee"))
    assert "Airport_fee" in both.columns and "airport_fee" in both.columns
    out = conform_schema(both).first()
    assert out.airport_fee == 2.5 and out.VendorID == 1 and out.source_file == "trips_2024-01.parquet"


def test_retyped_layouts_combine(spark):
    current = raw_frame(spark, [raw_row(passenger_count=2.0)])
    older = (raw_frame(spark, [raw_row(source_file="trips_2023-12.parquet")])
             .withColumn("passenger_count", F.lit(3).cast("bigint"))
             .withColumn("VendorID", F.lit(2).cast("bigint"))
             .withColumn("RatecodeID", F.lit(5_000_000_000).cast("bigint")))
    out = conform_layouts([current, older])
    types = dict(out.dtypes)
    assert types["passenger_count"] == "double" and types["VendorID"] == "int"
    rows = {r.source_file: r for r in out.collect()}
    assert rows["trips_2023-12.parquet"].passenger_count == 3.0
    assert rows["trips_2023-12.parquet"].RatecodeID == 5e9
    out_of_range = conform_schema(older.withColumn("VendorID", F.lit(5_000_000_000)))
    assert out_of_range.first().VendorID is None


def test_clocks_keep_wall_clock_values(spark):
    out = conform_schema(raw_frame(spark, [raw_row()]))
    assert dict(out.dtypes)["tpep_pickup_datetime"] == "timestamp"
    assert out.first().tpep_pickup_datetime == dt.datetime(2024, 1, 15, 10, 0)


def test_month_filter_uses_each_rows_file(spark):
    rows = [raw_row(), raw_row(source_file="trips_2024-02.parquet"),
            raw_row(tpep_pickup_datetime=dt.datetime(2024, 2, 1), source_file="trips_2024-02.parquet"),
            raw_row(tpep_pickup_datetime=dt.datetime(2009, 2, 3), source_file="trips_2024-02.parquet")]
    out = filter_event_month(conform_schema(raw_frame(spark, rows)))
    assert [(r.ingestion_month, r.tpep_pickup_datetime.day) for r in out.collect()] == [("2024-01", 15), ("2024-02", 1)]


def test_month_helpers():
    assert months.month_window("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]
    for bad in ("2025-13", "2025-1", " 2025-01", "2025/01"):
        with pytest.raises(ValueError):
            months.check_month(bad)
    with pytest.raises(ValueError):
        months.month_window("2025-02", "2024-11")
    assert months.lagged_month(dt.date(2025, 2, 15)) == "2024-11"
    assert months.lagged_month(dt.date(2024, 1, 15)) == "2023-10"
    assert months.lagged_month(dt.date(2024, 10, 10)) == "2024-07"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_month_of_odd_names(spark):
    names = ["trips_2024-01.parquet", "trips_2024-1.parquet", "trips_2024-01.parquet.bak", "old_trips_2024-01.parquet",
             "", None]
    rows = spark.createDataFrame([(n,) for n in names], "source_file string")
    assert [r[0] for r in rows.select(months.file_month(F.col("source_file"))).collect()] == ["2024-01"] + [None] * 5


def test_month_filter_works_out_the_file_month_once(spark):
    clocks = [dt.datetime(2023, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 1, 1),
              dt.datetime(2024, 1, 31, 23, 59, 59, 999999), dt.datetime(2024, 2, 1), None]
    kept = filter_event_month(conform_schema(raw_frame(spark, [raw_row(tpep_pickup_datetime=c) for c in clocks])))
    assert sorted(r.tpep_pickup_datetime for r in kept.collect()) == clocks[1:3]
    assert plan_of(kept).count("^trips_") <= 2  # once in the filter, once for the new column


def test_whole_trips_stay_out_of_whole_stage_code(spark):
    use_utc(spark)
    assert "*(" not in plan_of(conform_schema(raw_frame(spark, [raw_row()])))
    assert "*(" in plan_of(spark.range(3).select(F.col("id") + 1))

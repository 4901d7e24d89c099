"""Edge rows through the month filter, the fact projection and the validity filter."""

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from tests.rows import EDGE_ROWS, at, raw_frame, raw_row
from tripmart.operators.conform import conform_schema, to_bronze
from tripmart.operators.dates import dim_date
from tripmart.operators.facts import fact_trips, project_fact, valid_facts
from tripmart.sources.contracts import BRONZE, FACT_COLUMN_NAMES

LOAD_TIME = dt.datetime(2024, 4, 3, 1, 18, 24)


def edge_bronze(spark):
    rows = [raw_row(**dict(changes, tip_amount=float(i))) for i, (_, changes, _, _) in enumerate(EDGE_ROWS)]
    return to_bronze(conform_schema(raw_frame(spark, rows)), LOAD_TIME)


def test_month_filter_keeps_expected_rows(spark):
    bronze = edge_bronze(spark)
    kept = sorted(int(r.tip_amount) for r in bronze.collect())
    assert kept == [i for i, e in enumerate(EDGE_ROWS) if e[2]]
    assert bronze.columns == BRONZE.names
    row = bronze.first()
    assert row.ingestion_month == "2024-01" and row.source_file == "trips_2024-01.parquet"
    assert row.ingestion_timestamp == LOAD_TIME


def test_validity_filter_sees_projected_values(spark):
    facts = {int(r.tip_amount): r for r in valid_facts(edge_bronze(spark)).collect()}
    assert sorted(facts) == [i for i, e in enumerate(EDGE_ROWS) if e[3]]
    assert facts[0].trip_duration_minutes == 12.5
    assert facts[1].dropoff_date_id == 20240201 and facts[1].pickup_date_id == 20240131
    assert math.isclose(facts[7].trip_duration_minutes, 1 / 60, rel_tol=1e-6)
    assert math.isnan(facts[10].trip_distance)
    assert facts[13].total_amount == decimal.Decimal("0.01")
    assert facts[14].total_amount == decimal.Decimal("1.01")
    assert facts[16].passenger_count == 1
    assert facts[17].passenger_count is None
    assert facts[19].vendor_id == 5


def test_project_fact_keeps_every_row_and_types(spark):
    projected = project_fact(edge_bronze(spark))
    assert projected.count() == sum(1 for e in EDGE_ROWS if e[2])
    types = dict(projected.dtypes)
    assert types["trip_duration_minutes"] == "float" and types["trip_distance"] == "float"
    assert types["total_amount"] == "decimal(10,2)" and types["passenger_count"] == "int"
    big = projected.where(F.col("tip_amount") == 15).first()
    assert big.total_amount is None


def test_trip_ids_are_distinct_v4_uuids_even_for_copies(spark):
    facts = fact_trips(edge_bronze(spark))
    assert facts.columns == FACT_COLUMN_NAMES
    ids = [r.trip_id for r in facts.collect()]
    assert len(ids) == len(set(ids)) == 10
    pattern = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    assert facts.where(~F.col("trip_id").rlike(pattern)).count() == 0
    again = {r.trip_id for r in fact_trips(edge_bronze(spark)).collect()}
    assert not again & set(ids)


def test_dates_come_from_bronze_before_validation(spark):
    dates = {r.date_id for r in dim_date(edge_bronze(spark)).collect()}
    assert dates == {20240115, 20240131, 20240201, 20230601}


def test_calendar_attributes(spark):
    days = [at(2021, 1, 1, 12), at(2023, 12, 31, 12), at(2024, 1, 6, 12), at(2024, 2, 29, 12), at(2024, 12, 30, 12)]
    rows = [raw_row(tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(minutes=5)) for d in days]
    bronze = conform_schema(raw_frame(spark, rows)).withColumn("ingestion_month", F.lit("x"))
    got = {r.full_date: r for r in dim_date(bronze).collect()}
    expect = {
        dt.date(2021, 1, 1): (6, "Friday", 53, False, "January", 1),
        dt.date(2023, 12, 31): (1, "Sunday", 52, True, "December", 4),
        dt.date(2024, 1, 6): (7, "Saturday", 1, True, "January", 1),
        dt.date(2024, 2, 29): (5, "Thursday", 9, False, "February", 1),
        dt.date(2024, 12, 30): (2, "Monday", 1, False, "December", 4),
    }
    for day, (dow, name, week, weekend, month_name, quarter) in expect.items():
        r = got[day]
        assert (r.day_of_week, r.day_name, r.week_of_year, r.is_weekend, r.month_name, r.quarter) == \
               (dow, name, week, weekend, month_name, quarter)
        assert r.date_id == day.year * 10000 + day.month * 100 + day.day
        assert r.year == day.year and r.day == day.day

"""Small raw trip rows built by the tests, in the current raw layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, source_file string"
)
COLUMNS = [c.strip().split(" ")[0] for c in RAW_SCHEMA.split(",")]

BASE = dict(
    VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 15, 10, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 15, 10, 12, 30), passenger_count=1.0, trip_distance=2.5,
    RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=132, DOLocationID=236, payment_type=1,
    fare_amount=14.2, extra=1.0, mta_tax=0.5, tip_amount=1.2, tolls_amount=0.0, improvement_surcharge=1.0,
    total_amount=18.40, congestion_surcharge=0.0, Airport_fee=0.0, source_file="trips_2024-01.parquet",
)


def raw_row(**changes) -> tuple:
    row = dict(BASE, **changes)
    return tuple(row[c] for c in COLUMNS)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def at(y, m, d, hh=0, mm=0, ss=0, us=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, us)


NAN = float("nan")

# The edge rows of the January file: (label, changes, becomes bronze, becomes a fact).
EDGE_ROWS = [
    ("base", {}, True, True),
    ("crosses midnight into February", dict(tpep_pickup_datetime=at(2024, 1, 31, 23, 50),
                                           tpep_dropoff_datetime=at(2024, 2, 1, 0, 10)), True, True),
    ("picked up in December", dict(tpep_pickup_datetime=at(2023, 12, 31, 23, 59, 59)), False, False),
    ("no pickup", dict(tpep_pickup_datetime=None), False, False),
    ("no dropoff", dict(tpep_dropoff_datetime=None), True, False),
    ("dropoff equals pickup", dict(tpep_dropoff_datetime=at(2024, 1, 15, 10)), True, False),
    ("same epoch second", dict(tpep_pickup_datetime=at(2024, 1, 15, 10, 0, 0, 100000),
                               tpep_dropoff_datetime=at(2024, 1, 15, 10, 0, 0, 900000)), True, False),
    ("next epoch second", dict(tpep_pickup_datetime=at(2024, 1, 15, 10, 0, 0, 900000),
                               tpep_dropoff_datetime=at(2024, 1, 15, 10, 0, 1, 100000)), True, True),
    ("dropoff in June 2023", dict(tpep_dropoff_datetime=at(2023, 6, 1, 8)), True, False),
    ("zero distance", dict(trip_distance=0.0), True, False),
    ("NaN distance", dict(trip_distance=NAN), True, True),
    ("negative total", dict(total_amount=-5.0), True, False),
    ("total 0.004", dict(total_amount=0.004), True, False),
    ("total 0.005", dict(total_amount=0.005), True, True),
    ("total 1.005", dict(total_amount=1.005), True, True),
    ("total 1e8", dict(total_amount=1e8), True, False),
    ("1.9 passengers", dict(passenger_count=1.9), True, True),
    ("NaN passengers", dict(passenger_count=NAN), True, True),
    ("copy of base", {}, True, True),
    ("unknown vendor", dict(VendorID=5), True, True),
]

"""Streaming loads over a landing folder of small files written by the test."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.rows import at, raw_frame, raw_row
from tripmart.operators.conform import conform_schema, to_bronze
from tripmart.operators.facts import valid_facts
from tripmart.plans.bronze import ingest_window
from tripmart.sources.contracts import BRONZE
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import deliveries, ingest


def landing(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-landing-")
    files = {
        "a": [raw_row(), raw_row(), raw_row(tpep_pickup_datetime=None),
              raw_row(tpep_pickup_datetime=at(2023, 12, 31, 23, 59, 59))],
        "b": [raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=at(2024, 2, 2, 7, 15),
                      tpep_dropoff_datetime=at(2024, 2, 2, 7, 40), PULocationID=None)],
        "c": [raw_row(tpep_pickup_datetime=at(2024, 1, 15, 10, 45), tpep_dropoff_datetime=at(2024, 1, 15, 11))],
    }
    for name, rows in files.items():
        raw_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")
    schema = raw_frame(spark, files["a"]).schema
    rows = [r for v in files.values() for r in v]
    return f"{folder}/*", schema, raw_frame(spark, rows)


def without_clock(df):
    return sorted(tuple(r) for r in df.drop("ingestion_timestamp").collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    source, schema, batch = landing(spark)
    out = tempfile.mkdtemp(prefix="tripmart-stream-")
    q = ingest.start_bronze_ingest(spark, source, schema, f"{out}/bronze", f"{out}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/bronze").select(*BRONZE.names)
    assert without_clock(got) == without_clock(to_bronze(conform_schema(batch)))
    again = ingest.start_bronze_ingest(spark, source, schema, f"{out}/bronze", f"{out}/ck")
    again.awaitTermination()
    assert spark.read.parquet(f"{out}/bronze").count() == got.count() == 4


def test_stop_and_restart_loses_and_doubles_nothing(spark):
    source, schema, batch = landing(spark)
    out = tempfile.mkdtemp(prefix="tripmart-stream-")
    q = ingest.start_bronze_ingest(spark, source, schema, f"{out}/bronze", f"{out}/ck", max_files_per_trigger=1)
    while q.isActive and not q.recentProgress:
        time.sleep(0.05)
    q.stop()
    q = ingest.start_bronze_ingest(spark, source, schema, f"{out}/bronze", f"{out}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/bronze").select(*BRONZE.names)
    assert without_clock(got) == without_clock(to_bronze(conform_schema(batch)))


def test_hourly_counts_count_late_rows(spark):
    source, schema, batch = landing(spark)
    out = tempfile.mkdtemp(prefix="tripmart-stream-")
    q = ingest.start_hourly_zone_counts(spark, source, schema, f"{out}/counts", f"{out}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.window_start, r.PULocationID): (r.pickups, r.revenue)
           for r in ingest.latest_window_counts(spark, f"{out}/counts").collect()}
    want = {(at(2024, 1, 15, 10), 132): (3, 18.4 * 3), (at(2024, 2, 2, 7), None): (1, 18.4)}
    assert set(got) == set(want)
    for key, (pickups, revenue) in want.items():
        assert got[key][0] == pickups and abs(got[key][1] - revenue) < 1e-9


def test_hourly_counts_keep_their_state_in_few_parts(spark):
    source, schema, _ = landing(spark)
    out = tempfile.mkdtemp(prefix="tripmart-stream-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        ingest.start_hourly_zone_counts(spark, source, schema, f"{out}/counts", f"{out}/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(f"{out}/ck/state/0") if p.isdigit()]
    assert len(parts) == ingest.STATE_PARTITIONS
    assert sum(r.pickups for r in ingest.latest_window_counts(spark, f"{out}/counts").collect()) == 4


def test_bronze_to_facts_stream(spark):
    source, schema, batch = landing(spark)
    staging = tempfile.mkdtemp(prefix="tripmart-bronze-")
    bronze = to_bronze(conform_schema(batch))
    bronze.coalesce(1).write.parquet(f"{staging}/one")
    out = tempfile.mkdtemp(prefix="tripmart-stream-")
    q = ingest.start_fact_load(spark, f"{staging}/*", bronze.schema, f"{out}/facts", f"{out}/ck")
    q.awaitTermination()
    facts = spark.read.parquet(f"{out}/facts")
    assert facts.count() == valid_facts(bronze).count() == 4
    assert facts.select("trip_id").distinct().count() == 4
    assert facts.where(F.col("trip_id").isNull()).count() == 0


def test_batch_and_streamed_bronze_are_read_together(spark):
    source, schema, batch = landing(spark)
    wh = Warehouse(tempfile.mkdtemp(prefix="tripmart-both-"))
    december = raw_frame(spark, [raw_row(source_file="trips_2023-12.parquet", tpep_pickup_datetime=at(2023, 12, 5, 8))])
    ingest_window(spark, [december], wh, "2023-12", "2023-12")
    with pytest.raises(ingest.BatchTableStored):
        ingest.start_bronze_ingest(spark, source, schema, wh.bronze_table, f"{wh.root}/refused")
    ingest.start_bronze_ingest(spark, source, schema, wh.bronze_stream, f"{wh.root}/ck").awaitTermination()
    months = {r[0]: r[1] for r in wh.read_all_bronze(spark).groupBy("ingestion_month").count().collect()}
    assert months == {"2023-12": 1, "2024-01": 3, "2024-02": 1}


def test_last_delivery_of_a_file_replaces_its_month(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="tripmart-sent-"))
    held = [raw_row(source_file=f"trips_{y}-{m:02}.parquet", tpep_pickup_datetime=at(y, m, 3, 8))
            for y, m in ((2023, 12), (2024, 1), (2024, 3))]
    ingest_window(spark, [raw_frame(spark, held)], wh, "2023-12", "2023-12")
    ingest_window(spark, [raw_frame(spark, held)], wh, "2024-01", "2024-01")
    ingest_window(spark, [raw_frame(spark, held)], wh, "2024-03", "2024-03")
    before = {tuple(r) for r in wh.read_bronze(spark).where("ingestion_month = '2023-12'").collect()}
    folder = f"{wh.root}/landing"

    def january(fare):
        return raw_row(fare_amount=fare)

    stray = raw_row(source_file="trips_2024-03.parquet")  # the whole March file: a trip of January
    february = raw_row(source_file="trips_2024-02.parquet", tpep_pickup_datetime=at(2024, 2, 2))

    def send(name, delivery, *rows):
        sent = raw_frame(spark, list(rows)).withColumn("delivery", F.lit(delivery))
        sent.coalesce(1).write.parquet(f"{folder}/{name}")
        return sent.schema

    def load():
        files = ingest.read_arriving_files(spark, f"{folder}/*", schema, 1)
        deliveries.start_delivery_staging(spark, [files], f"{wh.root}/staging", f"{wh.root}/ck").awaitTermination()
        return deliveries.publish_deliveries(spark, wh, f"{wh.root}/staging")

    def fares(month="2024-01"):
        return sorted(r.fare_amount for r in wh.read_bronze(spark).where(F.col("ingestion_month") == month).collect())

    schema = send("a", 1, january(1.0), january(1.0), february)
    send("b", 1, january(2.0), stray)
    assert load() == ["2024-01", "2024-02", "2024-03"]
    assert fares() == [1.0, 1.0, 2.0] and len(fares("2024-02")) == 1 and fares("2024-03") == []
    assert load() == []
    send("c", 2, january(2.0), january(1.0))
    assert load() == ["2024-01"] and fares() == [1.0, 2.0]
    send("d", 2, january(1.0))
    send("e", 1, january(9.0))  # a late piece of the first delivery
    assert load() == ["2024-01"] and fares() == [1.0, 1.0, 2.0]
    assert {tuple(r) for r in wh.read_bronze(spark).where("ingestion_month = '2023-12'").collect()} == before

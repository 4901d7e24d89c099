"""Approximate and sampling jobs against exact answers and their stated bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from tripmart.operators.facts import valid_facts
from tripmart.plans import reports
from tripmart.sources.tables import TripTables


def facts_of(spark, root):
    return valid_facts(TripTables(spark, root).bronze())


def test_quantiles_have_bounded_rank_error(spark, odd):
    got = {r.ingestion_month: r for r in reports.run_approx_fare_quantiles(spark, odd).collect()}
    values = facts_of(spark, odd).select("ingestion_month", F.col("total_amount").cast("double").alias("x")).toPandas()
    for month, group in values.groupby("ingestion_month"):
        x = np.sort(group.x.values)
        n = len(x)
        row = got[month]
        assert row.trips == n
        for p, q in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert q in set(x)
            assert np.sum(x < q) <= (p + 0.01) * n and np.sum(x <= q) >= (p - 0.01) * n


def test_distinct_estimates_within_five_percent(spark, odd):
    got = {r.ingestion_month: r for r in reports.run_approx_distinct_zone_pairs(spark, odd).collect()}
    exact = (facts_of(spark, odd).groupBy("ingestion_month")
             .agg(F.count_distinct("pickup_location_id", "dropoff_location_id").alias("pairs"),
                  F.count_distinct("pickup_location_id").alias("zones"), F.count("*").alias("n")).collect())
    for r in exact:
        g = got[r.ingestion_month]
        assert g.trips == r.n
        assert abs(g.zone_pairs - r.pairs) <= 0.05 * r.pairs
        assert abs(g.pickup_zones - r.zones) <= 0.05 * r.zones


def test_sample_is_reproducible_facts_within_bounds(spark, sf001):
    facts = facts_of(spark, sf001)
    bronze = TripTables(spark, sf001).bronze()
    first = reports.stratified_trip_sample(bronze, 0.01, seed=11)
    cols = [c for c in first.columns if c != "trip_id"]
    rows = sorted(map(str, first.select(cols).collect()))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = reports.stratified_trip_sample(TripTables(spark, sf001).bronze(), 0.01, seed=11)
        assert rows == sorted(map(str, again.select(cols).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert first.select(cols).exceptAll(facts.select(cols)).count() == 0
    sizes = {r.ingestion_month: r.n for r in facts.groupBy("ingestion_month").agg(F.count("*").alias("n")).collect()}
    kept = {r.ingestion_month: r.n for r in first.groupBy("ingestion_month").agg(F.count("*").alias("n")).collect()}
    for month, n in sizes.items():
        k = kept.get(month, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert first.select("trip_id").distinct().count() == first.count()

"""Held-out quality of the model jobs, and sanity of the cluster and forecast jobs."""

import numpy as np
from pyspark.sql import functions as F

from tripmart.operators.facts import valid_facts
from tripmart.plans import models
from tripmart.sources.tables import TripTables


def train_facts(spark, root):
    return valid_facts(TripTables(spark, root).bronze()).where(F.col("ingestion_month").between(*models.TRAIN_MONTHS))


def test_fare_model_halves_the_mean_baseline_error(spark, sf001):
    p = models.run_fare_amount_model(spark, sf001).toPandas()
    mean_fare = train_facts(spark, sf001).agg(F.avg(F.col("fare_amount").cast("double"))).first()[0]
    q = p[p.fare_amount.notna() & np.isfinite(p.trip_distance.astype(float))]
    fare = q.fare_amount.astype(float)
    assert np.mean(np.abs(q.predicted_fare - fare)) <= 0.5 * np.mean(np.abs(mean_fare - fare))


def test_duration_model_beats_the_median_baseline(spark, sf001):
    p = models.run_trip_duration_model(spark, sf001).toPandas()
    median = float(np.median(train_facts(spark, sf001).select("trip_duration_minutes").toPandas().iloc[:, 0]))
    q = p[np.isfinite(p.trip_distance.astype(float))]
    err = np.median(np.abs(q.predicted_minutes - q.trip_duration_minutes))
    assert err <= 0.8 * np.median(np.abs(median - q.trip_duration_minutes))


def auc(labels, scores):
    ranks = np.argsort(np.argsort(scores, kind="mergesort"), kind="mergesort") + 1.0
    order = np.asarray(scores)
    for v in np.unique(order):
        tied = order == v
        ranks[tied] = ranks[tied].mean()
    pos = np.asarray(labels, dtype=bool)
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_tip_classifier_auc(spark, sf001):
    p = models.run_tip_classifier(spark, sf001).toPandas()
    assert p.tip_probability.between(0, 1).all()
    assert auc(p.tipped.values, p.tip_probability.values) >= 0.75


def test_clusters_and_forecast(spark, sf001):
    clusters = models.run_zone_demand_clusters(spark, sf001)
    facts = valid_facts(TripTables(spark, sf001).bronze())
    zones = facts.where(F.col("pickup_location_id").isNotNull()).select("pickup_location_id").distinct().count()
    assert clusters.count() == zones
    forecast = models.run_zone_demand_forecast(spark, sf001)
    bounds = forecast.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    assert str(bounds[0]) == "2024-01-01" and str(bounds[1]) == "2024-01-28"
    assert forecast.where(F.col("predicted_trips") < 0).count() == 0
    known = TripTables(spark, sf001).zone_lookup().where("LocationID IS NOT NULL").select("LocationID").distinct()
    days = forecast.groupBy("pickup_location_id").agg(F.count_distinct("forecast_date").alias("d"), F.count("*").alias("n"))
    assert days.where("d <> 28 OR n <> 28").count() == 0
    assert known.join(days, known.LocationID == days.pickup_location_id, "left_anti").count() == 0


def test_forecast_tracks_a_held_out_month(spark, sf001):
    facts = valid_facts(TripTables(spark, sf001).bronze())
    forecast = models.zone_demand_forecast(facts.where(F.col("ingestion_month") <= "2023-11"),
                                           TripTables(spark, sf001).zone_lookup(), "2023-11")
    predicted = {r.forecast_date: r.p for r in
                 forecast.groupBy("forecast_date").agg(F.sum("predicted_trips").alias("p")).collect()}
    actual = {r.d: r.n for r in facts.where(F.col("ingestion_month") == "2023-12")
              .groupBy(F.to_date("pickup_timestamp").alias("d")).agg(F.count("*").alias("n")).collect()}
    days = sorted(predicted)
    assert len(days) == 28 and str(days[0]) == "2023-12-01"
    total_actual = sum(actual.get(d, 0) for d in days)
    assert abs(sum(predicted.values()) - total_actual) <= 0.10 * total_actual
    daily_error = sum(abs(predicted[d] - actual.get(d, 0)) / max(actual.get(d, 0), 1) for d in days) / len(days)
    assert daily_error <= 0.40


def test_clusters_are_tighter_than_a_shuffled_assignment(spark, sf001):
    facts = valid_facts(TripTables(spark, sf001).bronze())
    profiles = models.hourly_profiles(facts.withColumn("hour_of_day", F.hour("pickup_timestamp"))).toPandas()
    clusters = models.zone_demand_clusters(facts).toPandas()
    merged = profiles.merge(clusters[["pickup_location_id", "cluster"]], on="pickup_location_id")
    shares = merged[[f"f_h{h}" for h in range(24)]].to_numpy()

    def spread(labels):
        total = 0.0
        for label in np.unique(labels):
            group = shares[labels == label]
            total += ((group - group.mean(axis=0)) ** 2).sum()
        return total

    labels = merged["cluster"].to_numpy()
    shuffled = np.random.default_rng(3).permutation(labels)
    assert spread(labels) < spread(shuffled)

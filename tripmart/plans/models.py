"""Model jobs with Spark MLlib: fare, duration and tip models; zone clusters; demand forecast.

Training and scoring run as distributed MLlib stages over the facts; the
held-out months are scored in the same plan.  Features are built with
built-in expressions (NaN and NULL mapped to a sentinel), so no Python runs
per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import months
from tripmart.operators.facts import valid_facts
from tripmart.sources.sinks import store_aside
from tripmart.sources.tables import TripTables

TRAIN_MONTHS = ("2023-05", "2023-10")
TEST_MONTHS = ("2023-11", "2023-12")
MISSING = -1.0
SEED = 7


def _num(c: Column) -> Column:
    """A feature as double with NULL, NaN and infinities mapped to ``MISSING``."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(MISSING)).otherwise(d)


def with_features(facts: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return facts.select("*", *[_num(c).alias(f"f_{name}") for name, c in columns.items()])


def _log_step(c: Column, steps: int = 20) -> Column:
    """``c`` on a logarithmic scale of ``steps`` steps per unit, so it takes a bounded number of values."""
    return F.round(F.log1p(F.greatest(c.cast("double"), F.lit(0.0))) * steps)


def split_months(facts: DataFrame, train=TRAIN_MONTHS, test=TEST_MONTHS) -> tuple[DataFrame, DataFrame]:
    return (facts.where(F.col("ingestion_month").between(*train)),
            facts.where(F.col("ingestion_month").between(*test)))


def _assembler(names: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"f_{n}" for n in names], outputCol="features")


def fit_on_cells(train: DataFrame, names: list[str]) -> PipelineModel:
    """Gradient-boosted trees (absolute loss) for ``label``, fitted on cells of equal features.

    One pass over the trips keeps each cell's median label and its trips as a
    weight.  The trees' many passes then read the cells, whose number the
    features' values bound, not the trips.
    """
    cells = (train.groupBy(*[f"f_{n}" for n in names])
             .agg(F.percentile_approx("label", 0.5).alias("label"), F.count(F.lit(1)).cast("double").alias("trips")))
    trees = GBTRegressor(labelCol="label", weightCol="trips", lossType="absolute", maxIter=40, maxDepth=6, seed=SEED)
    return Pipeline(stages=[_assembler(names), trees]).fit(store_aside(cells, "cells"))


def predict_with_zones(model: PipelineModel, train: DataFrame, test: DataFrame, prior_trips: float = 20.0) -> DataFrame:
    """``test`` with ``prediction``: the trees' value plus the usual error of the trip's zone pair.

    A pair's usual error is its median over the training trips, drawn towards
    zero for pairs with few trips; ``prior_trips`` trips halve it.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    n = F.count(F.lit(1))
    error = F.percentile_approx(F.col("label") - F.col("prediction"), 0.5)
    shifts = store_aside(model.transform(train).groupBy(*pair).agg((error * n / (n + prior_trips)).alias("shift")),
                         "zone-shifts")
    shifted = F.col("prediction") + F.coalesce(F.col("shift"), F.lit(0.0))
    return model.transform(test).join(shifts, pair, "left").withColumn("prediction", shifted)


def fare_amount_model(facts: DataFrame) -> DataFrame:
    """Predict fares from distance, duration, rate code, vendor and zones; scores the held-out months."""
    feats = {"distance": _log_step(F.col("trip_distance")), "duration": _log_step(F.col("trip_duration_minutes")),
             "rate_code": F.col("rate_code_id"), "vendor": F.col("vendor_id")}
    data = with_features(facts, feats).withColumn("label", F.col("fare_amount").cast("double"))
    train, test = split_months(data)
    train = train.where(F.col("label").isNotNull())
    return predict_with_zones(fit_on_cells(train, list(feats)), train, test).select(
        "ingestion_month", "pickup_timestamp", "pickup_location_id", "dropoff_location_id",
        "trip_distance", "trip_duration_minutes", "fare_amount", F.col("prediction").alias("predicted_fare"))


def trip_duration_model(facts: DataFrame) -> DataFrame:
    """Predict durations from distance, pickup hour and weekday, vendor and zones; scores the held-out months."""
    feats = {"distance": _log_step(F.col("trip_distance")), "hour": F.hour("pickup_timestamp"),
             "weekday": F.dayofweek("pickup_timestamp"), "vendor": F.col("vendor_id")}
    data = with_features(facts, feats).withColumn("label", F.col("trip_duration_minutes").cast("double"))
    train, test = split_months(data)
    return predict_with_zones(fit_on_cells(train, list(feats)), train, test).select(
        "ingestion_month", "pickup_timestamp", "pickup_location_id", "dropoff_location_id",
        "trip_distance", "trip_duration_minutes", F.col("prediction").alias("predicted_minutes"))


def tip_classifier(facts: DataFrame) -> DataFrame:
    """Gradient-boosted tree classifier of whether a trip ends with a tip.

    The trees learn from the trips counted per distinct features and label, so
    only one pass reads the trips themselves.
    """
    feats = {
        "payment_type": F.col("payment_type_id"),
        "rate_code": F.col("rate_code_id"),
        "hour": F.hour("pickup_timestamp"),
        "fare": _log_step(F.col("fare_amount"), 5),
        "distance": _log_step(F.col("trip_distance"), 5),
        "congestion": (F.col("congestion_surcharge") > 0).cast("int"),
        "tolls": (F.col("tolls_amount") > 0).cast("int"),
    }
    tipped = F.coalesce(F.col("tip_amount") > 0, F.lit(False))
    data = with_features(facts, feats).withColumn("tipped", tipped).withColumn("label", tipped.cast("double"))
    train, test = split_months(data)
    counts = (train.groupBy("label", *[f"f_{n}" for n in feats])
              .agg(F.count(F.lit(1)).cast("double").alias("trips")))
    trees = GBTClassifier(labelCol="label", weightCol="trips", maxIter=30, maxDepth=5, seed=SEED)
    model = Pipeline(stages=[_assembler(list(feats)), trees]).fit(store_aside(counts, "cells"))
    return model.transform(test).select(
        "ingestion_month", "pickup_timestamp", "pickup_location_id", "payment_type_id", "fare_amount",
        "tipped", vector_to_array("probability")[1].alias("tip_probability"))


def hourly_profiles(facts: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its pickups in each hour of day (24 columns)."""
    counts = (facts.where(F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_location_id").pivot("hour_of_day", list(range(24)))
              .agg(F.count(F.lit(1))))
    hours = [str(h) for h in range(24)]
    total = sum((F.coalesce(F.col(h), F.lit(0)) for h in hours[1:]), F.coalesce(F.col(hours[0]), F.lit(0)))
    return counts.select("pickup_location_id", total.alias("trips"),
                         *[(F.coalesce(F.col(h), F.lit(0)) / total).cast("double").alias(f"f_h{h}") for h in hours])


def zone_demand_clusters(facts: DataFrame, k: int = 4) -> DataFrame:
    """K-means clusters of pickup zones by the shape of their hourly demand profile."""
    profiles = hourly_profiles(facts.withColumn("hour_of_day", F.hour("pickup_timestamp")))
    assembler = VectorAssembler(inputCols=[f"f_h{h}" for h in range(24)], outputCol="features")
    model = Pipeline(stages=[assembler, KMeans(k=k, seed=SEED, featuresCol="features")]).fit(profiles)
    scored = model.transform(profiles)
    shares = F.array(*[F.col(f"f_h{h}") for h in range(24)])
    peak = F.array_position(shares, F.array_max(shares)) - 1
    return scored.select(F.col("pickup_location_id").cast("int"), F.col("prediction").cast("int").alias("cluster"),
                         "trips", peak.cast("int").alias("peak_hour"),
                         (F.col("f_h7") + F.col("f_h8") + F.col("f_h9")).alias("morning_share"),
                         (F.col("f_h17") + F.col("f_h18") + F.col("f_h19")).alias("evening_share"))


def zone_demand_forecast(facts: DataFrame, zones: DataFrame, last_month: str | None, history_weeks: int = 4,
                         horizon_days: int = 28) -> DataFrame:
    """Daily pickups per zone for the ``horizon_days`` after ``last_month``, the last loaded one.

    Seasonal-naive by weekday: each future day gets the zone's mean pickups on
    that weekday over the last ``history_weeks`` weeks of loaded data.  Every
    ``LocationID`` of ``zones``, and any other zone with pickups in those
    weeks, has a row for each day; days without trips count as zero.  Only the
    months that these weeks touch are read.
    """
    schema = "pickup_location_id int, forecast_date date, day_of_week int, predicted_trips double"
    if last_month is None:
        return facts.sparkSession.createDataFrame([], schema)
    last_day = months.month_start(months.add_months(last_month, 1)).date() - _dt.timedelta(days=1)
    first_day = last_day - _dt.timedelta(days=history_weeks * 7 - 1)
    day = F.to_date("pickup_timestamp")
    history = facts.where(F.col("ingestion_month").between(f"{first_day:%Y-%m}", last_month)
                          & day.between(F.lit(first_day), F.lit(last_day)))
    counted = (history.groupBy(F.col("pickup_location_id").cast("int").alias("zone"), F.dayofweek(day).alias("weekday"))
               .agg(F.count(F.lit(1)).alias("trips")))
    known = (zones.select(F.col("LocationID").cast("int").alias("zone")).where(F.col("zone").isNotNull())
             .unionByName(counted.select("zone")).distinct())
    none = known.select("zone", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"),
                        F.lit(0).cast("bigint").alias("trips"))
    per_weekday = counted.unionByName(none).groupBy("zone", "weekday").agg(F.sum("trips").alias("trips"))
    future = F.explode(F.sequence(F.lit(last_day + _dt.timedelta(days=1)),
                                  F.lit(last_day + _dt.timedelta(days=horizon_days))))
    return (per_weekday.select("*", future.alias("forecast_date"))
            .where(F.dayofweek("forecast_date") == F.col("weekday"))
            .select(F.col("zone").alias("pickup_location_id"), "forecast_date", F.col("weekday").alias("day_of_week"),
                    (F.col("trips") / F.lit(float(history_weeks))).alias("predicted_trips")))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return valid_facts(TripTables(spark, root).bronze())


def run_fare_amount_model(spark: SparkSession, root: str) -> DataFrame:
    return fare_amount_model(_facts(spark, root))


def run_trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_model(_facts(spark, root))


def run_tip_classifier(spark: SparkSession, root: str) -> DataFrame:
    return tip_classifier(_facts(spark, root))


def run_zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return zone_demand_clusters(_facts(spark, root))


def run_zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    tables = TripTables(spark, root)
    last_month = tables.bronze().agg(F.max("ingestion_month")).first()[0]
    return zone_demand_forecast(valid_facts(tables.bronze()), tables.zone_lookup(), last_month)

"""One small stored summary per month, from which any span of months is answered without reading trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.facts import valid_facts
from tripmart.session import fresh_location
from tripmart.sources import sinks
from tripmart.sources.tables import TripTables, scan_table

#: Sizes of the quantile and the distinct sketches: a rank error well below 1%, and counts within about 1%.
QUANTILE_K, DISTINCT_LOG_K = 1600, 14


def month_summaries(facts: DataFrame) -> DataFrame:
    """Per month: the exact number of facts, a sketch of their totals and one of their zone pairs.

    Every task sketches its own facts, so only sketches are shuffled.  A summary
    stays under a megabyte, however many facts its month has.
    """
    pair = F.shiftleft(F.col("pickup_location_id").cast("bigint"), 32) + F.col("dropoff_location_id")
    return facts.groupBy("ingestion_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.kll_sketch_agg_double(F.col("total_amount").cast("double"), F.lit(QUANTILE_K)).alias("totals"),
        F.hll_sketch_agg(pair, F.lit(DISTINCT_LOG_K)).alias("pairs"))


def store_summaries(facts: DataFrame, root: str) -> None:
    """Store the summaries of the months that ``facts`` has; other months' summaries stay."""
    sinks.write_partitions(month_summaries(facts), root, ["ingestion_month"], "replace_months")


def span_answers(summaries: DataFrame) -> DataFrame:
    """For every span of stored months: facts, approximate quantiles of their totals, and distinct zone pairs.

    Each start month's sketches are merged month by month.
    """
    months = sorted(r[0] for r in summaries.select("ingestion_month").distinct().collect())
    known = F.array(*[F.lit(m) for m in months]).cast("array<string>")
    starts = F.explode(F.filter(known, lambda m: m <= F.col("ingestion_month")))
    span = Window.partitionBy("start_month").orderBy("ingestion_month")
    merged = summaries.withColumn("start_month", starts).select(
        "start_month", F.col("ingestion_month").alias("end_month"), F.sum("trips").over(span).alias("trips"),
        F.kll_merge_agg_double("totals", F.lit(QUANTILE_K)).over(span).alias("totals"),
        F.hll_union_agg("pairs").over(span).alias("pairs"))
    quantiles = [F.kll_sketch_get_quantile_double("totals", F.lit(rank)).alias(name)
                 for name, rank in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99))]
    return merged.select("start_month", "end_month", "trips", *quantiles,
                         F.hll_sketch_estimate("pairs").alias("zone_pairs"))


def run_monthly_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of every bronze month, stored in a fresh folder, and the answers they give."""
    path = fresh_location(spark, "summaries")
    store_summaries(valid_facts(TripTables(spark, root).bronze()), path)
    return span_answers(scan_table(spark, path))

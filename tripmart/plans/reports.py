"""Analyst reports over the trip facts.

Every report aggregates facts first, so each task combines its own rows per
key before the shuffle (a zone holding a tenth of all trips becomes one
partial row per task), and only the aggregated rows meet the small label
tables.  Windows run over aggregated rows whose number is bounded by zones,
codes or calendar days, never by trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import is_weekend
from tripmart.functions.trip import MONEY_SUM_TYPE, money_sum
from tripmart.operators import dimensions, sweeps
from tripmart.operators.dates import dim_date
from tripmart.operators.facts import valid_facts
from tripmart.sources.sinks import store_aside
from tripmart.sources.tables import TripTables


def _dbl(name: str) -> Column:
    return F.col(name).cast("double")


def _finite(name: str) -> Column:
    """The column as double, with NaN left out (NULL) of means."""
    c = _dbl(name)
    return F.when(~F.isnan(c), c)


def _share(part: str, whole_over: list[str] | None) -> Column:
    window = Window.partitionBy(*whole_over) if whole_over else Window.partitionBy()
    return (F.col(part) / F.sum(part).over(window)).cast("double")


def zone_pair_flows(facts: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per month and pickup/dropoff zone pair."""
    return facts.groupBy("ingestion_month", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum(F.col("total_amount")).alias("revenue"),
        F.avg(_dbl("trip_duration_minutes")).alias("avg_duration_minutes"),
    )


def top_zone_pairs_per_month(flows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest zone pairs of each month, ties kept (rank, not row number)."""
    w = Window.partitionBy("ingestion_month").orderBy(F.col("trips").desc())
    return (flows.withColumn("pair_rank", F.rank().over(w).cast("int"))
            .where(F.col("pair_rank") <= k)
            .select("ingestion_month", "pickup_location_id", "dropoff_location_id",
                    "pair_rank", "trips", "revenue"))


def zone_boroughs(zone_lookup: DataFrame) -> DataFrame:
    """One borough per zone id: the smallest non-NULL borough among its lookup rows."""
    return (zone_lookup.where(F.col("LocationID").isNotNull())
            .groupBy(F.col("LocationID").cast("int").alias("location_id"))
            .agg(F.min("Borough").alias("borough")))


def borough_flows(facts: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs."""
    pairs = facts.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    boroughs = zone_boroughs(zone_lookup)
    pu = boroughs.select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"))
    do = boroughs.select(F.col("location_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"))
    return (pairs.join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left")
            .groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue")))


def hourly_demand_profile(facts: DataFrame) -> DataFrame:
    """Trips, mean duration and mean total per pickup weekday and hour."""
    return (facts.groupBy(F.dayofweek("pickup_timestamp").cast("int").alias("day_of_week"),
                          F.hour("pickup_timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(_dbl("trip_duration_minutes")).alias("avg_duration_minutes"),
                 F.avg("total_amount").cast("double").alias("avg_total")))


def _label(agg: DataFrame, codes: DataFrame, key: str) -> DataFrame:
    return agg.join(codes, key, "left")


def payment_mix_by_month(facts: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Share of each month's trips and revenue by payment type, with its name."""
    agg = facts.groupBy("ingestion_month", "payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"), money_sum(F.col("total_amount")).alias("revenue"))
    return (_label(agg, payment_types, "payment_type_id")
            .withColumn("trip_share", _share("trips", ["ingestion_month"]))
            .select("ingestion_month", "payment_type_id", "payment_type_desc", "trips", "trip_share", "revenue"))


def tip_rate_by_payment_type(facts: DataFrame) -> DataFrame:
    """How often and how much riders tip, per payment type."""
    tip, fare = F.col("tip_amount"), F.col("fare_amount")
    pct = F.when((fare > 0) & tip.isNotNull(), tip.cast("double") / fare.cast("double") * 100)
    return (facts.groupBy("payment_type_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(tip > 0).alias("tipped_trips"),
                 F.avg(pct).alias("avg_tip_pct"),
                 money_sum(tip).alias("total_tips"))
            .withColumn("tipped_share", (F.col("tipped_trips") / F.col("trips")).cast("double"))
            .select("payment_type_id", "trips", "tipped_trips", "tipped_share", "avg_tip_pct", "total_tips"))


def vendor_share_by_month(facts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each vendor's share of a month's trips and revenue, with its name."""
    agg = facts.groupBy("ingestion_month", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), money_sum(F.col("total_amount")).alias("revenue"))
    month = Window.partitionBy("ingestion_month")
    return (_label(agg, vendors, "vendor_id")
            .withColumn("trip_share", _share("trips", ["ingestion_month"]))
            .withColumn("revenue_share",
                        (F.col("revenue").cast("double") / F.sum(_dbl("revenue")).over(month)).cast("double"))
            .select("ingestion_month", "vendor_id", "vendor_name", "trips", "trip_share", "revenue", "revenue_share"))


def is_airport_trip() -> Column:
    """An airport fee was charged, or the rate code is JFK (2) or Newark (3)."""
    return (F.coalesce(F.col("airport_fee") > 0, F.lit(False))
            | F.coalesce(F.col("rate_code_id").isin(2, 3), F.lit(False)))


def airport_trip_summary(facts: DataFrame) -> DataFrame:
    """Monthly volume, share, revenue and mean distance of airport trips."""
    airport = is_airport_trip()
    return (facts.groupBy("ingestion_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(airport).alias("airport_trips"),
                 F.coalesce(F.sum(F.when(airport, F.col("total_amount"))), F.lit(0))
                 .cast(MONEY_SUM_TYPE).alias("airport_revenue"),
                 F.avg(F.when(airport, _finite("trip_distance"))).alias("avg_airport_distance"))
            .withColumn("airport_share", (F.col("airport_trips") / F.col("trips")).cast("double"))
            .select("ingestion_month", "trips", "airport_trips", "airport_share",
                    "airport_revenue", "avg_airport_distance"))


def fare_per_mile_by_zone(facts: DataFrame) -> DataFrame:
    """Fare per mile of trips with a real positive distance and a positive fare, per pickup zone."""
    dist = F.col("trip_distance")
    counted = facts.where((dist > 0) & ~F.isnan(dist) & (F.col("fare_amount") > 0))
    return (counted.groupBy("pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum(F.col("fare_amount")).alias("fare"),
                 F.sum(_dbl("trip_distance")).alias("miles"))
            .withColumn("fare_per_mile", (F.col("fare").cast("double") / F.col("miles")).cast("double")))


def exact_percentiles(values: DataFrame, group: str, value: str,
                      probabilities: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per ``group``.

    Values are first counted per distinct value (a partial aggregate), and
    running counts over the sorted distinct values locate each percentile's
    neighbours.  Work per group grows with its number of distinct values, not
    with its rows: durations are whole seconds, so even a month of billions
    of trips has a bounded number of distinct values.
    """
    hist = values.groupBy(group, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.partitionBy(group).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    hist = (hist.withColumn("upto", F.sum("c").over(ordered))
            .withColumn("n", F.sum("c").over(whole))
            .withColumn("before", F.col("upto") - F.col("c")))
    aggs = [F.first("n").alias("n"), F.max("v").alias("max_v")]
    for name, p in probabilities.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("before") <= lo) & (lo < F.col("upto")), F.col("v"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when((F.col("before") <= hi) & (hi < F.col("upto")), F.col("v"))).alias(f"{name}_hi"))
    out = hist.groupBy(group).agg(*aggs)
    cols = [F.col(group), F.col("n").cast("bigint").alias("n"), F.col("max_v")]
    for name, p in probabilities.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        cols.append((lo_v + (hi_v - lo_v) * frac).cast("double").alias(name))
    return out.select(*cols)


def trip_duration_percentiles(facts: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile and maximum of trip duration per month."""
    pct = exact_percentiles(facts, "ingestion_month", "trip_duration_minutes",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return pct.select("ingestion_month", F.col("n").alias("trips"), "p50", "p90", "p99",
                      F.col("max_v").alias("max_minutes"))


def weekend_weekday_summary(facts: DataFrame) -> DataFrame:
    """Weekend against weekday trips per month: volume, mean total, distance and duration."""
    return (facts.groupBy("ingestion_month", is_weekend(F.to_date("pickup_timestamp")).alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("total_amount").cast("double").alias("avg_total"),
                 F.avg(_finite("trip_distance")).alias("avg_distance"),
                 F.avg(_dbl("trip_duration_minutes")).alias("avg_duration_minutes")))


def surcharge_revenue_by_month(facts: DataFrame) -> DataFrame:
    """Monthly revenue from surcharges and fees (reversed, negative charges included)."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_SUM_TYPE)

    return facts.groupBy("ingestion_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("congestion_trips"),
        total("congestion_surcharge").alias("congestion"),
        total("airport_fee").alias("airport_fees"),
        total("improvement_surcharge").alias("improvement"),
        total("mta_tax").alias("mta_tax"),
        total("tolls_amount").alias("tolls"),
        total("extra").alias("extra"),
    )


def store_and_forward_share(facts: DataFrame) -> DataFrame:
    """Store-and-forward flag values per vendor, compared exactly (no trimming or re-casing)."""
    flag = F.col("store_and_fwd_flag")
    return (facts.groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(flag == "Y").alias("flag_y"),
                 F.count_if(flag == "N").alias("flag_n"),
                 F.count_if(flag.isNotNull() & ~flag.isin("Y", "N")).alias("flag_other"),
                 F.count_if(flag.isNull()).alias("flag_null"))
            .withColumn("share_y", (F.col("flag_y") / F.col("trips")).cast("double")))


def monthly_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("ingestion_month").agg(
        F.count(F.lit(1)).alias("trips"), money_sum(F.col("total_amount")).alias("revenue"))


def previous_month(month: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def month_over_month_growth(facts: DataFrame) -> DataFrame:
    """Trips and revenue per month against the previous calendar month."""
    monthly = monthly_totals(facts)
    prev = monthly.select(F.col("ingestion_month").alias("prev_month"),
                          F.col("trips").alias("prev_trips"), F.col("revenue").alias("prev_revenue"))

    def growth(cur: str, before: str) -> Column:
        b = F.col(before).cast("double")
        return F.when(b != 0, (F.col(cur).cast("double") - b) / b)

    return (monthly.join(prev, previous_month(F.col("ingestion_month")) == F.col("prev_month"), "left")
            .select("ingestion_month", "trips", "revenue", "prev_trips", "prev_revenue",
                    growth("trips", "prev_trips").alias("trip_growth"),
                    growth("revenue", "prev_revenue").alias("revenue_growth")))


def rolling_7day_trips(facts: DataFrame, days: int = 7) -> DataFrame:
    """Daily pickups with a trailing ``days``-day total over calendar days.

    Each day's count is sent to the ``days`` days whose window contains it
    and summed there, so the window needs no single global sort.
    """
    daily = facts.groupBy(F.to_date("pickup_timestamp").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1))).alias("pickup_date"),
        F.col("trips").alias("contributed"))
    window = spread.groupBy("pickup_date").agg(F.sum("contributed").cast("bigint").alias("trips_7d"))
    return (daily.join(window, "pickup_date", "left")
            .select("pickup_date", "trips", "trips_7d",
                    (F.col("trips_7d") / F.lit(float(days))).cast("double").alias("avg_7d")))


def zone_daily_rank(facts: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips within each pickup day."""
    daily = facts.groupBy(F.to_date("pickup_timestamp").alias("pickup_date"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc())
    return daily.select("pickup_date", "pickup_location_id", "trips",
                        F.rank().over(w).cast("int").alias("zone_rank"),
                        _share("trips", ["pickup_date"]).alias("day_share"))


def passenger_count_distribution(facts: DataFrame) -> DataFrame:
    """Passengers per trip for each month; unknown counts form their own group."""
    agg = facts.groupBy("ingestion_month", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return agg.withColumn("share", _share("trips", ["ingestion_month"]))


def rate_code_usage(facts: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Trips, share and mean total per rate code (a NULL code is its own group)."""
    agg = facts.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").cast("double").alias("avg_total"))
    return (_label(agg, rate_codes, "rate_code_id")
            .withColumn("share", _share("trips", None))
            .select("rate_code_id", "rate_code_desc", "trips", "share", "avg_total"))


def approx_fare_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of totals per month; rank error at most ``1/accuracy``."""
    q = F.percentile_approx(_dbl("total_amount"), [0.5, 0.9, 0.99], accuracy)
    return (facts.groupBy("ingestion_month").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("ingestion_month", "trips", F.col("q")[0].alias("q50"),
                    F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")))


def approx_distinct_zone_pairs(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct zone pairs and pickup zones per month."""
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return facts.groupBy("ingestion_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd).alias("zone_pairs"),
        F.approx_count_distinct(pu, rsd).alias("pickup_zones"),
    )


def monthly_trip_summary(facts: DataFrame) -> DataFrame:
    """Trips, passengers, revenue and mean total, distance and duration per month."""
    return (facts.groupBy("ingestion_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("passenger_count").cast("bigint").alias("passengers"),
                 money_sum(F.col("total_amount")).alias("revenue"),
                 F.avg(_finite("trip_distance")).alias("avg_distance"),
                 F.avg(_dbl("trip_duration_minutes")).alias("avg_duration_minutes"))
            .withColumn("avg_total", (F.col("revenue").cast("double") / F.col("trips")).cast("double"))
            .select("ingestion_month", "trips", "passengers", "revenue", "avg_total",
                    "avg_distance", "avg_duration_minutes"))


def daily_trip_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date with calendar labels from the date dimension."""
    daily = facts.groupBy(F.col("pickup_date_id").alias("date_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum(F.col("total_amount")).alias("revenue"),
        F.count_if(F.col("dropoff_date_id") > F.col("pickup_date_id")).alias("dropoffs_next_day"))
    labels = calendar.select("date_id", "full_date", "day_name", "is_weekend", "week_of_year")
    return (daily.join(labels, "date_id", "inner")
            .select("date_id", "full_date", "day_name", "is_weekend", "week_of_year",
                    "trips", "revenue", "dropoffs_next_day"))


def zone_pickup_revenue(facts: DataFrame) -> DataFrame:
    """Pickup zones ranked by revenue over all months (equal revenues share a rank)."""
    agg = facts.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum(F.col("total_amount")).alias("revenue"),
        money_sum(F.col("tip_amount")).alias("tips"))
    w = Window.partitionBy().orderBy(F.col("revenue").desc_nulls_last())
    return agg.select("pickup_location_id", "trips", "revenue", "tips",
                      (F.col("revenue").cast("double") / F.col("trips")).cast("double").alias("avg_total"),
                      F.rank().over(w).cast("int").alias("revenue_rank"))


FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "airport_fee"]


def total_amount_reconciliation(facts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per month, facts whose total differs from the sum of its parts by more than a cent."""
    parts = sum((F.coalesce(F.col(c), F.lit(0).cast("decimal(10,2)")) for c in FARE_PARTS[1:]),
                F.coalesce(F.col(FARE_PARTS[0]), F.lit(0).cast("decimal(10,2)")))
    gap = F.col("total_amount") - parts
    with_gap = facts.select("ingestion_month", gap.alias("gap"))
    mismatched = F.abs(F.col("gap")) > F.lit(tolerance)
    return with_gap.groupBy("ingestion_month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(mismatched).alias("mismatched_rows"),
        F.sum(F.when(mismatched, F.col("gap"))).cast(MONEY_SUM_TYPE).alias("mismatch_amount"),
        F.max(F.abs(F.col("gap"))).cast(MONEY_SUM_TYPE).alias("max_abs_gap"),
    )


# Jobs over a warehouse folder ------------------------------------------------

def _facts(spark: SparkSession, root: str) -> tuple[TripTables, DataFrame]:
    tables = TripTables(spark, root)
    return tables, valid_facts(tables.bronze())


def run_zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    return zone_pair_flows(_facts(spark, root)[1])


def run_top_zone_pairs_per_month(spark: SparkSession, root: str) -> DataFrame:
    return top_zone_pairs_per_month(zone_pair_flows(_facts(spark, root)[1]))


def run_borough_flows(spark: SparkSession, root: str) -> DataFrame:
    tables, facts = _facts(spark, root)
    return borough_flows(facts, tables.zone_lookup())


def run_hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_demand_profile(_facts(spark, root)[1])


def run_payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix_by_month(_facts(spark, root)[1], dimensions.dim_payment_type(spark))


def run_tip_rate_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return tip_rate_by_payment_type(_facts(spark, root)[1])


def run_vendor_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return vendor_share_by_month(_facts(spark, root)[1], dimensions.dim_vendor(spark))


def run_airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return airport_trip_summary(_facts(spark, root)[1])


def run_fare_per_mile_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return fare_per_mile_by_zone(_facts(spark, root)[1])


def run_trip_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_percentiles(_facts(spark, root)[1])


def run_weekend_weekday_summary(spark: SparkSession, root: str) -> DataFrame:
    return weekend_weekday_summary(_facts(spark, root)[1])


def run_surcharge_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return surcharge_revenue_by_month(_facts(spark, root)[1])


def run_store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    return store_and_forward_share(_facts(spark, root)[1])


def run_month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return month_over_month_growth(_facts(spark, root)[1])


def run_rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_trips(_facts(spark, root)[1])


def run_zone_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    return zone_daily_rank(_facts(spark, root)[1])


def run_passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return passenger_count_distribution(_facts(spark, root)[1])


def run_rate_code_usage(spark: SparkSession, root: str) -> DataFrame:
    return rate_code_usage(_facts(spark, root)[1], dimensions.dim_rate_code(spark))


def run_approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_fare_quantiles(_facts(spark, root)[1])


def run_approx_distinct_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_zone_pairs(_facts(spark, root)[1])


def run_monthly_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trip_summary(_facts(spark, root)[1])


def run_daily_trip_calendar(spark: SparkSession, root: str) -> DataFrame:
    tables, facts = _facts(spark, root)
    return daily_trip_calendar(facts, dim_date(tables.bronze()))


def run_zone_pickup_revenue(spark: SparkSession, root: str) -> DataFrame:
    return zone_pickup_revenue(_facts(spark, root)[1])


def run_total_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return total_amount_reconciliation(_facts(spark, root)[1])


def stratified_trip_sample(bronze: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each fact kept independently with probability ``fraction``; ids assigned anew after sampling.

    ``bronze`` is a scan of stored files.  A row is drawn by a hash of the seed,
    its file and its place in that file, so every month (and every repeated
    fact) is sampled on its own, and the same seed over the same files gives
    the same rows however Spark splits them.
    """
    from tripmart.operators.facts import assign_trip_ids
    from tripmart.sources.contracts import FACT_COLUMN_NAMES

    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = bronze.where(F.pmod(draw, F.lit(1_000_000)) < int(fraction * 1_000_000))
    return assign_trip_ids(valid_facts(kept)).select(*FACT_COLUMN_NAMES)


def run_stratified_trip_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_trip_sample(TripTables(spark, root).bronze())


def duration_fences(facts: DataFrame, k: float, min_trips: int) -> DataFrame:
    """Exact quartile fences of trip duration per zone pair with at least ``min_trips`` trips.

    A quartile is the smallest duration that at least that share of the pair's
    trips do not exceed.  Trips are first counted per distinct duration, so a
    busy pair costs its distinct durations (whole seconds), not its trips.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    counts = (facts.where(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull())
              .groupBy(*pair, F.col("trip_duration_minutes").cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    whole = Window.partitionBy(*pair)
    upto = whole.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*pair, "v", F.sum("c").over(upto).alias("upto"), F.sum("c").over(whole).alias("n"))

    def quartile(quarters: int) -> Column:
        return F.min(F.when(F.col("upto") * 4 >= F.col("n") * quarters, F.col("v")))

    pairs = (ranked.where(F.col("n") >= min_trips).groupBy(*pair)
             .agg(F.max("n").alias("pair_trips"), quartile(1).alias("q1"), quartile(2).alias("pair_median"),
                  quartile(3).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    return pairs.select(*pair, "pair_trips", "pair_median", (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def zone_pair_duration_outliers(facts: DataFrame, k: float = 3.0, min_trips: int = 20) -> DataFrame:
    """Trips whose duration lies outside their zone pair's interquartile fences.

    Pairs with fewer than ``min_trips`` trips or a NULL zone are not judged.
    The fences hold at most one row per zone pair and are stored before they
    meet the facts, so Spark broadcasts them when they fit and the facts of a
    busy zone are not gathered.
    """
    dur = F.col("trip_duration_minutes").cast("double")
    fences = store_aside(duration_fences(facts, k, min_trips), "fences")
    joined = facts.join(fences, ["pickup_location_id", "dropoff_location_id"])
    return (joined.where((dur < F.col("lower_fence")) | (dur > F.col("upper_fence")))
            .select("ingestion_month", "pickup_timestamp", "dropoff_timestamp", "pickup_location_id",
                    "dropoff_location_id", "vendor_id", "trip_distance", "trip_duration_minutes",
                    "pair_trips", "pair_median", "lower_fence", "upper_fence"))


def run_zone_pair_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    return zone_pair_duration_outliers(_facts(spark, root)[1])


def zone_speed_anomalies(facts: DataFrame, max_mph: float = 100.0, max_miles: float = 500.0) -> DataFrame:
    """Per month and vendor: trips whose implied speed or distance is physically impossible.

    Speed is distance over duration (miles per hour) for facts with a real
    distance; NaN distances are counted apart.  One aggregation pass.
    """
    dist = F.col("trip_distance").cast("double")
    hours = F.col("trip_duration_minutes").cast("double") / 60.0
    real = ~F.isnan(dist)
    speed = F.when(real & (hours > 0), dist / hours)
    agg = facts.groupBy("ingestion_month", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(speed > max_mph, F.lit(False))).alias("too_fast"),
        F.count_if(real & (dist > max_miles)).alias("too_far"),
        F.count_if(~real).alias("nan_distance"),
        F.max(speed).alias("max_mph"))
    return agg.withColumn("anomaly_share",
                          ((F.col("too_fast") + F.col("too_far")) / F.col("trips")).cast("double"))


def run_zone_speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return zone_speed_anomalies(_facts(spark, root)[1])


def run_peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at once per pickup date, to size the fleet."""
    return sweeps.peak_trips_in_progress(valid_facts(TripTables(spark, root).bronze()))


def run_zone_cab_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Empty cabs each zone needs per date beyond those that arrive with passengers."""
    return sweeps.zone_cab_shortfall(valid_facts(TripTables(spark, root).bronze()))

"""Star-schema jobs: integrity of the fact's seven dimension roles, orphan keys, the wide view.

The checks never join fact rows.  One scan emits each fact's seven
``(role, key)`` pairs, a partial aggregate counts them per key, and only those
per-key counts meet the per-key counts of the dimensions.  A key carried by a
third of all facts is still one row after the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators import dimensions
from tripmart.operators.dates import dim_date
from tripmart.operators.facts import fact_trips, valid_facts
from tripmart.sources.sinks import store_aside
from tripmart.sources.tables import TripTables

# Fact key column and (dimension, dimension key) of every role.
ROLES = [
    ("vendor", "vendor_id", "dim_vendor", "vendor_id"),
    ("pickup_date", "pickup_date_id", "dim_date", "date_id"),
    ("dropoff_date", "dropoff_date_id", "dim_date", "date_id"),
    ("pickup_location", "pickup_location_id", "dim_location", "location_id"),
    ("dropoff_location", "dropoff_location_id", "dim_location", "location_id"),
    ("payment_type", "payment_type_id", "dim_payment_type", "payment_type_id"),
    ("rate_code", "rate_code_id", "dim_rate_code", "rate_code_id"),
]


def star_dimensions(spark: SparkSession, bronze: DataFrame, zone_lookup: DataFrame) -> dict[str, DataFrame]:
    dims = dimensions.code_dimensions(spark)
    dims["dim_location"] = dimensions.dim_location(zone_lookup)
    dims["dim_date"] = dim_date(bronze)
    return dims


def fact_key_counts(facts: DataFrame) -> DataFrame:
    """``(role, key_value, fact_rows)`` for every role and key value carried by facts."""
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), F.col(col).cast("bigint").alias("key_value"))
                      for role, col, _, _ in ROLES])
    return (facts.select(F.inline(pairs))
            .groupBy("role", "key_value").agg(F.count(F.lit(1)).alias("fact_rows")))


def dimension_key_counts(dims: dict[str, DataFrame]) -> DataFrame:
    """``(role, key_value, dim_rows)`` for every role's dimension."""
    parts = []
    for role, _, dim, key in ROLES:
        parts.append(dims[dim].where(F.col(key).isNotNull())
                     .groupBy(F.lit(role).alias("role"), F.col(key).cast("bigint").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("dim_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _matched(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return fact_key_counts(facts).join(dimension_key_counts(dims), ["role", "key_value"], "left")


def star_integrity_check(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per role: facts, NULL keys, keys no dimension row has, and rows a left join would add."""
    m = _matched(facts, dims)
    key, n, d = F.col("key_value"), F.col("fact_rows"), F.col("dim_rows")
    agg = m.groupBy("role").agg(
        F.sum(n).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(key.isNull(), n)), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(key.isNotNull() & d.isNull(), n)), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(d > 1, n * (d - 1))), F.lit(0)).cast("bigint").alias("extra_rows"))
    return agg.withColumn("ok", (F.col("unmatched_rows") == 0) & (F.col("extra_rows") == 0))


def orphan_dimension_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL fact key values that no row of the role's dimension describes."""
    m = _matched(facts, dims)
    return (m.where(F.col("key_value").isNotNull() & F.col("dim_rows").isNull())
            .select("role", "key_value", F.col("fact_rows").cast("bigint").alias("fact_rows")))


def one_location_per_id(location: DataFrame) -> DataFrame:
    """One row per location id: the one with the smallest zone name (NULLs last)."""
    w = Window.partitionBy("location_id").orderBy(F.col("zone").asc_nulls_last(), F.col("borough").asc_nulls_last())
    return (location.where(F.col("location_id").isNotNull())
            .withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn"))


def trip_wide_view(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One wide row per fact with every dimension's labels; unknown keys give NULL labels.

    The dimensions are small (codes, zones, calendar days) and are joined as
    broadcast hash joins when Spark's size check allows, so facts are never
    shuffled.  Pass a stored ``dim_date``: one still to be computed from trips
    is judged by the size of the trips.
    """
    loc = one_location_per_id(dims["dim_location"])
    pu = loc.select(F.col("location_id").alias("pickup_location_id"),
                    F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = loc.select(F.col("location_id").alias("dropoff_location_id"),
                    F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    cal = dims["dim_date"].select(F.col("date_id").alias("pickup_date_id"),
                                  F.col("day_name").alias("pickup_day_name"),
                                  F.col("is_weekend").alias("pickup_is_weekend"))
    wide = (facts.join(dims["dim_vendor"], "vendor_id", "left")
            .join(dims["dim_payment_type"], "payment_type_id", "left")
            .join(dims["dim_rate_code"], "rate_code_id", "left")
            .join(pu, "pickup_location_id", "left")
            .join(do, "dropoff_location_id", "left")
            .join(cal, "pickup_date_id", "left"))
    return wide.select(*facts.columns, "vendor_name", "payment_type_desc", "rate_code_desc",
                       "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
                       "pickup_day_name", "pickup_is_weekend")


def run_star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    tables = TripTables(spark, root)
    bronze = tables.bronze()
    return star_integrity_check(valid_facts(bronze), star_dimensions(spark, bronze, tables.zone_lookup()))


def run_orphan_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    tables = TripTables(spark, root)
    bronze = tables.bronze()
    return orphan_dimension_keys(valid_facts(bronze), star_dimensions(spark, bronze, tables.zone_lookup()))


def run_trip_wide_view(spark: SparkSession, root: str) -> DataFrame:
    tables = TripTables(spark, root)
    bronze = tables.bronze()
    dims = star_dimensions(spark, bronze, tables.zone_lookup())
    dims["dim_date"] = store_aside(dims["dim_date"], "calendar")
    return trip_wide_view(fact_trips(bronze), dims)

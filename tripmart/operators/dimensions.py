"""Code and zone dimensions of the star schema.

The code dimensions are tiny fixed tables built from the maps below; the
location dimension renames and types the zone lookup without filtering or
deduplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Vendor codes and names of the trip records.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

# Payment type codes and descriptions.
PAYMENT_TYPE_NAMES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes and descriptions; 99 means unknown (a NULL code is not mapped to it).
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}


def code_table(spark: SparkSession, codes: dict[int, str], key: str, label: str) -> DataFrame:
    """A two-column ``(key int, label string)`` table from a code map.

    Built as a SQL ``VALUES`` relation, so the planner knows its (tiny) size
    and broadcasts it in joins instead of shuffling the other side.
    """
    items = sorted(codes.items())
    rows = ", ".join(f"(CAST(:k{i} AS INT), CAST(:v{i} AS STRING))" for i in range(len(items)))
    args = {}
    for i, (k, v) in enumerate(items):
        args[f"k{i}"], args[f"v{i}"] = k, v
    return spark.sql(f"SELECT * FROM VALUES {rows} AS codes({key}, {label})", args=args)


def dim_vendor(spark: SparkSession) -> DataFrame:
    return code_table(spark, VENDOR_NAMES, "vendor_id", "vendor_name")


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return code_table(spark, PAYMENT_TYPE_NAMES, "payment_type_id", "payment_type_desc")


def dim_rate_code(spark: SparkSession) -> DataFrame:
    return code_table(spark, RATE_CODE_NAMES, "rate_code_id", "rate_code_desc")


def dim_location(zone_lookup: DataFrame) -> DataFrame:
    """One row per zone lookup row: ids typed ``int``, names copied exactly."""
    return zone_lookup.select(
        F.col("LocationID").try_cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "dim_vendor": dim_vendor(spark),
        "dim_payment_type": dim_payment_type(spark),
        "dim_rate_code": dim_rate_code(spark),
    }

"""Bronze rows to fact rows: project, keep valid trips, add surrogate ids.

The validity filter tests the *projected* values: a total of 0.004 rounds to
0.00 and is rejected, a NaN distance passes ``> 0`` (Spark orders NaN above
every number), and durations compare whole epoch seconds.  Catalyst pushes the
filter below the projection, so it is evaluated once per bronze row inside the
same code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import date_key
from tripmart.functions.trip import duration_minutes, to_float, to_money, truncate_int, whole_seconds
from tripmart.sources.contracts import FACT_COLUMN_NAMES, MONEY_COLUMNS


def fact_columns() -> list[Column]:
    """Fact expressions over bronze columns, in fact-table order without ``trip_id``."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return [
        F.col("VendorID").try_cast("int").alias("vendor_id"),
        date_key(pickup).alias("pickup_date_id"),
        date_key(dropoff).alias("dropoff_date_id"),
        F.col("PULocationID").try_cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").try_cast("int").alias("dropoff_location_id"),
        F.col("payment_type").try_cast("int").alias("payment_type_id"),
        truncate_int(F.col("RatecodeID")).alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        pickup.alias("pickup_timestamp"),
        dropoff.alias("dropoff_timestamp"),
        duration_minutes(pickup, dropoff).alias("trip_duration_minutes"),
        truncate_int(F.col("passenger_count")).alias("passenger_count"),
        to_float(F.col("trip_distance")).alias("trip_distance"),
        *[to_money(F.col(c)).alias(c) for c in MONEY_COLUMNS],
        F.col("ingestion_month"),
    ]


def project_fact(bronze: DataFrame) -> DataFrame:
    """Rename, narrow and derive the fact columns; one row per bronze row."""
    return bronze.select(*fact_columns())


def _validity(pickup: Column, dropoff: Column, distance: Column, total: Column) -> Column:
    return (pickup.isNotNull() & dropoff.isNotNull() & (distance > 0) & (total > 0)
            & (whole_seconds(dropoff) > whole_seconds(pickup)))


def valid_trip(prefix: str = "") -> Column:
    """The validity rule over projected fact columns."""
    return _validity(F.col(prefix + "pickup_timestamp"), F.col(prefix + "dropoff_timestamp"),
                     F.col(prefix + "trip_distance"), F.col(prefix + "total_amount"))


def valid_bronze_row() -> Column:
    """The same rule over bronze (or conformed raw) columns, through the fact projection."""
    return F.coalesce(_validity(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"),
                                to_float(F.col("trip_distance")), to_money(F.col("total_amount"))), F.lit(False))


def filter_valid_trips(projected: DataFrame) -> DataFrame:
    """Keep projected trips with both clocks, positive distance and total, and a later dropoff."""
    return projected.where(valid_trip())


def assign_trip_ids(facts: DataFrame) -> DataFrame:
    """Add a random version-4 UUID ``trip_id`` first; applied after the validity filter.

    ``uuid()`` is a built-in non-deterministic expression, so every row (even
    a repeated trip) gets its own id and ids change from run to run.
    """
    return facts.select(F.expr("uuid()").alias("trip_id"), *facts.columns)


#: Identical trips are written out in runs of this many, so that many copies spread over many tasks.
COPIES_PER_RUN = 10_000


def _value_text(name: str, dtype: str) -> Column:
    """A value as unambiguous text: its length and digits, or ``-`` for NULL."""
    value = F.col(name)
    if dtype == "timestamp":
        value = F.unix_micros(value)
    elif dtype in ("float", "double"):
        value = value + F.lit(0.0)
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def stable_trip_ids(facts: DataFrame) -> DataFrame:
    """Add a ``trip_id`` first that depends only on the trip, so a reload keeps it.

    The id is a hash of all values and of the copy's number among identical
    trips.  Identical trips are counted, which Spark combines per task, and
    written out again by number: a trip repeated very often is never gathered
    in one task.
    """
    content = F.concat(*[_value_text(name, dtype) for name, dtype in facts.dtypes])
    groups = (facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("content", content))
    runs = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / COPIES_PER_RUN))
    few = groups.where(F.col("copies") <= COPIES_PER_RUN).withColumn("run", F.lit(0).cast("bigint"))
    many = groups.where(F.col("copies") > COPIES_PER_RUN).withColumn("run", F.explode(runs)).repartition("content", "run")
    first = F.col("run") * COPIES_PER_RUN
    last = F.least(F.col("copies"), first + COPIES_PER_RUN) - 1
    copies = few.unionByName(many).withColumn("copy", F.explode(F.sequence(first, last)))
    digest = F.sha2(F.concat("content", F.lit("#"), F.col("copy").cast("string")), 256)
    starts, lengths = (1, 9, 13, 17, 21), (8, 4, 4, 4, 12)
    trip_id = F.concat_ws("-", *[F.substring(digest, start, length) for start, length in zip(starts, lengths)])
    return copies.select(trip_id.alias("trip_id"), *facts.columns)


def valid_facts(bronze: DataFrame) -> DataFrame:
    """Projected, valid facts of bronze rows, without ids (for reports)."""
    return filter_valid_trips(project_fact(bronze))


def fact_trips(bronze: DataFrame) -> DataFrame:
    """Complete fact rows (with ``trip_id``) in fact-table order."""
    return assign_trip_ids(valid_facts(bronze)).select(*FACT_COLUMN_NAMES)

"""Sweeps over trip times: trips under way, empty cabs needed, charges that repeat.

Each job first combines what happens at the same instant, so work grows with
instants rather than trips, and sweeps hours or days separately.  Only what
crosses a border between them is carried over: a running total per hour, or
the few groups that touch midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.contracts import MONEY_COLUMNS
from tripmart.functions.trip import MONEY_SUM_TYPE

#: Two charges repeat each other if their pickups are at most this far apart.
REPEAT_GAP = "interval 60 seconds"
REPEAT_KEYS = ["pickup_location_id", "dropoff_location_id", *MONEY_COLUMNS]


def peak_trips_in_progress(facts: DataFrame) -> DataFrame:
    """Per pickup date, the most trips under way at one instant, and the earliest such instant.

    A trip is under way from its pickup up to, but not at, its dropoff, on
    however many dates.  Midnight counts as an instant of its date, with the
    trips still open from earlier dates.
    """
    pickup = F.col("pickup_timestamp")
    moment = F.inline(F.array(
        F.struct(pickup.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
        F.struct(F.col("dropoff_timestamp").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")),
        F.struct(F.date_trunc("day", pickup).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("pickups"))))
    moments = (facts.select(moment).groupBy("at").agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
               .withColumn("hour", F.date_trunc("hour", "at")))
    # One row per hour of the calendar, however many trips there are.
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("hour").agg(F.sum("change").alias("change"))
               .select("hour", F.coalesce(F.sum("change").over(earlier_hours), F.lit(0)).alias("open")))
    within_hour = Window.partitionBy("hour").orderBy("at")
    under_way = (moments.withColumn("since_hour", F.sum("change").over(within_hour)).join(carried, "hour")
                 .select("at", "pickups", (F.col("open") + F.col("since_hour")).alias("trips")))
    best = F.max(F.struct("trips", (-F.unix_micros("at")).alias("earlier")))
    return (under_way.groupBy(F.to_date("at").alias("pickup_date")).agg(best.alias("peak"), F.sum("pickups").alias("n"))
            .where(F.col("n") > 0)
            .select("pickup_date", F.col("peak.trips").alias("peak_trips"),
                    F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at")))


def zone_cab_shortfall(facts: DataFrame) -> DataFrame:
    """Per zone and date: pickups, dropoffs, and the fewest empty cabs needed at midnight to serve every pickup.

    A cab freed in a zone waits there for its next pickup, also one at the same
    instant.  Dates stand alone; NULL zones are left out.
    """
    def event(zone: str, at: str, pickups: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), F.col(at).alias("at"), F.lit(pickups).alias("pickups"),
                        F.lit(1 - pickups).alias("dropoffs"))

    events = facts.select(F.inline(F.array(event("pickup_location_id", "pickup_timestamp", 1),
                                           event("dropoff_location_id", "dropoff_timestamp", 0))))
    moments = (events.where(F.col("location_id").isNotNull()).groupBy("location_id", "at")
               .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
               .withColumn("event_date", F.to_date("at")))
    so_far = Window.partitionBy("location_id", "event_date").orderBy("at")
    missing = F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far)
    return (moments.withColumn("missing", missing).groupBy("location_id", "event_date")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
                 F.greatest(F.max("missing"), F.lit(0)).alias("cabs_needed")))


def _chained(rows: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbours of the same ``within`` values that lie at most the gap apart.

    Rows and results have ``first_pickup``, ``last_pickup`` and ``trips``.
    """
    in_order = Window.partitionBy(*within).orderBy("first_pickup")
    gap = F.col("first_pickup") > F.lag("last_pickup").over(in_order) + F.expr(REPEAT_GAP)
    return (rows.withColumn("starts", F.coalesce(gap, F.lit(True)).cast("int"))
            .withColumn("chain", F.sum("starts").over(in_order))
            .groupBy(*within, "chain")
            .agg(F.min("first_pickup").alias("first_pickup"), F.max("last_pickup").alias("last_pickup"),
                 F.sum("trips").alias("trips")).drop("chain"))


def near_repeat_trips(facts: DataFrame) -> DataFrame:
    """Groups of trips with the same zones and amounts whose pickups follow within a minute of each other.

    Trips are chained within a day first.  Only chains that come within the gap
    of midnight, at most two per day and key, are then chained across days.
    """
    pickups = (facts.groupBy(*REPEAT_KEYS, F.col("pickup_timestamp").alias("first_pickup"))
               .agg(F.count(F.lit(1)).alias("trips"))
               .withColumns({"last_pickup": F.col("first_pickup"), "day": F.to_date("first_pickup")}))
    daily = _chained(pickups, [*REPEAT_KEYS, "day"])
    at_border = ((F.to_date(F.col("first_pickup") - F.expr(REPEAT_GAP)) != F.col("day"))
                 | (F.to_date(F.col("last_pickup") + F.expr(REPEAT_GAP)) != F.col("day")))
    columns = [*REPEAT_KEYS, "first_pickup", "last_pickup", "trips"]
    across = _chained(daily.where(at_border).drop("day"), REPEAT_KEYS)
    chains = daily.where(~at_border).select(*columns).unionByName(across.select(*columns))
    repeat_amount = (F.col("total_amount") * (F.col("trips") - 1)).cast(MONEY_SUM_TYPE)
    return chains.where(F.col("trips") > 1).withColumn("repeat_amount", repeat_amount)

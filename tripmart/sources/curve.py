"""Facts laid out along a curve through pickup and dropoff zones.

Sorting by pickup zone first lets a search for a dropoff zone skip nothing.
Here every file covers a small rectangle of pickup and dropoff zones instead,
so its minima and maxima let Parquet readers skip most files for either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.sinks import store_aside, write_partitions

ZONES = ("pickup_location_id", "dropoff_location_id")
#: The curve runs over a grid of 2**GRID_BITS by 2**GRID_BITS cells, each side cut into equal shares of trips.
GRID_BITS = 5
#: Files per month: this many, or more once they would exceed the rows per file.  A small month is one file.
FILES_PER_MONTH, ROWS_PER_FILE, SMALL_MONTH = 64, 20_000_000, 5_000


def _share_before(counts: DataFrame, zone: str) -> DataFrame:
    """Each zone's place on its side of the month's grid: the share of trips with smaller zone ids, plus half its own."""
    month = Window.partitionBy("ingestion_month")
    up_to = month.orderBy(F.col(zone).asc_nulls_first())
    sums = counts.groupBy("ingestion_month", zone).agg(F.sum("trips").alias("trips"))
    middle = (F.sum("trips").over(up_to) - F.col("trips") / 2) / F.sum("trips").over(month)
    return sums.select("ingestion_month", zone, F.floor(middle * 2 ** GRID_BITS).alias(f"{zone}_cell"))


def _curve_place() -> Column:
    """The cell's place on the curve: the bits of both sides in turn."""
    place = F.lit(0).cast("bigint")
    for bit in range(GRID_BITS):
        for side, zone in enumerate(ZONES):
            place = place + F.shiftleft(F.shiftright(F.col(f"{zone}_cell"), bit).bitwiseAND(F.lit(1)), 2 * bit + side)
    return place


def file_plan(facts: DataFrame) -> DataFrame:
    """Per month and zone pair: where its trips begin on the curve, as a file number, and how many files they fill.

    Built from counts per zone pair, so its size follows zones and months.
    """
    pairs = store_aside(facts.groupBy("ingestion_month", *ZONES).agg(F.count(F.lit(1)).alias("trips")), "zone-pairs")
    cells = pairs
    for zone in ZONES:
        places = _share_before(pairs, zone)
        same = (cells["ingestion_month"] == places["ingestion_month"]) & cells[zone].eqNullSafe(places[zone])
        cells = cells.join(places, same).select(cells["*"], places[f"{zone}_cell"])
    month = Window.partitionBy("ingestion_month")
    on_curve = month.orderBy(_curve_place(), *[F.col(z).asc_nulls_first() for z in ZONES])
    sized = cells.select("ingestion_month", *ZONES, "trips", F.sum("trips").over(month).alias("month_trips"),
                         (F.sum("trips").over(on_curve) - F.col("trips")).alias("before"))
    files = F.when(F.col("month_trips") < SMALL_MONTH, F.lit(1).cast("bigint")).otherwise(
        F.greatest(F.lit(FILES_PER_MONTH), F.ceil(F.col("month_trips") / ROWS_PER_FILE)))
    return sized.select("ingestion_month", *ZONES, files.alias("files"),
                        (F.col("before") * files / F.col("month_trips")).alias("first"),
                        (F.col("trips") * files / F.col("month_trips")).alias("width"))


def write_along_curve(facts: DataFrame, root: str, mode: str = "replace_months",
                      finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store facts by month, in files of equal size that follow the curve through the zones.

    A zone pair with more trips than fit one file fills several.  ``finish``
    runs inside the writing stage, for example to draw trip ids.
    """
    plan = store_aside(file_plan(facts), "file-plan")
    sizes = {r["ingestion_month"]: r["files"] for r in plan.groupBy("ingestion_month").agg(F.max("files").alias("files"))
             .collect()}
    if not sizes:
        return
    first_of, total = [], 0
    for month in sorted(sizes):
        first_of += [F.lit(month), F.lit(total)]
        total += sizes[month]
    same = facts["ingestion_month"] == plan["ingestion_month"]
    for zone in ZONES:
        same = same & facts[zone].eqNullSafe(plan[zone])
    # The seed makes a task that runs again deal its rows out as before.
    place = F.least(F.floor(plan["first"] + plan["width"] * F.rand(1)), plan["files"] - 1)
    # The left join keeps every fact, even where computing the input again gives other rows than were counted.
    number = F.coalesce(F.create_map(*first_of)[facts["ingestion_month"]] + place, F.lit(0)).cast("int")
    dealt = facts.join(plan, same, "left").select(facts["*"], number.alias("file_number"))
    in_files = dealt.repartitionById(total, F.col("file_number")).drop("file_number").sortWithinPartitions(*ZONES)
    write_partitions(finish(in_files) if finish else in_files, root, ["ingestion_month"], mode)

"""Bronze to the gold star schema: one plan and one write per table for a window.

Order of writes: the four code and zone dimensions (replaced), the calendar
dimension (extended with unseen dates, or replaced under ``overwrite``), then
the facts, partitioned by month and clustered by pickup zone, dropoff zone
and vendor.  Every write first passes its table contract.  One narrow pass
over the window's bronze rows profiles it per month and date pair; the
profile gives the per-month counts that decide which months are skipped (a
handful of rows reach the driver) and the calendar dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import months
from tripmart.functions.trip import MONEY_SUM_TYPE
from tripmart.operators import dimensions
from tripmart.operators.dates import calendar_rows, new_dates, repair_dim_date
from tripmart.operators.facts import (assign_trip_ids, project_fact, stable_trip_ids, valid_bronze_row, valid_facts,
                                      valid_trip)
from tripmart.session import checkpoint_root
from tripmart.sources import contracts, sinks
from tripmart.sources.tables import scan_month_range
from tripmart.sources.warehouse import Warehouse, months_to_load

#: The bronze columns that the clustering keys of the facts come from.
BRONZE_CLUSTER_KEYS = ("PULocationID", "DOLocationID", "VendorID")


def window_profile(window_bronze: DataFrame) -> DataFrame:
    """Per month and (pickup date, dropoff date): bronze rows, facts and the facts' total.

    One pass over the window's bronze rows serves both the month report and
    the calendar dimension; the result is bounded by months times observed
    date pairs, and is checkpointed because both consumers read it.
    """
    projected = project_fact(window_bronze)
    valid = valid_trip()
    profile = (projected
               .groupBy("ingestion_month",
                        F.to_date("pickup_timestamp").alias("pickup_date"),
                        F.to_date("dropoff_timestamp").alias("dropoff_date"))
               .agg(F.count(F.lit(1)).alias("bronze"),
                    F.count_if(valid).alias("facts"),
                    F.sum(F.when(valid, F.col("total_amount"))).alias("total")))
    checkpoint_root(window_bronze.sparkSession)
    return profile.checkpoint()


def month_counts(profile: DataFrame) -> dict[str, tuple[int, int, object]]:
    """``{month: (bronze rows, facts, sum of fact totals)}`` from a window profile."""
    rows = (profile.groupBy("ingestion_month")
            .agg(F.sum("bronze").alias("bronze"), F.sum("facts").alias("facts"),
                 F.sum("total").cast(MONEY_SUM_TYPE).alias("total"))
            .collect())
    return {r["ingestion_month"]: (r["bronze"], r["facts"], r["total"]) for r in rows}


def profile_dates(profile: DataFrame) -> DataFrame:
    """Calendar rows of every date observed in a window profile."""
    dates = (profile.select(F.explode(F.array("pickup_date", "dropoff_date")).alias("full_date"))
             .where(F.col("full_date").isNotNull()).distinct())
    return calendar_rows(dates)


def report_frame(spark: SparkSession, window: list[str], counts: dict) -> DataFrame:
    rows = []
    for m in window:
        bronze, facts, total = counts.get(m, (0, 0, None))
        rows.append((m, bronze, facts, total, bronze == 0))
    return spark.createDataFrame(
        rows, "ingestion_month string, bronze_rows bigint, fact_rows bigint, "
              "total_amount decimal(20,2), skipped boolean")


def replace_dimensions(spark: SparkSession, zone_lookup: DataFrame, warehouse: Warehouse) -> None:
    """Replace the three code dimensions and the location dimension."""
    for name, df in dimensions.code_dimensions(spark).items():
        sinks.write_table(contracts.enforce_contract(df, contracts.CONTRACTS[name]), warehouse.gold(name), "overwrite")
    location = contracts.enforce_contract(dimensions.dim_location(zone_lookup), contracts.DIM_LOCATION)
    sinks.write_table(location, warehouse.gold("dim_location"), "overwrite")


def extend_dim_date(spark: SparkSession, candidates: DataFrame, warehouse: Warehouse, mode: str) -> None:
    """Add the window's unseen dates to ``dim_date`` (or replace it under ``overwrite``)."""
    if mode == "overwrite":
        sinks.write_table(contracts.enforce_contract(candidates, contracts.DIM_DATE), warehouse.gold("dim_date"),
                          "overwrite")
        return
    existing = warehouse.read_gold(spark, "dim_date")
    fresh = contracts.enforce_contract(new_dates(candidates, existing), contracts.DIM_DATE)
    sinks.write_table(fresh, warehouse.gold("dim_date"), "append")


def finish_facts(clustered: DataFrame) -> DataFrame:
    """Add trip ids to clustered facts and check the fact contract (run in the writing stage)."""
    return contracts.enforce_contract(assign_trip_ids(clustered), contracts.FACT_TRIPS)


def write_valid_trips(bronze: DataFrame, root: str, mode: str, clear_months: list[str]) -> None:
    """Store the facts of bronze rows clustered; valid trips are shuffled as they are, and then made facts."""
    trips = bronze.where(valid_bronze_row()).select(*contracts.TRIP_COLUMN_NAMES, "ingestion_month")
    sinks.write_clustered(trips, root, mode, keys=BRONZE_CLUSTER_KEYS, clear_months=clear_months,
                          finish=lambda clustered: finish_facts(project_fact(clustered)))


def load_gold_window(spark: SparkSession, bronze: DataFrame, zone_lookup: DataFrame, warehouse: Warehouse,
                     start: str, end: str, mode: str = "replace_months", stable_ids: bool = False) -> DataFrame:
    """Rebuild gold for ``[start, end]``; returns one report row per window month.

    See :func:`load_gold_months`, which loads the same way any list of months.
    """
    window = months.month_window(start, end)
    counts = load_gold_months(spark, scan_month_range(bronze, start, end), zone_lookup, warehouse, window, mode,
                              stable_ids)
    return report_frame(spark, window, counts)


def load_gold_months(spark: SparkSession, bronze: DataFrame, zone_lookup: DataFrame, warehouse: Warehouse,
                     window: list[str], mode: str = "replace_months",
                     stable_ids: bool = False) -> dict[str, tuple[int, int, object]]:
    """Rebuild gold for the given months; returns ``{month: (bronze rows, facts, sum of totals)}``.

    ``replace_months`` replaces the given months and keeps the rest;
    ``overwrite`` makes the fact table exactly these months (applied once, not
    month by month); ``append`` adds rows, so a rerun duplicates them;
    ``ignore`` loads only months without facts, and ``errorifexists`` refuses
    the run before any write if one has some.  A month without bronze rows is
    skipped and left as it was; without any bronze rows nothing at all is
    written.  With ``stable_ids`` a trip keeps its id over reloads; otherwise
    ids are random.
    """
    sinks.check_mode(mode)
    wanted, mode = months_to_load(warehouse.read_gold(spark, "fact_trips"), window, mode)
    window_bronze = bronze.where(F.col("ingestion_month").isin(wanted))
    profile = window_profile(window_bronze)
    counts = month_counts(profile)
    loaded = [m for m in window if counts.get(m, (0, 0, None))[0] > 0]
    if loaded:
        replace_dimensions(spark, zone_lookup, warehouse)
        extend_dim_date(spark, profile_dates(profile), warehouse, mode)
        emptied = [m for m in loaded if counts[m][1] == 0] if mode == "replace_months" else []
        if stable_ids:
            facts = contracts.enforce_contract(stable_trip_ids(valid_facts(window_bronze)), contracts.FACT_TRIPS)
            sinks.write_clustered(facts, warehouse.gold("fact_trips"), mode, clear_months=emptied)
        else:
            write_valid_trips(window_bronze, warehouse.gold("fact_trips"), mode, emptied)
    return counts


def load_gold_month(spark: SparkSession, bronze: DataFrame, zone_lookup: DataFrame, warehouse: Warehouse,
                    month: str, mode: str = "replace_months") -> DataFrame:
    """Load one bronze month into gold (a window of one month)."""
    return load_gold_window(spark, bronze, zone_lookup, warehouse, month, month, mode)


def stored_facts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored fact table in fact column order (no rows when nothing is stored yet)."""
    stored = warehouse.read_gold(spark, "fact_trips")
    if stored is None:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in contracts.FACT_COLUMNS)
        return spark.createDataFrame([], schema)
    return stored.select(*contracts.FACT_COLUMN_NAMES)


def stored_fact_month(spark: SparkSession, warehouse: Warehouse, month: str) -> DataFrame:
    return stored_facts(spark, warehouse).where(F.col("ingestion_month") == months.check_month(month))


def repair_stored_dim_date(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace a stored calendar holding repeated dates with one row per date; returns it.

    The repaired rows are checkpointed (to the session's checkpoint folder)
    before the table they were read from is overwritten.
    """
    stored = spark.read.parquet(warehouse.gold("dim_date"))
    repaired = contracts.enforce_contract(repair_dim_date(stored), contracts.DIM_DATE).checkpoint()
    sinks.write_table(repaired, warehouse.gold("dim_date"), "overwrite")
    return spark.read.parquet(warehouse.gold("dim_date"))


def compact_fact_months(spark: SparkSession, warehouse: Warehouse, start: str, end: str) -> DataFrame:
    """Rewrite the window's fact months as freshly clustered files; rows and trip ids are kept.

    Appends and reloads leave many small or unsorted files; compaction reads
    the window's partitions and writes them back clustered.  Spark replaces a
    month only once all new files are complete, so the old ones can be read
    until then.  Returns the window's stored facts afterwards.
    """
    months.check_window(start, end)
    window = stored_facts(spark, warehouse).where(F.col("ingestion_month").between(start, end))
    checked = contracts.enforce_contract(window, contracts.FACT_TRIPS)
    sinks.write_clustered(checked, warehouse.gold("fact_trips"), "replace_months")
    return stored_facts(spark, warehouse).where(F.col("ingestion_month").between(start, end))


# Jobs over a warehouse folder ------------------------------------------------

# Example parameters of the gold jobs.
EXAMPLE_GOLD_WINDOW = ("2023-05", "2023-12")
EXAMPLE_GOLD_MONTH = "2023-12"


def run_load_gold_month(spark: SparkSession, root: str, month: str = EXAMPLE_GOLD_MONTH) -> DataFrame:
    """Load one bronze month into a fresh gold folder and return its stored facts."""
    from tripmart.session import fresh_location
    from tripmart.sources.tables import TripTables

    tables = TripTables(spark, root)
    warehouse = Warehouse(fresh_location(spark, "gold"))
    load_gold_month(spark, tables.bronze(), tables.zone_lookup(), warehouse, month)
    return stored_fact_month(spark, warehouse, month)


def run_backfill_gold_window(spark: SparkSession, root: str, start: str = EXAMPLE_GOLD_WINDOW[0],
                             end: str = EXAMPLE_GOLD_WINDOW[1], mode: str = "replace_months") -> DataFrame:
    """Build gold for a window in a fresh folder; returns the per-month report."""
    from tripmart.session import fresh_location
    from tripmart.sources.tables import TripTables

    tables = TripTables(spark, root)
    warehouse = Warehouse(fresh_location(spark, "gold"))
    return load_gold_window(spark, tables.bronze(), tables.zone_lookup(), warehouse, start, end, mode)


def run_write_clustered_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of every bronze month written clustered to a fresh location, read back."""
    from tripmart.session import fresh_location
    from tripmart.sources.tables import TripTables

    facts = valid_facts(TripTables(spark, root).bronze())
    path = fresh_location(spark, "facts")
    sinks.write_clustered(facts, path, "replace_months", finish=finish_facts)
    return spark.read.parquet(path).select(*contracts.FACT_COLUMN_NAMES)


def run_stable_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Facts of every bronze month with ids that a reload keeps."""
    from tripmart.sources.tables import TripTables

    return stable_trip_ids(valid_facts(TripTables(spark, root).bronze())).select(*contracts.FACT_COLUMN_NAMES)


def run_curve_clustered_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of every bronze month written along a curve through their zones, read back."""
    from tripmart.session import fresh_location
    from tripmart.sources.curve import write_along_curve
    from tripmart.sources.tables import TripTables

    path = fresh_location(spark, "facts")
    write_along_curve(valid_facts(TripTables(spark, root).bronze()), path, finish=finish_facts)
    return spark.read.parquet(path).select(*contracts.FACT_COLUMN_NAMES)

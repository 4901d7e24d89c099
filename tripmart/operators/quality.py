"""Data-quality operators over raw files, bronze and the zone lookup.

All of them are single-pass aggregations or row filters: per-month metrics
are computed for every column in one aggregate and then unpivoted, so a wide
check costs one scan however many columns it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import months
from tripmart.functions.trip import to_float, to_money, whole_seconds
from tripmart.operators.conform import conform_layouts, in_file_month
from tripmart.operators.facts import valid_bronze_row
from tripmart.sources.contracts import TRIP_COLUMNS, TRIP_COLUMN_NAMES


def conformed_raw(layouts: list[DataFrame]) -> DataFrame:
    """Every raw row of every layout, conformed, with ``source_file``."""
    return conform_layouts(layouts)


def stage_row_counts(conformed: DataFrame) -> DataFrame:
    """Per raw file month: rows that arrived, survived the month filter and became facts.

    One aggregation pass: the validity rule is evaluated on the conformed
    columns through the fact projection.
    """
    file_month = months.file_month(F.col("source_file"))
    kept = in_file_month(F.col("tpep_pickup_datetime"), file_month)
    return (conformed.groupBy(file_month.alias("file_month"))
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_if(kept).alias("in_month_rows"),
                 F.count_if(kept & valid_bronze_row()).alias("valid_rows"))
            .withColumn("strays", F.col("raw_rows") - F.col("in_month_rows"))
            .withColumn("invalid", F.col("in_month_rows") - F.col("valid_rows")))


def late_arrival_report(conformed: DataFrame) -> DataFrame:
    """Raw rows picked up outside their file's month (or never), per file and pickup month."""
    pickup = F.col("tpep_pickup_datetime")
    rows = conformed.select(months.file_month(F.col("source_file")).alias("file_month"),
                            months.month_of(pickup).alias("pickup_month"), pickup)
    late = rows.where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("file_month"))
                      | F.col("file_month").isNull())
    agg = late.groupBy("file_month", "pickup_month").agg(
        F.count(F.lit(1)).alias("rows"), F.max(pickup).alias("latest"))
    start = months.month_start_col(F.col("file_month"))
    micros = F.unix_micros(start) - F.unix_micros(F.col("latest"))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return agg.select("file_month", "pickup_month", "rows", days.alias("days_early"))


REJECT_REASONS = ("no_pickup", "out_of_month", "no_dropoff", "bad_distance", "bad_total", "bad_duration")


def rejection_reason(file_month: Column) -> Column:
    """The first rule a conformed raw row breaks, NULL for a row that becomes a fact."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    distance_ok = F.coalesce(to_float(F.col("trip_distance")) > 0, F.lit(False))
    total_ok = F.coalesce(to_money(F.col("total_amount")) > 0, F.lit(False))
    return (F.when(p.isNull(), "no_pickup")
            .when(~in_file_month(p, file_month), "out_of_month")
            .when(d.isNull(), "no_dropoff")
            .when(~distance_ok, "bad_distance")
            .when(~total_ok, "bad_total")
            .when(~(whole_seconds(d) > whole_seconds(p)), "bad_duration"))


def rejected_trip_report(conformed: DataFrame) -> DataFrame:
    """Every raw row that does not become a fact, with the first reason it was rejected."""
    reason = rejection_reason(months.file_month(F.col("source_file")))
    return (conformed.select(*TRIP_COLUMN_NAMES, "source_file", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def monthly_load_audit(conformed: DataFrame) -> DataFrame:
    """Per raw file month: rows in, facts out, and every other row under its first rejection reason.

    ``balanced`` says the file's rows are all accounted for exactly once
    (facts plus rejected rows equal rows in).  One aggregation pass.
    """
    file_month = months.file_month(F.col("source_file"))
    reason = rejection_reason(file_month)
    rows = conformed.select(file_month.alias("file_month"), reason.alias("reason"))
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    agg = rows.groupBy("file_month").agg(F.count(F.lit(1)).alias("raw_rows"),
                                         F.count_if(F.col("reason").isNull()).alias("fact_rows"), *counts)
    rejected = sum((F.col(r) for r in REJECT_REASONS[1:]), F.col(REJECT_REASONS[0]))
    bronze = F.col("raw_rows") - F.col("no_pickup") - F.col("out_of_month")
    return agg.select("file_month", "raw_rows", bronze.alias("bronze_rows"), "fact_rows", *REJECT_REASONS,
                      (F.col("raw_rows") == F.col("fact_rows") + rejected).alias("balanced"))


def pending_months(conformed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Months whose raw files differ from what bronze holds: new, changed, same, empty or bronze only."""
    files = (conformed.withColumn("month", months.file_month(F.col("source_file")))
             .groupBy("month")
             .agg(F.count_if(in_file_month(F.col("tpep_pickup_datetime"), F.col("month"))).alias("in_month_rows"))
             .withColumn("has_file", F.lit(True)))
    stored = bronze.groupBy(F.col("ingestion_month").alias("month")).agg(F.count(F.lit(1)).alias("bronze_rows"))
    both = files.join(stored, "month", "full_outer")
    i = F.coalesce(F.col("in_month_rows"), F.lit(0)).cast("bigint")
    b = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("has_file").isNull(), "bronze_only")
              .when((i == 0) & (b == 0), "empty")
              .when(b == 0, "new")
              .when(i == b, "same")
              .otherwise("changed"))
    return both.select("month", i.alias("in_month_rows"), b.alias("bronze_rows"), status.alias("status"))


def _is_nan(name: str, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return F.isnan(F.col(f"`{name}`"))
    return F.lit(False)


def _month_profile(bronze: DataFrame) -> DataFrame:
    """One row per bronze month: rows, valid facts, and NULL and NaN counts of every trip column."""
    types = {f.name: f.dataType.simpleString() for f in bronze.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(valid_bronze_row()).alias("valid")]
    for i, (name, _) in enumerate(TRIP_COLUMNS):
        aggs.append(F.count_if(F.col(f"`{name}`").isNull()).alias(f"null{i}"))
        aggs.append(F.count_if(F.coalesce(_is_nan(name, types[name]), F.lit(False))).alias(f"nan{i}"))
    return bronze.groupBy("ingestion_month").agg(*aggs)


def _column_cells(profile: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"),
                               F.col(f"null{i}").alias("null_rows"),
                               F.col(f"nan{i}").alias("nan_rows"))
                      for i, (name, _) in enumerate(TRIP_COLUMNS)])
    long = profile.select("ingestion_month", "rows", "valid", F.inline(cells))
    return long.withColumn("null_rate", (F.col("null_rows") / F.col("rows")).cast("double"))


def column_null_rates(bronze: DataFrame) -> DataFrame:
    """Per bronze month and trip column: rows, NULLs, NaNs and the NULL rate (one pass)."""
    return _column_cells(_month_profile(bronze)).select(
        "ingestion_month", "column_name", "rows", "null_rows", "nan_rows", "null_rate")


def dq_threshold_breaches(bronze: DataFrame, max_reject_rate: float = 0.02,
                          max_null_rate: float = 0.02) -> DataFrame:
    """Months whose rejection rate or a column's NULL rate is above its threshold (one pass)."""
    profile = _month_profile(bronze)
    reject = F.struct(F.lit("reject_rate").alias("metric"),
                      ((F.col("rows") - F.col("valid")) / F.col("rows")).cast("double").alias("value"),
                      F.lit(float(max_reject_rate)).alias("threshold"))
    nulls = [F.struct(F.lit(f"null_rate:{name}").alias("metric"),
                      (F.col(f"null{i}") / F.col("rows")).cast("double").alias("value"),
                      F.lit(float(max_null_rate)).alias("threshold"))
             for i, (name, _) in enumerate(TRIP_COLUMNS)]
    metrics = profile.select("ingestion_month", F.inline(F.array(reject, *nulls)))
    return metrics.where(F.col("value") > F.col("threshold"))


def duplicate_trip_report(bronze: DataFrame) -> DataFrame:
    """Groups of bronze rows that are the same trip (all trip columns and month equal).

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; a group of
    copies holding a large share of all rows is still combined per task
    before the shuffle.
    """
    keys = TRIP_COLUMN_NAMES + ["ingestion_month"]
    return (bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# Unicode white space, as an explicit class so every engine reads it alike:
# tab through carriage return, space, next line, no-break space, ogham space,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
PADDED_PATTERN = f"^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$"


def zone_lookup_audit(zone_lookup: DataFrame) -> DataFrame:
    """Zone ids that repeat, lack names or carry padded text."""
    names = ["Borough", "Zone", "service_zone"]
    nulls = sum((F.col(n).isNull().cast("int") for n in names[1:]), F.col(names[0]).isNull().cast("int"))
    padded = sum((F.coalesce(F.col(n).rlike(PADDED_PATTERN), F.lit(False)).cast("int") for n in names[1:]),
                 F.coalesce(F.col(names[0]).rlike(PADDED_PATTERN), F.lit(False)).cast("int"))
    agg = zone_lookup.groupBy(F.col("LocationID").cast("int").alias("location_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(nulls).cast("bigint").alias("null_values"),
        F.sum(padded).cast("bigint").alias("padded_values"))
    return agg.where((F.col("copies") > 1) | (F.col("null_values") > 0) | (F.col("padded_values") > 0))

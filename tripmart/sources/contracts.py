"""Declared layouts of every table, and the check that guards each write.

A contract is an ordered list of ``(column, Spark type, required)``.  Spark
reads Parquet columns back as nullable, so required columns are checked on
their values, never on schema flags.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 19 trip columns of bronze, in order, with their declared Spark types.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

# Lineage columns bronze adds after the trip columns.
LINEAGE_COLUMNS: list[tuple[str, str]] = [
    ("ingestion_timestamp", "timestamp"),
    ("source_file", "string"),
    ("ingestion_month", "string"),
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
]

# Fact columns in table order with their Spark types.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("trip_id", "string"),
    ("vendor_id", "int"),
    ("pickup_date_id", "int"),
    ("dropoff_date_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("payment_type_id", "int"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pickup_timestamp", "timestamp"),
    ("dropoff_timestamp", "timestamp"),
    ("trip_duration_minutes", "float"),
    ("passenger_count", "int"),
    ("trip_distance", "float"),
] + [(name, "decimal(10,2)") for name in MONEY_COLUMNS] + [("ingestion_month", "string")]
FACT_COLUMN_NAMES = [name for name, _ in FACT_COLUMNS]

DIM_DATE_COLUMNS: list[tuple[str, str]] = [
    ("date_id", "int"), ("full_date", "date"), ("year", "int"), ("month", "int"),
    ("month_name", "string"), ("day", "int"), ("day_of_week", "int"), ("day_name", "string"),
    ("week_of_year", "int"), ("quarter", "int"), ("is_weekend", "boolean"),
]


@dataclass(frozen=True)
class Contract:
    """Declared columns of one table: ``(name, spark type, required)``."""

    table: str
    columns: tuple[tuple[str, str, bool], ...]

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]


def _contract(table: str, cols: list[tuple[str, str]], required: set[str]) -> Contract:
    return Contract(table, tuple((n, t, n in required) for n, t in cols))


BRONZE = _contract("bronze", TRIP_COLUMNS + LINEAGE_COLUMNS, {"ingestion_timestamp"})
ZONE_LOOKUP = _contract(
    "taxi_zone_lookup",
    [("LocationID", "int"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string")],
    {"LocationID"},
)
DIM_DATE = _contract("dim_date", DIM_DATE_COLUMNS, {"date_id", "full_date"})
DIM_LOCATION = _contract(
    "dim_location",
    [("location_id", "int"), ("borough", "string"), ("zone", "string"), ("service_zone", "string")],
    {"location_id"},
)
DIM_VENDOR = _contract("dim_vendor", [("vendor_id", "int"), ("vendor_name", "string")], {"vendor_id"})
DIM_PAYMENT_TYPE = _contract(
    "dim_payment_type", [("payment_type_id", "int"), ("payment_type_desc", "string")], {"payment_type_id"})
DIM_RATE_CODE = _contract(
    "dim_rate_code", [("rate_code_id", "int"), ("rate_code_desc", "string")], {"rate_code_id"})
FACT_TRIPS = _contract("fact_trips", FACT_COLUMNS, {"trip_id"})

CONTRACTS = {c.table: c for c in
             (BRONZE, ZONE_LOOKUP, DIM_DATE, DIM_LOCATION, DIM_VENDOR, DIM_PAYMENT_TYPE,
              DIM_RATE_CODE, FACT_TRIPS)}


class ContractViolation(ValueError):
    """A table's columns or types do not match its contract."""


def schema_problems(df: DataFrame, contract: Contract) -> list[str]:
    """Columns that are missing or carry another type (checked on the schema)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, dtype, _ in contract.columns:
        if name not in types:
            problems.append(f"{contract.table}.{name} is missing")
        elif types[name] != dtype:
            problems.append(f"{contract.table}.{name} is {types[name]}, declared {dtype}")
    return problems


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per declared column: its NULL count and whether it meets the contract.

    All NULL counts come from a single aggregation pass over ``df``; the
    type checks are schema metadata.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [
        (F.count_if(F.col(f"`{name}`").isNull()) if name in types else F.lit(0).cast("bigint")).alias(f"n{i}")
        for i, (name, _, _) in enumerate(contract.columns)
    ]
    counts = df.agg(*aggs)
    rows = []
    for i, (name, dtype, required) in enumerate(contract.columns):
        type_ok = types.get(name) == dtype
        null_rows = F.col(f"n{i}")
        ok = F.lit(type_ok) & (F.lit(not required) | (null_rows == 0))
        rows.append(F.struct(
            F.lit(contract.table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("declared_type"),
            F.lit(required).alias("required"),
            null_rows.cast("bigint").alias("null_rows"),
            F.lit(type_ok).alias("type_ok"),
            ok.alias("ok"),
        ))
    return counts.select(F.inline(F.array(*rows)))


def guard_required(c: Column, table: str, name: str) -> Column:
    """``c`` unchanged, or a failed task (and so a failed write) when it is NULL."""
    return F.coalesce(c, F.raise_error(F.lit(f"required column {table}.{name} is NULL")))


def enforce_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """``df`` restricted to its contract's columns, failing the write on a violation.

    A missing or mistyped column raises at once, before any job runs.  A NULL in
    a required column fails the task that meets it, so the write job aborts and
    its commit protocol leaves the target unchanged.
    """
    problems = schema_problems(df, contract)
    if problems:
        raise ContractViolation("; ".join(problems))
    cols = []
    for name, _, required in contract.columns:
        c = F.col(f"`{name}`")
        cols.append((guard_required(c, contract.table, name) if required else c).alias(name))
    return df.select(*cols)

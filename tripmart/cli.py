"""Command-line entry point for scheduled runs (``python -m tripmart`` or ``spark-submit``).

Commands:

* ``bronze`` — ingest an inclusive month window of raw files into bronze.
* ``gold`` — rebuild gold for a window from the stored bronze table.
* ``scheduled`` — the default monthly run (the month three months back), bronze then gold.
* ``report`` — run one ``run_<name>`` job over a folder of tables and store its result.

Each prints its per-month report.  Raw files are either the layout tables of
a folder (``--raw``) or monthly files found by a name template (``--template``
with ``{month}``).
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.months import month_window
from tripmart.sources.sinks import WRITE_MODES
from tripmart.sources.tables import TripTables
from tripmart.sources.warehouse import Warehouse

REPORT_MODULES = ("reports", "checks", "star", "graph", "models", "gold")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description="Monthly trip warehouse jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    def raw_source(p: argparse.ArgumentParser) -> None:
        group = p.add_mutually_exclusive_group(required=True)
        group.add_argument("--raw", help="folder holding the raw layout tables (trip_records, trip_records_v1)")
        group.add_argument("--template", help="path of one month's raw file, with {month} for YYYY-MM")

    bronze = sub.add_parser("bronze", help="ingest raw monthly files into bronze")
    raw_source(bronze)
    bronze.add_argument("--warehouse", required=True)
    bronze.add_argument("--start", required=True)
    bronze.add_argument("--end", required=True)
    bronze.add_argument("--mode", default="replace_months", choices=WRITE_MODES)
    bronze.add_argument("--files-per-month", type=int, default=None)

    gold = sub.add_parser("gold", help="rebuild gold for a month window from bronze")
    gold.add_argument("--warehouse", required=True)
    gold.add_argument("--zones", required=True, help="folder holding the zone_lookup table")
    gold.add_argument("--start", required=True)
    gold.add_argument("--end", required=True)
    gold.add_argument("--mode", default="replace_months", choices=WRITE_MODES)

    scheduled = sub.add_parser("scheduled", help="bronze then gold for the month three months back")
    raw_source(scheduled)
    scheduled.add_argument("--warehouse", required=True)
    scheduled.add_argument("--zones", required=True)
    scheduled.add_argument("--as-of", type=_dt.date.fromisoformat, default=None)

    report = sub.add_parser("report", help="run one job over a folder of tables and store its result")
    report.add_argument("name")
    report.add_argument("--root", required=True)
    report.add_argument("--out", required=True)
    return parser


def _raw_layouts(spark: SparkSession, args: argparse.Namespace, window: list[str]) -> list[DataFrame]:
    if args.template:
        from tripmart.plans.bronze import scan_monthly_files

        return scan_monthly_files(spark, args.template, window)
    return TripTables(spark, args.raw).raw_layouts()


def find_job(name: str):
    """The ``run_<name>`` job in the plans modules."""
    for module in REPORT_MODULES:
        job = getattr(importlib.import_module(f"tripmart.plans.{module}"), f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def run(spark: SparkSession, argv: list[str] | None = None) -> DataFrame:
    """Run one command; returns its report DataFrame."""
    args = build_parser().parse_args(argv)
    if args.command == "bronze":
        from tripmart.plans.bronze import ingest_window

        layouts = _raw_layouts(spark, args, month_window(args.start, args.end))
        return ingest_window(spark, layouts, Warehouse(args.warehouse), args.start, args.end, args.mode,
                             files_per_month=args.files_per_month, empty_means_missing=not args.template)
    if args.command == "gold":
        from tripmart.plans.gold import load_gold_window

        warehouse = Warehouse(args.warehouse)
        bronze = warehouse.read_all_bronze(spark)
        zones = TripTables(spark, args.zones).zone_lookup()
        return load_gold_window(spark, bronze, zones, warehouse, args.start, args.end, args.mode)
    if args.command == "scheduled":
        from tripmart.functions.months import lagged_month
        from tripmart.plans.scheduled import lagged_run

        as_of = args.as_of or _dt.datetime.now(_dt.timezone.utc).date()
        target = lagged_month(as_of)
        layouts = _raw_layouts(spark, args, [target])
        zones = TripTables(spark, args.zones).zone_lookup()
        return lagged_run(spark, layouts, zones, Warehouse(args.warehouse), as_of,
                          empty_means_missing=not args.template)
    result = find_job(args.name)(spark, args.root)
    result.write.mode("overwrite").parquet(args.out)
    return spark.read.parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("tripmart").getOrCreate()
    run(spark, argv).show(100, truncate=False)

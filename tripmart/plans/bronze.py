"""Raw monthly files to bronze: one plan and one write per sink for a whole window.

Each raw layout is conformed on its own and restricted to the window's files
(a filter pushed into the scan), then the layouts are combined.  A first,
narrow pass counts every file's rows and in-month rows (two columns read) and
fails the run before any write if a month's file is missing.  The bronze
table is then written once with dynamic partition overwrite, so the window's
months are replaced and all others stay untouched; months whose rows were all
strays are emptied.  The file sink is written from the table just committed,
instead of recomputing the plan or caching it, so a lost executor costs only
a retried task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import months
from tripmart.operators.conform import add_lineage, conform_layouts, filter_event_month, in_file_month
from tripmart.sources import contracts, sinks
from tripmart.sources.tables import raw_files_of, scan_table
from tripmart.sources.warehouse import MonthsAlreadyStored, Warehouse, months_to_load


class MissingMonthFile(FileNotFoundError):
    """A month of the window has no raw file."""


def scan_monthly_files(spark: SparkSession, template: str, window: list[str]) -> list[DataFrame]:
    """Read each month's raw file with its own schema, tagged with its name and month.

    ``template`` contains ``{month}`` (``YYYY-MM``), for example
    ``s3://landing/trips_{month}.parquet``.  A missing file fails the read.
    """
    out = []
    for month in window:
        path = template.format(month=months.check_month(month))
        out.append(scan_table(spark, path).withColumns({
            "source_file": F.lit(path.rstrip("/").rpartition("/")[2]), "file_month": F.lit(month)}))
    return out


def conformed_files(layouts: list[DataFrame], wanted: list[str]) -> DataFrame:
    """Conformed raw rows of the given months' files, with ``source_file`` and ``file_month``.

    Only well-formed file names are left by then, so the month is cut out of them unchecked.
    """
    tagged = [df if "file_month" in df.columns
              else df.withColumn("file_month", months.month_in_name(F.col("source_file")))
              for df in raw_files_of(layouts, wanted)]
    return conform_layouts(tagged, carry=("source_file", "file_month"))


def file_counts(raw: DataFrame) -> dict[str, tuple[int, int]]:
    """``{month: (raw rows, in-month rows)}`` per raw file month; one small row per month."""
    rows = (raw.groupBy("file_month")
            .agg(F.count(F.lit(1)).alias("raw"),
                 F.count_if(in_file_month(F.col("tpep_pickup_datetime"), F.col("file_month"))).alias("kept"))
            .collect())
    return {r["file_month"]: (r["raw"], r["kept"]) for r in rows}


def observed_counts(raw: DataFrame, window: list[str]) -> tuple[DataFrame, Observation]:
    """``raw`` with per-month row and in-month counts collected while it is written."""
    observation = Observation("raw_file_counts")
    metrics = []
    for i, m in enumerate(window):
        of_file = F.col("file_month") == m
        metrics.append(F.count_if(of_file).alias(f"raw_{i}"))
        metrics.append(F.count_if(of_file & F.coalesce(months.in_month(F.col("tpep_pickup_datetime"), m),
                                                       F.lit(False))).alias(f"kept_{i}"))
    return raw.observe(observation, *metrics), observation


def counts_from(observation: Observation, window: list[str]) -> dict[str, tuple[int, int]]:
    values = observation.get
    return {m: (values[f"raw_{i}"], values[f"kept_{i}"]) for i, m in enumerate(window)
            if values[f"raw_{i}"] > 0}


def counts_frame(spark: SparkSession, window: list[str], counts: dict[str, tuple[int, int]]) -> DataFrame:
    rows = []
    for m in window:
        raw, kept = counts.get(m, (0, 0))
        outcome = "loaded" if kept > 0 else "cleared" if raw > 0 else "skipped"
        rows.append((m, raw, kept, outcome))
    return spark.createDataFrame(rows, "ingestion_month string, raw_rows bigint, bronze_rows bigint, outcome string")


def ingest_window(spark: SparkSession, layouts: list[DataFrame], warehouse: Warehouse, start: str, end: str,
                  mode: str = "replace_months", load_time: _dt.datetime | None = None,
                  files_per_month: int | None = None, empty_means_missing: bool = True) -> DataFrame:
    """Ingest every month of ``[start, end]`` into bronze; returns per-month counts.

    See :func:`ingest_months`, which loads the same way any list of months.
    """
    window = months.month_window(start, end)
    counts = ingest_months(spark, layouts, warehouse, window, mode, load_time, files_per_month, empty_means_missing)
    return counts_frame(spark, window, counts)


def ingest_months(spark: SparkSession, layouts: list[DataFrame], warehouse: Warehouse, window: list[str],
                  mode: str = "replace_months", load_time: _dt.datetime | None = None,
                  files_per_month: int | None = None,
                  empty_means_missing: bool = True) -> dict[str, tuple[int, int]]:
    """Ingest the files of the given months; returns ``{month: (raw rows, stored rows)}`` of those it read.

    ``layouts`` are raw DataFrames (one per file layout) whose rows carry
    ``source_file``.  ``replace_months`` replaces the given months;
    ``overwrite`` also removes all others; ``append`` adds to what a month
    holds; ``ignore`` loads only months that hold no rows, and
    ``errorifexists`` refuses the run if one does.  ``files_per_month``
    caps the files of each month in the ``year=/month=`` file sink.

    When files are rows of layout tables, a month without rows has no file
    and fails the run, so a narrow counting pass runs before any write.  When
    each month is its own file (read with :func:`scan_monthly_files`, which
    already fails on a missing path), pass ``empty_means_missing=False``.  An
    empty file's month then keeps the bronze rows it has, in every mode:
    ``overwrite`` removes the months that were not asked for, and with nothing
    but empty files it changes nothing at all.  Other modes read the raw files
    once, and count during the write.
    """
    sinks.check_mode(mode)
    before = warehouse.read_bronze(spark)
    wanted, mode = months_to_load(before, window, mode)
    if not wanted:
        return {}
    raw = conformed_files(layouts, wanted)
    observation, counts = None, {}
    if empty_means_missing or mode == "overwrite":
        counts = file_counts(raw)
        empty = [m for m in wanted if m not in counts]
        if empty and empty_means_missing:
            raise MissingMonthFile(f"no raw file for month(s) {', '.join(empty)}; nothing was written")
        if not counts:
            return {}
    else:
        raw, observation = observed_counts(raw, wanted)
    bronze = contracts.enforce_contract(add_lineage(filter_event_month(raw, F.col("file_month")), load_time),
                                        contracts.BRONZE)
    if mode == "overwrite" and empty and before is not None:
        bronze = bronze.unionByName(before.select(*contracts.BRONZE.names).where(F.col("ingestion_month").isin(empty)))
    if mode == "append":
        bronze = sinks.store_aside(bronze, "appended")
    cleared = [m for m in wanted if m in counts and counts[m][1] == 0]
    sinks.write_month_table(bronze, warehouse.bronze_table, mode, clear_months=cleared)
    if observation is not None:
        # A missing file already failed the scan; months of strays only are emptied right after the write.
        counts = counts_from(observation, wanted)
        cleared = [m for m in wanted if m in counts and counts[m][1] == 0]
        if cleared and mode == "replace_months":
            sinks.clear_partitions(bronze, warehouse.bronze_table, ["ingestion_month"],
                                   [{"ingestion_month": m} for m in cleared])
    # An append adds the same new rows to the files; otherwise both hold what the table now has.
    stored = warehouse.read_bronze(spark)
    if stored is not None and warehouse.bronze_files is not None:
        written = bronze if mode == "append" else stored.select(
            *contracts.BRONZE.names).where(F.col("ingestion_month").isin(wanted))
        sinks.write_month_files(written, warehouse.bronze_files, mode, files_per_month, clear_months=cleared)
    return counts


def month_rows(stored: DataFrame | None) -> dict[str, int]:
    """Rows per ``ingestion_month`` of a stored table."""
    if stored is None:
        return {}
    return {r["ingestion_month"]: r["count"] for r in stored.groupBy("ingestion_month").count().collect()}


def ingest_effects(spark: SparkSession, layouts: list[DataFrame], warehouse: Warehouse, start: str, end: str,
                   mode: str) -> DataFrame:
    """Ingest a window and report, for every month of the window or of bronze, its rows before and after.

    ``loaded`` tells whether the run stored rows of the month's file.  A run that
    ``errorifexists`` refuses is reported as having changed nothing.
    """
    window = months.month_window(start, end)
    before = month_rows(warehouse.read_bronze(spark))
    try:
        counts = ingest_months(spark, layouts, warehouse, window, mode)
    except MonthsAlreadyStored:
        counts = {}
    after = month_rows(warehouse.read_bronze(spark))
    rows = [(mode, m, before.get(m, 0), after.get(m, 0), counts.get(m, (0, 0))[1] > 0)
            for m in sorted({*window, *before})]
    return spark.createDataFrame(rows, "write_mode string, ingestion_month string, rows_before bigint, "
                                       "rows_after bigint, loaded boolean")


def ingest_month(spark: SparkSession, layouts: list[DataFrame], warehouse: Warehouse, month: str,
                 mode: str = "replace_months", load_time: _dt.datetime | None = None) -> DataFrame:
    """Ingest one month's raw file into bronze (a window of one month)."""
    return ingest_window(spark, layouts, warehouse, month, month, mode, load_time)


def bronze_month(spark: SparkSession, warehouse: Warehouse, month: str) -> DataFrame:
    """The stored bronze rows of one month, in bronze column order."""
    table = scan_table(spark, warehouse.bronze_table).select(*contracts.BRONZE.names)
    return table.where(F.col("ingestion_month") == months.check_month(month))

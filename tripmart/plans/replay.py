"""Carry out received load requests in order, writing each month once however many requests touch it.

What a request does to a month is known without running it: the month keeps
its old rows or not, and holds its file's rows some number of times.  So the
requests, a few columns each, are first played through on per-month counts.
Then bronze is brought to the final state by one load.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.months import month_window
from tripmart.operators.conform import add_lineage, filter_event_month
from tripmart.operators.requests import request_retries, validate_run_requests
from tripmart.plans.bronze import conformed_files, file_counts, month_rows
from tripmart.plans.catch_up import months_with_files
from tripmart.sources import contracts, sinks
from tripmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MonthState:
    """A month's rows in bronze: those from before the replay, and copies of its file's rows."""

    old_rows: int
    file_rows: int
    keeps_old: bool = True
    copies: int = 0

    @property
    def rows(self) -> int:
        return self.old_rows * self.keeps_old + self.file_rows * self.copies


def apply_request(state: dict[str, MonthState], window: list[str], mode: str) -> tuple[dict[str, MonthState], int]:
    """The months after a load of ``window``, and in how many of them it stored file rows."""
    wanted = [m for m in window if mode != "ignore" or not state[m].rows]
    after = dict(state)
    if mode == "overwrite":
        after = {m: replace(s, keeps_old=False, copies=0) for m, s in state.items()}
    for m in wanted:
        after[m] = (replace(state[m], copies=state[m].copies + 1) if mode == "append"
                    else replace(state[m], keeps_old=False, copies=1))
    return after, sum(state[m].file_rows > 0 for m in wanted)


def replay_run_requests(spark: SparkSession, requests: DataFrame, layouts: list[DataFrame], warehouse: Warehouse,
                        load_time: _dt.datetime | None = None) -> DataFrame:
    """Apply all requests to bronze and report each one's outcome.

    Requests take effect by ``received_at``, then ``request_id``.  ``outcome`` is
    ``retry`` (repeats the request before it), ``invalid``, ``missing_file``,
    ``exists`` (refused by ``errorifexists``) or ``done``; only the last changes
    bronze.  ``bronze_rows`` counts all of bronze after the request.
    """
    retries = request_retries(requests).select("request_id", F.lit(True).alias("retry"))
    checked = validate_run_requests(requests).join(retries, "request_id", "left").join(
        requests.select("request_id", "received_at"), "request_id").orderBy("received_at", "request_id")
    delivered = months_with_files(layouts)
    raw = conformed_files(layouts, delivered)
    stored = warehouse.read_bronze(spark)
    before, files = month_rows(stored), file_counts(raw)
    start = {m: MonthState(before.get(m, 0), files.get(m, (0, 0))[1]) for m in {*before, *delivered}}
    state, report = start, []
    for r in checked.toLocalIterator():
        loaded = 0
        window = month_window(r["start_month"], r["end_month"]) if r["valid"] and not r["retry"] else []
        if r["retry"]:
            outcome = "retry"
        elif not r["valid"]:
            outcome = "invalid"
        elif any(m not in files for m in window):
            outcome = "missing_file"
        elif r["write_mode"] == "errorifexists" and any(state[m].rows for m in window):
            outcome = "exists"
        else:
            outcome = "done"
            state, loaded = apply_request(state, window, r["write_mode"])
        report.append((r["request_id"], outcome, loaded, sum(s.rows for s in state.values())))
    _bring_to(spark, start, state, raw, stored, warehouse, load_time)
    return spark.createDataFrame(report, "request_id bigint, outcome string, months_loaded bigint, bronze_rows bigint")


def _bring_to(spark: SparkSession, start: dict[str, MonthState], state: dict[str, MonthState], raw: DataFrame,
              stored: DataFrame | None, warehouse: Warehouse, load_time: _dt.datetime | None) -> None:
    """Write the months whose state changed, old rows and file copies together."""
    changed = sorted(m for m, s in state.items() if s != start[m])
    copies = {m: state[m].copies for m in changed if state[m].copies}
    parts = []
    if copies:
        numbers = F.create_map(*[F.lit(v) for pair in copies.items() for v in pair])
        rows = filter_event_month(raw.where(F.col("file_month").isin(list(copies))), F.col("file_month"))
        again = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), numbers[F.col("ingestion_month")])))
        parts.append(add_lineage(again, load_time))
    kept = [m for m in changed if state[m].keeps_old]
    if kept and stored is not None:
        parts.append(stored.select(*contracts.BRONZE.names).where(F.col("ingestion_month").isin(kept)))
    if not parts and stored is None:
        return
    rows = parts[0] if parts else stored.select(*contracts.BRONZE.names).limit(0)
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # Months are read from and replaced in the same table, so their new rows are completed first.
    rows = sinks.store_aside(contracts.enforce_contract(rows, contracts.BRONZE), "replayed")
    emptied = [m for m in changed if not state[m].rows and start[m].rows]
    sinks.write_month_table(rows, warehouse.bronze_table, clear_months=emptied)
    if warehouse.bronze_files is not None:
        sinks.write_month_files(rows, warehouse.bronze_files, clear_months=emptied)

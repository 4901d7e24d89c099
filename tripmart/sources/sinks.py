"""Partitioned writes: replace months, replace tables, cluster facts.

Month replacement uses Spark's dynamic partition overwrite: only partitions
present in the written rows are replaced, so other months stay untouched.  A
month whose input had rows but kept none must still be emptied; it is
overwritten with an empty frame of the table's schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import fresh_location, one_partition_at_a_time, plain_clocks
from tripmart.sources.catalog import TableName, clear_named_partitions, create, insert, read_named

WRITE_MODES = ("replace_months", "overwrite", "append", "ignore", "errorifexists")


def check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, got {mode!r}")
    return mode


def _partition_path(root: str, values: dict[str, str]) -> str:
    return root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())


def clear_partitions(df: DataFrame, root: str, partition_cols: Sequence[str],
                     partitions: Sequence[dict[str, str]]) -> None:
    """Replace each listed partition of the table at ``root`` with no rows."""
    if isinstance(root, TableName):
        clear_named_partitions(df.sparkSession, root, partitions)
        return
    data_cols = [c for c in df.columns if c not in partition_cols]
    empty = df.select(*data_cols).limit(0)
    for values in partitions:
        empty.write.mode("overwrite").parquet(_partition_path(root, values))


@contextmanager
def _completed(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` with all rows computed and stored aside while a table is overwritten.

    Spark empties an overwritten table before its job starts; a row that fails
    must do so before that.  The copy is removed once the table is written, and
    kept if that fails: it may then be the only one.
    """
    path = fresh_location(df.sparkSession, "overwrite")
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def write_partitions(df: DataFrame, root: str, partition_cols: Sequence[str], mode: str,
                     clear: Sequence[dict[str, str]] = ()) -> None:
    """Write ``df`` partitioned by ``partition_cols`` under a tripmart write mode.

    ``replace_months`` replaces only the partitions present in ``df`` (plus the
    ``clear`` partitions, emptied); ``overwrite`` replaces the whole table with
    ``df`` and empty ``clear`` partitions, after all new rows are complete;
    ``append``, ``ignore`` and ``errorifexists`` are Spark's save modes.
    """
    check_mode(mode)
    with plain_clocks(df.sparkSession):
        if isinstance(root, TableName):
            _write_named_partitions(df, root, partition_cols, mode, clear)
            return
        writer = df.write.partitionBy(*partition_cols)
        if mode == "replace_months":
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
            if clear:
                clear_partitions(df, root, partition_cols, clear)
        elif mode == "overwrite":
            with _completed(df) as ready:
                (ready.write.partitionBy(*partition_cols).mode(mode).option("partitionOverwriteMode", "static")
                 .parquet(root))
                clear_partitions(ready, root, partition_cols, clear)
        else:
            writer.mode(mode).option("partitionOverwriteMode", "static").parquet(root)


def _write_named_partitions(df: DataFrame, name: TableName, partition_cols: Sequence[str], mode: str,
                            clear: Sequence[dict[str, str]]) -> None:
    """:func:`write_partitions` for a catalog table, which is created on its first write."""
    if read_named(df.sparkSession, name) is None:
        create(df, name, partition_cols)
        return
    if mode in ("ignore", "errorifexists"):
        create(df, name, partition_cols, mode)
    elif mode == "overwrite":
        with _completed(df) as ready:
            insert(ready, name, replace="all")
    else:
        insert(df, name, replace="partitions" if mode == "replace_months" else None)
        if mode == "replace_months":
            clear_named_partitions(df.sparkSession, name, clear)


def write_month_files(bronze: DataFrame, root: str, mode: str = "replace_months",
                      files_per_month: int | None = None, clear_months: Sequence[str] = ()) -> None:
    """Bronze rows as ``year=YYYY/month=MM`` Parquet files.

    By default files follow the input splits (no shuffle), which keeps file
    sizes near the split size however large a month is.  With
    ``files_per_month`` set, rows are hash-bucketed on their own values
    (deterministic, so a retried task produces the same split) and shuffled on
    ``(month, bucket)``, giving at most that many files per month, each
    month written by that many tasks in parallel.
    """
    ym = (bronze
          .withColumn("year", F.substring("ingestion_month", 1, 4))
          .withColumn("month", F.substring("ingestion_month", 6, 2)))
    if files_per_month:
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in bronze.columns]), F.lit(files_per_month))
        ym = ym.repartition(F.col("ingestion_month"), bucket)
    clear = [{"year": m[:4], "month": m[5:7]} for m in clear_months]
    write_partitions(ym, root, ["year", "month"], mode, clear)


def write_month_table(bronze: DataFrame, root: str, mode: str = "replace_months",
                      clear_months: Sequence[str] = ()) -> None:
    """Bronze rows as a table partitioned by ``ingestion_month``."""
    clear = [{"ingestion_month": m} for m in clear_months]
    write_partitions(bronze, root, ["ingestion_month"], mode, clear)


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append to, replace, skip or refuse a whole unpartitioned table; a failed replace keeps the old rows."""
    with plain_clocks(df.sparkSession):
        named = isinstance(path, TableName)
        if named and read_named(df.sparkSession, path) is None:
            create(df, path)
        elif mode in ("replace_months", "overwrite"):
            with _completed(df) as ready:
                if named:
                    insert(ready, path, replace="all")
                else:
                    ready.write.mode("overwrite").parquet(path)
        elif named and mode == "append":
            insert(df, path)
        elif named:
            create(df, path, mode=mode)
        else:
            df.write.mode(mode).parquet(path)


def store_aside(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Spark then knows its real size, and broadcasts it in a join only if it fits
    the broadcast limit, however large the tables it was computed from.
    """
    path = fresh_location(df.sparkSession, label)
    with plain_clocks(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


CLUSTER_KEYS = ("pickup_location_id", "dropoff_location_id", "vendor_id")


def cluster_by_month(facts: DataFrame, keys: Sequence[str] = CLUSTER_KEYS,
                     month_col: str = "ingestion_month") -> DataFrame:
    """Range-partition on month plus the clustering keys and sort within partitions.

    Ranging on the keys as well as the month splits a hot month, or a hot
    pickup zone, across many tasks.  A hash of each row's own values comes
    last, so one key combination holding a large share of all rows is spread
    over several tasks too; the hash is deterministic, so a retried map task
    sends every row to the same place.  Each task's rows come out sorted by
    month, then the keys (NULLs first); the hash takes no part in that, since
    Spark would work it out anew for every comparison of two rows.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns])
    order = [F.col(month_col).asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in keys]
    return facts.repartitionByRange(*order, row_hash.asc()).sortWithinPartitions(*order)


def write_clustered(facts: DataFrame, root: str, mode: str = "replace_months",
                    keys: Sequence[str] = CLUSTER_KEYS, clear_months: Sequence[str] = (),
                    finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store facts partitioned by month, each file sorted by the clustering keys.

    ``finish`` runs after the shuffle, inside the writing stage: surrogate ids
    drawn there never decide where a row goes, so a retried task cannot move
    or repeat rows.  It may also turn the rows into facts, with ``keys`` naming
    their columns before that: what it works out is then worked out once, and
    not again for the sample that sets the ranges.
    """
    clustered = cluster_by_month(facts, keys)
    if finish is not None:
        clustered = finish(clustered)
    clear = [{"ingestion_month": m} for m in clear_months]
    with one_partition_at_a_time(facts.sparkSession):
        write_partitions(clustered, root, ["ingestion_month"], mode, clear)

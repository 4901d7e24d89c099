"""Session settings the jobs rely on, and where jobs keep scratch tables.

Every job runs in a UTC session: raw clocks are wall-clock values without a
zone, and reading them as UTC keeps them unchanged.  Scratch tables (cut
lineage, streaming progress, fresh output locations) live under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

#: Rows with more columns than this are worked on operator by operator.
WHOLE_STAGE_COLUMNS = 18

#: Partitions of a table that one task fills side by side; only the rows of further ones are sorted first.
OPEN_PARTITIONS = 24


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session time zone UTC (all date keys and months depend on it).

    Whole trips are also kept out of whole-stage code generation: the one
    method it makes for their columns is too long for the JVM to compile, and
    interpreting it takes several times as long as the reading and writing.
    Tables partitioned by month are written without sorting a task's rows,
    which would hold all of them in memory.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.codegen.maxFields", WHOLE_STAGE_COLUMNS)
    spark.conf.set(OPEN_WRITERS, OPEN_PARTITIONS)
    return spark


@contextmanager
def _setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def one_partition_at_a_time(spark: SparkSession) -> AbstractContextManager[None]:
    """Write rows that are sorted by partition in exactly that order, however many partitions a task has."""
    return _setting(spark, OPEN_WRITERS, 0)


def plain_clocks(spark: SparkSession) -> AbstractContextManager[None]:
    """Store clocks as 64-bit microseconds in what is written, or in the streams started, meanwhile.

    Spark's default, a 12-byte form, takes almost half the time of writing a trip,
    and a scan cannot skip rows by it.  What the session's user writes keeps
    the user's own setting.
    """
    return _setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as set on the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/tripmart-{label}-{uuid.uuid4().hex[:12]}"

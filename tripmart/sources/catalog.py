"""Tables by catalog name: read, create, insert and replace months without knowing any path.

The rest of the library passes a table as a target, which is a path or a
:class:`TableName`; the sinks and scans treat both alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class TableName(str):
    """A catalog table, as ``namespace.table``; everything else that names a table is a path."""


def read_named(spark: SparkSession, name: TableName) -> DataFrame | None:
    """The named table, or ``None`` while the catalog has none of that name."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def insert(df: DataFrame, name: TableName, replace: str | None = None) -> None:
    """Add rows to a stored table; ``replace`` first removes ``"all"`` rows or the ``"partitions"`` that ``df`` has."""
    spark = df.sparkSession
    in_table_order = df.select(*[F.col(f"`{c}`") for c in spark.table(name).columns])
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic" if replace == "partitions" else "static")
    try:
        in_table_order.write.insertInto(name, overwrite=replace is not None)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def clear_named_partitions(spark: SparkSession, name: TableName, partitions: Sequence[dict[str, str]]) -> None:
    """Leave each listed partition of a stored table without rows."""
    for values in partitions:
        columns = [f for f in spark.table(name).schema.fields if f.name not in values]
        nothing = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
        keys = ", ".join(f"`{column}` = '{value}'" for column, value in values.items())
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({keys}) SELECT * FROM {{nothing}}", nothing=nothing)


def create(df: DataFrame, name: TableName, partition_cols: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Create the table from ``df``; its namespace is created where it is missing."""
    df.sparkSession.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    df.write.format("parquet").partitionBy(*partition_cols).mode(mode).saveAsTable(name)

"""Continuous loads: raw files to bronze, bronze to facts, hourly pickup counts per zone.

Streams read a folder (or glob) where files arrive.  Progress lives in the
query's checkpoint folder and the Parquet file sink records committed files
in its own log, so a query stopped at any point (even inside a batch) and
started again with the same checkpoint writes every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tripmart.operators.conform import conform_schema, filter_event_month
from tripmart.operators.facts import fact_trips
from tripmart.session import plain_clocks, use_utc
from tripmart.sources.contracts import BRONZE, FACT_COLUMN_NAMES
from tripmart.sources.tables import try_scan_table


#: Parts of the hourly counts' state.  Every batch writes files for each of them, however few rows changed.
STATE_PARTITIONS = 12


class BatchTableStored(ValueError):
    """A stream was pointed at a folder that a batch load wrote."""


def check_stream_target(spark: SparkSession, path: str) -> None:
    """Refuse a folder holding rows that no stream wrote.

    Readers of a streamed folder see only the files in the stream's own log,
    so rows stored there before would vanish from every later read.
    """
    if try_scan_table(spark, path) is None:
        return
    try:
        spark.read.schema("value string").text(f"{path}/_spark_metadata")
    except AnalysisException:
        raise BatchTableStored(f"{path} holds a batch table; give the stream a folder of its own") from None


def read_arriving_files(spark: SparkSession, source: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``source``, read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def bronze_rows(raw_stream: DataFrame) -> DataFrame:
    """Conformed, in-month raw rows stamped with the clock of the batch that writes them."""
    kept = filter_event_month(conform_schema(raw_stream))
    stamped = kept.withColumn("ingestion_timestamp", F.date_trunc("second", F.current_timestamp()))
    return stamped.select(*BRONZE.names)


def start_bronze_ingest(spark: SparkSession, source: str, schema: StructType, bronze_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append bronze rows of arriving raw files to ``bronze_path``, partitioned by month.

    In a warehouse, ``bronze_path`` is its ``bronze_stream`` folder;
    ``Warehouse.read_all_bronze`` reads it together with the batch table.
    """
    use_utc(spark)
    check_stream_target(spark, bronze_path)
    rows = bronze_rows(read_arriving_files(spark, source, schema, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("ingestion_month")
              .option("path", bronze_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with plain_clocks(spark):
        return writer.start()


def fact_rows(bronze_stream: DataFrame) -> DataFrame:
    """Valid fact rows, each with a fresh random ``trip_id``."""
    return fact_trips(bronze_stream).select(*FACT_COLUMN_NAMES)


def start_fact_load(spark: SparkSession, bronze_source: str, bronze_schema: StructType, facts_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append facts of arriving bronze files to ``facts_path``, partitioned by month."""
    use_utc(spark)
    check_stream_target(spark, facts_path)
    facts = fact_rows(read_arriving_files(spark, bronze_source, bronze_schema, max_files_per_trigger))
    writer = (facts.writeStream.format("parquet").outputMode("append")
              .partitionBy("ingestion_month")
              .option("path", facts_path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    with plain_clocks(spark):
        return writer.start()  # the query keeps the settings it was started with


def hourly_zone_counts(raw_stream: DataFrame) -> DataFrame:
    """Running pickups and revenue per one-hour event-time window and pickup zone.

    No watermark drops late rows: window state is kept in the checkpoint so a
    row arriving after later hours still updates its own hour.  State grows
    with hours times zones, not with trips.
    """
    kept = filter_event_month(conform_schema(raw_stream))
    return (kept.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("pickups"), F.sum("total_amount").alias("revenue"))
            .select(F.col("w.start").alias("window_start"), "PULocationID", "pickups", "revenue"))


def start_hourly_zone_counts(spark: SparkSession, source: str, schema: StructType, out_path: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Emit updated window counts each batch into ``out_path/batch_id=N`` (idempotent on replay).

    The state is kept in at most ``state_partitions`` parts, fixed by the first
    start.  It holds hours times zones, so more trips need no more parts; many
    years of hours may.
    """
    use_utc(spark)
    counts = hourly_zone_counts(read_arriving_files(spark, source, schema, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), state_partitions))
    try:
        return writer.start()  # the query keeps the settings it was started with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def latest_window_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Final counts: for every window and zone, the values of the last batch that updated it."""
    updates = spark.read.parquet(out_path)
    latest = F.max_by(F.struct("pickups", "revenue"), "batch_id")
    return (updates.groupBy("window_start", "PULocationID").agg(latest.alias("v"))
            .select("window_start", "PULocationID", F.col("v.pickups").alias("pickups"),
                    F.col("v.revenue").cast("double").alias("revenue")))


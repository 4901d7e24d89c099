"""Keep bronze current from a stream of monthly files that may be sent again.

Every row of the stream names its monthly file and the number of its delivery.
The stream stores conformed rows aside, in folders by batch, month and
delivery; a batch that is repeated after a stop replaces its own folder.
:func:`publish_deliveries` then replaces, in bronze, the months of which
something new has arrived by the rows of their last delivery.  A stop between
the two, or inside either, is mended by running both again.

Repeats within a delivery are trips of their own and stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.conform import conform_layouts, filter_event_month, with_file_month
from tripmart.session import plain_clocks, use_utc
from tripmart.sources import contracts, sinks
from tripmart.sources.tables import try_scan_table
from tripmart.sources.warehouse import Warehouse


def start_delivery_staging(spark: SparkSession, raw_streams: Sequence[DataFrame], staging: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store arriving rows under ``staging``, one stream for each file layout.

    The streams carry ``source_file`` and ``delivery``, a number that is higher
    for each later delivery of a file.  Rows of a file without a month in its
    name are left out.  Strays are kept here, since a file that holds nothing
    else must still empty its month.
    """
    use_utc(spark)
    rows = with_file_month(conform_layouts(raw_streams, carry=("source_file", "delivery")), "file_month")
    stamped = (rows.where(F.col("file_month").isNotNull())
               .withColumn("ingestion_timestamp", F.date_trunc("second", F.current_timestamp())))

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").partitionBy("file_month", "delivery")
         .parquet(f"{staging}/rows/batch_id={batch_id}"))

    writer = stamped.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with plain_clocks(spark):
        return writer.start()


def publish_deliveries(spark: SparkSession, warehouse: Warehouse, staging: str) -> list[str]:
    """Replace the bronze months with newly arrived rows; returns these months.

    A month gets all rows of its highest delivery that were picked up in it,
    and is emptied if there are none.  Late rows of an earlier delivery change
    nothing.  While a delivery is still arriving, its month holds the rows that
    have come so far; the next call adds the others.
    """
    use_utc(spark)
    staged = try_scan_table(spark, f"{staging}/rows")
    if staged is None:
        return []
    # A largest pair is found by sorting, so the trips are first brought down to one row per delivery.
    arrived = staged.groupBy("file_month", "delivery").agg(F.max("batch_id").alias("batch_id"))
    last = arrived.groupBy("file_month").agg(F.max(F.struct("delivery", "batch_id")).alias("last"))
    last = last.select("file_month", "last.*")
    published = try_scan_table(spark, f"{staging}/published")
    if published is not None:
        last = last.join(published, last.columns, "left_anti")
    due = last.collect()
    if not due:
        return []
    # Both parts of this name are folders, so other months and deliveries are not read.
    current = F.concat_ws("/", "file_month", "delivery").isin([f"{r.file_month}/{r.delivery}" for r in due])
    rows = filter_event_month(staged.where(current), F.col("file_month")).select(*contracts.BRONZE.names)
    filled = {r[0] for r in rows.select("ingestion_month").distinct().collect()}
    months = sorted(r.file_month for r in due)
    cleared = [m for m in months if m not in filled]
    bronze = contracts.enforce_contract(rows, contracts.BRONZE)
    sinks.write_month_table(bronze, warehouse.bronze_table, clear_months=cleared)
    if warehouse.bronze_files is not None:
        sinks.write_month_files(bronze, warehouse.bronze_files, clear_months=cleared)
    spark.createDataFrame(due, last.schema).coalesce(1).write.mode("append").parquet(f"{staging}/published")
    return months

"""Load requests: resolve each request's month window and write mode, or say why it is rejected.

Bodies are parsed with Spark's variant type, which tells a JSON string from
any other JSON value; NULL, blank, broken or non-object bodies count as ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.months import DEFAULT_LAG_MONTHS, MONTH_PATTERN, lagged_month_col, months_between_inclusive
from tripmart.sources.sinks import WRITE_MODES, store_aside

DEFAULT_MODE = "replace_months"


def _field(body: Column, key: str) -> tuple[Column, Column]:
    """``(text, is_string)`` of ``body[key]``: the string itself, or the JSON text of another value."""
    value = F.try_variant_get(body, f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    is_string = kind == "STRING"
    text = F.when(is_string, F.try_variant_get(body, f"$.{key}", "string")).otherwise(F.to_json(value))
    return F.when(value.isNotNull(), text), F.when(value.isNotNull(), is_string)


def validate_run_requests(requests: DataFrame, lag: int = DEFAULT_LAG_MONTHS) -> DataFrame:
    """One row per request: resolved window and mode, month count when valid, else the reason."""
    parsed = F.try_parse_json(F.col("body"))
    # The parser stops at the end of the first value; text after it breaks one of these.
    whole = (F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull())
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT") & whole, F.lit(False))
    body = F.when(is_object, parsed)
    default_month = lagged_month_col(F.col("received_at"), lag)
    start, start_str = _field(body, "start_date")
    end, end_str = _field(body, "end_date")
    mode, _ = _field(body, "write_mode")
    df = requests.select(
        "request_id",
        F.coalesce(start, default_month).alias("start_month"),
        F.coalesce(start_str, F.lit(True)).alias("start_is_text"),
        F.coalesce(end, default_month).alias("end_month"),
        F.coalesce(end_str, F.lit(True)).alias("end_is_text"),
        F.coalesce(mode, F.lit(DEFAULT_MODE)).alias("write_mode"),
    )

    def good(month: str, is_text: str) -> Column:
        return F.col(is_text) & F.coalesce(F.col(month).rlike(MONTH_PATTERN), F.lit(False))

    reason = (F.when(~good("start_month", "start_is_text"), "bad_start")
              .when(~good("end_month", "end_is_text"), "bad_end")
              .when(F.col("start_month") > F.col("end_month"), "reversed")
              .when(~F.col("write_mode").isin(*WRITE_MODES), "bad_mode"))
    df = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return df.select("request_id", "start_month", "end_month", "write_mode",
                     F.when(valid, months_between_inclusive(F.col("start_month"), F.col("end_month")))
                     .alias("months"),
                     valid.alias("valid"), "reason")


#: A request repeating the one before it within this time is a retry.
RETRY_GAP = "interval 60 seconds"


def request_retries(requests: DataFrame) -> DataFrame:
    """Requests with the same body as the request just before them, at most a minute earlier.

    ``run_request_id`` is the request that the chain of retries began with.
    Requests are stored in ranges of ``(received_at, request_id)`` and each
    range is searched on its own.  What crosses a border is carried over: the
    last request of the earlier ranges, and the last one that is no retry.
    """
    order = ["received_at", "request_id"]
    in_ranges = (requests.select("request_id", "received_at", "body").repartitionByRange(*order)
                 .withColumn("range", F.spark_partition_id()))
    rows = store_aside(in_ranges, "requests")
    in_range = Window.partitionBy("range").orderBy(*order)
    # One row per range; their number follows the partitions, not the requests.
    ranges_before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    request = F.struct("received_at", "request_id", "body")
    borders = rows.groupBy("range").agg(F.max_by(request, F.struct(*order)).alias("last"))
    borders = borders.select("range", F.last("last").over(ranges_before).alias("carried"))
    previous = F.coalesce(F.lag(request).over(in_range), F.col("carried"))
    linked = rows.join(borders, "range").withColumn("previous", previous)
    repeats = (F.col("body").eqNullSafe(F.col("previous.body"))
               & (F.col("received_at") <= F.col("previous.received_at") + F.expr(RETRY_GAP)))
    marked = (linked.withColumn("retry", F.coalesce(F.col("previous").isNotNull() & repeats, F.lit(False)))
              .withColumn("original", F.when(~F.col("retry"), F.struct(*order))))
    originals = marked.groupBy("range").agg(F.max("original").alias("last"))
    originals = originals.select("range", F.last("last", ignorenulls=True).over(ranges_before).alias("carried_original"))
    run = F.coalesce(F.last("original", ignorenulls=True).over(in_range), F.col("carried_original"))
    return (marked.join(originals, "range").withColumn("run", run).where("retry")
            .select("request_id", "received_at", F.col("previous.request_id").alias("previous_request_id"),
                    F.col("run.request_id").alias("run_request_id")))

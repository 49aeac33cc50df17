"""Jobs over the order topic's raw messages (``order_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM
from ..operators import metrics, reports, sequence
from ..session import new_work_dir, shared_dir
from ..sources import messages, tables

FEED_ORDER = ["broker_ts", "feed_offset"]

# Non-blank: some character other than ASCII white space (space, tab, LF,
# CR, FF, VT) or a Unicode space separator.
DROP_BLANK_MESSAGES_SQL = r"""
SELECT feed_offset, value FROM order_feed
WHERE value IS NOT NULL AND regexp_matches(value, '[^ \t\n\r\f\x0B\p{Zs}]')
"""


def drop_blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages without null, empty and white-space-only values."""
    feed = tables.order_feed(spark, data_dir)
    return messages.drop_blank(feed).select("feed_offset", "value")


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = messages.drop_blank(tables.order_feed(spark, data_dir))
    return messages.decode_orders(feed, "value", keep=("feed_offset", "feed_partition", "broker_ts"))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank message decoded into typed fields, with a ``decoded`` flag."""
    return decoded_feed(spark, data_dir).select(
        "feed_offset", "decoded", "order_id", "user_name", "gender", "goods_type", "brand",
        "event_ms", "num", "total_price")


def valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders of the topic with the metric columns added."""
    return messages.metric_columns(messages.valid_orders(decoded_feed(spark, data_dir)))


def valid_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that decode to a complete order; the rest are skipped."""
    return valid_feed(spark, data_dir).select("feed_offset", "event_ms", "num", "total_price")


def feed_ingest_validated_orders(spark: SparkSession, data_dir: str,
                                 out_path: str | None = None) -> DataFrame:
    """Land the topic as typed orders and quarantine invalid messages.

    One pass decodes every non-blank message and writes a single table
    partitioned by ``outcome``: ``valid`` rows hold the typed order,
    ``quarantine`` rows the offset and raw text. Returns the valid orders
    (a partition-pruned read of the written table).
    """
    out = out_path or new_work_dir(spark, "feed-ingest")
    feed = messages.drop_blank(tables.order_feed(spark, data_dir))
    dec = messages.decode_orders(feed, "value", keep=("feed_offset", "value"))
    ok = messages.is_valid()
    landed = dec.select(
        "feed_offset", F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(~ok, F.col("value")).alias("raw_value"),
        *[F.when(ok, F.col(c)).alias(c) for c in (
            "order_id", "user_name", "gender", "goods", "goods_type", "brand", "order_time",
            "event_ms", "price", "num", "total_price", "status", "address", "phone")])
    landed.write.mode("overwrite").partitionBy("outcome").parquet(out)
    valid = spark.read.schema(landed.schema).parquet(out).where(F.col("outcome") == "valid")
    return valid.select("feed_offset", "order_id", "user_name", "gender", "goods", "goods_type",
                        "brand", "order_time", "event_ms",
                        clock.to_timestamp_ms("event_ms").alias("event_time"), "price", "num",
                        "total_price", "status", "address", "phone")


def feed_brand_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand panel end to end: decode, window per minute, fold windows into
    totals, report units, revenue and revenue in ten-thousands."""
    windows = metrics.window_metrics(valid_feed(spark, data_dir), "brand", "1 minute")
    totals = windows.groupBy("brand").agg(F.sum("units").cast("bigint").alias("units"),
                                          F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return reports.with_ten_thousands(totals).select("brand", "units", "amount", "amount_10k")


def feed_arrival_window_sums(spark: SparkSession, data_dir: str,
                             size: str = "5 seconds") -> DataFrame:
    """Units and revenue per dimension key in five-second windows of broker time."""
    size_ms = clock.duration_ms(size)
    v = valid_feed(spark, data_dir).withColumn("_arr_ms", F.unix_millis("broker_ts"))
    rows = metrics.project_dimensions(v, keep=("num", "amount", "_arr_ms"))
    start = clock.floor_to("_arr_ms", size_ms).alias("_start")
    agg = rows.groupBy("dimension", "key", start).agg(
        F.sum("num").cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return agg.select("dimension", "key", clock.to_timestamp_ms("_start").alias("window_start"),
                      clock.to_timestamp_ms(F.col("_start") + F.lit(size_ms)).alias("window_end"),
                      "units", "amount")


def feed_late_flags(valid: DataFrame, size: str = "1 minute", delay: str = "3 seconds",
                    **kw) -> DataFrame:
    """Flag valid topic orders a windowed stream would drop as late.

    Arrival order is (broker time, offset); a row is late when its window
    ends at or before the largest event time of earlier valid orders minus
    the delay.
    """
    size_ms, delay_ms = clock.duration_ms(size), clock.duration_ms(delay)
    return sequence.late_flags(
        valid, FEED_ORDER, F.unix_micros("broker_ts"),
        clock.window_end_ms("event_ms", size_ms), delay_ms, **kw)


def late_row_audit_by_minute(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Per one-minute window: valid topic orders and units discarded as late.

    The topic is decoded once and the four columns the scan needs are
    checkpointed to the shared folder; the ordered scan then reads them
    several times without decoding JSON again.
    """
    shared_dir(spark)
    valid = valid_feed(spark, data_dir).select("broker_ts", "feed_offset", "event_ms", "num") \
        .checkpoint()
    flagged = feed_late_flags(valid, **kw)
    late = flagged.where("is_late")
    agg = late.groupBy(clock.window_start_ms("event_ms", "1 minute").alias("_start")).agg(
        F.count(F.lit(1)).alias("late_orders"), F.sum("num").cast("bigint").alias("late_units"))
    return agg.select(clock.to_timestamp_ms("_start").alias("window_start"),
                      "late_orders", "late_units")


def feed_late_order_repair(spark: SparkSession, data_dir: str, out_path: str | None = None, **kw) -> DataFrame:
    """Totals per dimension key with the orders that the stream discarded as late, and how much those add.

    ``units`` and ``amount`` count every valid order; without ``late_units`` and ``late_amount``
    they are what the stream stored. They are written as absolute totals, so a second repair
    changes nothing. The user dimension holds high-value orders only and has no units.
    """
    out = out_path or new_work_dir(spark, "late-repair")
    valid = valid_feed(spark, data_dir).select(
        *FEED_ORDER, "event_ms", "num", "amount", "high_value", "gender", "goods_type", "brand", "user_name")
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    flagged = feed_late_flags(spark.read.parquet(f"{out}/valid"), **kw)
    rows = metrics.project_dimensions(flagged, keep=("num", "amount", "high_value", "is_late"))
    units = F.when(F.col("dimension") != "user", F.col("num"))
    late = F.col("is_late")
    (rows.where((F.col("dimension") != "user") | F.col("high_value")).groupBy("dimension", "key")
     .agg(F.count_if(late).alias("late_orders"),
          F.sum(F.when(late, units).otherwise(units * 0)).cast("bigint").alias("late_units"),
          F.sum(F.when(late, F.col("amount")).otherwise(0)).cast(MONEY_SUM).alias("late_amount"),
          F.sum(units).cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
     .write.mode("overwrite").parquet(f"{out}/totals"))
    return spark.read.parquet(f"{out}/totals")

"""Spark-native streaming operators and the live pipeline.

These use Structured Streaming's own event-time machinery: a watermark
(``withWatermark``) and windowed aggregation in append mode, where each
window is emitted once after the watermark passes its end. Spark advances
the watermark between micro-batches, so a late order in the batch right
after the watermark moved still counts; the exact per-order rule is
:class:`shopflow.streaming.windows.EventTimeWindows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import MONEY_SUM
from .results import StoreFeed


def with_event_time(df: DataFrame, delay: str = "3 seconds", ms_col: str = "event_ms",
                    out: str = "event_time") -> DataFrame:
    """Stamp ``event_time`` from epoch ms and allow ``delay`` of disorder."""
    return df.withColumn(out, F.timestamp_millis(F.col(ms_col))).withWatermark(out, delay)


def stream_window_metrics(df: DataFrame, key: str | None, size: str = "1 minute",
                          offset: str = "0 seconds", delay: str = "3 seconds") -> DataFrame:
    """Units and amount per key and tumbling event-time window, in append mode.

    ``df`` carries ``event_ms``, ``num`` and ``amount``. Write the result
    with ``outputMode("append")``: each window appears once, when closed.
    """
    stamped = with_event_time(df, delay)
    keys = [] if key is None else [F.col(key)]
    agg = stamped.groupBy(F.window("event_time", size, startTime=offset).alias("w"), *keys).agg(
        F.sum("num").cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return agg.select(*([] if key is None else [key]),
                      F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "units", "amount")


def arrival_window_sums(df: DataFrame, key: str | None, size: str = "5 seconds",
                        arrival_col: str | None = None) -> DataFrame:
    """Units and amount per key in tumbling windows of arrival (processing) time.

    Without ``arrival_col`` each row is stamped with the micro-batch's
    current time; pass a stored arrival column (broker time, landing time)
    for a replayable result.
    """
    if arrival_col is None:
        df = df.withColumn("arrival_time", F.current_timestamp())
        arrival_col = "arrival_time"
    keys = [] if key is None else [F.col(key)]
    agg = df.groupBy(F.window(arrival_col, size).alias("w"), *keys).agg(
        F.sum("num").cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return agg.select(*([] if key is None else [key]),
                      F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "units", "amount")


def write_console(df: DataFrame, checkpoint: str, num_rows: int = 2**31 - 1) -> StreamingQuery:
    """Print every row of each emitted result to the console (for watching a running job)."""
    return (df.writeStream.format("console").option("truncate", "false")
            .option("numRows", num_rows).option("checkpointLocation", checkpoint).start())


def start_pipeline(orders: DataFrame, root: str, every: str = "5 seconds",
                   order: list[str] | None = None, position_col: str = "broker_ts") -> StreamingQuery:
    """Start the live dashboard: one resumable query that keeps the result store current.

    ``orders`` is a stream of valid decoded orders (for example
    ``read_kafka`` -> ``drop_blank`` -> ``decode_orders`` -> ``valid_orders``
    -> ``metric_columns``). Every ``every`` the windows that have closed are added to the
    store in ``<root>/result_store`` (see :class:`shopflow.streaming.results.StoreFeed`),
    from which the dashboard's read queries take ``root`` at any moment. Restarting with
    the same ``root`` resumes where the query stopped.
    """
    feed = StoreFeed(orders.sparkSession, root, order or ["broker_ts", "feed_offset"], lambda: F.unix_micros(position_col))
    return (orders.writeStream.foreachBatch(feed).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(processingTime=every).start())

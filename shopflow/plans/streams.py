"""Streaming jobs, run over the stored tables replayed as streams.

Each job is a Structured Streaming query with a checkpoint and per-batch
tables under a fresh folder in the shared checkpoint folder
(``spark.checkpoint.dir``). Bounded replays run until the input is used up,
then close the remaining windows as an end-of-input event would, and
return the final result table. A live deployment passes its own ``root``
(to resume after a stop) and a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM
from ..operators import metrics, sequence
from ..operators.metrics import counted
from ..schema import FEED_SCHEMA, LANDED_ORDER_SCHEMA
from ..session import new_work_dir
from ..sources import files, messages, tables
from ..streaming import state
from ..streaming.blocks import CountBlocks
from ..streaming.log import KeyedLog
from ..streaming.running import RunningValues
from ..streaming.results import StoreFeed, dimension_rows
from ..streaming.sources import table_stream
from ..streaming.windows import (TOTAL_CASTS, UNITS_AMOUNT, AccumulatedTotals, AppendWindows,
                                 EventTimeWindows, run_available, window_columns)

FEED_ORDER = ["broker_ts", "feed_offset"]
ARRIVAL_ORDER = ["arrival_ts"]


def _feed_position():
    return F.unix_micros("broker_ts")


def _arrival_position():
    return F.unix_micros("arrival_ts")


def valid_feed_stream(spark: SparkSession, data_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The order topic as a stream of valid, decoded orders (blanks and
    invalid messages skipped, never fatal)."""
    raw = table_stream(spark, tables.table_path(data_dir, tables.FEED), FEED_SCHEMA,
                       max_files_per_trigger)
    dec = messages.decode_orders(messages.drop_blank(raw), "value",
                                 keep=("feed_offset", "feed_partition", "broker_ts"))
    return messages.metric_columns(messages.valid_orders(dec))


def order_stream(spark: SparkSession, data_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed orders replayed as a stream."""
    return table_stream(spark, tables.table_path(data_dir, tables.ORDERS), LANDED_ORDER_SCHEMA,
                        max_files_per_trigger)


def feed_stream_dashboard_totals(spark: SparkSession, data_dir: str, root: str | None = None,
                                 processing_time: str | None = "5 seconds",
                                 files_per_trigger: int | None = None, most_batches: int | None = None, **kw) -> DataFrame:
    """Stream the topic into cumulative (dimension, key) totals of closed
    one-minute windows, with a 3 s disorder allowance shared by all dimensions.

    ``most_batches`` stops after so many batches, though input is left; a run with the same
    ``root`` resumes.
    """
    root = root or new_work_dir(spark, "feed-dashboard")
    totals = AccumulatedTotals(root, ["dimension", "key"], ["units", "amount"], casts=TOTAL_CASTS)
    handler = EventTimeWindows(root, ["dimension", "key"], "1 minute", "3 seconds", FEED_ORDER,
                               _feed_position, UNITS_AMOUNT, totals,
                               explode=dimension_rows, **kw)
    run_available(valid_feed_stream(spark, data_dir, files_per_trigger), handler,
                  f"{root}/checkpoint", processing_time, most_batches)
    handler.finish(spark)
    return totals.read(spark).select("dimension", "key", "units", "amount")


def feed_stream_result_store(spark: SparkSession, data_dir: str, root: str | None = None,
                             processing_time: str | None = "5 seconds",
                             files_per_trigger: int | None = None, **kw) -> DataFrame:
    """Stream the topic into the store that the dashboard reads.

    Each batch adds the windows it closes to the live store in ``<root>/result_store``, once
    however often it is retried; a run with the same ``root`` resumes. The result is the store
    as the end of the input leaves it, with every window closed; it is kept in ``<root>/store``.
    """
    root = root or new_work_dir(spark, "feed-store")
    feed = StoreFeed(spark, root, FEED_ORDER, _feed_position, **kw)
    run_available(valid_feed_stream(spark, data_dir, files_per_trigger), feed, f"{root}/checkpoint", processing_time)
    return feed.ended(spark).read()


def _gender_rows(kept: DataFrame) -> DataFrame:
    return kept.select("gender", "event_ms", "num")


def _slot_of_window(closed: DataFrame) -> DataFrame:
    return closed.withColumn("slot", clock.slot_label("_start"))


def feed_stream_slot_units(spark: SparkSession, data_dir: str, root: str | None = None,
                           files_per_trigger: int | None = None, **kw) -> DataFrame:
    """Stream the topic into cumulative units per gender and ten-minute slot,
    fed by five-minute windows with a 5 s disorder allowance."""
    root = root or new_work_dir(spark, "feed-slots")
    slots = AccumulatedTotals(root, ["slot", "gender"], ["units"], group=_slot_of_window,
                              casts={"units": "bigint"})
    handler = EventTimeWindows(root, ["gender"], "5 minutes", "5 seconds", FEED_ORDER,
                               _feed_position, {"units": "num"}, slots, explode=_gender_rows, **kw)
    run_available(valid_feed_stream(spark, data_dir, files_per_trigger), handler,
                  f"{root}/checkpoint")
    handler.finish(spark)
    return slots.read(spark).select("slot", "gender", "units")


def feed_user_branch_spend(spark: SparkSession, data_dir: str, root: str | None = None,
                           files_per_trigger: int | None = None, **kw) -> DataFrame:
    """The user branch: high-value orders only, windowed per minute with their
    own watermark, folded into spend per user."""
    root = root or new_work_dir(spark, "feed-users")
    spend = AccumulatedTotals(root, ["user_name"], ["amount"], casts={"amount": MONEY_SUM})
    handler = EventTimeWindows(root, ["user_name"], "1 minute", "3 seconds", FEED_ORDER,
                               _feed_position, {"amount": "amount"}, spend, **kw)
    stream = metrics.high_value(valid_feed_stream(spark, data_dir, files_per_trigger),
                                column="total_exact")
    run_available(stream, handler, f"{root}/checkpoint")
    handler.finish(spark)
    return spend.read(spark).select("user_name", "amount")


def stream_minute_windows(spark: SparkSession, data_dir: str, root: str | None = None,
                          show: bool = False, files_per_trigger: int | None = None,
                          **kw) -> DataFrame:
    """Streamed units and revenue per one-minute window, each emitted once
    when it closes (3 s disorder allowance, exact per-order lateness)."""
    root = root or new_work_dir(spark, "minute-windows")
    measures = {"units": "bigint", "amount": "decimal(38,2)"}
    out = AppendWindows(root, [], measures) if not show else ConsoleWindows(root, [], measures)
    handler = EventTimeWindows(root, [], "1 minute", "3 seconds", ARRIVAL_ORDER,
                               _arrival_position, UNITS_AMOUNT, out,
                               tiebreak=sequence.copies_tiebreak, **kw)
    run_available(counted(order_stream(spark, data_dir, files_per_trigger)), handler,
                  f"{root}/checkpoint")
    handler.finish(spark)
    w = out.read(spark)
    return w.select(*window_columns(60_000), F.col("units").cast("bigint"),
                    F.col("amount").cast(MONEY_SUM))


class ConsoleWindows(AppendWindows):
    """Emitter: print each batch's closed windows, then append them."""

    def __call__(self, closed, batch_id, prev_id) -> None:
        super().__call__(closed, batch_id, prev_id)
        printable = closed.select(*window_columns(60_000), "units", "amount").orderBy("window_start")
        n = printable.count()
        print(f"-- batch {batch_id}: {n} closed windows")
        if n:
            printable.show(n, truncate=False)


def console_result_print(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Print each closed one-minute window to the console as it is emitted."""
    return stream_minute_windows(spark, data_dir, show=True, **kw)


def stream_slot_windows(spark: SparkSession, data_dir: str, root: str | None = None,
                        files_per_trigger: int | None = None, **kw) -> DataFrame:
    """Streamed units per gender in five-minute windows (5 s allowance)."""
    root = root or new_work_dir(spark, "slot-windows")
    out = AppendWindows(root, ["gender"], {"units": "bigint"})
    handler = EventTimeWindows(root, ["gender"], "5 minutes", "5 seconds", ARRIVAL_ORDER,
                               _arrival_position, {"units": "num"}, out,
                               tiebreak=sequence.copies_tiebreak, **kw)
    run_available(counted(order_stream(spark, data_dir, files_per_trigger)), handler,
                  f"{root}/checkpoint")
    handler.finish(spark)
    return out.read(spark).select("gender", *window_columns(300_000),
                                  F.col("units").cast("bigint"))


def stream_event_time_rows(spark: SparkSession, data_dir: str, root: str | None = None,
                           delay: str = "3 seconds") -> DataFrame:
    """Streamed orders stamped with event time and a 3 s disorder allowance.

    The allowance (a watermark) only governs later windowed operators; no
    row is dropped here. Rows land in a Parquet sink, exactly once.
    """
    root = root or new_work_dir(spark, "event-time")
    rows = counted(order_stream(spark, data_dir)).select(
        "arrival_ts", clock.to_timestamp_ms("event_ms").alias("event_time"), "num", "amount")
    stamped = rows.withWatermark("event_time", delay)
    q = (stamped.writeStream.format("parquet").option("path", f"{root}/rows")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def micro_batch_release(spark: SparkSession, data_dir: str, root: str | None = None,
                        every: str = "5 seconds") -> DataFrame:
    """Hold streamed orders and release them unchanged every five seconds."""
    root = root or new_work_dir(spark, "release")
    q = (order_stream(spark, data_dir).writeStream.format("parquet")
         .option("path", f"{root}/rows").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(processingTime=every).start())
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{root}/rows")


def stream_running_state(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keyed running totals that never expire, updated after every batch.

    A streaming aggregation in update mode keeps per-key state in the
    checkpoint's state store (so it survives restarts) and emits only the
    keys a batch changed; each batch adds these to the log of the result table.
    """
    root = root or new_work_dir(spark, "running-state")
    dims = {k: v for k, v in metrics.DIMENSION_COLUMNS.items() if k != "default"}
    rows = metrics.project_dimensions(counted(order_stream(spark, data_dir, files_per_trigger)), dims,
                                      keep=("num", "amount"))
    agg = rows.groupBy("dimension", "key").agg(
        F.sum("num").cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.count(F.lit(1)).alias("order_count"))
    log = KeyedLog(root, ["dimension", "key"])
    q = (agg.writeStream.outputMode("update").foreachBatch(log.write)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return log.read(spark, agg.schema)


def count_windows_per_gender_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                    size: int = 100, files_per_trigger: int | None = None,
                                    most_batches: int | None = None, **kw) -> DataFrame:
    """Blocks of 100 consecutive orders per gender from the order stream,
    the unfinished block carried in state between batches.

    ``most_batches`` stops after so many batches, though input is left; a run with the same
    ``root`` resumes.
    """
    root = root or new_work_dir(spark, "count-blocks")
    handler = CountBlocks(root, "gender", size, ARRIVAL_ORDER, _arrival_position,
                          tiebreak=sequence.copies_tiebreak, **kw)
    stream = order_stream(spark, data_dir, files_per_trigger).where(F.col("num").isNotNull()) \
        .withColumn("amount", F.col("total_price").try_cast("decimal(18,2)"))
    # A batch is kept whole, so it carries only what the blocks need.
    stream = stream.select("gender", "arrival_ts", "num", "amount")
    run_available(stream, handler, f"{root}/checkpoint", most_batches=most_batches)
    return handler.read(spark).select("gender", "block_no", "first_arrival", "last_arrival",
                                      "units", "amount")


def _line_order_of_one_file(batch: DataFrame) -> DataFrame:
    return files.line_order(batch)


def replay_export_totals(spark: SparkSession, files_dir: str, root: str | None = None,
                         **kw) -> DataFrame:
    """Replay JSON-lines export files as a stream, one file per micro-batch,
    into cumulative (dimension, key) totals of closed one-minute windows.

    Invalid lines are skipped. Files are taken in modification-time order
    (Spark's file source order), lines in file order; a line is late when
    its window ends at or before the largest earlier event time minus 3 s.
    """
    root = root or new_work_dir(spark, "file-replay")
    stream = files.stream_order_lines(spark, files_dir, files_per_trigger=1)
    dec = messages.decode_orders(stream, "value", keep=("block_start",))
    # A batch is kept and sorted whole, so it carries only what the totals need.
    dimensions = [c for c in metrics.DIMENSION_COLUMNS.values() if c]
    valid = messages.metric_columns(messages.valid_orders(dec)).select("block_start", "event_ms", "num", "amount", "high_value", *dimensions)
    totals = AccumulatedTotals(root, ["dimension", "key"], ["units", "amount"], casts=TOTAL_CASTS)
    handler = EventTimeWindows(root, ["dimension", "key"], "1 minute", "3 seconds",
                               ["block_start", "line_seq"], lambda: F.col("block_start"),
                               UNITS_AMOUNT, totals, explode=dimension_rows,
                               prepare=_line_order_of_one_file, **kw)
    run_available(valid, handler, f"{root}/checkpoint")
    handler.finish(spark)
    return totals.read(spark).select("dimension", "key", "units", "amount")


def running_gender_sums_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                               files_per_trigger: int | None = None, **kw) -> DataFrame:
    """Running units and revenue per gender on the order stream, one updated
    pair per order, with each gender's totals carried between batches."""
    root = root or new_work_dir(spark, "running-gender")
    handler = RunningValues(root, "gender", {"running_units": "num", "running_amount": "amount"},
                            ARRIVAL_ORDER, _arrival_position, tiebreak=sequence.copies_tiebreak,
                            **kw)
    run_available(counted(order_stream(spark, data_dir, files_per_trigger)), handler,
                  f"{root}/checkpoint")
    if state.last_batch(spark, root, "totals") < 0:
        return spark.createDataFrame([], "arrival_ts timestamp, gender string, "
                                         "running_units bigint, running_amount decimal(28,2)")
    return handler.read(spark).select("arrival_ts", "gender",
                                      F.col("running_units").cast("bigint"),
                                      F.col("running_amount").cast(MONEY_SUM))

"""Jobs over order export files (``order_lines``) and JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, money_text
from ..operators import metrics, sequence
from ..session import new_work_dir, shared_dir
from ..sources import files, kafka, messages, tables


def strict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line decoded; any invalid line fails the job that reads it."""
    return messages.read_lines_strict(tables.order_lines(spark, data_dir))


def order_file_strict_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines as typed orders; one invalid line fails the whole read."""
    return strict_lines(spark, data_dir).select(
        "file_name", "line_no", "order_id", "user_name", "gender", "brand", "event_ms", "num",
        "total_price")


def file_dimension_totals(lines: DataFrame) -> DataFrame:
    """Cumulative (dimension, key) totals of decoded export lines."""
    return metrics.dimension_totals(messages.metric_columns(lines))


def file_batch_dashboard_totals(spark: SparkSession, data_dir: str,
                                out_path: str | None = None) -> DataFrame:
    """Strictly read the export files and write per-dimension totals.

    The strict check runs inside the writing job, so an invalid line fails
    the job before the output is committed: nothing is written.
    """
    out = out_path or new_work_dir(spark, "file-totals")
    file_dimension_totals(strict_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def file_positions(lines: DataFrame) -> DataFrame:
    """Add ``_line_pos``, a long that orders lines by file name, then line number.

    File names are ranked in byte order over the distinct names (one per
    export file, so a small table) and joined back; the rank fills the high
    bits and the line number the low 32 bits.
    """
    names = lines.select("file_name").distinct()
    ranked = names.withColumn("_file_rank", F.dense_rank().over(Window.orderBy("file_name")))
    with_rank = lines.join(ranked, "file_name")
    return with_rank.withColumn(
        "_line_pos", F.col("_file_rank").cast("long") * F.lit(1 << 32) + F.col("line_no").cast("long"))


def file_batch_slot_units_by_count(spark: SparkSession, data_dir: str, size: int = 100,
                                   **kw) -> DataFrame:
    """Units per gender and slot of order-time text, from complete blocks of
    ``size`` consecutive orders per gender in line order only."""
    lines = tables.order_lines(spark, data_dir)
    dec = messages.decode_orders(lines, "line", keep=("file_name", "line_no"))
    checked = dec.where(F.when(F.col("decoded") & F.col("num").isNotNull(), F.lit(True))
                        .otherwise(F.raise_error(F.lit("export line is not an order with num"))))
    shared_dir(spark)
    # Stored, so that the ordered scan does not decode the lines again.
    stored = checked.select("file_name", "line_no", "gender", "num", "order_time").checkpoint()
    return slot_units_by_count(file_positions(stored), "_line_pos", ["_line_pos"], size, **kw)


def slot_units_by_count(df: DataFrame, position: str, order: list[str], size: int = 100,
                        **kw) -> DataFrame:
    """Slot units from complete count blocks per gender (order-time text slots).

    A block is complete when the gender has at least ``block_no * size``
    rows, so the filter needs only each gender's row count: a one-row-per-
    gender aggregate with partial sums. The ordered scan runs once, and carries
    the short slot label in place of the text it is read from.
    """
    labelled = df.withColumn("slot", clock.order_time_slot("order_time"))
    blocks = sequence.count_blocks(labelled, "gender", order, F.col(position), size, **kw)
    per_gender = df.groupBy(F.col("gender").alias("_g")).agg(
        F.count(F.lit(1)).alias("_rows"))
    full = (F.col("block_no") * F.lit(size)) <= F.col("_rows")
    kept = blocks.join(per_gender, blocks["gender"].eqNullSafe(F.col("_g")), "inner") \
        .where(full)
    return (kept.where(F.col("slot").isNotNull())
            .groupBy("slot", "gender")
            .agg(F.sum("num").cast("bigint").alias("units")))


def file_running_store_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final stored values of the replayed running totals, as store text.

    Each running value replaces the previous one, so the stored value after
    the last line is the total over all lines: ``running_totals`` as
    ``'<units>,<amount>'``, and per gender the order count and the amount.
    """
    shared_dir(spark)
    # A few rows, stored so that the lines are read and decoded once.
    by_gender = strict_lines(spark, data_dir).groupBy("gender").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("num").cast("bigint").alias("units"),
        F.sum("total_price").cast(MONEY_SUM).alias("amount")).checkpoint()
    units, amount = F.coalesce(F.sum("units"), F.lit(0)).cast("string"), F.coalesce(F.sum("amount"), F.lit(0))
    running = by_gender.agg(F.concat_ws(",", units, money_text(amount)).alias("value")).select(
        F.lit("running_totals").alias("store_key"), F.lit(None).cast("string").alias("field"), "value")
    texts = {"gender_order_count": F.col("order_count").cast("string"), "gender_amount": money_text("amount")}
    return running.unionByName(by_gender.select(F.inline(F.array(*[
        F.struct(F.lit(key).alias("store_key"), F.col("gender").alias("field"), text.alias("value"))
        for key, text in texts.items()]))))


def encode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed orders as wire JSON messages, with their arrival time."""
    o = tables.shop_orders(spark, data_dir)
    return o.select("arrival_ts", messages.encode_orders(o).alias("value"))


def orders_publish_to_topic(spark: SparkSession, data_dir: str, servers: str | None = None,
                            topic: str | None = None) -> DataFrame:
    """Unkeyed JSON messages of every landed order, as handed to the topic writer.

    With ``servers`` and ``topic`` given, the messages are also published.
    """
    o = tables.shop_orders(spark, data_dir)
    msgs = kafka.to_topic_messages(o.select(messages.encode_orders(o).alias("value")))
    if servers and topic:
        kafka.write_kafka(msgs, servers, topic)
    return msgs


def orders_export_json_lines(spark: SparkSession, data_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Write landed orders as a folder of JSON lines (replacing it) and read it back."""
    out = out_path or new_work_dir(spark, "orders-export")
    files.write_order_lines(tables.shop_orders(spark, data_dir), out)
    return spark.read.text(out)

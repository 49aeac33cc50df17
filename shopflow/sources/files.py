"""JSON-lines order export files: write, read back and replay as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .messages import decode_orders, encode_orders, valid_orders


def write_order_lines(orders: DataFrame, path: str) -> None:
    """Write landed orders as UTF-8 JSON lines, replacing earlier content.

    One line per row, copies included; ``arrival_ts`` is not written.
    """
    orders.select(encode_orders(orders).alias("value")).write.mode("overwrite").text(path)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of export files with their file path: ``file_name``, ``value``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as typed orders; any line that is not a valid order
    fails the job."""
    return valid_orders(decode_orders(read_order_lines(spark, path), "value", keep=("file_name",)),
                        on_error="fail")


def stream_order_lines(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Replay export files as a stream, at most ``files_per_trigger`` per batch.

    Spark's file source takes files in modification-time order. Each row
    carries ``file_name`` and ``block_start`` (the byte offset of the split
    it was read from), so a batch can restore line order with
    :func:`line_order`.
    """
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.col("value")))


def line_order(batch: DataFrame) -> DataFrame:
    """Add ``line_seq``: rising with line order within each file of a batch.

    A text split is read front to back by one task, and a file's splits are
    ordered by ``block_start``, so ``(file_name, block_start, line_seq)``
    follows the file's lines. Works on a batch DataFrame (for example inside
    ``foreachBatch``), read straight from the files with no shuffle before it.
    """
    return batch.withColumn("line_seq", F.monotonically_increasing_id())

"""Load the shop's tables from a folder of Parquet files.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files). Reads are lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "shop_orders"
FEED = "order_feed"
LINES = "order_lines"
STORE = "result_store"
CATALOG = "brand_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed orders, one row per received message, in arrival order."""
    return read_table(spark, data_dir, ORDERS)


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic messages: feed_offset, feed_partition, broker_ts, value."""
    return read_table(spark, data_dir, FEED)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-file lines: file_name, line_no, line."""
    return read_table(spark, data_dir, LINES)


def result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value result store dump: store_key, field, value (all text)."""
    return read_table(spark, data_dir, STORE)


def brand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands with their category and usual price and quantity ranges."""
    return read_table(spark, data_dir, CATALOG)

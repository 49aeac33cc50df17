"""Units and revenue by dimension, time window and slot of the day.

``units`` is the sum of quantities (not a row count) and ``amount`` the sum
of line totals rounded to cents. Every aggregate here is a plain ``groupBy``,
so Spark computes partial sums before the shuffle: a hot key (one buyer with
a third of all orders, or the single ``default`` key) costs one partial row
per task, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, money

HIGH_VALUE_THRESHOLD = 3000

# The dashboard's dimensions and the order column each one groups by.
DIMENSION_COLUMNS: dict[str, str | None] = {
    "default": None,
    "gender": "gender",
    "goods_type": "goods_type",
    "brand": "brand",
    "user": "user_name",
}


def counted(orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Orders that take part in the metrics, with the metric columns added.

    Landed orders (``shop_orders`` layout) count when ``order_time_series``,
    ``num`` and ``total_price`` are all present; copies and redeliveries
    count too. Adds ``event_ms``, ``amount`` (total rounded half up to cents)
    and ``high_value`` (``total_price > threshold`` on the stored value,
    strict).
    """
    return (orders
            .where(F.col("order_time_series").isNotNull() & F.col("num").isNotNull()
                   & F.col("total_price").isNotNull())
            .withColumns({
                "event_ms": F.col("order_time_series"),
                "amount": money("total_price"),
                "high_value": F.col("total_price") > F.lit(threshold),
            }))


def high_value(orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD,
               column: str = "total_price") -> DataFrame:
    """Orders whose total is strictly above ``threshold`` (a WHERE, not a HAVING)."""
    return orders.where(F.col(column) > F.lit(threshold))


def dimension_key(dimension: str) -> Column:
    col = DIMENSION_COLUMNS[dimension]
    return F.lit("default") if col is None else F.col(col).cast("string")


def project_dimensions(df: DataFrame, dimensions: Mapping[str, str | None] | None = None,
                       keep: tuple[str, ...] = ("arrival_ts", "num", "amount", "event_ms",
                                                "high_value")) -> DataFrame:
    """One row per (order, dimension) with columns ``dimension`` and ``key``.

    The overall dimension has the key ``"default"``; a null dimension value
    stays null and later forms its own group. ``keep`` names the order
    columns carried along.
    """
    dims = dict(DIMENSION_COLUMNS if dimensions is None else dimensions)
    entries = F.array(*[
        F.struct(F.lit(name).alias("dimension"),
                 (F.lit("default") if col is None else F.col(col).cast("string")).alias("key"))
        for name, col in dims.items()])
    present = [c for c in keep if c in df.columns]
    return df.select(*present, F.inline(entries))


def _window_cols(start_ms: Column, size_ms: int) -> list[Column]:
    return [clock.to_timestamp_ms(start_ms).alias("window_start"),
            clock.to_timestamp_ms(start_ms + F.lit(size_ms)).alias("window_end")]


def _sums(units: bool = True) -> list[Column]:
    cols = [F.sum("num").cast("bigint").alias("units")] if units else []
    return cols + [F.sum("amount").cast(MONEY_SUM).alias("amount")]


def window_metrics(df: DataFrame, key: str | None, size: str | int = "1 minute",
                   key_alias: str | None = None) -> DataFrame:
    """Units and amount per key and tumbling event-time window (epoch aligned).

    ``df`` carries ``event_ms``, ``num`` and ``amount``. In a batch run
    nothing is late, so every row lands in its window. The window is grouped
    on its start in ms (a long), which is cheaper to hash than a struct.
    """
    size_ms = clock.duration_ms(size)
    keys = [] if key is None else [F.col(key).alias(key_alias or key)]
    start = clock.floor_to("event_ms", size_ms).alias("_start")
    agg = df.groupBy(*keys, start).agg(*_sums())
    names = [] if key is None else [key_alias or key]
    return agg.select(*names, *_window_cols(F.col("_start"), size_ms), "units", "amount")


def dimension_window_metrics(df: DataFrame, size: str | int = "1 minute",
                             dimensions: Mapping[str, str | None] | None = None,
                             user_high_value_only: bool = True) -> DataFrame:
    """Window metrics of every dimension from one read of the orders.

    Each order fans out to one row per dimension inside the scan stage, then
    a single ``groupBy(dimension, key, window)`` with partial aggregation
    feeds every panel. The ``user`` dimension keeps only high-value orders
    and reports no units, as the user panel stores spend alone.
    """
    size_ms = clock.duration_ms(size)
    rows = project_dimensions(df, dimensions)
    if user_high_value_only:
        rows = rows.where((F.col("dimension") != "user") | F.col("high_value"))
    rows = rows.withColumn("num", F.when(F.col("dimension") != "user", F.col("num")))
    start = clock.floor_to("event_ms", size_ms).alias("_start")
    agg = rows.groupBy("dimension", "key", start).agg(*_sums())
    return agg.select("dimension", "key", *_window_cols(F.col("_start"), size_ms),
                      "units", "amount")


def dimension_totals(df: DataFrame, dimensions: Mapping[str, str | None] | None = None,
                     user_high_value_only: bool = True) -> DataFrame:
    """Cumulative units and amount per (dimension, key), from one read."""
    rows = project_dimensions(df, dimensions)
    if user_high_value_only:
        rows = rows.where((F.col("dimension") != "user") | F.col("high_value"))
    rows = rows.withColumn("num", F.when(F.col("dimension") != "user", F.col("num")))
    return rows.groupBy("dimension", "key").agg(*_sums())


def key_totals(df: DataFrame, key: str, units: bool = True, amount: bool = True,
               order_count: bool = True) -> DataFrame:
    """Cumulative units, amount and order count per key (null is its own key)."""
    aggs = []
    if units:
        aggs.append(F.sum("num").cast("bigint").alias("units"))
    if amount:
        aggs.append(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    if order_count:
        aggs.append(F.count(F.lit(1)).alias("order_count"))
    return df.groupBy(key).agg(*aggs)


def grand_totals(df: DataFrame) -> DataFrame:
    """Exactly one row of units and amount over all rows; 0 when there are none."""
    return df.agg(F.coalesce(F.sum("num").cast("bigint"), F.lit(0).cast("bigint")).alias("units"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"))


def order_counts(df: DataFrame, key: str = "gender") -> DataFrame:
    """Number of orders (rows) per key: the one metric that counts rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("order_count"))


def user_spend(df: DataFrame, key: str = "user_name") -> DataFrame:
    """Cumulative amount per user; filter with :func:`high_value` first for the
    high-value panel."""
    return df.groupBy(key).agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))


def slot_units(df: DataFrame, key: str = "gender", tz: str = "UTC",
               slot: Column | None = None) -> DataFrame:
    """Units per ten-minute slot of the day and key; all days fold together.

    The slot comes from ``event_ms`` in zone ``tz`` unless ``slot`` gives
    another label column (such as one read from order-time text).
    """
    label = clock.slot_label("event_ms", tz) if slot is None else slot
    return (df.groupBy(label.alias("slot"), F.col(key))
            .agg(F.sum("num").cast("bigint").alias("units")))


MALE = "男"
FEMALE = "女"


def pivot_slots(slots: DataFrame, male: str = MALE, female: str = FEMALE,
                value: str = "units") -> DataFrame:
    """One row per slot with ``male`` and ``female`` columns; a missing cell is 0.

    Other and null genders are ignored, and a slot holding only them has no
    row. ``hour`` and ``slot_no`` are the label's parts, for ordering by time
    rather than by label text.
    """
    g = F.col("gender")
    return (slots.where(g.isin(male, female))
            .groupBy("slot")
            .agg(F.coalesce(F.sum(F.when(g == male, F.col(value))), F.lit(0)).cast("bigint").alias("male"),
                 F.coalesce(F.sum(F.when(g == female, F.col(value))), F.lit(0)).cast("bigint").alias("female"))
            .select("slot", clock.label_hour("slot").alias("hour"),
                    clock.label_slot_no("slot").alias("slot_no"), "male", "female"))


def sql_orders(df: DataFrame, query: str, view: str = "orders") -> DataFrame:
    """Run Spark SQL over ``df`` registered as the temporary view ``view``.

    Works for batch and streaming DataFrames alike; Catalyst plans the SQL
    exactly as the equivalent DataFrame calls.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)

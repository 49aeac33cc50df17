"""Dashboard metrics over landed orders (``shop_orders``) as batch jobs.

In a batch run every window is closed and nothing is late, so the windowed
panels equal plain aggregations. Each job reads only the columns it needs;
the filter on non-null time, quantity and total is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, in_ten_thousands, line_total, money, money_text
from ..operators import metrics, reports
from ..operators.metrics import counted
from ..operators.store import slot_documents as slot_docs
from ..operators.store import to_metric_rows
from ..sources import tables

# Shared DuckDB fragments for the reference SQL below: counted rows and the
# money rounding (half up from the shortest decimal text of the double).
_COUNTED = ("FROM shop_orders WHERE order_time_series IS NOT NULL AND num IS NOT NULL "
            "AND total_price IS NOT NULL")
_AMOUNT = "CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2))"
_SLOT = ("format('{}.{}h', (order_time_series // 3600000) % 24, "
         "(order_time_series % 3600000) // 600000 + 1)")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(tables.shop_orders(spark, data_dir))


def brand_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per brand and one-minute event-time window."""
    return metrics.window_metrics(_orders(spark, data_dir), "brand", "1 minute")


BRAND_WINDOW_METRICS_SQL = f"""
SELECT brand, epoch_ms(order_time_series // 60000 * 60000) AS window_start,
       epoch_ms(order_time_series // 60000 * 60000 + 60000) AS window_end,
       CAST(SUM(num) AS BIGINT) AS units, CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount
{_COUNTED} GROUP BY brand, order_time_series // 60000
"""


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative units and revenue over all orders (one row, 0 when empty)."""
    return metrics.grand_totals(_orders(spark, data_dir))


GRAND_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(num), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM({_AMOUNT}), 0) AS DECIMAL(28,2)) AS amount {_COUNTED}
"""


def _key_totals_sql(key: str) -> str:
    return f"""
SELECT {key}, CAST(SUM(num) AS BIGINT) AS units, CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount,
       COUNT(*) AS order_count {_COUNTED} GROUP BY {key}
"""


def gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative units, revenue and order count per gender."""
    return metrics.key_totals(_orders(spark, data_dir), "gender")


GENDER_TOTALS_SQL = _key_totals_sql("gender")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative units, revenue and order count per goods category."""
    return metrics.key_totals(_orders(spark, data_dir), "goods_type")


CATEGORY_TOTALS_SQL = _key_totals_sql("goods_type")


def brand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative units, revenue and order count per brand."""
    return metrics.key_totals(_orders(spark, data_dir), "brand")


BRAND_TOTALS_SQL = _key_totals_sql("brand")


def high_value_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per user over orders above 3000 each (strict)."""
    return metrics.user_spend(metrics.high_value(_orders(spark, data_dir)))


HIGH_VALUE_USER_SPEND_SQL = f"""
SELECT user_name, CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount
{_COUNTED} AND total_price > 3000 GROUP BY user_name
"""


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per user over all orders."""
    return metrics.user_spend(_orders(spark, data_dir))


USER_SPEND_SQL = f"""
SELECT user_name, CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount {_COUNTED} GROUP BY user_name
"""


def gender_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders (rows) per gender."""
    return metrics.order_counts(_orders(spark, data_dir), "gender")


GENDER_ORDER_COUNTS_SQL = f"SELECT gender, COUNT(*) AS order_count {_COUNTED} GROUP BY gender"


def slot_units_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per gender and ten-minute slot of the UTC day, all days folded."""
    return metrics.slot_units(_orders(spark, data_dir), "gender")


SLOT_UNITS_BY_GENDER_SQL = f"""
SELECT {_SLOT} AS slot, gender, CAST(SUM(num) AS BIGINT) AS units {_COUNTED} GROUP BY 1, 2
"""


def slot_units_local_time(spark: SparkSession, data_dir: str, tz: str = "+08:00") -> DataFrame:
    """Units per gender and ten-minute slot of the shop's local day (UTC+8)."""
    return metrics.slot_units(_orders(spark, data_dir), "gender", tz=tz)


SLOT_UNITS_LOCAL_TIME_SQL = f"""
SELECT format('{{}}.{{}}h', ((order_time_series + 28800000) // 3600000) % 24,
              ((order_time_series + 28800000) % 3600000) // 600000 + 1) AS slot,
       gender, CAST(SUM(num) AS BIGINT) AS units {_COUNTED} GROUP BY 1, 2
"""


def slot_gender_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per slot with male and female units, as the shopping-time chart."""
    return metrics.pivot_slots(metrics.slot_units(_orders(spark, data_dir), "gender"))


SLOT_GENDER_PIVOT_SQL = f"""
SELECT {_SLOT} AS slot, CAST((order_time_series // 3600000) % 24 AS INTEGER) AS hour,
       CAST((order_time_series % 3600000) // 600000 + 1 AS INTEGER) AS slot_no,
       CAST(COALESCE(SUM(num) FILTER (WHERE gender = '男'), 0) AS BIGINT) AS male,
       CAST(COALESCE(SUM(num) FILTER (WHERE gender = '女'), 0) AS BIGINT) AS female
{_COUNTED} AND gender IN ('男', '女') GROUP BY 1, 2, 3
"""


def all_dimension_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute window metrics of every dimension from one read of the orders."""
    return metrics.dimension_window_metrics(_orders(spark, data_dir), "1 minute")


ALL_DIMENSION_WINDOW_METRICS_SQL = f"""
WITH c AS (SELECT *, {_AMOUNT} AS amount, order_time_series // 60000 * 60000 AS ws {_COUNTED}),
d AS (
  SELECT 'default' AS dimension, 'default' AS key, ws, num, amount FROM c
  UNION ALL SELECT 'gender', gender, ws, num, amount FROM c
  UNION ALL SELECT 'goods_type', goods_type, ws, num, amount FROM c
  UNION ALL SELECT 'brand', brand, ws, num, amount FROM c
  UNION ALL SELECT 'user', user_name, ws, NULL, amount FROM c WHERE total_price > 3000)
SELECT dimension, key, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       CAST(SUM(num) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM d GROUP BY dimension, key, ws
"""


def high_value_orders(spark: SparkSession, data_dir: str, threshold: float = 3000) -> DataFrame:
    """Orders with total price strictly above the threshold, copies kept."""
    o = tables.shop_orders(spark, data_dir)
    return metrics.high_value(o, threshold).select("arrival_ts", "user_name", "total_price")


HIGH_VALUE_ORDERS_SQL = """
SELECT arrival_ts, user_name, total_price FROM shop_orders WHERE total_price > 3000
"""


def project_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted order as five (dimension, key) rows: the windowed metrics' input."""
    rows = metrics.project_dimensions(_orders(spark, data_dir))
    return rows.select("arrival_ts", "dimension", "key", "num", "amount",
                       clock.to_timestamp_ms("event_ms").alias("event_time"))


PROJECT_DIMENSION_ROWS_SQL = f"""
WITH c AS (SELECT *, {_AMOUNT} AS amount {_COUNTED})
SELECT arrival_ts, d.dimension, d.key, num, amount, epoch_ms(order_time_series) AS event_time
FROM c, LATERAL (VALUES ('default', 'default'), ('gender', c.gender), ('goods_type', c.goods_type),
                        ('brand', c.brand), ('user', c.user_name)) AS d(dimension, key)
"""


def metric_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand totals split into one text feed per measure, as stored."""
    totals = metrics.key_totals(_orders(spark, data_dir), "brand", order_count=False)
    return to_metric_rows(totals, "brand")


METRIC_FEED_ROWS_SQL = f"""
WITH t AS (SELECT brand, SUM(num) AS units, SUM({_AMOUNT}) AS amount {_COUNTED} GROUP BY brand)
SELECT brand, 'units' AS measure, CAST(CAST(units AS BIGINT) AS VARCHAR) AS value FROM t
UNION ALL SELECT brand, 'amount', CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR) FROM t
"""


def slot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact JSON document per slot mapping gender to units sold."""
    o = _orders(spark, data_dir).where(F.col("gender").isNotNull())
    return slot_docs(metrics.slot_units(o, "gender"))


SLOT_DOCUMENTS_SQL = f"""
WITH u AS (SELECT {_SLOT} AS slot, gender, CAST(SUM(num) AS BIGINT) AS units
           {_COUNTED} AND gender IS NOT NULL GROUP BY 1, 2)
SELECT slot, '{{' || string_agg(to_json(gender) || ':' || CAST(units AS VARCHAR), ',' ORDER BY gender) || '}}' AS doc
FROM u GROUP BY slot
"""


def sql_order_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the orders as a SQL view and select the thirteen business columns."""
    tables.shop_orders(spark, data_dir).createOrReplaceTempView("shop_orders_stream")
    return spark.sql(
        "SELECT user_name, gender, goods, goods_type, brand, order_time, order_time_series, "
        "price, num, total_price, status, address, phone FROM shop_orders_stream")


SQL_ORDER_PROJECTION_SQL = """
SELECT user_name, gender, goods, goods_type, brand, order_time, order_time_series,
       price, num, total_price, status, address, phone FROM shop_orders
"""


def brand_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: units, revenue and revenue in ten-thousands (brand chart).

    Units and revenue come from the same orders, so one aggregate carries
    both and no join is needed (the store's brand chart, whose two hashes
    can disagree, joins them with :func:`reports.brand_sales`).
    """
    totals = metrics.key_totals(_orders(spark, data_dir), "brand", order_count=False)
    return reports.with_ten_thousands(totals).select("brand", "units", "amount", "amount_10k")


BRAND_SALES_REPORT_SQL = f"""
WITH t AS (SELECT brand, SUM(num) AS units, SUM({_AMOUNT}) AS amount {_COUNTED} GROUP BY brand)
SELECT brand, CAST(units AS BIGINT) AS units, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(round(amount / 10000, 2) AS DECIMAL(28,2)) AS amount_10k FROM t
"""


def gender_unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender's units and percentage of all units (gender pie chart)."""
    totals = metrics.key_totals(_orders(spark, data_dir), "gender", amount=False,
                                order_count=False)
    return reports.share_of_total(totals, "units")


GENDER_UNIT_SHARE_SQL = f"""
WITH t AS (SELECT gender, SUM(num) AS units {_COUNTED} GROUP BY gender)
SELECT gender, CAST(units AS BIGINT) AS units,
       CAST(CASE WHEN SUM(units) OVER () = 0 THEN NULL
            ELSE round(CAST(units AS DECIMAL(38,6)) * 100 / SUM(units) OVER (), 2) END AS DECIMAL(5,2))
       AS share_pct FROM t
"""


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All categories ranked by units, highest first, with revenue carried."""
    totals = metrics.key_totals(_orders(spark, data_dir), "goods_type", order_count=False)
    return reports.category_ranking(totals).select(
        F.col("rank").cast("int"), "goods_type", "units", "amount")


CATEGORY_RANKING_SQL = f"""
WITH t AS (SELECT goods_type, SUM(num) AS units, SUM({_AMOUNT}) AS amount {_COUNTED} GROUP BY goods_type)
SELECT CAST(row_number() OVER (ORDER BY units DESC, goods_type ASC NULLS LAST) AS INTEGER) AS rank,
       goods_type, CAST(units AS BIGINT) AS units, CAST(amount AS DECIMAL(28,2)) AS amount FROM t
"""


def top_high_value_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten users with the highest spend on orders above 3000 each."""
    spend = metrics.user_spend(metrics.high_value(_orders(spark, data_dir)))
    return reports.top_users(spend, k).select(F.col("rank").cast("int"), "user_name", "amount")


TOP_HIGH_VALUE_USERS_SQL = f"""
WITH t AS (SELECT user_name, SUM({_AMOUNT}) AS amount {_COUNTED} AND total_price > 3000
           GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, user_name) AS INTEGER) AS rank, user_name,
       CAST(amount AS DECIMAL(28,2)) AS amount FROM t ORDER BY amount DESC, user_name LIMIT 10
"""


def top_users_truncated_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten highest high-value spenders compared on whole-yuan amounts."""
    spend = metrics.user_spend(metrics.high_value(_orders(spark, data_dir)))
    return reports.top_users(spend, k, truncate=True).select(
        F.col("rank").cast("int"), "user_name", "amount")


TOP_USERS_TRUNCATED_RANKING_SQL = f"""
WITH t AS (SELECT user_name, SUM({_AMOUNT}) AS amount {_COUNTED} AND total_price > 3000
           GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY trunc(amount) DESC, user_name) AS INTEGER) AS rank,
       user_name, CAST(amount AS DECIMAL(28,2)) AS amount
FROM t ORDER BY trunc(amount) DESC, user_name LIMIT 10
"""


def _minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_metrics(_orders(spark, data_dir), None, "1 minute")


def latest_closed_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and units of the latest non-empty one-minute window."""
    return reports.latest_window(_minute_windows(spark, data_dir))


LATEST_CLOSED_MINUTE_SQL = f"""
SELECT order_time_series // 60000 * 60000 + 60000 AS window_end_ms, CAST(SUM(num) AS BIGINT) AS units
{_COUNTED} GROUP BY 1 ORDER BY 1 DESC LIMIT 1
"""


def recent_minute_series(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The last 100 points of the per-minute units series, oldest first."""
    return reports.recent_windows(_minute_windows(spark, data_dir), n).select(
        F.col("position").cast("int"), "window_end_ms", "units")


RECENT_MINUTE_SERIES_SQL = f"""
WITH w AS (SELECT order_time_series // 60000 * 60000 + 60000 AS window_end_ms,
                  CAST(SUM(num) AS BIGINT) AS units {_COUNTED} GROUP BY 1 ORDER BY 1 DESC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY window_end_ms) AS INTEGER) AS position, window_end_ms, units FROM w
"""


def slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's ten-minute slot of the UTC day, '<hour>.<slot>h'."""
    o = tables.shop_orders(spark, data_dir).where(F.col("order_time_series").isNotNull())
    return o.select("arrival_ts", F.col("order_time_series").alias("event_ms"),
                    clock.slot_label("order_time_series").alias("slot"))


SLOT_LABELS_SQL = f"""
SELECT arrival_ts, order_time_series AS event_ms, {_SLOT} AS slot
FROM shop_orders WHERE order_time_series IS NOT NULL
"""


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-time text parsed as a UTC time; null when it does not fit the pattern."""
    o = tables.shop_orders(spark, data_dir)
    return o.select("arrival_ts", "order_time",
                    clock.parse_order_time("order_time").alias("parsed"))


PARSE_ORDER_TIMES_SQL = r"""
SELECT arrival_ts, order_time,
       CASE WHEN regexp_full_match(order_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS parsed
FROM shop_orders
"""


def format_event_millis(spark: SparkSession, data_dir: str, tz: str = "UTC",
                        local_tz: str = "+08:00") -> DataFrame:
    """Event times as dashed and slashed text in UTC, and dashed in local time."""
    o = tables.shop_orders(spark, data_dir).where(F.col("order_time_series").isNotNull())
    ms = F.col("order_time_series")
    return o.select("arrival_ts", ms.alias("event_ms"),
                    clock.format_millis(ms, "yyyy-MM-dd HH:mm:ss", tz).alias("dashed"),
                    clock.format_millis(ms, "yyyy/MM/dd HH:mm:ss", tz).alias("slashed"),
                    clock.format_millis(ms, "yyyy-MM-dd HH:mm:ss", local_tz).alias("local"))


FORMAT_EVENT_MILLIS_SQL = """
SELECT arrival_ts, order_time_series AS event_ms,
       strftime(epoch_ms(order_time_series), '%Y-%m-%d %H:%M:%S') AS dashed,
       strftime(epoch_ms(order_time_series), '%Y/%m/%d %H:%M:%S') AS slashed,
       strftime(epoch_ms(order_time_series + 28800000), '%Y-%m-%d %H:%M:%S') AS local
FROM shop_orders WHERE order_time_series IS NOT NULL
"""


def money_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and totals as two-place money, half up, and the total as plain text."""
    o = tables.shop_orders(spark, data_dir)
    return o.select("arrival_ts", money("price").alias("price_money"),
                    money("total_price").alias("total_money"),
                    money_text(money("total_price")).alias("total_text"))


MONEY_ROUNDING_SQL = """
SELECT arrival_ts, CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price_money,
       CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2)) AS total_money,
       CAST(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2)) AS VARCHAR) AS total_text
FROM shop_orders
"""


def amount_in_ten_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue in units of ten thousand, half up to two places."""
    totals = metrics.key_totals(_orders(spark, data_dir), "goods_type", units=False,
                                order_count=False)
    return totals.withColumn("amount_10k", in_ten_thousands("amount"))


AMOUNT_IN_TEN_THOUSANDS_SQL = f"""
WITH t AS (SELECT goods_type, SUM({_AMOUNT}) AS amount {_COUNTED} GROUP BY goods_type)
SELECT goods_type, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(round(amount / 10000, 2) AS DECIMAL(28,2)) AS amount_10k FROM t
"""


def recomputed_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line totals recomputed from price and quantity, flagged against the stored total."""
    o = tables.shop_orders(spark, data_dir).where(F.col("price").isNotNull()
                                                  & F.col("num").isNotNull())
    lt = line_total("price", "num")
    stored = money("total_price")
    return o.select("arrival_ts", lt.alias("line_total"), stored.alias("stored"),
                    (stored == lt).alias("matches"))


RECOMPUTED_LINE_TOTALS_SQL = """
WITH t AS (SELECT arrival_ts,
    CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) * num AS DECIMAL(18,2)) AS line_total,
    CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2)) AS stored
  FROM shop_orders WHERE price IS NOT NULL AND num IS NOT NULL)
SELECT arrival_ts, line_total, stored, stored = line_total AS matches FROM t
"""


def pack_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute results packed as '<ms>:<units>' and '<units>,<amount>'."""
    w = _minute_windows(spark, data_dir).withColumn("window_end_ms", F.unix_millis("window_end"))
    return w.select("window_end_ms",
                    F.concat_ws(":", F.col("window_end_ms").cast("string"),
                                F.col("units").cast("string")).alias("point"),
                    F.concat_ws(",", F.col("units").cast("string"),
                                money_text("amount")).alias("pair"))


PACK_METRIC_VALUES_SQL = f"""
WITH w AS (SELECT order_time_series // 60000 * 60000 + 60000 AS window_end_ms,
                  CAST(SUM(num) AS BIGINT) AS units, CAST(SUM({_AMOUNT}) AS DECIMAL(38,2)) AS amount
           {_COUNTED} GROUP BY 1)
SELECT window_end_ms, CAST(window_end_ms AS VARCHAR) || ':' || CAST(units AS VARCHAR) AS point,
       CAST(units AS VARCHAR) || ',' || CAST(amount AS VARCHAR) AS pair FROM w
"""


def brand_category_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(brand, category) pairs sold that the brand catalog does not list.

    The catalog is a small dimension table; the anti-join keeps the order
    side's partitioning, and adaptive execution broadcasts the catalog after
    measuring it. Pairs are aggregated first, so the join sees one row per
    pair rather than one per order.
    """
    o = _orders(spark, data_dir)
    pairs = o.groupBy("brand", "goods_type").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("num").cast("bigint").alias("units"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"))
    cat = tables.brand_catalog(spark, data_dir).select(
        F.col("brand").alias("_b"), F.col("goods_type").alias("_g"))
    unmatched = pairs.join(cat, (pairs["brand"] == cat["_b"]) & (pairs["goods_type"] == cat["_g"]),
                           "left_anti")
    return unmatched.select("brand", "goods_type", "order_count", "units", "amount")


BRAND_CATEGORY_CONFORMANCE_SQL = f"""
SELECT o.brand, o.goods_type, COUNT(*) AS order_count, CAST(SUM(num) AS BIGINT) AS units,
       CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount
FROM shop_orders o
WHERE order_time_series IS NOT NULL AND num IS NOT NULL AND total_price IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM brand_catalog c WHERE c.brand = o.brand AND c.goods_type = o.goods_type)
GROUP BY o.brand, o.goods_type
"""


def _arrival_windows(df: DataFrame, keys_by_dimension: dict[str, str | None],
                     size: str = "5 seconds") -> DataFrame:
    size_ms = clock.duration_ms(size)
    rows = metrics.project_dimensions(df.withColumn("_arr_ms", F.unix_millis("arrival_ts")),
                                      keys_by_dimension, keep=("num", "amount", "_arr_ms"))
    start = clock.floor_to("_arr_ms", size_ms).alias("_start")
    agg = rows.groupBy("dimension", "key", start).agg(
        F.sum("num").cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return agg.select("dimension", "key", clock.to_timestamp_ms("_start").alias("window_start"),
                      clock.to_timestamp_ms(F.col("_start") + F.lit(size_ms)).alias("window_end"),
                      "units", "amount")


def arrival_window_sums(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Units and revenue per key in five-second windows of arrival time."""
    dims = {k: v for k, v in metrics.DIMENSION_COLUMNS.items() if k != "default"}
    return _arrival_windows(_orders(spark, data_dir), dims, size)


ARRIVAL_WINDOW_SUMS_SQL = f"""
WITH c AS (SELECT *, {_AMOUNT} AS amount, epoch_us(arrival_ts) // 5000000 * 5000 AS ws {_COUNTED}),
d AS (SELECT 'gender' AS dimension, gender AS key, ws, num, amount FROM c
  UNION ALL SELECT 'goods_type', goods_type, ws, num, amount FROM c
  UNION ALL SELECT 'brand', brand, ws, num, amount FROM c
  UNION ALL SELECT 'user', user_name, ws, num, amount FROM c)
SELECT dimension, key, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       CAST(SUM(num) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM d GROUP BY dimension, key, ws
"""


def arrival_window_totals(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Units and revenue of all orders per five-second window of arrival time."""
    size_ms = clock.duration_ms(size)
    o = _orders(spark, data_dir).withColumn("_arr_ms", F.unix_millis("arrival_ts"))
    agg = o.groupBy(clock.floor_to("_arr_ms", size_ms).alias("_start")).agg(
        F.sum("num").cast("bigint").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return agg.select(clock.to_timestamp_ms("_start").alias("window_start"),
                      clock.to_timestamp_ms(F.col("_start") + F.lit(size_ms)).alias("window_end"),
                      "units", "amount")


ARRIVAL_WINDOW_TOTALS_SQL = f"""
SELECT epoch_ms(epoch_us(arrival_ts) // 5000000 * 5000) AS window_start,
       epoch_ms(epoch_us(arrival_ts) // 5000000 * 5000 + 5000) AS window_end,
       CAST(SUM(num) AS BIGINT) AS units, CAST(SUM({_AMOUNT}) AS DECIMAL(28,2)) AS amount
{_COUNTED} GROUP BY epoch_us(arrival_ts) // 5000000
"""


CONTENT_COLUMNS = ["order_id", "user_name", "gender", "goods", "goods_type", "brand", "order_time",
                   "order_time_series", "price", "num", "total_price", "status", "address", "phone"]


def redelivery_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the dashboard over-counts from repeated messages.

    The metrics count every landed row, so an exact copy (same arrival time)
    or a redelivery (same order content under a later arrival time) adds its
    units and revenue again. Orders are grouped by their full content; in a
    group of ``n`` rows with ``d`` distinct arrival times, ``n - d`` rows are
    exact copies and ``d - 1`` are redeliveries. One row per kind.
    """
    o = _orders(spark, data_dir)
    per_arrival = o.groupBy(*CONTENT_COLUMNS, "arrival_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.first("amount").alias("amount"))
    groups = per_arrival.groupBy(*CONTENT_COLUMNS).agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("d"), F.first("amount").alias("amount"))
    kinds = F.array(F.struct(F.lit("exact_copy").alias("kind"), (F.col("n") - F.col("d")).alias("extra")),
                    F.struct(F.lit("redelivery").alias("kind"), (F.col("d") - 1).alias("extra")))
    rows = groups.select("num", "amount", F.inline(kinds))
    return rows.groupBy("kind").agg(
        F.sum("extra").cast("bigint").alias("extra_orders"),
        F.sum(F.col("extra") * F.col("num")).cast("bigint").alias("extra_units"),
        F.sum(F.col("extra") * F.col("amount")).cast(MONEY_SUM).alias("extra_amount"))


REDELIVERY_OVERCOUNT_AUDIT_SQL = f"""
WITH g AS (SELECT num, {_AMOUNT} AS amount, COUNT(*) AS n, COUNT(DISTINCT arrival_ts) AS d
           {_COUNTED}
           GROUP BY order_id, user_name, gender, goods, goods_type, brand, order_time,
                    order_time_series, price, num, total_price, status, address, phone),
k AS (SELECT 'exact_copy' AS kind, n - d AS extra, num, amount FROM g
      UNION ALL SELECT 'redelivery', d - 1, num, amount FROM g)
SELECT kind, CAST(SUM(extra) AS BIGINT) AS extra_orders, CAST(SUM(extra * num) AS BIGINT) AS extra_units,
       CAST(SUM(extra * amount) AS DECIMAL(28,2)) AS extra_amount FROM k GROUP BY kind
"""

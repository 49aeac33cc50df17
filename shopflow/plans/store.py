"""Jobs over the dashboard's key-value result store (``result_store``).

The dashboard's read endpoints become queries over the stored text, and the
stream's sink rules (add, merge maps, replace) become merges of new order
totals into the stored values. Merges produce absolute values, so writing
their result is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import STORED_NUMBER, exact_number, truncated
from ..functions.packing import json_number, unpack_point
from ..operators import metrics, reports
from ..operators import store as kv
from ..operators.metrics import FEMALE, MALE, counted
from ..session import new_work_dir, shared_dir
from ..sources import tables
from ..sources.kv import publish_kv
from ..streaming.results import ResultStore

DEFAULT_TIME_MS = 1773446400000

_NUM = "TRY_CAST(trim(value) AS DECIMAL(38,2))"
_EXACT = "TRY_CAST(trim(value) AS DECIMAL(38,10))"


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live store in ``<data_dir>/result_store`` if a job keeps one there, else the dumped table."""
    live = ResultStore(spark, f"{data_dir.rstrip('/')}/result_store")
    return live.read() if live.exists() else tables.result_store(spark, data_dir)


def _hash(store: DataFrame, key: str, name: str) -> DataFrame:
    return store.where(F.col("store_key") == key).select(
        F.col("field").alias(name), exact_number("value").alias("number"))


def read_store_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scalar and hash metrics as typed numbers (null when not a number)."""
    return kv.read_numbers(_store(spark, data_dir))


READ_STORE_METRIC_SQL = f"""
SELECT store_key, field, {_NUM} AS number FROM result_store
WHERE store_key IN ('total_units', 'total_amount', 'gender_units', 'gender_amount',
  'gender_order_count', 'category_units', 'category_amount', 'brand_units', 'brand_amount',
  'user_high_value_amount')
"""


def endpoint_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two counters: total units (whole) and total revenue; 0 when absent."""
    s = _store(spark, data_dir).where(F.col("field").isNull())
    return s.agg(
        F.coalesce(truncated(kv.scalar(s, "total_units")), F.lit(0).cast("bigint")).alias("total_units"),
        F.coalesce(kv.scalar(s, "total_amount"), F.lit(0)).cast(STORED_NUMBER).alias("total_amount"))


ENDPOINT_STORE_TOTALS_SQL = f"""
SELECT COALESCE(CAST(trunc(MAX({_EXACT}) FILTER (WHERE store_key = 'total_units')) AS BIGINT), 0) AS total_units,
       CAST(COALESCE(MAX({_EXACT}) FILTER (WHERE store_key = 'total_amount'), 0) AS DECIMAL(38,2)) AS total_amount
FROM result_store WHERE field IS NULL
"""


def endpoint_minute_point(spark: SparkSession, data_dir: str, tz: str = "UTC",
                          default_time_ms: int = DEFAULT_TIME_MS) -> DataFrame:
    """The minute chart's latest point: time, formatted time and units."""
    s = _store(spark, data_dir)
    point = s.agg(F.max(F.when((F.col("store_key") == "latest_minute") & F.col("field").isNull(),
                               F.col("value"))).alias("value"))
    time_ms, units = unpack_point("value", default_time_ms)
    return point.select(time_ms.alias("time_ms"),
                        clock.format_millis(time_ms, "yyyy/MM/dd HH:mm:ss", tz).alias("time_text"),
                        units.alias("units"))


def endpoint_brand_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand chart from the store: whole units and revenue in ten-thousands."""
    s = _store(spark, data_dir)
    units = _hash(s, "brand_units", "brand").select("brand", truncated("number").alias("units"))
    amounts = _hash(s, "brand_amount", "brand").select("brand", F.col("number").alias("amount"))
    joined = reports.brand_sales(units, amounts)
    return joined.select("brand", "units", F.col("amount_10k").cast(STORED_NUMBER).alias("amount_10k"))


ENDPOINT_BRAND_SELL_SQL = f"""
WITH u AS (SELECT field AS brand, CAST(trunc({_EXACT}) AS BIGINT) AS units FROM result_store
           WHERE store_key = 'brand_units'),
a AS (SELECT field AS brand, {_EXACT} AS amount FROM result_store WHERE store_key = 'brand_amount')
SELECT u.brand, u.units, CAST(round(a.amount / 10000, 2) AS DECIMAL(38,2)) AS amount_10k
FROM u LEFT JOIN a ON u.brand IS NOT DISTINCT FROM a.brand
"""


def endpoint_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender pie from the store: whole units per gender and percentage of all."""
    g = _hash(_store(spark, data_dir), "gender_units", "gender").select(
        "gender", F.coalesce(truncated("number"), F.lit(0).cast("bigint")).alias("units"))
    return reports.share_of_total(g, "units")


ENDPOINT_GENDER_SHARE_SQL = f"""
WITH g AS (SELECT field AS gender, COALESCE(CAST(trunc({_EXACT}) AS BIGINT), 0) AS units
           FROM result_store WHERE store_key = 'gender_units')
SELECT gender, units, CAST(CASE WHEN SUM(units) OVER () = 0 THEN NULL
       ELSE round(CAST(units AS DECIMAL(38,6)) * 100 / SUM(units) OVER (), 2) END AS DECIMAL(5,2)) AS share_pct
FROM g
"""


def endpoint_slot_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping-time chart from the stored slot documents."""
    docs = _store(spark, data_dir).where(F.col("store_key") == kv.SLOT_KEY)
    return docs.select(F.col("field").alias("slot"), *kv.slot_label_columns("field"),
                       json_number("value", MALE).alias("male"),
                       json_number("value", FEMALE).alias("female"))


ENDPOINT_SLOT_CHART_SQL = """
WITH d AS (SELECT field AS slot,
  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM result_store WHERE store_key = 'slot_gender_units')
SELECT slot, CAST(split_part(replace(slot, 'h', ''), '.', 1) AS INTEGER) AS hour,
       CAST(split_part(replace(slot, 'h', ''), '.', 2) AS INTEGER) AS slot_no,
       COALESCE(CAST(trunc(TRY_CAST(json_extract_string(doc, '$."男"') AS DECIMAL(38,6))) AS BIGINT), 0) AS male,
       COALESCE(CAST(trunc(TRY_CAST(json_extract_string(doc, '$."女"') AS DECIMAL(38,6))) AS BIGINT), 0) AS female
FROM d
"""


def endpoint_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category chart from the store: all categories by stored units."""
    c = _hash(_store(spark, data_dir), "category_units", "goods_type").select(
        "goods_type", F.coalesce(truncated("number"), F.lit(0).cast("bigint")).alias("units"))
    return reports.category_ranking(c).select(F.col("rank").cast("int"), "goods_type", "units")


ENDPOINT_CATEGORY_RANKING_SQL = f"""
WITH c AS (SELECT field AS goods_type, COALESCE(CAST(trunc({_EXACT}) AS BIGINT), 0) AS units
           FROM result_store WHERE store_key = 'category_units')
SELECT CAST(row_number() OVER (ORDER BY units DESC, goods_type ASC NULLS LAST) AS INTEGER) AS rank,
       goods_type, units FROM c
"""


def endpoint_user_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """User ranking from the store: ten highest stored high-value spenders."""
    u = _hash(_store(spark, data_dir), "user_high_value_amount", "user_name") \
        .where(F.col("number").isNotNull()).select("user_name", F.col("number").alias("amount"))
    return reports.top_users(u, k).select(F.col("rank").cast("int"), "user_name",
                                          F.col("amount").cast(STORED_NUMBER).alias("amount"))


ENDPOINT_USER_RANKING_SQL = f"""
WITH u AS (SELECT field AS user_name, {_EXACT} AS amount FROM result_store
           WHERE store_key = 'user_high_value_amount' AND {_EXACT} IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, user_name) AS INTEGER) AS rank, user_name,
       CAST(amount AS DECIMAL(38,2)) AS amount
FROM u ORDER BY amount DESC, user_name LIMIT 10
"""


def unpack_minute_points(spark: SparkSession, data_dir: str,
                         default_time_ms: int = DEFAULT_TIME_MS) -> DataFrame:
    """Stored minute points split into time and units (bare number: default time)."""
    s = _store(spark, data_dir).where(F.col("store_key").isin("latest_minute", "legacy_minute"))
    time_ms, units = unpack_point("value", default_time_ms)
    return s.select("store_key", time_ms.alias("time_ms"), units.alias("units"))


def slot_doc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The male and female entries of each stored slot document (default 0)."""
    docs = _store(spark, data_dir).where(F.col("store_key") == kv.SLOT_KEY)
    genders = F.array(*[F.struct(F.lit(g).alias("gender"), json_number("value", g).alias("units"))
                        for g in (MALE, FEMALE)])
    return docs.select(F.col("field").alias("slot"), F.inline(genders))


SLOT_DOC_ENTRIES_SQL = """
WITH d AS (SELECT field AS slot,
  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM result_store WHERE store_key = 'slot_gender_units'),
g AS (SELECT '男' AS gender UNION ALL SELECT '女')
SELECT slot, g.gender, COALESCE(CAST(trunc(TRY_CAST(json_extract_string(doc, '$."' || g.gender || '"')
       AS DECIMAL(38,6))) AS BIGINT), 0) AS units FROM d, g
"""


# ---- merges of new order totals into the store -------------------------------------------

def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(tables.shop_orders(spark, data_dir))


def total_rows(totals: DataFrame, units_key: str, amount_key: str, field: str | None = None) -> DataFrame:
    """``(store_key, field, number)`` rows of both measures of ``totals``, which is read once."""
    name = (F.lit(None) if field is None else F.col(field)).cast("string").alias("field")
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(key).alias("store_key"), name, F.col(measure).cast(STORED_NUMBER).alias("number"))
        for key, measure in ((units_key, "units"), (amount_key, "amount"))])))


def slot_delta(orders: DataFrame) -> DataFrame:
    """Units per (slot, gender) of ``orders``, null genders skipped."""
    return metrics.slot_units(orders.where(F.col("gender").isNotNull()), "gender")


def written_store(spark: SparkSession, data_dir: str, root: str | None) -> ResultStore:
    """The store that a merge writes to: that in folder ``root``, by default a new one.

    It starts with the rows of the folder of tables.
    """
    return ResultStore(spark, root or new_work_dir(spark, "result-store"), start=_store(spark, data_dir))


def accumulate_scalar_totals(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """New grand totals added to the stored scalar totals.

    Like the other merges below it writes the new values to the store in ``root`` as batch
    ``batch_id`` and returns what the store then holds. A batch that the store already has, or
    one older than that, changes nothing.
    """
    live, keys = written_store(spark, data_dir, root), ["total_units", "total_amount"]
    delta = total_rows(metrics.grand_totals(_orders(spark, data_dir)), *keys)
    live.apply("scalar_totals", batch_id, lambda now: kv.add_numbers(now.where("field is null"), delta))
    stored = kv.read_numbers(live.read(), keys).where("field is null and number is not null")
    return stored.select("store_key", F.col("number").alias("value"))


def accumulate_keyed_totals(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """Brand totals added into the stored brand hashes (additive upsert), written once per batch."""
    live, keys = written_store(spark, data_dir, root), ["brand_units", "brand_amount"]
    brands = metrics.key_totals(_orders(spark, data_dir).where("brand is not null"), "brand", order_count=False)
    delta = total_rows(brands, *keys, field="brand")
    live.apply("brand_totals", batch_id, lambda now: kv.add_numbers(now, delta))
    return kv.read_numbers(live.read(), keys).where("number is not null").select("store_key", "field", F.col("number").alias("value"))


def accumulate_slot_maps(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """New per-slot gender units merged into the stored slot maps; only slots with new units are written."""
    live = written_store(spark, data_dir, root)
    live.apply("slot_maps", batch_id, lambda now: kv.add_slot_units(now, slot_delta(_orders(spark, data_dir))))
    return kv.stored_slot_entries(live.read()).where("gender is not null and units is not null")


def latest_point(orders: DataFrame) -> DataFrame:
    """``(time_ms, units)`` of the latest non-empty one-minute window."""
    w = metrics.window_metrics(orders, None, "1 minute")
    return reports.latest_window(w).select(F.col("window_end_ms").alias("time_ms"), "units")


def replace_latest_minute(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """The newer of the stored minute point and the orders' latest window, put in the stored one's place."""
    live = written_store(spark, data_dir, root)
    live.apply("latest_minute", batch_id, lambda now: kv.replace_minute(now, latest_point(_orders(spark, data_dir))))
    return kv.latest_minute(live.read()).select(F.col("time_ms").alias("window_end_ms"), "units")


def replace_keyed_latest(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """Per-gender order counts: the new count where one exists, else the stored one; written to the store."""
    live, key = written_store(spark, data_dir, root), "gender_order_count"
    counts = metrics.order_counts(_orders(spark, data_dir).where(F.col("gender").isNotNull()))
    new = counts.select(F.lit(key).alias("store_key"), F.col("gender").alias("field"), F.col("order_count").cast(STORED_NUMBER).alias("number"))
    live.apply("order_counts", batch_id, lambda now: kv.replace_numbers(new))
    return (_hash(live.read(), key, "gender").select("gender", truncated("number").alias("order_count"))
            .where("order_count is not null"))


def snapshot_rows(orders: DataFrame) -> DataFrame:
    """Absolute dashboard totals as store text rows (null keys not written)."""
    return grain_deltas(orders)[0].select(
        "store_key", "field", kv.number_text(F.col("store_key"), F.col("number")).alias("value"))


def publish_store_snapshot(spark: SparkSession, data_dir: str,
                           client_factory: Callable[[], Any] | None = None) -> DataFrame:
    """Dashboard totals as store rows; with ``client_factory``, also written to
    the store, one client per partition, absolute values only."""
    rows = snapshot_rows(_orders(spark, data_dir))
    if client_factory is not None:
        publish_kv(rows, client_factory)
    return rows


MERGED_KEYS = ["total_units", "total_amount", "gender_units", "gender_amount", "category_units",
               "category_amount", "brand_units", "brand_amount", "user_high_value_amount"]


def grain_deltas(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every delta the store merge needs, from one grouping-sets aggregate.

    Returns ``(numbers, slots)``: ``(store_key, field, number)`` rows for the
    scalar totals and the per-key hashes (null keys skipped), and
    ``(slot, gender, units)`` for the slot maps. The aggregate is small
    (bounded by keys, not orders) and is checkpointed to the shared folder,
    so the orders are scanned and shuffled once however many deltas read it.
    """
    from .dashboard import panel_grains
    shared_dir(orders.sparkSession)
    g = panel_grains(orders).checkpoint()
    grain = F.col("grain")
    num = STORED_NUMBER
    # One row also without orders.
    total = g.where(grain == "all").agg(F.max("units").alias("units"), F.max("amount").alias("amount"))
    parts = [total.select(F.lit("total_units").alias("store_key"),
                          F.lit(None).cast("string").alias("field"),
                          F.coalesce(F.col("units"), F.lit(0)).cast(num).alias("number")),
             total.select(F.lit("total_amount").alias("store_key"),
                          F.lit(None).cast("string").alias("field"),
                          F.coalesce(F.col("amount"), F.lit(0)).cast(num).alias("number"))]
    for col, units_key, amount_key in (("gender", "gender_units", "gender_amount"),
                                       ("goods_type", "category_units", "category_amount"),
                                       ("brand", "brand_units", "brand_amount")):
        rows = g.where((grain == col) & F.col(col).isNotNull())
        parts.append(rows.select(F.lit(units_key).alias("store_key"), F.col(col).alias("field"),
                                 F.col("units").cast(num).alias("number")))
        parts.append(rows.select(F.lit(amount_key).alias("store_key"), F.col(col).alias("field"),
                                 F.col("amount").cast(num).alias("number")))
    users = g.where((grain == "hv_user") & F.col("hv_user").isNotNull() & F.col("hv_amount").isNotNull())
    parts.append(users.select(F.lit("user_high_value_amount").alias("store_key"),
                              F.col("hv_user").alias("field"),
                              F.col("hv_amount").cast(num).alias("number")))
    numbers = parts[0]
    for p in parts[1:]:
        numbers = numbers.unionByName(p)
    slots = g.where((grain == "slot+gender") & F.col("gender").isNotNull()) \
        .select("slot", "gender", "units")
    return numbers, slots


def merge_into_store(store: DataFrame, orders: DataFrame) -> DataFrame:
    """Fold the totals of ``orders`` into ``store`` by the store's rules.

    Scalars and hashes add, slot maps merge entry by entry, everything else
    is copied. The result holds absolute values as store text. All deltas
    come from one grouping-sets aggregate of the orders.
    """
    state = kv.read_numbers(store, MERGED_KEYS)
    delta, slot_units_delta = grain_deltas(orders)
    numbers = kv.accumulate(state, delta, ["store_key", "field"], "number")
    numeric_rows = numbers.select("store_key", "field",
                                  kv.number_text(F.col("store_key"), F.col("number")).alias("value"))
    entries = kv.merge_slot_maps(store, slot_units_delta)
    stored_slots = store.where(F.col("store_key") == kv.SLOT_KEY).select(F.col("field").alias("slot"))
    docs = kv.slot_documents(entries, stored_slots).select(
        F.lit(kv.SLOT_KEY).alias("store_key"), F.col("slot").alias("field"),
        F.col("doc").alias("value"))
    others = store.where(~F.col("store_key").isin(*MERGED_KEYS, kv.SLOT_KEY)) \
        .select("store_key", "field", "value")
    return numeric_rows.unionByName(docs).unionByName(others)


def store_merge_window_results(spark: SparkSession, data_dir: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """New order totals folded into the existing result store, written once per batch."""
    live = written_store(spark, data_dir, root)
    live.apply("orders", batch_id, lambda now: merge_into_store(now, _orders(spark, data_dir)), whole=True)
    return live.read()


# ---- reference SQL for the merges (DuckDB) -----------------------------------------------

_ORDERS_CTE = """o AS (SELECT *, CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,2)) AS amt FROM shop_orders
  WHERE order_time_series IS NOT NULL AND num IS NOT NULL AND total_price IS NOT NULL)"""

ACCUMULATE_SCALAR_TOTALS_SQL = f"""
WITH {_ORDERS_CTE},
d AS (SELECT 'total_units' AS store_key, CAST(COALESCE(SUM(num), 0) AS DECIMAL(38,2)) AS v FROM o
      UNION ALL SELECT 'total_amount', CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,2)) FROM o),
s AS (SELECT store_key, {_NUM} AS v FROM result_store
      WHERE store_key IN ('total_units', 'total_amount') AND field IS NULL)
SELECT store_key, CAST(SUM(v) AS DECIMAL(38,2)) AS value
FROM (SELECT * FROM d UNION ALL SELECT * FROM s WHERE v IS NOT NULL) GROUP BY store_key
"""

ACCUMULATE_KEYED_TOTALS_SQL = f"""
WITH {_ORDERS_CTE},
b AS (SELECT brand, SUM(num) AS u, SUM(amt) AS a FROM o WHERE brand IS NOT NULL GROUP BY brand),
d AS (SELECT 'brand_units' AS store_key, brand AS field, CAST(u AS DECIMAL(38,2)) AS v FROM b
      UNION ALL SELECT 'brand_amount', brand, CAST(a AS DECIMAL(38,2)) FROM b),
s AS (SELECT store_key, field, {_NUM} AS v FROM result_store
      WHERE store_key IN ('brand_units', 'brand_amount'))
SELECT store_key, field, CAST(SUM(v) AS DECIMAL(38,2)) AS value
FROM (SELECT * FROM d UNION ALL SELECT * FROM s WHERE v IS NOT NULL) GROUP BY store_key, field
"""

ACCUMULATE_SLOT_MAPS_SQL = f"""
WITH {_ORDERS_CTE},
d AS (SELECT format('{{}}.{{}}h', (order_time_series // 3600000) % 24,
                    (order_time_series % 3600000) // 600000 + 1) AS slot, gender, SUM(num) AS units
      FROM o WHERE gender IS NOT NULL GROUP BY 1, 2),
docs AS (SELECT field AS slot, value AS doc FROM result_store
         WHERE store_key = 'slot_gender_units' AND json_valid(value) AND json_type(value) = 'OBJECT'),
s AS (SELECT slot, k AS gender,
        CAST(trunc(TRY_CAST(json_extract_string(doc, '$."' || k || '"') AS DECIMAL(38,6))) AS BIGINT) AS units
      FROM docs, unnest(json_keys(doc)) AS t(k))
SELECT slot, gender, CAST(SUM(units) AS BIGINT) AS units
FROM (SELECT * FROM d UNION ALL SELECT * FROM s WHERE units IS NOT NULL) GROUP BY slot, gender
"""

REPLACE_KEYED_LATEST_SQL = f"""
WITH {_ORDERS_CTE},
n AS (SELECT gender, COUNT(*) AS c FROM o WHERE gender IS NOT NULL GROUP BY gender),
s AS (SELECT field AS gender, CAST(trunc({_NUM}) AS BIGINT) AS c FROM result_store
      WHERE store_key = 'gender_order_count' AND {_NUM} IS NOT NULL)
SELECT COALESCE(n.gender, s.gender) AS gender, COALESCE(n.c, s.c) AS order_count
FROM n FULL OUTER JOIN s ON n.gender = s.gender
"""

_INT = "CASE WHEN TRY_CAST(trim({x}) AS DECIMAL(38,6)) = trunc(TRY_CAST(trim({x}) AS DECIMAL(38,6))) " \
       "THEN TRY_CAST(TRY_CAST(trim({x}) AS DECIMAL(38,6)) AS BIGINT) END"

UNPACK_MINUTE_POINTS_SQL = f"""
WITH p AS (SELECT store_key, trim(value) AS v, contains(trim(value), ':') AS has_sep FROM result_store
           WHERE store_key IN ('latest_minute', 'legacy_minute'))
SELECT store_key,
  CASE WHEN has_sep THEN {_INT.format(x="split_part(v, ':', 1)")} ELSE {DEFAULT_TIME_MS} END AS time_ms,
  CASE WHEN has_sep THEN {_INT.format(x="substr(v, strpos(v, ':') + 1)")} ELSE {_INT.format(x="v")} END AS units
FROM p
"""

PUBLISH_STORE_SNAPSHOT_SQL = f"""
WITH {_ORDERS_CTE}
SELECT 'total_units' AS store_key, CAST(NULL AS VARCHAR) AS field, CAST(CAST(COALESCE(SUM(num), 0) AS BIGINT) AS VARCHAR) AS value FROM o
UNION ALL SELECT 'total_amount', NULL, CAST(CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,2)) AS VARCHAR) FROM o
UNION ALL SELECT 'gender_units', gender, CAST(CAST(SUM(num) AS BIGINT) AS VARCHAR) FROM o WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'gender_amount', gender, CAST(CAST(SUM(amt) AS DECIMAL(38,2)) AS VARCHAR) FROM o WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'category_units', goods_type, CAST(CAST(SUM(num) AS BIGINT) AS VARCHAR) FROM o WHERE goods_type IS NOT NULL GROUP BY goods_type
UNION ALL SELECT 'category_amount', goods_type, CAST(CAST(SUM(amt) AS DECIMAL(38,2)) AS VARCHAR) FROM o WHERE goods_type IS NOT NULL GROUP BY goods_type
UNION ALL SELECT 'brand_units', brand, CAST(CAST(SUM(num) AS BIGINT) AS VARCHAR) FROM o WHERE brand IS NOT NULL GROUP BY brand
UNION ALL SELECT 'brand_amount', brand, CAST(CAST(SUM(amt) AS DECIMAL(38,2)) AS VARCHAR) FROM o WHERE brand IS NOT NULL GROUP BY brand
UNION ALL SELECT 'user_high_value_amount', user_name, CAST(CAST(SUM(amt) AS DECIMAL(38,2)) AS VARCHAR) FROM o
  WHERE user_name IS NOT NULL AND total_price > 3000 GROUP BY user_name
"""

STORE_MERGE_WINDOW_RESULTS_SQL = f"""
WITH {_ORDERS_CTE},
delta AS (
  SELECT 'total_units' AS store_key, CAST(NULL AS VARCHAR) AS field, CAST(COALESCE(SUM(num), 0) AS DECIMAL(38,2)) AS v FROM o
  UNION ALL SELECT 'total_amount', NULL, CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,2)) FROM o
  UNION ALL SELECT 'gender_units', gender, SUM(num) FROM o WHERE gender IS NOT NULL GROUP BY gender
  UNION ALL SELECT 'gender_amount', gender, SUM(amt) FROM o WHERE gender IS NOT NULL GROUP BY gender
  UNION ALL SELECT 'category_units', goods_type, SUM(num) FROM o WHERE goods_type IS NOT NULL GROUP BY goods_type
  UNION ALL SELECT 'category_amount', goods_type, SUM(amt) FROM o WHERE goods_type IS NOT NULL GROUP BY goods_type
  UNION ALL SELECT 'brand_units', brand, SUM(num) FROM o WHERE brand IS NOT NULL GROUP BY brand
  UNION ALL SELECT 'brand_amount', brand, SUM(amt) FROM o WHERE brand IS NOT NULL GROUP BY brand
  UNION ALL SELECT 'user_high_value_amount', user_name, SUM(amt) FROM o
    WHERE user_name IS NOT NULL AND total_price > 3000 GROUP BY user_name),
state AS (SELECT store_key, field, {_NUM} AS v FROM result_store
  WHERE store_key IN ('total_units', 'total_amount', 'gender_units', 'gender_amount', 'category_units',
                      'category_amount', 'brand_units', 'brand_amount', 'user_high_value_amount')),
nums AS (SELECT store_key, field, SUM(v) AS v FROM
           (SELECT * FROM state WHERE v IS NOT NULL UNION ALL SELECT * FROM delta) GROUP BY store_key, field),
slot_delta AS (SELECT format('{{}}.{{}}h', (order_time_series // 3600000) % 24,
                    (order_time_series % 3600000) // 600000 + 1) AS slot, gender, SUM(num) AS units
               FROM o WHERE gender IS NOT NULL GROUP BY 1, 2),
docs AS (SELECT field AS slot, value AS doc FROM result_store
         WHERE store_key = 'slot_gender_units' AND json_valid(value) AND json_type(value) = 'OBJECT'),
slot_state AS (SELECT slot, k AS gender,
        CAST(trunc(TRY_CAST(json_extract_string(doc, '$."' || k || '"') AS DECIMAL(38,6))) AS BIGINT) AS units
      FROM docs, unnest(json_keys(doc)) AS t(k)),
entries AS (SELECT slot, gender, SUM(units) AS units FROM
              (SELECT * FROM slot_state WHERE units IS NOT NULL UNION ALL SELECT * FROM slot_delta)
            GROUP BY slot, gender),
slots AS (SELECT field AS slot FROM result_store WHERE store_key = 'slot_gender_units'
          UNION SELECT slot FROM entries)
SELECT store_key, field,
       CASE WHEN store_key IN ('total_units', 'gender_units', 'category_units', 'brand_units')
            THEN CAST(CAST(trunc(v) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(v AS DECIMAL(38,2)) AS VARCHAR) END AS value
FROM nums
UNION ALL
SELECT 'slot_gender_units', s.slot,
       '{{' || COALESCE((SELECT string_agg(to_json(e.gender) || ':' || CAST(CAST(e.units AS BIGINT) AS VARCHAR), ','
                                          ORDER BY e.gender)
                         FROM entries e WHERE e.slot = s.slot), '') || '}}'
FROM slots s
UNION ALL
SELECT store_key, field, value FROM result_store
WHERE store_key NOT IN ('total_units', 'total_amount', 'gender_units', 'gender_amount', 'category_units',
                        'category_amount', 'brand_units', 'brand_amount', 'user_high_value_amount',
                        'slot_gender_units')
"""

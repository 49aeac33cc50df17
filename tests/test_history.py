"""Clean history, sales cube, best sellers and the repair of late orders."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.plans import feed, history, store, streams

from .oracle import assert_same

FIVE = 300_000  # five minutes in ms

CASES = [
    (history.clean_order_history, history.CLEAN_ORDER_HISTORY_SQL),
    (history.daily_sales_cube, history.DAILY_SALES_CUBE_SQL),
    (history.hot_goods_last_hour, history.HOT_GOODS_LAST_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(query(spark, data_dir), sql, data_dir) > 0


def best_by_hour(orders, k):
    """The best ``k`` goods of every hour, added up order by order."""
    hours = defaultdict(dict)
    for goods, ms, num, total in orders:
        if None in (ms, num, total):
            continue
        amount = Decimal(str(total)).quantize(Decimal("0.01"), ROUND_HALF_UP) if total < 1e16 else None
        for start in range(ms // FIVE * FIVE - 11 * FIVE, ms + 1, FIVE):
            units, so_far = hours[start].get(goods, (0, None))
            hours[start][goods] = units + num, so_far if amount is None else amount + (so_far or 0)
    ranked = {start: sorted(sums.items(), key=lambda x: (-x[1][0], x[0] is not None, x[0] or "")) for start, sums in hours.items()}
    return sorted((start, rank, goods, *sums) for start, best in ranked.items() for rank, (goods, sums) in enumerate(best[:k], 1))


def test_best_sellers_of_odd_orders(spark, tmp_path):
    # Made-up orders: equal units, copies, no goods, returns, totals that are missing or too large, gaps of exactly an hour.
    orders = [("a", 0, 2, 1.5), ("a", 12 * FIVE, 3, 2.5), ("a", 12 * FIVE, 3, 2.5), ("a", 24 * FIVE - 1, 1, 0.1), ("b", FIVE, 2, 1e17),
              ("b", 3 * FIVE, 0, 7.0), ("c", FIVE, 0, 1e17), (None, FIVE, 2, 4.0), (None, 40 * FIVE, 2, 4.0), ("d", 2 * FIVE, -4, 9.0),
              ("d", 5 * FIVE, 6, 9.0), ("", 2 * FIVE, 2, 1.0), ("e", None, 9, 1.0), ("e", FIVE, None, 1.0), ("e", FIVE, 9, None), ("f", -1, 2, 0.0)]
    rows = orders + [(f"g{i % 7}", i * i * 70_001 % (50 * FIVE), i % 5, i / 4) for i in range(300)]
    spark.createDataFrame(rows, "goods string, order_time_series long, num int, total_price double").write.parquet(f"{tmp_path}/shop_orders.parquet")
    for k in (1, 3, 10):
        got = history.hot_goods_last_hour(spark, str(tmp_path), k).select(F.unix_millis("window_start"), "rank", "goods", "units", "amount")
        assert sorted(map(tuple, got.collect())) == best_by_hour(rows, k)


def test_only_goods_that_can_rank_are_written_out_by_hour(spark, small_dir):
    plan = history.hot_goods_last_hour(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "<= 10" in plan.split("explode(sequence")[1]


def test_catalog_brands(spark):
    catalog = spark.createDataFrame([("Ace", "sport"), ("Bo", "home"), ("BO", "bags")], "brand string, goods_type string")
    orders = spark.createDataFrame([(1, " ACE ", None), (2, "Bo", None), (3, "bo", None), (4, None, "food"), (5, "Ace", "x")],
                                   "n int, brand string, goods_type string")
    got = sorted(tuple(r) for r in history.with_catalog_brand(orders, catalog).collect())
    assert got == [(1, "Ace", "sport"), (2, "Bo", "home"), (3, "bo", None), (4, None, "food"), (5, "Ace", "x")]


def test_repair_adds_what_the_stream_left_out(spark, small_dir):
    stored = {(r.dimension, r.key): (r.units, r.amount)
              for r in streams.feed_stream_dashboard_totals(spark, small_dir, processing_time=None).collect()}
    repaired = feed.feed_late_order_repair(spark, small_dir).collect()
    assert sum(r.late_orders for r in repaired) > 0
    for r in repaired:
        units, amount = stored.pop((r.dimension, r.key), (None if r.dimension == "user" else 0, 0))
        assert (None if r.units is None else r.units - r.late_units, r.amount - r.late_amount) == (units, amount)
    assert not stored


def test_streamed_store_is_the_streamed_totals(spark, small_dir, tmp_path):
    root = str(tmp_path / "run")
    rows = {(r.store_key, r.field): r.value
            for r in streams.feed_stream_result_store(spark, small_dir, root, processing_time=None).collect()}
    totals = streams.feed_stream_dashboard_totals(spark, small_dir, processing_time=None).collect()
    for r in totals:
        if r.dimension == "default":
            assert rows["total_units", None] == str(r.units) and rows["total_amount", None] == str(r.amount)
        elif r.dimension == "brand" and r.key is not None:
            assert rows["brand_units", r.key] == str(r.units) and rows["brand_amount", r.key] == str(r.amount)
        elif r.dimension == "user":
            assert rows["user_high_value_amount", r.key] == str(r.amount)
    series = {int(field): int(value) for (key, field), value in rows.items() if key == "minute_series"}
    assert sum(series.values()) == int(rows["total_units", None])
    assert rows["latest_minute", None] == f"{max(series)}:{series[max(series)]}"
    counters = store.endpoint_store_totals(spark, f"{root}/store").first()
    assert str(counters.total_units) == rows["total_units", None]
    # A second run without new messages leaves the store as it is.
    again = streams.feed_stream_result_store(spark, small_dir, root, processing_time=None).collect()
    assert {(r.store_key, r.field): r.value for r in again} == rows


def test_empty_tables_give_no_rows(spark, small_dir, tmp_path):
    from shopflow.plans import feed
    for name in ("shop_orders", "order_feed", "brand_catalog"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert history.clean_order_history(spark, str(tmp_path)).collect() == []
    assert feed.feed_ingest_validated_orders(spark, str(tmp_path)).collect() == []

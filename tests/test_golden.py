"""Golden results on nine hand-built orders that sit on window, slot,
threshold and rounding boundaries, run through the real jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.plans import orders, sequences

# Made-up orders (UTC): rows 1 and 2 straddle the 3000 threshold, 2 and 3 a
# minute, 4 and 5 a five-minute window, 6 and 7 a slot; 4 and 5 tie when
# truncated; brand A lands on a rounding half; row 9 folds into the first
# day's slot.
GOLDEN = [
    (1, "2022-12-27 00:00:00.000", "u1", "男", "digital", "A", 3000.00, 1, 3000.00, "paid"),
    (2, "2022-12-27 00:00:59.999", "u2", "女", "digital", "B", 3000.01, 1, 3000.01, "unpaid"),
    (3, "2022-12-27 00:01:00.000", "u1", "男", "food", "C", 25.50, 4, 102.00, "paid"),
    (4, "2022-12-27 00:04:59.000", "u3", "男", "sport", "D", 2500.05, 2, 5000.10, "paid"),
    (5, "2022-12-27 00:05:00.000", "u4", "女", "sport", "D", 2500.45, 2, 5000.90, "paid"),
    (6, "2022-12-27 00:09:59.000", "u2", "女", "food", "C", 10.00, 3, 30.00, "paid"),
    (7, "2022-12-27 00:10:00.000", "u1", "男", "digital", "A", 7050.00, 1, 7050.00, "paid"),
    (8, "2022-12-27 23:59:59.000", "u2", "女", "digital", "B", 4000.00, 1, 4000.00, "paid"),
    (9, "2022-12-28 00:03:00.000", "u3", "男", "food", "C", 20.00, 5, 100.00, "paid"),
]
M, W = "男", "女"


def _ms(text):
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    rows = []
    for seq, ts, user, gender, cat, brand, price, num, total, status in GOLDEN:
        ms = _ms(ts)
        rows.append((f"o{seq}", user, gender, f"{cat} goods {seq}", cat, brand, ts[:19], ms, price, num,
                     total, status, "somewhere", 130000000000 + seq,
                     dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)))
    schema = ("order_id string, user_name string, gender string, goods string, goods_type string, "
              "brand string, order_time string, order_time_series long, price double, num int, "
              "total_price double, status string, address string, phone long, arrival_ts timestamp_ntz")
    df = spark.createDataFrame(rows, schema).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
    df = df.withColumn("arrival_ts", F.to_utc_timestamp(F.col("arrival_ts"), F.current_timezone()))
    df.coalesce(1).write.parquet(str(folder / "shop_orders.parquet"))
    return str(folder)


def test_minute_windows(spark, golden_dir):
    w = orders._minute_windows(spark, golden_dir)
    got = sorted((r.s, r.units) for r in w.select(F.date_format("window_start", "dd HH:mm").alias("s"),
                                                     "units").collect())
    assert got == [("27 00:00", 2), ("27 00:01", 4), ("27 00:04", 2), ("27 00:05", 2), ("27 00:09", 3),
                   ("27 00:10", 1), ("27 23:59", 1), ("28 00:03", 5)]
    latest = orders.latest_closed_minute(spark, golden_dir).first()
    assert (latest.window_end_ms, latest.units) == (_ms("2022-12-28 00:04:00.000"), 5)


def test_totals_and_shares(spark, golden_dir):
    g = orders.grand_totals(spark, golden_dir).first()
    assert (g.units, g.amount) == (20, Decimal("27283.01"))
    genders = {r.gender: (r.units, r.amount, r.order_count)
               for r in orders.gender_totals(spark, golden_dir).collect()}
    assert genders == {M: (13, Decimal("15252.10"), 5), W: (7, Decimal("12030.91"), 4)}
    share = {r.gender: r.share_pct for r in orders.gender_unit_share(spark, golden_dir).collect()}
    assert share == {M: Decimal("65.00"), W: Decimal("35.00")}
    ranking = [(r.goods_type, r.units, r.amount)
               for r in orders.category_ranking(spark, golden_dir).orderBy("rank").collect()]
    assert ranking == [("food", 12, Decimal("232.00")), ("digital", 4, Decimal("17050.01")),
                       ("sport", 4, Decimal("10001.00"))]
    brands = {r.brand: (r.units, r.amount, r.amount_10k)
              for r in orders.brand_sales_report(spark, golden_dir).collect()}
    assert brands == {"A": (2, Decimal("10050.00"), Decimal("1.01")),
                      "B": (2, Decimal("7000.01"), Decimal("0.70")),
                      "C": (12, Decimal("232.00"), Decimal("0.02")),
                      "D": (4, Decimal("10001.00"), Decimal("1.00"))}


def test_user_rankings(spark, golden_dir):
    exact = [(r.user_name, r.amount)
             for r in orders.top_high_value_users(spark, golden_dir).orderBy("rank").collect()]
    assert exact == [("u1", Decimal("7050.00")), ("u2", Decimal("7000.01")),
                     ("u4", Decimal("5000.90")), ("u3", Decimal("5000.10"))]
    whole = [r.user_name for r in
             orders.top_users_truncated_ranking(spark, golden_dir).orderBy("rank").collect()]
    assert whole == ["u1", "u2", "u3", "u4"]
    spend = {r.user_name: r.amount for r in orders.user_spend(spark, golden_dir).collect()}
    assert spend == {"u1": Decimal("10152.00"), "u2": Decimal("7030.01"),
                     "u3": Decimal("5100.10"), "u4": Decimal("5000.90")}


def test_slots(spark, golden_dir):
    pivot = {r.slot: (r.male, r.female) for r in orders.slot_gender_pivot(spark, golden_dir).collect()}
    assert pivot == {"0.1h": (12, 6), "0.2h": (1, 0), "23.6h": (0, 1)}
    blocks = sequences.slot_units_by_count_blocks(spark, golden_dir, size=2)
    got = {}
    for r in blocks.collect():
        got.setdefault(r.slot, [0, 0])[0 if r.gender == M else 1] += r.units
    assert {k: tuple(v) for k, v in got.items()} == {"0.1h": (7, 6), "0.2h": (1, 0), "23.6h": (0, 1)}


def test_count_windows_and_running(spark, golden_dir):
    blocks = sequences.count_windows_per_gender(spark, golden_dir, size=2)
    got = sorted((r.gender, r.block_no, r.units) for r in blocks.collect())
    assert got == sorted([(M, 1, 5), (M, 2, 3), (W, 1, 3), (W, 2, 4)])
    running = sequences.running_gender_sums(spark, golden_dir, rows_per_bucket=2)
    by = {}
    for r in running.orderBy("arrival_ts").collect():
        by.setdefault(r.gender, []).append(r.running_units)
    assert by == {M: [1, 5, 7, 8, 13], W: [1, 3, 6, 7]}
    overall = [r.running_units for r in
               sequences.running_grand_totals(spark, golden_dir, rows_per_bucket=2)
               .orderBy("arrival_ts").collect()]
    assert overall == [1, 2, 6, 8, 10, 13, 14, 15, 20]

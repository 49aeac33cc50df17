"""Laws that hold whatever the data: totals add up, decoding undoes encoding,
an in-order stream equals the batch, and the distributed scan equals a
row-by-row scan."""

from __future__ import annotations

import os
import shutil

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions.money import money
from shopflow.operators import sequence
from shopflow.plans import orders, streams
from shopflow.sources import messages, tables


def test_dimension_totals_add_up(spark, mid_dir):
    g = orders.grand_totals(spark, mid_dir).first()
    for q in (orders.gender_totals, orders.category_totals, orders.brand_totals):
        t = q(spark, mid_dir).agg(F.sum("units"), F.sum("amount"), F.sum("order_count")).first()
        assert (t[0], t[1]) == (g.units, g.amount)
    assert orders.gender_order_counts(spark, mid_dir).agg(F.sum("order_count")).first()[0] == t[2]


def test_decode_undoes_encode(spark, data_root):
    data_dir = f"{data_root}/odd"
    o = tables.shop_orders(spark, data_dir)
    wire = o.select("arrival_ts", messages.encode_orders(o).alias("value"))
    back = messages.decode_orders(wire, "value", keep=("arrival_ts",))
    original = o.select("arrival_ts", "order_id", "user_name", "gender", "goods", "goods_type", "brand",
                        "order_time", F.col("order_time_series").alias("event_ms"),
                        money("price").alias("price"), "num", money("total_price").alias("total_price"),
                        "status", "address", "phone")
    decoded = back.select(*original.columns)
    assert original.exceptAll(decoded).count() == 0 and decoded.exceptAll(original).count() == 0
    assert back.where(~F.col("decoded")).count() == 0


def test_in_order_stream_equals_batch(spark, small_dir, tmp_path):
    # Made-up replay: the orders re-stamped to arrive exactly at their event
    # time, so no order is late and the stream must equal the batch windows.
    src = tmp_path / "src"
    o = tables.shop_orders(spark, small_dir).where(F.col("order_time_series").isNotNull()) \
        .withColumn("arrival_ts", F.timestamp_millis("order_time_series"))
    staging = str(tmp_path / "staging")
    o.orderBy("arrival_ts").coalesce(1).write.parquet(staging)
    os.makedirs(src / "shop_orders.parquet")
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(staging, f), src / "shop_orders.parquet" / f)
    streamed = streams.stream_minute_windows(spark, str(src))
    batch = orders._minute_windows(spark, str(src))
    key = ["window_start", "units", "amount"]
    assert streamed.select(key).exceptAll(batch.select(key)).count() == 0
    assert batch.select(key).exceptAll(streamed.select(key)).count() == 0


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-5, 9)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, rows_per_bucket=st.sampled_from([1, 3, 1000]), cut=st.integers(0, 41))
def test_prefix_scan_equals_row_by_row(spark, rows, rows_per_bucket, cut):
    data = [(i, k, pos, v) for i, (k, pos, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, pos long, v long")
    scans = [sequence.Scan("s", "sum", "v"), sequence.Scan("c", "count"), sequence.Scan("m", "max", "v")]
    got = sequence.prefix_scan(df, ["k"], ["pos", "seq"], F.col("pos"), scans,
                               rows_per_bucket=rows_per_bucket)
    got = {r.seq: (r.s, r.c, r.m) for r in got.collect()}
    ordered = sorted(data, key=lambda x: (x[2], x[0]))
    running = {}
    expect = {}
    for seq, k, _, v in ordered:
        s, c, m = running.get(k, (0, 0, None))
        s, c, m = s + v, c + 1, v if m is None else max(m, v)
        running[k] = (s, c, m)
        expect[seq] = (s, c, m)
    assert got == expect
    # A scan of the later rows goes on from the values of the earlier ones.
    before = df.where(F.col("pos") < cut).groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("c"), F.max("v").alias("m"))
    later = sequence.prefix_scan(df.where(F.col("pos") >= cut), ["k"], ["pos", "seq"], F.col("pos"), scans,
                                 rows_per_bucket=rows_per_bucket, carried=before)
    assert {r.seq: (r.s, r.c, r.m) for r in later.collect()} == {x[0]: expect[x[0]] for x in data if x[2] >= cut}
    late = sequence.late_flags(df.withColumn("event_ms", F.col("v") * 1000), ["pos"], F.col("pos"),
                               F.col("event_ms") + 1000, 0, strict_ties=True,
                               rows_per_bucket=rows_per_bucket)
    flags = {r.seq: r.is_late for r in late.collect()}
    for seq, _, pos, v in data:
        earlier = [x[3] * 1000 for x in data if x[2] < pos]
        assert flags[seq] == (bool(earlier) and v * 1000 + 1000 <= max(earlier)), (seq, data)


def test_hot_copy_group_spreads_and_stays_exact(spark):
    # Made-up orders: one arrival instant shared by a third of all rows
    # (identical copies), the rest spread out.
    rows = [("g", 500, 7)] * 40 + [("g" if i % 2 else "h", i * 10, i % 5) for i in range(80)]
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    scans = [sequence.Scan("s", "sum", "v"), sequence.Scan("c", "count")]
    got = sequence.prefix_scan(df, ["k"], ["pos"], F.col("pos"), scans, rows_per_bucket=5,
                               tiebreak=sequence.copies_tiebreak())
    got = sorted((r.k, r.pos, r.v, r.s, r.c) for r in got.collect())
    expect, running = [], {}
    for k, pos, v in sorted(rows, key=lambda x: x[1]):
        s, c = running.get(k, (0, 0))
        running[k] = (s + v, c + 1)
        expect.append((k, pos, v, s + v, c + 1))
    assert got == sorted(expect)
    # The copies are numbered 1..40 within their group whatever their buckets.
    hot = sorted(c for k, pos, v, s, c in got if (k, pos, v) == ("g", 500, 7))
    assert hot == list(range(hot[0], hot[0] + 40))
    flags = sequence.late_flags(df.withColumn("event_ms", F.col("pos") * 1000), ["pos"], F.col("pos"),
                                F.col("event_ms") + 1000, 0, strict_ties=True, rows_per_bucket=5)
    assert flags.count() == len(rows)


def test_burst_of_arrivals_is_split_and_exact(spark):
    # Made-up arrivals: a third of all rows packed into a very short burst.
    rows = [("g", i * 1000, 1) for i in range(2000)] + [("g", 777_000 + i, 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    with_pos = df.withColumn("_pos", F.col("pos"))
    bucket = sequence.bucket_of(F.col("_pos"), sequence.sampled_cuts(with_pos, len(rows), 100))
    sizes = [r["count"] for r in with_pos.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) >= 25 and max(sizes) <= 200
    placed = {r.pos: r.b for r in with_pos.select("pos", bucket.alias("b")).collect()}
    assert [placed[p] for p in sorted(placed)] == sorted(placed.values())
    got = sequence.prefix_scan(df, ["k"], ["pos"], F.col("pos"), [sequence.Scan("s", "sum", "v")],
                               rows_per_bucket=100)
    expect, total = {}, 0
    for _, pos, v in sorted(rows, key=lambda r: r[1]):
        total += v
        expect[pos] = total
    assert {r.pos: r.s for r in got.collect()} == expect

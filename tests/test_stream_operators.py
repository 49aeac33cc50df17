"""Spark-native stream windows versus the exact per-order rule, store merge
cases, and the live pipeline starter."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import store as kv
from shopflow.streaming import operators as sops
from shopflow.streaming.windows import AppendWindows, EventTimeWindows, run_available

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("event_ms", T.LongType()),
                       T.StructField("num", T.LongType()), T.StructField("amount", T.DecimalType(18, 2)),
                       T.StructField("seq", T.LongType())])

# Made-up batches: one order each, ms after midnight and a power-of-two quantity,
# so every sum shows which orders it contains.
BATCHES = [(10000, 1), (62999, 2), (59000, 4), (63000, 8), (20000, 16), (30000, 32), (125000, 64)]


def _batch_files(spark, folder):
    os.makedirs(folder)
    for i, (ms, num) in enumerate(BATCHES):
        path = os.path.join(folder, f"b{i}")
        spark.createDataFrame([("k", ms, num, Decimal(num), i)], SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            p = os.path.join(path, f)
            os.utime(p, (1_000_000 + i, 1_000_000 + i))
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(folder, "b*"))


def test_native_watermark_versus_exact_rule(spark, tmp_path):
    folder = _batch_files(spark, str(tmp_path / "in"))
    native = sops.stream_window_metrics(_stream(spark, folder), None, "1 minute", delay="3 seconds")
    q = (native.writeStream.outputMode("append").format("memory").queryName("native_windows")
         .option("checkpointLocation", str(tmp_path / "ck1")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r.units for r in spark.table("native_windows").collect())
    assert got == [10, 21]          # Spark counts order 5 (16) in the batch after the watermark moved

    root = str(tmp_path / "exact")
    out = AppendWindows(root)
    handler = EventTimeWindows(root, [], "1 minute", "3 seconds", ["seq"], lambda: F.col("seq"),
                               {"units": "num", "amount": "amount"}, out)
    run_available(_stream(spark, folder), handler, str(tmp_path / "ck2"))
    handler.finish(spark)
    assert sorted(r.units for r in out.read(spark).collect()) == [5, 10, 64]


def test_merge_cases(spark):
    st = spark.createDataFrame([(Decimal("10.50"),)], "value decimal(38,2)")
    d = spark.createDataFrame([(Decimal("0.25"),)], "value decimal(38,2)")
    assert kv.accumulate_scalar(st, d).first().value == Decimal("10.75")
    assert kv.accumulate_scalar(st.limit(0), d).first().value == Decimal("0.25")
    a = spark.createDataFrame([("A", 1), ("B", 2)], "k string, value long")
    b = spark.createDataFrame([("B", 3), ("C", 4)], "k string, value long")
    assert {r.k: r.value for r in kv.accumulate_keyed(a, b, ["k"]).collect()} == {"A": 1, "B": 5, "C": 4}
    assert {r.k: r.value for r in kv.replace_keyed(a, b.limit(1), ["k"]).collect()} == {"A": 1, "B": 3}
    m1 = spark.createDataFrame([("s", {"男": 11})], "slot string, m map<string,bigint>")
    m2 = spark.createDataFrame([("s", {"男": 5, "女": 2})], "slot string, m map<string,bigint>")
    assert kv.accumulate_maps(m1, m2, "slot", "m").first().m == {"男": 16, "女": 2}
    p1 = spark.createDataFrame([(1000, 4)], "time_ms long, units long")
    p2 = spark.createDataFrame([(2000, 9)], "time_ms long, units long")
    assert tuple(kv.replace_scalar(p1, p2, "time_ms").first()) == (2000, 9)


def test_pipeline_keeps_the_store_that_endpoints_read(spark, small_dir, tmp_path):
    from shopflow.plans import store, streams
    root = str(tmp_path / "live")
    q = sops.start_pipeline(streams.valid_feed_stream(spark, small_dir), root, every="1 second")
    try:
        q.processAllAvailable()
        live = store.endpoint_store_totals(spark, root).first()
    finally:
        q.stop()
    closed = {(r.dimension, r.key): r for r in streams.feed_stream_dashboard_totals(spark, small_dir).collect()}
    # A few last windows stay open until later orders close them.
    assert 0.9 * closed["default", "default"].units < live.total_units < closed["default", "default"].units
    assert store.endpoint_slot_chart(spark, root).count() > 0
    assert store.endpoint_brand_sell(spark, root).count() > 0

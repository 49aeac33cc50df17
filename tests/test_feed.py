"""Topic message jobs against made-up messages and a brute-force decoder."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shopflow.plans import feed
from shopflow.sources import messages

from . import brute
from .oracle import assert_same

# Made-up messages covering the dirty shapes a topic can deliver.
CASES = [
    ('{"orderId":"1","num":2,"totalPrice":10.5,"orderTimeSeries":1000}', True, True),
    ('{"num":"8","totalPrice":"6047.845","orderTimeSeries":"1000"}', True, True),
    ('{"num":2.0,"totalPrice":1,"orderTimeSeries":1000}', True, True),
    ('{"num":2.5,"totalPrice":1,"orderTimeSeries":1000}', True, False),
    ("{'num':3,'totalPrice':1,'orderTimeSeries':1000}", True, True),
    ('{num:4,totalPrice:1,orderTimeSeries:1000}', True, True),
    ('{"num":5,"totalPrice":1,"orderTimeSeries":1000} #', True, True),
    ('{"num":6,"totalPrice":1,"orderTimeSeries":1000}\n{}', True, True),
    ('  {"num": 7, "totalPrice": 1, "orderTimeSeries": 1000, "gender": "\\u7537"} \n', True, True),
    ('{"num":1,"totalPrice":1,"orderTimeSeries":1000,"coupon":{"off":5}}', True, True),
    ('{"num":1,"totalPrice":1}', True, False),
    ('{"num":null,"totalPrice":1,"orderTimeSeries":1000}', True, False),
    ("{}", True, False),
    ("[]", False, False),
    ('[{"num":1,"totalPrice":1,"orderTimeSeries":1000}]', False, False),
    ("42", False, False),
    ("null", False, False),
    ("true", False, False),
    ('{"num":1,"totalPrice":1,"orderTime', False, False),
    ('\t\n {"num":1,"totalPrice":1,"orderTimeSeries":1000}', True, True),
]
BLANKS = ["", "   ", "\t", " \t ", "　", "\n\r"]


def test_blank_and_decode_cases(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(CASES)] + \
        [(100 + i, v) for i, v in enumerate(BLANKS)] + [(200, None)]
    df = spark.createDataFrame(rows, "feed_offset long, value string")
    kept = messages.drop_blank(df)
    assert sorted(r.feed_offset for r in kept.collect()) == list(range(len(CASES)))
    dec = messages.decode_orders(kept, keep=("feed_offset",))
    got = {r.feed_offset: r for r in dec.withColumn("valid", messages.is_valid()).collect()}
    for i, (value, decoded, valid) in enumerate(CASES):
        assert got[i].decoded == decoded, value
        assert bool(got[i].valid) == valid, value
    assert got[1].num == 8 and got[1].total_price == Decimal("6047.85")
    assert got[2].num == 2
    assert got[8].gender == "男"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = duckdb.sql(f"SELECT feed_offset, value FROM '{data_dir}/order_feed.parquet'").fetchall()
    expect = {}
    for off, value in raw:
        if brute.is_blank(value):
            continue
        ok, fields = brute.decode(value)
        t = brute.typed(fields)
        expect[off] = (ok, t["order_id"], t["user_name"], t["gender"], t["goods_type"],
                       t["brand"], t["event_ms"], t["num"], t["total_price"])
    got = {r[0]: tuple(r[1:]) for r in feed.decode_order_messages(spark, data_dir).collect()}
    assert got == expect
    valid = {r.feed_offset for r in feed.valid_order_messages(spark, data_dir).collect()}
    assert valid == {o for o, e in expect.items()
                     if e[0] and e[6] is not None and e[7] is not None and e[8] is not None}


def test_drop_blank_matches_sql(spark, mid_dir):
    assert assert_same(feed.drop_blank_messages(spark, mid_dir), feed.DROP_BLANK_MESSAGES_SQL,
                       mid_dir) > 0


@pytest.mark.parametrize("rows_per_bucket", [50, 10_000_000])
def test_late_audit_matches_brute_force(spark, mid_dir, rows_per_bucket):
    v = feed.valid_feed(spark, mid_dir).select("broker_ts", "feed_offset", "event_ms", "num")
    rows = sorted(v.collect(), key=lambda r: (r.broker_ts, r.feed_offset))
    flags = brute.late_flags([(None, r.event_ms) for r in rows])
    expect = {}
    for r, late in zip(rows, flags):
        if late:
            w = r.event_ms - r.event_ms % 60000
            n, u = expect.get(w, (0, 0))
            expect[w] = (n + 1, u + r.num)
    got = feed.late_row_audit_by_minute(spark, mid_dir, rows_per_bucket=rows_per_bucket)
    got = {r[0]: (r[1], r[2]) for r in got.select(F.unix_millis("window_start"), "late_orders",
                                                  "late_units").collect()}
    assert got == expect and len(expect) > 0


def test_ingest_writes_valid_and_quarantine(spark, mid_dir):
    out = spark.sparkContext.getCheckpointDir() + "/ingest-test"
    valid = feed.feed_ingest_validated_orders(spark, mid_dir, out_path=out)
    n_valid = valid.count()
    table = spark.read.parquet(out)
    n_quarantine = table.where("outcome = 'quarantine'").count()
    assert n_valid == feed.valid_order_messages(spark, mid_dir).count()
    assert n_valid + n_quarantine == feed.drop_blank_messages(spark, mid_dir).count()
    assert table.where("outcome = 'quarantine' AND raw_value IS NULL").count() == 0


def test_brand_report_equals_plain_totals(spark, mid_dir):
    rep = {r.brand: (r.units, r.amount) for r in feed.feed_brand_sales_report(spark, mid_dir).collect()}
    v = feed.valid_feed(spark, mid_dir).groupBy("brand").agg(F.sum("num"), F.sum("total_price"))
    plain = {r[0]: (r[1], r[2]) for r in v.collect()}
    assert rep == plain


def test_arrival_windows_match_brute_force(spark, mid_dir):
    rows = feed.valid_feed(spark, mid_dir).select(
        F.unix_micros("broker_ts").alias("us"), "gender", "goods_type", "brand", "user_name", "num",
        "total_price").collect()
    expect = {}
    for r in rows:
        start = r.us // 5_000_000 * 5000
        for dim, key in (("default", "default"), ("gender", r.gender), ("goods_type", r.goods_type),
                         ("brand", r.brand), ("user", r.user_name)):
            u, a = expect.get((dim, key, start), (0, Decimal(0)))
            expect[(dim, key, start)] = (u + r.num, a + r.total_price)
    got = feed.feed_arrival_window_sums(spark, mid_dir).select(
        "dimension", "key", F.unix_millis("window_start").alias("s"), "units", "amount").collect()
    assert {(r.dimension, r.key, r.s): (r.units, r.amount) for r in got} == expect

"""Export-file jobs against a brute-force reading of the same lines."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shopflow.plans import files
from shopflow.sources import messages

from . import brute


def _lines(data_dir):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{data_dir}/order_lines.parquet'").fetchall()
    out = []
    for fname, no, line in rows:
        ok, fields = brute.decode(line)
        out.append((fname, no, ok, brute.typed(fields)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_read_and_totals(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = _lines(data_dir)
    assert all(brute.valid(ok, t) for _, _, ok, t in lines)
    got = {(r.file_name, r.line_no): (r.num, r.total_price, r.gender)
           for r in files.order_file_strict_read(spark, data_dir).collect()}
    assert got == {(f, n): (t["num"], t["total_price"], t["gender"]) for f, n, _, t in lines}

    expect = defaultdict(lambda: [0, Decimal(0)])
    for _, _, _, t in lines:
        for dim, key in (("default", "default"), ("gender", t["gender"]),
                         ("goods_type", t["goods_type"]), ("brand", t["brand"])):
            expect[(dim, key)][0] += t["num"]
            expect[(dim, key)][1] += t["total_price"]
        if t["total_exact"] > 3000:
            expect[("user", t["user_name"])][0] = None
            expect[("user", t["user_name"])][1] += t["total_price"]
    out = spark.sparkContext.getCheckpointDir() + f"/file-totals-{folder}"
    totals = files.file_batch_dashboard_totals(spark, data_dir, out_path=out)
    got = {(r.dimension, r.key): [r.units, r.amount] for r in totals.collect()}
    assert got == {k: v for k, v in expect.items()}


def test_invalid_line_fails_the_read(spark, tmp_path):
    # Made-up export lines; the second one is not an order.
    rows = [("a.jsonl", 1, '{"num":1,"totalPrice":2,"orderTimeSeries":3}'),
            ("a.jsonl", 2, '{"num":1,"totalPrice":2'),
            ("a.jsonl", 3, '{"num":1,"totalPrice":2,"orderTimeSeries":3}')]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    with pytest.raises(Exception, match="invalid order record"):
        messages.read_lines_strict(df).select("file_name").collect()
    out = str(tmp_path / "never")
    with pytest.raises(Exception):
        messages.read_lines_strict(df).write.parquet(out)
    assert not (tmp_path / "never" / "_SUCCESS").exists()


@pytest.mark.parametrize("rows_per_bucket", [23, 10_000_000])
def test_slot_units_by_count_matches_brute_force(spark, mid_dir, rows_per_bucket):
    lines = sorted(_lines(mid_dir), key=lambda x: (x[0].encode(), x[1]))
    per_gender = defaultdict(list)
    for _, _, _, t in lines:
        per_gender[t["gender"]].append(t)
    expect = defaultdict(int)
    for g, ts in per_gender.items():
        full = len(ts) // 100 * 100
        for t in ts[:full]:
            text = t["order_time"] or ""
            m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)", text)
            if m:
                expect[(f"{int(m.group(4))}.{int(m.group(5)) // 10 + 1}h", g)] += t["num"]
    got = files.file_batch_slot_units_by_count(spark, mid_dir, rows_per_bucket=rows_per_bucket)
    assert {(r.slot, r.gender): r.units for r in got.collect()} == dict(expect)


def test_running_store_values(spark, mid_dir):
    lines = _lines(mid_dir)
    units = sum(t["num"] for *_, t in lines)
    amount = sum(t["total_price"] for *_, t in lines)
    got = {(r.store_key, r.field): r.value for r in files.file_running_store_values(spark, mid_dir).collect()}
    assert got[("running_totals", None)] == f"{units},{amount:.2f}"
    counts = defaultdict(int)
    for *_, t in lines:
        counts[t["gender"]] += 1
    assert {k[1]: int(v) for k, v in got.items() if k[0] == "gender_order_count"} == dict(counts)


def test_export_round_trip(spark, small_dir):
    out = spark.sparkContext.getCheckpointDir() + "/export-test"
    exported = files.orders_export_json_lines(spark, small_dir, out_path=out)
    src = duckdb.sql(f"SELECT * EXCLUDE (arrival_ts) FROM '{small_dir}/shop_orders.parquet'").fetchall()
    cols = ["order_id", "user_name", "gender", "goods", "goods_type", "brand", "order_time",
            "order_time_series", "price", "num", "total_price", "status", "address", "phone"]
    wire = list(brute.WIRE)
    expect = sorted(repr(tuple(r)) for r in src)
    got = []
    for r in exported.collect():
        obj = json.loads(r.value)
        got.append(repr(tuple(obj.get(w) for w in wire)))
    assert len(cols) == len(wire)
    assert sorted(got) == expect
    # The publish form carries the same values, unkeyed.
    msgs = files.orders_publish_to_topic(spark, small_dir)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    assert sorted(repr(tuple(json.loads(r.value).get(w) for w in wire)) for r in msgs.collect()) == expect

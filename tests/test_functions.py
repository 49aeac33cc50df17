"""Column functions on made-up edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.functions import (format_millis, in_ten_thousands, json_number, line_total, money,
                                money_text, order_time_slot, pack_values, parse_order_time, slot_label)


def _ms(y, mo, d, h=0, mi=0, s=0, milli=0):
    return int(dt.datetime(y, mo, d, h, mi, s, milli * 1000, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_money_rounds_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (None,), (1e-3,)], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("0.13"), None, Decimal("0.00")]
    assert [r[0] for r in df.select(money_text(money("x"))).collect()][:2] == ["1.01", "2.68"]


def test_ten_thousands_and_line_totals(spark):
    df = spark.createDataFrame([(Decimal("10050.00"),), (Decimal("4999.99"),), (Decimal("232.00"),)],
                               "a decimal(28,2)")
    assert [r[0] for r in df.select(in_ten_thousands("a")).collect()] == \
        [Decimal("1.01"), Decimal("0.50"), Decimal("0.02")]
    lines = spark.createDataFrame([(2500.045, 2), (25.5, 4)], "p double, n int")
    assert [r[0] for r in lines.select(line_total("p", "n")).collect()] == \
        [Decimal("5000.10"), Decimal("102.00")]


def test_slot_labels_at_boundaries(spark):
    cases = [(_ms(2022, 12, 27, 0, 0), "0.1h"), (_ms(2022, 12, 27, 0, 9, 59, 999), "0.1h"),
             (_ms(2022, 12, 27, 0, 10), "0.2h"), (_ms(2022, 12, 27, 13, 35), "13.4h"),
             (_ms(2022, 12, 27, 23, 59, 59), "23.6h"), (_ms(2022, 12, 28, 0, 3), "0.1h")]
    df = spark.createDataFrame([(ms,) for ms, _ in cases], "ms long")
    assert [r[0] for r in df.select(slot_label("ms")).collect()] == [label for _, label in cases]
    local = [r[0] for r in df.select(slot_label("ms", "+08:00")).collect()]
    assert local[0] == "8.1h" and local[4] == "7.6h"


def test_parse_order_time(spark):
    texts = ["2026-03-02 00:02:09", "2026/03/02 00:02:09", "2026-03-02 00:02:09x", "",
             None, "2026-02-30 10:00:00", "2026-03-02 24:00:00", "2026-3-2 0:02:09"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_millis(parse_order_time("t"))).collect()]
    assert got == [_ms(2026, 3, 2, 0, 2, 9)] + [None] * 7


def test_order_time_slots(spark):
    texts = ["2026-03-02 00:09:59", "2026-03-02 23:50:00", "1969-12-31 23:10:00", "0000-02-29 01:00:00", "2026-02-29 01:00:00",
             "2026-03-02", "2026-03-02 1:00:00", "2026-03-02 01:00:00Z", "2026-03-02 01:00:00.5", " 2026-03-02 01:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(order_time_slot("t")).collect()] == ["0.1h", "23.6h", "23.2h", "1.1h"] + [None] * 8


def test_format_in_zones(spark):
    ms = _ms(2026, 3, 2, 23, 59, 59, 999)
    df = spark.createDataFrame([(ms,)], "ms long")
    row = df.select(format_millis("ms"), format_millis("ms", "yyyy/MM/dd HH:mm:ss"),
                    format_millis("ms", tz="+08:00"), format_millis("ms", tz="Asia/Shanghai")).first()
    assert tuple(row) == ("2026-03-02 23:59:59", "2026/03/02 23:59:59", "2026-03-03 07:59:59",
                          "2026-03-03 07:59:59")


def test_json_entries_and_packing(spark):
    # Made-up stored slot documents, including broken and non-object ones.
    docs = ['{"男":"16.00","女":2.0}', '{"男": 5}', '{}', '{"男":4537', '[1,2]', '{"男":"x"}', None]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [(r[0], r[1]) for r in df.select(json_number("d", "男"), json_number("d", "女")).collect()]
    assert got == [(16, 2), (5, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0)]
    p = spark.createDataFrame([(1000, 4, Decimal("10.50"))], "ms long, u long, a decimal(28,2)")
    assert tuple(p.select(pack_values(":", "ms", "u"), pack_values(",", "u", "a")).first()) == \
        ("1000:4", "4,10.50")


def test_white_space_before_a_message_is_trimmed(spark):
    from shopflow.sources.messages import decode_orders

    rows = spark.createDataFrame([("\f\x0b {\"num\": 2}",), ("\x0b[]",)], "value string")
    assert [(r["decoded"], r["num"]) for r in decode_orders(rows).collect()] == [(True, 2), (False, None)]

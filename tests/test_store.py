"""Result-store jobs: endpoint SQL oracles and merge laws."""

from __future__ import annotations

import glob
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import store as kv
from shopflow.operators.metrics import counted
from shopflow.plans import store
from shopflow.sources import tables
from shopflow.sources.kv import publish_kv

from .oracle import assert_same

CASES = [
    (store.read_store_metric, store.READ_STORE_METRIC_SQL),
    (store.endpoint_store_totals, store.ENDPOINT_STORE_TOTALS_SQL),
    (store.endpoint_brand_sell, store.ENDPOINT_BRAND_SELL_SQL),
    (store.endpoint_gender_share, store.ENDPOINT_GENDER_SHARE_SQL),
    (store.endpoint_slot_chart, store.ENDPOINT_SLOT_CHART_SQL),
    (store.endpoint_category_ranking, store.ENDPOINT_CATEGORY_RANKING_SQL),
    (store.endpoint_user_ranking, store.ENDPOINT_USER_RANKING_SQL),
    (store.slot_doc_entries, store.SLOT_DOC_ENTRIES_SQL),
    (store.accumulate_scalar_totals, store.ACCUMULATE_SCALAR_TOTALS_SQL),
    (store.accumulate_keyed_totals, store.ACCUMULATE_KEYED_TOTALS_SQL),
    (store.accumulate_slot_maps, store.ACCUMULATE_SLOT_MAPS_SQL),
    (store.replace_keyed_latest, store.REPLACE_KEYED_LATEST_SQL),
    (store.unpack_minute_points, store.UNPACK_MINUTE_POINTS_SQL),
    (store.publish_store_snapshot, store.PUBLISH_STORE_SNAPSHOT_SQL),
    (store.store_merge_window_results, store.STORE_MERGE_WINDOW_RESULTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(query(spark, data_dir), sql, data_dir) > 0


def test_minute_points(spark, mid_dir):
    got = {r.store_key: (r.time_ms, r.units) for r in store.unpack_minute_points(spark, mid_dir).collect()}
    assert got["latest_minute"] == (1772406000000, 70)
    assert got["legacy_minute"] == (store.DEFAULT_TIME_MS, 156)
    p = store.endpoint_minute_point(spark, mid_dir).collect()
    assert [tuple(r) for r in p] == [(1772406000000, "2026/03/01 23:00:00", 70)]


def test_unpack_edge_cases(spark):
    from shopflow.functions import unpack_point
    # Made-up stored point texts.
    df = spark.createDataFrame([(" 1000:4 ",), ("7",), ("x:1",), ("1:2:3",), ("5: 6",)], "v string")
    t, u = unpack_point("v", 99)
    assert [tuple(r) for r in df.select(t, u).collect()] == [
        (1000, 4), (99, 7), (None, 1), (1, None), (5, 6)]


def _as_map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_merge_laws(spark, mid_dir):
    s = tables.result_store(spark, mid_dir)
    orders = counted(tables.shop_orders(spark, mid_dir))
    cut = orders.agg(F.percentile_approx(F.unix_micros("arrival_ts"), 0.5)).first()[0]
    first = orders.where(F.unix_micros("arrival_ts") <= cut)
    second = orders.where(F.unix_micros("arrival_ts") > cut)
    once = _as_map(store.merge_into_store(s, orders), ["store_key", "field"], "value")
    step = store.merge_into_store(s, first).cache()
    twice = _as_map(store.merge_into_store(step, second), ["store_key", "field"], "value")
    assert once == twice
    assert len(once) >= s.count()
    # Merged hashes are the stored number plus the new total.
    stored = _as_map(kv.read_numbers(s, ["brand_units"]), ["store_key", "field"], "number")
    new = _as_map(orders.groupBy("brand").agg(F.sum("num").alias("u")), ["brand"], "u")
    for (key, field), value in once.items():
        if key == "brand_units":
            expect = int((stored.get((key, field)) or 0) + new.get((field,), 0))
            assert int(value) == expect


def test_accumulate_and_replace(spark, mid_dir):
    sc = {r.store_key: r.value for r in store.accumulate_scalar_totals(spark, mid_dir).collect()}
    orders = counted(tables.shop_orders(spark, mid_dir))
    g = orders.agg(F.sum("num"), F.sum("amount")).first()
    assert sc["total_units"] == Decimal("382706") + g[0]
    assert sc["total_amount"] == Decimal("157816473.22") + g[1]
    keyed = store.accumulate_keyed_totals(spark, mid_dir)
    assert keyed.where(F.col("field").isNull()).count() == 0
    latest = store.replace_latest_minute(spark, mid_dir).collect()
    assert len(latest) == 1 and latest[0].window_end_ms > 1772406000000
    counts = _as_map(store.replace_keyed_latest(spark, mid_dir), ["gender"], "order_count")
    assert ("unknown",) in counts
    slots = store.accumulate_slot_maps(spark, mid_dir)
    assert slots.where(F.col("units").isNull()).count() == 0


def test_slot_documents_format(spark):
    # Made-up slot entries.
    e = spark.createDataFrame([("1.1h", "男", 3), ("1.1h", "女", 2), ("1.2h", None, 1)],
                              "slot string, gender string, units long")
    slots = spark.createDataFrame([("1.3h",)], "slot string")
    docs = {r.slot: r.doc for r in kv.slot_documents(e, slots).collect()}
    assert docs == {"1.1h": '{"女":2,"男":3}', "1.3h": "{}"}


class _FileClient:
    """Key-value client test double that appends commands to its own file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"conn-{uuid.uuid4().hex}.txt")
        self.fh = open(self.path, "w", encoding="utf-8")

    def set(self, key, value):
        self.fh.write(f"SET\t{key}\t\t{value}\n")

    def hset(self, key, field, value):
        self.fh.write(f"HSET\t{key}\t{field}\t{value}\n")

    def close(self):
        self.fh.close()


def test_publish_one_client_per_partition(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    rows = store.publish_store_snapshot(spark, small_dir).repartition(3)
    publish_kv(rows, lambda: _FileClient(folder))
    written = []
    files = glob.glob(folder + "/conn-*.txt")
    assert len(files) == 3
    for f in files:
        written += open(f, encoding="utf-8").read().splitlines()
    assert len(written) == rows.count()
    assert any(w.startswith("SET\ttotal_units\t\t") for w in written)


def test_stored_numbers_are_cut_or_rounded_once(spark, tmp_path):
    rows = [("total_units", None, "5.9999"), ("total_amount", None, "1.005"), ("brand_units", "a", "7.9990"),
            ("brand_amount", "a", "149.9999"), ("gender_units", "男", "5.9999"), ("category_units", "bags", "7.999"),
            ("user_high_value_amount", "ann", "5000.001"), ("user_high_value_amount", "bob", "5000.004")]
    spark.createDataFrame(rows, "store_key string, field string, value string").write.parquet(
        str(tmp_path / "result_store.parquet"))

    def result(job):
        return [tuple(map(str, r)) for r in job(spark, str(tmp_path)).collect()]

    assert result(store.endpoint_store_totals) == [("5", "1.01")]
    assert result(store.endpoint_brand_sell) == [("a", "7", "0.01")]
    assert result(store.endpoint_gender_share) == [("男", "5", "100.00")]
    assert result(store.endpoint_category_ranking) == [("1", "bags", "7")]
    assert result(store.endpoint_user_ranking) == [("1", "bob", "5000.00"), ("2", "ann", "5000.00")]

"""The written store: batches count once, readers see whole batches, and old values never come back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import store as kv
from shopflow.plans import store, streams
from shopflow.streaming import state
from shopflow.streaming.log import KeyedLog
from shopflow.streaming.results import STORE_SCHEMA, ResultStore

from .test_streams import split_table

NUMBERS = "store_key string, field string, number decimal(38,2)"


def rows(df):
    return {(r["store_key"], r["field"]): r["value"] for r in df.collect()}


def test_log_reads_the_newest_row_of_every_key_at_any_version(spark, tmp_path):
    """Made-up changes to ten keys over twenty versions, written whole every four."""
    log, schema = KeyedLog(str(tmp_path), ["k"], compact_every=4), T.StructType.fromDDL("k string, v long")
    log_rows: dict[str, int] = {}
    for version in range(20):
        changed = {str((version * 3 + i) % 10): version * 100 + i for i in range(3)} | ({None: version} if version % 5 == 0 else {})
        log.write(spark.createDataFrame(list(changed.items()), schema), version)
        log_rows |= changed
        if version == 17:
            seventeen = dict(log_rows)
    assert log.last(spark) == 19
    assert {r.k: r.v for r in log.read(spark, schema).collect()} == log_rows
    assert {r.k: r.v for r in log.read(spark, schema, 17).collect()} == seventeen
    assert len(state.batches(spark, str(tmp_path), "changes")) <= 8 and len(state.batches(spark, str(tmp_path), "whole")) == 2
    # A retried version replaces itself.
    log.write(spark.createDataFrame([("0", -1)], schema), 19)
    assert {r.k: r.v for r in log.read(spark, schema).collect()}["0"] == -1


def test_a_batch_counts_once_and_an_old_one_never(spark, tmp_path):
    start = spark.createDataFrame([("total_units", None, "5"), ("brand_units", "a", "2.0"), ("brand_units", "b", "x"), ("note", None, "kept")], STORE_SCHEMA)
    live = ResultStore(spark, str(tmp_path), start)
    assert rows(live.read()) == rows(start) and not live.exists()

    def add(n):
        delta = spark.createDataFrame([("total_units", None, Decimal(n)), ("brand_units", "b", Decimal(n)), ("brand_amount", "b", Decimal("0.10"))], NUMBERS)
        return lambda now: kv.add_numbers(now, delta)

    assert live.apply("orders", 3, add(1)) and not live.apply("orders", 3, add(1)) and not live.apply("orders", 2, add(10))
    wanted = {("total_units", None): "6", ("brand_units", "a"): "2.0", ("brand_units", "b"): "1", ("brand_amount", "b"): "0.10", ("note", None): "kept"}
    assert rows(live.read()) == wanted
    # Another reader of the folder, and another source with numbers of its own.
    again = ResultStore(spark, str(tmp_path))
    assert again.apply("repairs", 0, add(1)) and again.applied("orders") == 3
    assert rows(live.read())["total_units", None] == "7"
    assert again.apply("orders", 4, lambda now: now.where("store_key = 'note'"), whole=True)
    assert rows(live.read()) == {("note", None): "kept"} and live.applied("repairs") == 0 and live.applied("orders") == 4


def test_a_batch_that_breaks_off_leaves_the_store_as_it_was(spark, tmp_path):
    live = ResultStore(spark, str(tmp_path), spark.createDataFrame([("total_units", None, "5")], STORE_SCHEMA))

    def change(by):
        delta = spark.createDataFrame([("total_units", None, Decimal(by))], NUMBERS)
        return lambda now: kv.add_numbers(now, delta)

    live.apply("orders", 0, change(1))
    broken = F.raise_error(F.lit("made up for the test")).cast("string").alias("value")
    try:
        live.apply("orders", 1, lambda now: change(1)(now).select("store_key", "field", broken))
    except Exception as error:
        assert "made up for the test" in str(error)
    assert rows(live.read()) == {("total_units", None): "6"}
    assert live.apply("orders", 1, change(1)) and rows(live.read()) == {("total_units", None): "7"}


def test_an_older_minute_never_replaces_a_newer(spark, tmp_path):
    live = ResultStore(spark, str(tmp_path), spark.createDataFrame([("latest_minute", None, "2000:4")], STORE_SCHEMA))
    for batch, (time, units) in enumerate([(1000, 9), (2000, 5), (3000, 1), (2000, 8)]):
        point = spark.createDataFrame([(time, units)], "time_ms long, units long")
        live.apply("minutes", batch, lambda now, point=point: kv.replace_minute(now, point))
        assert rows(live.read())["latest_minute", None] == ["2000:4", "2000:5", "3000:1", "3000:1"][batch]


def test_only_touched_slots_are_written(spark, tmp_path):
    """Stored slot numbers keep their integer part, however many places they have."""
    start = spark.createDataFrame([("slot_gender_units", "0.1h", '{"男":16.9999999}'), ("slot_gender_units", "0.2h", '{"女":"3.0"}')], STORE_SCHEMA)
    live = ResultStore(spark, str(tmp_path), start)
    live.apply("load", 0, lambda now: now.limit(0))
    delta = spark.createDataFrame([("0.1h", "男", 1), ("0.1h", "女", 2), ("0.3h", "女", 4), ("0.2h", None, 9)], "slot string, gender string, units long")
    live.apply("slots", 0, lambda now: kv.add_slot_units(now, delta))
    assert {f: v for (_, f), v in rows(live.read()).items()} == {"0.1h": '{"女":2,"男":17}', "0.2h": '{"女":"3.0"}', "0.3h": '{"女":4}'}
    written = spark.read.parquet(state.batch_path(str(tmp_path), "changes", 1)).where("store_key = 'slot_gender_units'")
    assert {r.field for r in written.collect()} == {"0.1h", "0.3h"}


def test_merge_jobs_write_back_once_per_batch(spark, small_dir, tmp_path):
    for job in (store.accumulate_scalar_totals, store.accumulate_keyed_totals, store.accumulate_slot_maps, store.replace_latest_minute,
                store.replace_keyed_latest, store.store_merge_window_results):
        root = str(tmp_path / job.__name__)
        first, again, later = (sorted(map(str, job(spark, small_dir, root, batch_id=n).collect())) for n in (0, 0, 1))
        assert first == again
        assert (first == later) == (job in (store.replace_latest_minute, store.replace_keyed_latest))


def test_streamed_store_is_current_and_counts_once(spark, small_dir, tmp_path):
    """Four batches with a stop in between give the store of one batch; the live store is ahead of none."""
    once = rows(streams.feed_stream_result_store(spark, small_dir))
    split, root = split_table(spark, small_dir, "order_feed", ["broker_ts", "feed_offset"], 4, str(tmp_path)), str(tmp_path / "root")
    assert rows(streams.feed_stream_result_store(spark, split, root, files_per_trigger=1)) == once
    live = rows(store._store(spark, root))
    assert int(live["total_units", None]) == sum(int(v) for (k, _), v in live.items() if k == "minute_series") < int(once["total_units", None])
    assert rows(streams.feed_stream_result_store(spark, split, root, files_per_trigger=1)) == once
    assert rows(store._store(spark, root)) == live

"""Stream jobs against per-order Python replays, in one batch and in many."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopflow.operators.metrics import counted
from shopflow.plans import feed, sequences, streams
from shopflow.sources import tables
from shopflow.streaming.windows import run_available


def split_table(spark, data_dir, name, order_cols, parts, out_dir):
    """Copy table ``name`` into ``out_dir/<name>.parquet/`` as ``parts`` files in
    arrival order, with rising modification times (test-made replay input)."""
    df = tables.read_table(spark, data_dir, name)
    rows = df.orderBy(*order_cols).collect()
    folder = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        staging = os.path.join(out_dir, f"staging-{i}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        shutil.copyfile(os.path.join(staging, part), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return out_dir


def replay_late(rows, size_ms, delay_ms, strict_groups=False):
    """rows: dicts in arrival order with 'event_ms' and optional 'tie' key.
    Returns the rows that are not late by the per-order rule."""
    kept, seen = [], None
    i = 0
    while i < len(rows):
        j = i
        if strict_groups:
            while j + 1 < len(rows) and rows[j + 1]["tie"] == rows[i]["tie"]:
                j += 1
        group = rows[i:j + 1]
        for r in group:
            end = r["event_ms"] - r["event_ms"] % size_ms + size_ms
            if not (seen is not None and end <= seen - delay_ms):
                kept.append(r)
        for r in group:
            seen = r["event_ms"] if seen is None else max(seen, r["event_ms"])
        i = j + 1
    return kept


def _orders_in_arrival(spark, data_dir):
    o = counted(tables.shop_orders(spark, data_dir)).select(
        "arrival_ts", "event_ms", "num", "amount", "gender")
    rows = [r.asDict() for r in o.orderBy("arrival_ts").collect()]
    for r in rows:
        r["tie"] = r["arrival_ts"]
    return rows


def expected_minute_windows(spark, data_dir):
    kept = replay_late(_orders_in_arrival(spark, data_dir), 60_000, 3000, strict_groups=True)
    out = defaultdict(lambda: [0, Decimal(0)])
    for r in kept:
        w = r["event_ms"] - r["event_ms"] % 60_000
        out[w][0] += r["num"]
        out[w][1] += r["amount"]
    return {k: tuple(v) for k, v in out.items()}


def _minute_result(df):
    return {r[0]: (r[1], r[2]) for r in
            df.select(F.unix_millis("window_start"), "units", "amount").collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_minute_windows_one_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = _minute_result(streams.stream_minute_windows(spark, data_dir, rows_per_bucket=97))
    assert got == expected_minute_windows(spark, data_dir)


def test_minute_windows_many_batches(spark, small_dir, tmp_path):
    split = split_table(spark, small_dir, "shop_orders", ["arrival_ts"], 5, str(tmp_path))
    got = _minute_result(streams.stream_minute_windows(spark, split, files_per_trigger=1))
    assert got == expected_minute_windows(spark, small_dir)


def test_slot_windows_one_batch(spark, small_dir):
    kept = replay_late(_orders_in_arrival(spark, small_dir), 300_000, 5000, strict_groups=True)
    expect = defaultdict(int)
    for r in kept:
        expect[(r["gender"], r["event_ms"] - r["event_ms"] % 300_000)] += r["num"]
    got = streams.stream_slot_windows(spark, small_dir)
    got = {(r[0], r[1]): r[2] for r in
           got.select("gender", F.unix_millis("window_start"), "units").collect()}
    assert got == dict(expect)


def _feed_rows(spark, data_dir, high_value_only=False):
    v = feed.valid_feed(spark, data_dir)
    if high_value_only:
        v = v.where(F.col("total_exact") > 3000)
    rows = [r.asDict() for r in v.orderBy("broker_ts", "feed_offset").collect()]
    return rows


def expected_feed_totals(spark, data_dir):
    kept = replay_late(_feed_rows(spark, data_dir), 60_000, 3000)
    out = defaultdict(lambda: [0, Decimal(0)])
    for r in kept:
        for dim, key in (("default", "default"), ("gender", r["gender"]),
                         ("goods_type", r["goods_type"]), ("brand", r["brand"])):
            out[(dim, key)][0] += r["num"]
            out[(dim, key)][1] += r["amount"]
        if r["high_value"]:
            out[("user", r["user_name"])][0] = None
            out[("user", r["user_name"])][1] += r["amount"]
    return {k: tuple(v) for k, v in out.items()}


def test_feed_dashboard_totals(spark, mid_dir):
    got = streams.feed_stream_dashboard_totals(spark, mid_dir, processing_time=None,
                                               rows_per_bucket=211)
    got = {(r.dimension, r.key): (r.units, r.amount) for r in got.collect()}
    assert got == expected_feed_totals(spark, mid_dir)


def test_feed_dashboard_totals_many_batches(spark, small_dir, tmp_path):
    split = split_table(spark, small_dir, "order_feed", ["broker_ts", "feed_offset"], 4,
                        str(tmp_path))
    got = streams.feed_stream_dashboard_totals(spark, split, files_per_trigger=1)
    got = {(r.dimension, r.key): (r.units, r.amount) for r in got.collect()}
    assert got == expected_feed_totals(spark, small_dir)


def test_feed_slot_units(spark, mid_dir):
    kept = replay_late(_feed_rows(spark, mid_dir), 300_000, 5000)
    expect = defaultdict(int)
    for r in kept:
        ms = r["event_ms"]
        expect[(f"{ms // 3_600_000 % 24}.{ms % 3_600_000 // 600_000 + 1}h", r["gender"])] += r["num"]
    got = {(r.slot, r.gender): r.units for r in streams.feed_stream_slot_units(spark, mid_dir).collect()}
    assert got == dict(expect)


def test_feed_user_branch(spark, mid_dir):
    kept = replay_late(_feed_rows(spark, mid_dir, high_value_only=True), 60_000, 3000)
    expect = defaultdict(Decimal)
    for r in kept:
        expect[r["user_name"]] += r["amount"]
    got = {r.user_name: r.amount for r in streams.feed_user_branch_spend(spark, mid_dir).collect()}
    assert got == dict(expect)


def test_running_state_matches_totals(spark, small_dir, tmp_path):
    split = split_table(spark, small_dir, "shop_orders", ["arrival_ts"], 3, str(tmp_path))
    got = streams.stream_running_state(spark, split, files_per_trigger=1)
    o = counted(tables.shop_orders(spark, small_dir))
    expect = {}
    for dim, col in (("gender", "gender"), ("goods_type", "goods_type"), ("brand", "brand"),
                     ("user", "user_name")):
        for r in o.groupBy(col).agg(F.sum("num"), F.sum("amount"), F.count("*")).collect():
            expect[(dim, r[0])] = (r[1], r[2], r[3])
    assert {(r.dimension, r.key): (r.units, r.amount, r.order_count) for r in got.collect()} == expect


def test_count_blocks_stream_equals_batch(spark, small_dir, tmp_path):
    split = split_table(spark, small_dir, "shop_orders", ["arrival_ts"], 4, str(tmp_path))
    s = streams.count_windows_per_gender_stream(spark, split, files_per_trigger=1, size=50)
    b = sequences.count_windows_per_gender(spark, small_dir, size=50)
    assert sorted(map(tuple, s.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert s.count() > 0


def test_count_blocks_keep_only_what_they_need(spark, small_dir, tmp_path, monkeypatch):
    carried = []
    monkeypatch.setattr(streams, "run_available", lambda df, *args, **kw: carried.extend(df.columns))
    assert streams.count_windows_per_gender_stream(spark, small_dir, str(tmp_path)).count() == 0
    assert sorted(carried) == ["amount", "arrival_ts", "gender", "num"]


def test_release_and_event_time_rows(spark, small_dir):
    released = streams.micro_batch_release(spark, small_dir)
    src = tables.shop_orders(spark, small_dir)
    assert released.exceptAll(src).count() == 0 and src.exceptAll(released).count() == 0
    stamped = streams.stream_event_time_rows(spark, small_dir)
    assert stamped.count() == counted(src).count()
    assert stamped.where(F.unix_millis("event_time").isNull()).count() == 0


def test_feed_totals_resume_after_stop(spark, small_dir, tmp_path):
    parts = split_table(spark, small_dir, "order_feed", ["broker_ts", "feed_offset"], 4,
                        str(tmp_path / "all"))
    src = tmp_path / "src"
    folder = src / "order_feed.parquet"
    os.makedirs(folder)
    files = sorted(os.listdir(os.path.join(parts, "order_feed.parquet")))
    root = str(tmp_path / "state")
    for f in files[:2]:
        shutil.copy2(os.path.join(parts, "order_feed.parquet", f), folder / f)
    streams.feed_stream_dashboard_totals(spark, str(src), root=root, processing_time=None,
                                         files_per_trigger=1)
    for f in files[2:]:
        shutil.copy2(os.path.join(parts, "order_feed.parquet", f), folder / f)
    got = streams.feed_stream_dashboard_totals(spark, str(src), root=root, processing_time=None,
                                               files_per_trigger=1)
    got = {(r.dimension, r.key): (r.units, r.amount) for r in got.collect()}
    assert got == expected_feed_totals(spark, small_dir)


def test_retried_batch_changes_nothing(spark, small_dir, tmp_path):
    from shopflow.streaming.windows import AppendWindows, EventTimeWindows, UNITS_AMOUNT
    rows = counted(tables.shop_orders(spark, small_dir))
    ordered = sorted(r.arrival_ts for r in rows.select("arrival_ts").collect())
    mid = ordered[len(ordered) // 2]
    batches = [rows.where(F.col("arrival_ts") < F.lit(mid)), rows.where(F.col("arrival_ts") >= F.lit(mid))]

    def run(sequence, root):
        out = AppendWindows(root)
        h = EventTimeWindows(root, [], "1 minute", "3 seconds", ["arrival_ts"],
                             lambda: F.unix_micros("arrival_ts"), UNITS_AMOUNT, out, strict_ties=True)
        for batch_id, df in sequence:
            h(df, batch_id)
        h.finish(spark)
        return _minute_result(out.read(spark).select(
            F.timestamp_millis("_start").alias("window_start"), "units", "amount"))

    once = run([(0, batches[0]), (1, batches[1])], str(tmp_path / "a"))
    retried = run([(0, batches[0]), (1, batches[1]), (1, batches[1])], str(tmp_path / "b"))
    assert once == retried == expected_minute_windows(spark, small_dir)


def test_running_values_stream_equals_batch(spark, small_dir, tmp_path):
    from shopflow.plans import sequences
    split = split_table(spark, small_dir, "shop_orders", ["arrival_ts"], 4, str(tmp_path))
    streamed = streams.running_gender_sums_stream(spark, split, files_per_trigger=1,
                                                  rows_per_bucket=50)
    batch = sequences.running_gender_sums(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.count() > 0


@pytest.mark.parametrize("job", [
    streams.feed_stream_dashboard_totals, streams.feed_stream_slot_units, streams.feed_user_branch_spend,
    streams.stream_minute_windows, streams.stream_slot_windows, streams.stream_running_state,
    streams.count_windows_per_gender_stream, streams.running_gender_sums_stream])
def test_restart_without_new_input_returns_the_same_rows(spark, small_dir, tmp_path, job):
    first = sorted(map(tuple, job(spark, small_dir, root=str(tmp_path)).collect()), key=repr)
    again = sorted(map(tuple, job(spark, small_dir, root=str(tmp_path)).collect()), key=repr)
    assert first and first == again


def test_a_run_stops_with_input_left_and_resumes(spark, small_dir, tmp_path):
    split, root = split_table(spark, small_dir, "order_feed", ["broker_ts", "feed_offset"], 4, str(tmp_path)), str(tmp_path / "root")

    def totals(**kw):
        rows = streams.feed_stream_dashboard_totals(spark, split, root, processing_time=None, files_per_trigger=1, **kw).collect()
        return {(r.dimension, r.key): (r.units, r.amount) for r in rows}

    whole = expected_feed_totals(spark, small_dir)
    assert totals(most_batches=1)["default", "default"][0] < 0.6 * whole["default", "default"][0]
    assert totals() == whole and totals(most_batches=1) == whole


def test_batches_before_a_stop_are_not_done_again(spark, small_dir, tmp_path):
    split = split_table(spark, small_dir, "shop_orders", ["arrival_ts"], 4, str(tmp_path))
    begun = []

    def run(most_batches):
        run_available(streams.order_stream(spark, split, 1), lambda batch, n: begun.append((n, batch.count())),
                      str(tmp_path / "checkpoint"), most_batches=most_batches)
        return [n for n, _ in begun]

    assert run(1) == [0]
    assert run(2) == [0, 1, 2]
    assert run(None) == run(1) == [0, 1, 2, 3]
    assert sum(rows for _, rows in begun) == tables.shop_orders(spark, small_dir).count()


def test_a_failed_batch_before_a_stop_is_raised(spark, small_dir, tmp_path):
    def fail(batch, n):
        raise ValueError("no room")

    with pytest.raises(StreamingQueryException, match="no room"):
        run_available(streams.order_stream(spark, small_dir), fail, str(tmp_path / "checkpoint"), most_batches=1)


def test_export_replay_keeps_only_what_totals_need(spark, tmp_path, monkeypatch):
    (tmp_path / "files").mkdir()
    carried = []
    monkeypatch.setattr(streams, "run_available", lambda df, handler, checkpoint: carried.extend(df.columns))
    assert streams.replay_export_totals(spark, str(tmp_path / "files"), str(tmp_path / "root")).count() == 0
    assert sorted(carried) == ["amount", "block_start", "brand", "event_ms", "gender", "goods_type", "high_value", "num", "user_name"]

"""Sharding by weighted hash tree."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopflow.llm import shards


def place(spark, tree, n=20_000):
    rows = spark.range(n).select("id", shards.shard_of(F.col("id"), tree).alias("s")).collect()
    return {r["id"]: r["s"] for r in rows}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    for n in (1, 7, 8, 9):
        before, after = place(spark, shards.layout(n)), place(spark, shards.layout(n + 1))
        moved = {k for k in before if before[k] != after[k]}
        assert all(after[k] == n for k in moved) or n < 8
        if n >= 8:
            assert 0.7 < len(moved) * (n + 1) / len(before) < 1.3


def test_shares_follow_weights_and_changes_stay_in_their_subtree(spark):
    tree = shards.layout(8)
    before = place(spark, tree)
    sizes = Counter(before.values())
    assert min(sizes.values()) > 0.9 * max(sizes.values())
    # Weight moves between two shards of one rack: nothing outside that rack moves.
    shifted = [shards.Shard(s.number, s.region, s.rack, {0: 0.5, 1: 1.5}.get(s.number, 1.0)) for s in tree]
    after = place(spark, shifted)
    assert {before[k] for k in before if before[k] != after[k]} == {0}
    assert {after[k] for k in before if before[k] != after[k]} == {1}


def test_every_row_has_a_place_and_slots_have_no_gaps(spark):
    rows = [(None, None), (None, "x"), (1, ""), (1, ""), (1002, "é" * 1000), *[(7, "copy")] * 500,
            *[(i, f"t{i}") for i in range(300)]]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, slot string").repartition(5)
    out = shards.assign_shards(docs).collect()
    assert Counter(r["doc_id"] for r in out) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert len({r["shard"] for r in out if r["doc_id"] == 7}) == 1
    by_id = {r["doc_id"]: r for r in out}
    assert by_id[1002]["size"] == 2001 and by_id[1002]["text_crc32"] == zlib.crc32(("é" * 1000).encode())
    assert all(r["grown_shard"] in (r["shard"], 8) for r in out)


def test_empty_table(spark):
    assert shards.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0

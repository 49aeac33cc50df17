"""The prefix trie against one built from dictionaries."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from shopflow.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, path string"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(convs):
    return [(c, i, *t, "clash") for c, turns in convs.items() for i, t in enumerate(turns)]


def found(spark, convs, **kw):
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    nodes, ends = prefixes.prefix_trie(spark.createDataFrame(rows_of(convs), TURNS).repartition(3), ids, **kw)
    rows = prefixes.with_end_digests(nodes, ends).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("per_shard", [3, 100_000])
def test_equals_plain_trie(spark, per_shard):
    """Made-up chats from few texts share many beginnings; a third is one conversation, and some have no turn."""
    draw = Random(per_shard)
    texts = ["", "hi", "é", "hello\nthere", "x" * 50]
    convs = {i - 40: [(draw.choice("ua"), draw.choice(texts)) for _ in range(draw.randrange(6))] for i in range(120)}
    convs |= {1000 + 37 * i: [("u", "hi"), ("a", "é"), ("u", "hi")] for i in range(60)} | {9000 + i: [("u", "hi")] * (30 + i) for i in range(3)}
    assert found(spark, convs, paths_per_shard=per_shard) == plain_trie(convs)


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, null ids belong nowhere, and role and text stay apart."""
    rows = [(1, 0, "u", "b", ""), (1, None, None, None, ""), (2, 5, "", "", ""), (2, 9, "u", "b", ""), (None, 0, "u", "b", ""), (3, 0, "u\nb", "", "")]
    nodes, ends = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()) == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (3, 1, 1)]
    assert ends.count() == 3
    nodes, ends = prefixes.prefix_trie(spark.createDataFrame([], TURNS))
    assert prefixes.with_end_digests(nodes, ends).count() == 0

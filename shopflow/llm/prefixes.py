"""The trie of conversation prefixes, which tells what shared beginnings save.

A conversation is a path of turns. Paths are dealt to sorted shards between splitters.
A prefix of a splitter may reach over several shards; these prefixes, the skeleton, are
sent to every task. Each shard finishes all its other nodes on its own in one sorted pass,
and gives partial counts for nodes of the skeleton, which are then added up. One first turn
that most conversations share is thus spread over many shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopflow.session import new_work_dir

# A turn in a path: 16 bytes of digest and 8 with the length of its text.
_TURN = 24
# Ids that differ in no higher bits are joined to one piece before they are hashed.
_PIECE_BITS = 12
_NODE = "node binary, conv_id long, depth long, parent_conv_id long, parent binary, n_convs long, n_children long, n_leaves long, saved_tokens long"
_ARROW = pa.schema([(n, pa.binary() if t == "binary" else pa.int64()) for n, t in (c.split() for c in _NODE.split(", "))])


@dataclass
class Node:
    """A prefix with what is known of its subtree so far."""

    name: bytes
    depth: int
    size: int
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    #: Rows of finished children, which wait for the smallest member of this node.
    waiting: list[tuple] = field(default_factory=list)

    def take(self, child: Node) -> None:
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def finish(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size

    def row(self, parent_conv_id: int | None, parent: bytes | None) -> tuple:
        return (self.name, self.conv_id, self.depth, parent_conv_id, parent, self.n_convs, self.n_children, self.n_leaves, self.saved)


def prefix_names(path: bytes) -> Iterator[tuple[bytes, int]]:
    """Name (the MD5 of the bytes so far) and size of the last text of every prefix, the root first."""
    so_far = md5()
    yield so_far.digest(), 0
    for at in range(0, len(path), _TURN):
        so_far.update(path[at:at + _TURN])
        yield so_far.copy().digest(), int.from_bytes(path[at + 16:at + _TURN], "big")


def skeleton_of(splitters: list[bytes]) -> dict[bytes, tuple[bytes | None, int, int]]:
    """Parent, depth and size of every prefix of a splitter, by name; the root always."""
    out: dict[bytes, tuple[bytes | None, int, int]] = {}
    for path in splitters or [b""]:
        above = None
        for depth, (name, size) in enumerate(prefix_names(path)):
            out.setdefault(name, (above, depth, size))
            above = name
    return out


def _shards(skeleton: dict):
    """Nodes of sorted distinct paths. Those of the skeleton are partial: they count own ends and other children."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        partial: dict[bytes, Node] = {}
        stack: list[Node] = []
        last = b""

        def close(node: Node, above: Node) -> None:
            node.finish()
            rows.extend(child.row(node.conv_id, None) for child in node.waiting)
            node.waiting = []
            above.take(node)
            above.n_children += 1
            if above.name in skeleton:
                rows.append(node.row(None, above.name))
            else:
                above.waiting.append(node)

        def leave(depth: int) -> None:
            while len(stack) > depth:
                node = stack.pop()
                if node.name not in skeleton:
                    close(node, stack[-1])

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _ARROW, strict=True)], schema=_ARROW)

        for batch in batches:
            for path, n, conv_id in zip(*[batch.column(c).to_pylist() for c in ("path", "n", "conv_id")], strict=True):
                shared = _shared_turns(last, path)
                leave(shared + 1)
                for depth, (name, size) in enumerate(prefix_names(path)):
                    if depth >= len(stack):
                        stack.append(partial.setdefault(name, Node(name, depth, size)) if name in skeleton else Node(name, depth, size))
                stack[-1].n_convs += n
                stack[-1].conv_id = min(stack[-1].conv_id, conv_id)
                last = path
                if len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows.clear()
        leave(0)
        rows.extend(node.row(None, None) for node in partial.values())
        if rows:
            yield batch_of(rows)
    return run


def _shared_turns(a: bytes, b: bytes) -> int:
    at, most = 0, min(len(a), len(b))
    while at < most and a[at:at + _TURN] == b[at:at + _TURN]:
        at += _TURN
    return at // _TURN


def _reduced(parts: list[tuple], skeleton: dict) -> list[tuple]:
    """Whole rows of the skeleton from the sums of its partial ones, from the deepest nodes up."""
    nodes = {name: Node(name, depth, size) for name, (_, depth, size) in skeleton.items()}
    for name, *counts in parts:
        node = nodes[name]
        node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved = counts
    for node in sorted(nodes.values(), key=lambda x: -x.depth):
        above = skeleton[node.name][0]
        node.finish()
        if above is not None:
            nodes[above].take(node)
            nodes[above].n_children += 1
    return [n.row(None if skeleton[n.name][0] is None else nodes[skeleton[n.name][0]].conv_id, None) for n in nodes.values()]


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation: 24 bytes for each turn, in order.

    ``turns`` has conv_id, turn, role and text, of which null roles and texts count as empty. Turns
    are ordered by number, null first, equal ones by content. ``ids`` (conv_id) adds conversations
    that may have no turn. Rows with a null ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps role and text apart.
    digest = F.md5(F.encode(F.concat_ws("\n", F.length(role).cast("string"), role, text), "UTF-8"))
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")
    own = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", F.concat(digest, size).alias("key")).alias("t"))
    if ids is not None:
        own = own.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    keys = F.array_join(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["key"]), "")
    return own.groupBy("conv_id").agg(F.unhex(keys).alias("path"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, paths_per_shard: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which every conversation ends.

    A node is a distinct sequence of first turns, from the root that has none. Its columns:
    ``node`` (a name), ``conv_id`` (smallest member, a conversation that begins so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included) and ``saved_tokens``: summed over
    its subtree, the bytes of each node's last text times its members but one. The second table
    has ``conv_id`` and ``node``. For the turns see ``conversation_paths``; no conversations give no nodes.

    Equal conversations become one path before anything is dealt out, so groups of copies
    weigh nothing. A conversation's path (not its texts) is held in one row.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefixes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    convs = stored(conversation_paths(turns, ids), "convs")
    paths = stored(convs.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "paths")
    ends = convs.select("conv_id", F.unhex(F.md5("path")).alias("node"))
    count = paths.count()
    if not count:
        return spark.createDataFrame([], _NODE).drop("parent"), ends
    shards = max(3 * spark.sparkContext.defaultParallelism, -(-count // paths_per_shard))
    # The sample only places the cuts; its size depends on the number of shards alone.
    drawn = F.pmod(F.xxhash64("path"), F.lit(1_000_000)) < F.lit(min(1_000_000, -(-64 * shards * 1_000_000 // count)))
    sample = sorted(bytes(r["path"]) for r in paths.where(drawn).select("path").collect())
    cuts = sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []
    skeleton = skeleton_of(cuts)

    @F.pandas_udf(LongType())
    def shard(path: pd.Series) -> pd.Series:
        return path.map(lambda p: bisect_right(cuts, bytes(p)))

    dealt = paths.withColumn("shard", shard("path")).repartition(shards, "shard").sortWithinPartitions("path")
    found = stored(dealt.select("path", "n", "conv_id").mapInArrow(_shards(skeleton), _NODE), "nodes")
    bones = spark.createDataFrame([(k,) for k in skeleton], "node binary")
    sums = (found.join(F.broadcast(bones), "node").groupBy("node")
            .agg(F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    whole = spark.createDataFrame(_reduced([(bytes(r[0]), *r[1:]) for r in sums.collect()], skeleton), _NODE).drop("parent")
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = (found.join(F.broadcast(bones), "node", "left_anti").join(F.broadcast(above), "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return whole.unionByName(rest.select(whole.columns)), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the decimal ids that end there, ascending, joined by commas.

    Ids are joined to pieces by ranges of their value, so that no group grows with the data; one
    task then hashes the pieces of a node in order, holding one at a time.
    """
    piece = F.shiftright("conv_id", _PIECE_BITS)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy("node", piece.alias("piece")).agg(joined.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, sha256()
        for batch in batches:
            out = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == node:
                    so_far.update(b",")
                else:
                    if node is not None:
                        out.append((node, so_far.hexdigest()))
                    node, so_far = name, sha256()
                so_far.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in out], pa.binary()), "ends_sha256": pa.array([d for _, d in out], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([so_far.hexdigest()])})
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` without their names, with the digest of the conversations that end at each."""
    none = F.lit(sha256().hexdigest())
    return (nodes.join(end_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
            .drop("node"))

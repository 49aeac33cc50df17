"""Near duplicates: exact n-gram Jaccard links by blocked products of the incidence matrix.

Rows of the matrix are documents, columns their distinct n-grams, and the product of
the matrix with itself holds every overlap. It is taken only where links can be:

1. Documents with equal n-gram sets become one row.
2. Two linked sets of known size can differ in few n-grams. Each set is dealt into more
   parts than that, so at least one part of a linked pair is equal. Rows that share a
   part are candidates; size bounds give the number of parts.
3. Candidates whose parity bits tell that they differ in too many n-grams are parted. Those
   left over hang together in families, and no text is moved for the others.
4. Each family is cut into blocks of rows by size. The product of two blocks is summed
   over slices of columns, and pairs below the threshold are discarded. A block returns
   which of its rows hang together, not all pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.graphs import components
from shopflow.llm.lookup import join_narrow
from shopflow.llm.words import hash_words, run_hashes, split_words
from shopflow.session import new_work_dir

# Rows of a block, and n-grams of all its rows together, at most (but for one row).
BLOCK_ROWS, BLOCK_GRAMS = 1024, 1 << 20
_COLUMNS = 4096
# Parts that are compared of a long text. A pair on the threshold has 37% of its parts
# equal, so all of these differ in one such pair of 10 ** 12.
_PARTS = 64
_LAYOUTS = 8
# Parity bits of a set. They part sets of up to about twice as many n-grams.
_BITS = 1024


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of the whole text if it has fewer."""
    words = split_words(text)
    return np.unique(run_hashes(hash_words(words), min(size, len(words)))) if words else np.array([], dtype=np.int64)


@cache
def _sizes(percent: int) -> tuple[int, ...]:
    """Bounds of size bands so wide that linked sets are in the same band or in neighbours."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return tuple(bounds)


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts. Sets with a Jaccard index of ``percent`` or more share one.

    Equal sets are not the concern here: sizes at which linked sets must be equal give
    no keys. Empty parts give none either. A layout has spare parts for as many as the
    smallest sets of its band leave empty; a short set that leaves more is dealt out anew,
    by up to ``_LAYOUTS`` layouts.
    """
    bounds, out = _sizes(percent), []
    own = bisect_right(bounds, len(grams)) - 1 if len(grams) else 0
    for band in (own, own + 1) if len(grams) else ():
        largest = bounds[band + 1] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if not differ:
            continue
        empty = (differ + 1) * np.exp(-bounds[max(0, band - 1)] / (differ + 1))
        spare = int(np.ceil(2 * empty)) if empty > 0.05 else 0
        parts = differ + 1 + spare
        for layout in range(_LAYOUTS):
            mixed = (grams.view(np.uint64) ^ np.uint64(layout + 1)) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            part = mixed % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            there, start = np.unique(part[order], return_index=True)
            sums = np.add.reduceat((mixed * np.uint64(0xC2B2AE3D27D4EB4F))[order], start)
            keys = (sums ^ (there + np.uint64(1 + (band << 20) + (layout << 40)))) * np.uint64(0x9E3779B97F4A7C15)
            out.append(keys[there < _PARTS])
            if parts > _PARTS or parts - len(there) <= spare:
                break
    return np.concatenate(out).view(np.int64) if out else np.array([], dtype=np.int64)


def parity(grams: np.ndarray) -> bytes:
    """The bits on which an odd number of a set's n-grams fall.

    An n-gram that only one of two sets has changes one bit, so the sets differ in at
    least as many n-grams as bits.
    """
    bit = (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS.bit_length() + 1)
    return np.packbits((np.bincount(bit.astype(np.int64), minlength=_BITS) & 1).astype(bool)).tobytes()


def _stars(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (first, other) that join all rows which links connect, one for each other row."""
    out, left = [], np.ones(len(linked), dtype=bool)
    for first in range(len(linked)):
        if left[first]:
            left[first] = False
            reached = linked[first] & left
            while reached.any():
                left &= ~reached
                out += [(first, int(j)) for j in np.flatnonzero(reached)]
                reached = linked[reached].any(axis=0) & left
    return out


def close_groups(sizes: np.ndarray, bits: list[bytes], percent: int) -> list[tuple[int, int]]:
    """As ``linked_groups``, from sizes and parity bits alone: joins all sets that may be linked."""
    signs = np.unpackbits(np.frombuffer(b"".join(bits), dtype=np.uint8).reshape(len(bits), -1), axis=1).astype(np.float32) * 2 - 1
    differ = (_BITS - signs @ signs.T) / 2
    near = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    return _stars(near & ((100 + percent) * differ <= (100 - percent) * np.add.outer(sizes, sizes)))


def linked_groups(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (first, other) that join all rows which links connect, one for each other row.

    Overlaps are summed over slices of columns. Columns that only one row has are left out.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (at, at + _COLUMNS))
        block = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - at)), dtype=np.float32)
        block[row[a:b], column[a:b] - at] = 1
        overlap += block @ block.T
    linked = np.empty(overlap.shape, dtype=bool)
    for at in range(0, len(sets), 128):
        both = overlap[at:at + 128].astype(np.int64)
        linked[at:at + 128] = 100 * both >= percent * (sizes[at:at + 128, None] + sizes - both)
    return _stars(linked)


def _each_tile(columns: list[str], link: Callable[[list[tuple]], list[tuple[int, int]]]):
    """Pairs that ``link`` finds among the rows, as tuples of ``columns``, of each two blocks that meet."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(link(rows), columns=["a", "b"], dtype="int64")

        tile, rows = None, []
        for batch in batches:
            for key, row in zip(zip(batch["family"], batch["low"], batch["high"], strict=True),
                                zip(*(batch[c] for c in columns), strict=True), strict=True):
                if key != tile:
                    if rows:
                        yield links(rows)
                    tile, rows = key, []
                rows.append(row)
        if rows:
            yield links(rows)
    return run


def _in_tiles(members: DataFrame, room: Column, percent: int, path: str) -> DataFrame:
    """``members`` once for each two blocks, ``low`` and ``high``, of their ``family`` that meet there.

    Blocks are cut by size, ``n``, once their rows' ``room`` fills them. Those whose sizes are too
    far apart for a link never meet. The members are written to ``path``.
    """
    by_size = Window.partitionBy("family").orderBy("n", "node")
    members.withColumn("block", F.floor(F.sum(room).over(by_size) / (2 * BLOCK_GRAMS))).write.parquet(path)
    members = members.sparkSession.read.parquet(path)
    blocks = members.groupBy("family", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    other = blocks.select("family", F.col("block").alias("high"), F.col("least").alias("next"))
    tiles = (blocks.join(other, "family").where((F.col("high") >= F.col("block")) & (100 * F.col("most") >= percent * F.col("next")))
             .select("family", F.col("block").alias("low"), "high"))
    sides = tiles.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    return members.join(sides, ["family", "block"]).drop("block")


def _linked(rows: DataFrame, columns: list[str], link: Callable[[list[tuple]], list[tuple[int, int]]]) -> DataFrame:
    tile = ["family", "low", "high"]
    return (rows.select(*tile, *columns).repartition(*tile).sortWithinPartitions(*tile, "node")
            .mapInPandas(_each_tile(columns, link), "a long, b long"))


def set_id(grams: np.ndarray) -> int:
    """One 64-bit number for a set of n-grams."""
    return int(run_hashes(grams, len(grams))[0]) if len(grams) else 0


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` of every row of ``docs``.

    The columns of ``docs`` named in ``keep`` follow. ``class_id`` numbers the classes, so that
    those in which the same id is the smallest stay apart; it is null for a text without words.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard index of at
    least ``percent`` hundredths. ``component_id`` is the smallest ``doc_id`` that links
    reach, the row's own included. Words are split at ASCII white space, A-Z lower-cased; a
    text with fewer words than ``size`` has one n-gram, and one without words has none and
    stands alone, as a null text does. Repeated rows are all returned. Null ids are never
    the smallest, unless there is no other.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def close(rows: list[tuple]) -> list[tuple[int, int]]:
        nodes, sizes, bits = zip(*rows, strict=True)
        return [(nodes[i], nodes[j]) for i, j in close_groups(np.array(sizes), list(bits), percent)]

    def equal_enough(rows: list[tuple]) -> list[tuple[int, int]]:
        sets = {node: grams for node, text in rows if set_id(grams := shingles(text, size)) == node}
        nodes = list(sets)
        return [(nodes[i], nodes[j]) for i, j in linked_groups(list(sets.values()), percent)] if len(nodes) > 1 else []

    @F.pandas_udf("n long, node long, keys array<long>, parity binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # A task gives the keys of equal sets once, so large groups of copies stay small.
        seen: set[int] = set()
        for texts in batches:
            rows = []
            for grams in (shingles(t, size) for t in texts):
                node = set_id(grams)
                rows.append((len(grams), node, *((None, None) if node in seen else (part_keys(grams, percent), parity(grams)))))
                seen.add(node)
            yield pd.DataFrame(rows, columns=["n", "node", "keys", "parity"])

    rows = stored(docs.select("doc_id", *keep, describe("text").alias("s")).select("doc_id", *keep, "s.*"), "sets")
    classes = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    # Most parts stand in one set only. Of the others, many are shared by the same sets, which meet once.
    key = Window.partitionBy("key")
    shared = stored(rows.select("node", F.explode("keys").alias("key"))
                    .select("node", "key", (F.min("node").over(key) < F.max("node").over(key)).alias("shared"))
                    .where("shared").select("key", "node").distinct(), "shared")
    alike = (shared.groupBy("key").agg(F.bit_xor(F.xxhash64("node")).alias("all"), F.count("*").alias("n"))
             .groupBy("all", "n").agg(F.min("key").alias("key")).select("key"))
    sets = rows.where("parity is not null").select("node", "n", "parity").dropDuplicates(["node"])
    candidates = shared.join(alike, "key").join(sets.select("node", "n"), "node").withColumnRenamed("key", "family")
    met = _in_tiles(candidates, F.lit(2 * BLOCK_GRAMS // BLOCK_ROWS), percent, f"{path}/candidates").select("family", "low", "high", "node")
    near = _linked(met.join(sets, "node"), ["node", "n", "parity"], close)
    family = components(near).withColumnRenamed("component", "family")

    no_id = F.coalesce("doc_id", F.lit(-2**63)).alias("key")
    members = classes.join(family, "node").select(no_id, "node", "family", "n")
    placed = stored(_in_tiles(members, F.col("n") + BLOCK_GRAMS // BLOCK_ROWS, percent, f"{path}/members").drop("n"), "placed")
    links = _linked(join_narrow(docs.select(no_id, "text"), placed, ["key"]), ["node", "text"], equal_enough)

    group = F.coalesce("component", "node")
    named = classes.join(components(links), "node", "left").select("node", "doc_id", group.alias("group"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = named.join(least, "group").select("node", "component_id", F.col("group").alias("class_id"))
    return (rows.withColumn("node", F.when(F.col("n") > 0, F.col("node"))).join(found, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "class_id", *keep))

"""Repeated lines and passages: the earliest occurrence stays, the rest go.

Every line is compared with all other lines. A passage may also be set into the middle
of a line, so blocks of ``BLOCK`` words are compared too. Which blocks count depends on
their content alone: those with the smallest hash of ``REACH`` in a row. Equal passages of
``BLOCK + REACH - 1`` words or more therefore always share one, at most ``REACH - 1`` words
from either end. From the outermost shared blocks the words are compared outwards with
those of the earlier occurrences, so that such a passage goes from its first word to its last.
Where all words beside a block within reach are those of an earlier occurrence, one hash tells so.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.lookup import join_narrow, likely_in
from shopflow.llm.words import hash_words, run_hashes, span_hashes, split_words
from shopflow.session import new_work_dir, shuffles_freed
from shopflow.streaming.state import remove

BLOCK, REACH = 25, 26


def text_units(text: str | None, least: int = 1) -> tuple[np.ndarray, ...]:
    """Lines and chosen blocks of a text: first words, ends (exclusive), two digests, and which are blocks.

    Last come the hashes of the words within reach before and after each block, and how many
    come after it; lines have zeros there. A-Z and a-z, and any white space, count as equal.
    Lines of fewer than ``least`` words, and empty ones, are no units.
    """
    lines = [split_words(line) for line in (text or "").split("\n")]
    hashes = hash_words(list(chain.from_iterable(lines)))
    sizes = np.array([len(line) for line in lines])
    long = sizes >= max(1, least)
    ends = np.cumsum(sizes)[long]
    blocks = _blocks(run_hashes(hashes, BLOCK))
    starts = np.concatenate((ends - sizes[long], blocks))
    ends = np.concatenate((ends, blocks + BLOCK))
    edges = blocks + BLOCK
    far = np.minimum(edges + REACH - 1, len(hashes))
    found = span_hashes(hashes, np.concatenate((starts, np.maximum(blocks - REACH + 1, 0), edges)), np.concatenate((ends, blocks, far)))
    beside = np.zeros((3, len(starts)), dtype=np.int64)
    beside[:, len(starts) - len(blocks):] = *found[len(starts):].reshape(2, -1), far - edges
    return starts, ends, found[:len(starts)], hashes[starts] >> 33, np.arange(len(starts)) >= len(starts) - len(blocks), *beside


def words_beside(text: str, blocks: list[int], left: list[bool]) -> list[np.ndarray]:
    """Hashes of the words within reach of each block, from the block outwards.

    32 bits do: only words at the same place beside equal blocks are compared.
    """
    hashes = (hash_words(split_words(text)) >> 32).astype(np.int32)
    return [hashes[max(at - REACH + 1, 0):at][::-1] if before else hashes[at + BLOCK:at + BLOCK + REACH - 1]
            for at, before in zip(blocks, left, strict=True)]


def _blocks(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of every ``REACH`` in a row (of all, if fewer)."""
    if len(hashes) <= REACH:
        return np.array([int(hashes.argmin())]) if len(hashes) else np.array([], dtype=int)
    least, at, size = hashes, np.arange(len(hashes)), 1
    while size < REACH:
        step = min(size, REACH - size)
        right = least[step:] < least[:-step]
        least, at = (np.where(right, x[step:], x[:-step]) for x in (least, at))
        size += step
    return at[np.append(True, at[1:] != at[:-1])]


def _merge(starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping spans as one, under the smallest document that holds the first occurrence."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(new[1:], len(ends)) - 1], np.minimum.reduceat(firsts[order], new)


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space, in code points."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    inside = np.concatenate(([False], (points != 0x20) & ((points < 0x09) | (points > 0x0D)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _later(place: Column, first: Column, start: Column, end: Column, first_end: Column) -> Column:
    """The span from ``start`` to ``end`` if its place comes after the first one, else null.

    What overlaps its own first occurrence, as in a text that goes round, goes from the end of that on.
    """
    own = (first["doc"] == place["doc"]) & (first["mark"] == place["mark"])
    start = F.when(own, F.greatest(start, first_end)).otherwise(start)
    return F.when((place > first) & (start < end), F.struct(start.alias("start"), end.alias("end"), first["doc"].alias("first")))


def _beside(first: Column, size: Column) -> Column:
    """The span of ``size`` words beside a block that also stand beside its ``first`` place, as in ``_later``."""
    place, start, first_end = F.struct("doc", "mark", "start"), F.col("start"), first["start"] + BLOCK
    return F.when(F.col("left"), _later(place, first, start - size, start, first_end)).otherwise(
        _later(place, first, start + BLOCK, start + BLOCK + size, first_end + size))


def extend_blocks(beside: DataFrame, path: str) -> DataFrame:
    """How far repeated blocks go on like earlier ones: ``doc``, ``mark`` and the ``span`` beside the block.

    ``beside`` has a row for each side of each occurrence: the block's digests ``a`` and
    ``b``, its place ``doc``, ``mark`` and ``start``, ``left``, ``asks`` (whether an answer is
    wanted) and ``words`` from the block outwards. Each is compared with the earliest of its
    group. Those that part from it at the same word in the same way form a new group, which
    is compared from there on, until no group has two members. So each goes as far as it
    equals any earlier occurrence. Tables are written under ``path``.
    """
    spark, place, step = beside.sparkSession, F.struct("doc", "mark", "start"), 0
    beside.withColumn("done", F.lit(0)).write.parquet(f"{path}/beside")
    members = spark.read.parquet(f"{path}/beside")
    while not members.isEmpty():
        firsts = (members.groupBy("a", "b")
                  .agg(F.min(F.struct(place.alias("place"), "words")).alias("first"), F.count("*").alias("n"), F.max("asks").alias("asked"))
                  .where("n > 1 and asked").select("a", "b", F.col("first.place").alias("first"), F.col("first.words").alias("model")))
        parts = F.array_position(F.zip_with("words", "model", lambda x, y: ~x.eqNullSafe(y)), True)
        same = F.when(parts > 0, parts - 1).otherwise(F.size("words")).cast("int")
        (members.join(firsts, ["a", "b"]).where(place > F.col("first")).withColumn("same", same)
         .select(F.xxhash64("a", "same", F.get("words", F.col("same"))).alias("a"), "b", "doc", "mark", "start", "left", "asks",
                 F.slice("words", F.col("same") + 1, REACH).alias("words"), (F.col("done") + F.col("same")).alias("done"), "first")
         .write.parquet(f"{path}/steps/step={step}"))
        members = spark.read.parquet(f"{path}/steps/step={step}").where(F.size("words") > 0).drop("first")
        step += 1
    if not step:
        return beside.select("doc", "mark", F.lit(None).cast("struct<start:int,end:int,first:long>").alias("span")).limit(0)
    return spark.read.parquet(f"{path}/steps").where("asks").select("doc", "mark", _beside(F.col("first"), F.col("done")).alias("span")).where("span is not null")


def repeated_spans(rows: DataFrame, least: int) -> DataFrame:
    """What each text repeats: ``doc``, ``mark`` and ``spans``, arrays of first words, ends and earliest documents.

    ``rows`` has ``doc``, ``mark`` and ``text``; see :func:`remove_repeats`. Tables between steps go once they are used.
    """
    spark, path, key = rows.sparkSession, new_work_dir(rows.sparkSession, "repeats"), ["doc", "mark"]

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def drop(*names: str) -> None:
        for name in names:
            remove(spark, f"{path}/{name}")

    unit = ["start", "end", "a", "b", "block", "before", "after", "n_after"]

    @F.pandas_udf("start array<int>, end array<int>, a array<long>, b array<int>, block array<boolean>,"
                  "before array<long>, after array<long>, n_after array<int>")
    def units(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_units(t, least) for t in texts], columns=unit)

    @F.pandas_udf("array<array<int>>")
    def beside(texts: pd.Series, blocks: pd.Series, left: pd.Series) -> pd.Series:
        return pd.Series([words_beside(*row) for row in zip(texts, blocks, left, strict=True)])

    @F.pandas_udf("start array<int>, end array<int>, first array<long>")
    def merged(starts: pd.Series, ends: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_merge(*spans) for spans in zip(starts, ends, firsts, strict=True)], columns=["start", "end", "first"])

    found = stored(rows.select(*key, units("text").alias("u"))
                   .select(*key, F.explode(F.arrays_zip(*(f"u.{x}" for x in unit))).alias("u")).select(*key, "u.*"), "units")
    # One digest tells nearly all units that stand once; only the others are looked at in full.
    twice = stored(found.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a"), "twice")
    shared = stored(likely_in(found, twice, ["a"]), "shared")
    drop("units", "twice")
    place = F.struct("doc", "mark", "start")
    firsts = stored(shared.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
    span = _later(place, F.col("first"), F.col("start"), F.col("end"), F.col("first.start") + F.col("end") - F.col("start"))
    block = F.col("end") - F.col("start") == BLOCK
    later = place > F.col("first")
    # Blocks that go whole form stretches without a gap. Only those within reach of a stretch's end have words beside
    # them to compare. On the left, where text goes round, the first of several equal blocks does so for all.
    solid = later & F.col("block") & (F.coalesce(span["start"], F.lit(-1)) == F.col("start"))
    text = Window.partitionBy(*key, "solid").orderBy("start")
    stretch = Window.partitionBy(*key, "solid", "stretch")
    equal = Window.partitionBy(*key, "solid", "a", "b").orderBy("start")
    on_left = F.col("solid") & (F.col("start") - F.min("start").over(stretch) < REACH - 1) & F.coalesce(
        F.col("start") - F.lag("start").over(equal) >= REACH, F.lit(True))
    on_right = F.col("solid") & (F.max("start").over(stretch) - F.col("start") < REACH - 1)
    # The first block of a stretch stands for all of it.
    whole_stretch = F.when(F.col("start") == F.min("start").over(stretch), F.struct(
        "start", (F.max("start").over(stretch) + BLOCK).alias("end"), F.min("first.doc").over(stretch).alias("first")))
    places = stored(join_narrow(shared, firsts, ["a", "b"]).withColumn("solid", solid)
                    .withColumn("gap", (F.col("start") - F.lag("start").over(text) > BLOCK).cast("int"))
                    .withColumn("stretch", F.coalesce(F.sum("gap").over(text), F.lit(0)))
                    .select("a", "b", *key, "start", "block", "before", "after", "n_after",
                            F.when(F.col("solid"), whole_stretch).when(later, span).alias("span"),
                            on_left.alias("on_left"), on_right.alias("on_right")), "places")
    drop("shared", "firsts")
    ends = stored(places.where("on_left or on_right").groupBy("a", "b")
                  .agg(F.max("on_left").alias("ask_left"), F.max("on_right").alias("ask_right")), "ends")
    reach = {"left": (F.col("before"), F.least("start", F.lit(REACH - 1))), "right": (F.col("after"), F.col("n_after"))}
    asked = F.filter(F.array(*(F.when(F.col(f"ask_{side}"), F.struct(F.lit(side == "left").alias("left"), F.col(f"on_{side}").alias("asks"),
                                                                     beside_it.alias("beside"), size.alias("size")))
                               for side, (beside_it, size) in reach.items())), lambda x: x.isNotNull())
    sides = stored(join_narrow(places.where("block"), ends, ["a", "b"]).select("a", "b", *key, "start", F.explode(asked).alias("side"))
                   .select(F.xxhash64("a", "side.left").alias("a"), "b", *key, "start", "side.*"), "sides")
    # Of places alike in all words within reach, the first stands for the others in what follows. These go as far as
    # that, and need no words; only in the text of the first itself, where spans may overlap, they are compared as well.
    alike = stored(sides.groupBy("a", "b", "left", "beside").agg(F.min(F.struct(*key, "start", (~F.col("asks")).alias("silent"))).alias("first")), "alike")
    others = stored(sides.where("asks").join(alike, ["a", "b", "left", "beside"]).where(place > F.struct("first.doc", "first.mark", "first.start"))
                    .withColumn("own", (F.col("first.doc") == F.col("doc")) & (F.col("first.mark") == F.col("mark"))), "others")
    drop("sides")
    edges = stored(alike.select("a", "b", "first.*", "left", (~F.col("first.silent")).alias("asks")).drop("silent")
                   .union(others.where("own").select("a", "b", *key, "start", "left", "asks"))
                   .groupBy(*key).agg(F.collect_list(F.struct("a", "b", "start", "left", "asks")).alias("edges")), "edges")
    words = (join_narrow(rows, edges, key, parts="edges").select(*key, "edges", beside("text", "edges.start", "edges.left").alias("words"))
             .select(*key, F.explode(F.arrays_zip("edges", "words")).alias("e"))
             .select("e.edges.a", "e.edges.b", *key, "e.edges.start", "e.edges.left", "e.edges.asks", "e.words"))
    whole = others.where("not own").select(*key, _beside(F.struct("first.doc", "first.mark", "first.start"), F.col("size")).alias("span"))
    gone = stored(places.select(*key, "span").union(whole).where("span is not null").union(extend_blocks(words, path))
                  .groupBy(*key).agg(F.collect_set("span").alias("spans"))
                  .select(*key, merged("spans.start", "spans.end", "spans.first").alias("spans")), "gone")
    drop("places", "ends", "alike", "others", "edges", "beside", "steps")
    return gone


def remove_repeats(docs: DataFrame, least: int = 1) -> DataFrame:
    """Documents that repeat earlier text, without what they repeat.

    ``docs`` has ``doc_id`` and ``text``. Occurrences rank by ``doc_id`` (null last), then
    by place in the text; rows equal in id and text count as one. Returns ``doc_id``, ``text`` without the repeated spans,
    and ``removed``: start, end (code points of the original text, end exclusive) and
    ``first_doc_id``, where the text stays. Documents that repeat nothing, and null texts,
    have no row. ``least`` is the number of words from which on a line counts.
    """
    @F.pandas_udf("text string, removed array<struct<start:int,end:int,first_doc_id:long>>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end, first in zip(texts, starts, ends, firsts, strict=True):
            opens, closes = _word_places(text)
            gone = list(zip(opens[start].tolist(), closes[end - 1].tolist(), first.tolist(), strict=True))
            kept = [text[a:b] for a, b in zip([0, *(g[1] for g in gone)], [*(g[0] for g in gone), len(text)], strict=True)]
            rows.append(("".join(kept), [dict(zip(("start", "end", "first_doc_id"), g, strict=True)) for g in gone]))
        return pd.DataFrame(rows, columns=["text", "removed"])

    # Texts are found again by id and hash, so that different texts of one id stay apart.
    key = ["doc", "mark"]
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.hash("text").alias("mark"))
    with shuffles_freed(docs.sparkSession):
        gone = repeated_spans(rows, least)
    return (join_narrow(rows, gone, key, parts="spans.start").select("doc_id", cut("text", "spans.start", "spans.end", "spans.first").alias("cut"))
            .select("doc_id", "cut.*"))

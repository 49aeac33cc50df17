"""Removal of repeated passages against a plain search for every run of 50 words. The texts are made up for the test."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from shopflow.llm import lookup, repeats

LONG = repeats.BLOCK + repeats.REACH - 1


def texts_with_passages() -> list[str]:
    rng = random.Random(3)
    passages = [[f"p{i}w{rng.randrange(400)}" for _ in range(rng.randrange(LONG, 130))] for i in range(4)]
    passages.append([f"turn{i % 7}" for i in range(70)])
    texts = []
    for _ in range(40):
        words: list[str] = []
        for _ in range(rng.randrange(1, 4)):
            passage = rng.choice(passages)
            start = rng.randrange(0, 12) * rng.randrange(2)
            words += [f"w{rng.randrange(50)}" for _ in range(rng.randrange(0, 30))] + passage[start:start + rng.randrange(LONG, 140)]
        texts.append("".join(w + ("\n" if rng.random() < 0.02 else " ") for w in words))
    return texts


def test_every_long_repeated_passage_goes_whole(spark):
    texts = texts_with_passages()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"]: r["removed"] for r in repeats.remove_repeats(docs).collect()}
    first: dict[tuple[str, ...], int] = {}
    for doc, text in enumerate(texts):
        spans = [m.span() for m in re.finditer(r"\S+", text)]
        words = text.split()
        for i in range(len(words) - LONG + 1):
            if first.setdefault(tuple(words[i:i + LONG]), doc) != doc:
                for start, end in spans[i:i + LONG]:
                    assert any(s["start"] <= start and end <= s["end"] for s in removed[doc]), (doc, i)


def test_copies_are_compared_once(spark, monkeypatch):
    """However many documents hold a passage in the same surroundings, one of them is compared word by word."""
    compared = []

    def counted(beside, path, extend=repeats.extend_blocks):
        compared.append(beside.count())
        return extend(beside, path)

    monkeypatch.setattr(repeats, "extend_blocks", counted)
    text = " ".join(f"w{i}" for i in range(120))
    for copies in (3, 30):
        docs = spark.createDataFrame([(i, f"own{i} {text}") for i in range(copies)], "doc_id long, text string")
        rows = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs).collect()}
        assert rows == {i: f"own{i} " for i in range(1, copies)}
    # Only the block nearest to the start has words of its own beside it.
    assert compared[1] - compared[0] <= 27 * 2


def test_tables_between_steps_go(spark, monkeypatch, tmp_path):
    """Only the spans stay on disk, and many of them give the same rows as few."""
    docs = spark.createDataFrame(list(enumerate(texts_with_passages())), "doc_id long, text string")
    few = sorted(repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(repeats, "new_work_dir", lambda spark, purpose: str(tmp_path / purpose))
    many = repeats.remove_repeats(docs)
    assert os.listdir(tmp_path / "repeats") == ["gone"]
    assert few and sorted(many.collect()) == few


def test_rows_without_a_key_stay_where_they_are(spark, tmp_path):
    """Where keys are too many for a copy in every task, few of the other rows are shuffled."""
    spark.range(0, 30_000, 10).select("id", (F.col("id") % 7).cast("int").alias("part")).write.parquet(str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))
    rows = spark.range(30_000).select("id", (F.col("id") % 7).cast("int").alias("part"))
    left = lookup.likely_in(rows, keys, ["id", "part"])
    assert left.where("id % 10 = 0").count() == 3_000
    assert left.where("id % 10 > 0").count() < 27_000 / 8
    assert lookup.likely_in(rows, keys.limit(0), ["id", "part"]).count() == 0

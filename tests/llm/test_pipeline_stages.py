"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_document_of_each_class_stays(spark):
    """Different texts under one id are judged apart; repeated rows and copies leave one row."""
    words = [f"w{i}" for i in range(60)]
    a, near, b = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(reversed(words))
    rows = [(7, a), (7, b), (7, near), (8, a), (8, "other text that stands alone here"), (9, b), (5, "one more text of its own words"),
            (5, "one more text of its own words"), (1, None), (1, None), (2, ""), (3, ""), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS)
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted([(r["doc_id"], r["text"]) for r in kept.collect()], key=str)
    seven = [r for r in found if r[0] == 7]
    assert len(seven) == 2 and (7, b) in seven and seven != [(7, b)] * 2
    rest = [(1, None), (2, ""), (3, ""), (5, "one more text of its own words"), (8, "other text that stands alone here"), (None, a), (None, a)]
    assert [r for r in found if r[0] != 7] == sorted(rest, key=str)
    assert corpus_pipeline.one_of_near_duplicates(spark, docs.limit(0), "").count() == 0

"""Language identification: known words first, then ever shorter n-grams.

A model holds the log frequency per language of every word seen often enough
in labelled text. A text's score for a language is the sum over its words. A
word that the model does not know is scored by its character n-grams instead:
the longest length at which any of its n-grams is known decides, down to single
characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_GRAM = 5
# Letters with their combining marks, without which many scripts have no whole words.
_WORD = r"[\p{L}\p{M}]+"
_words = regex.compile(_WORD).findall


@dataclass
class LanguageModel:
    """Log frequencies per language.

    ``index`` maps words, and n-grams marked with their length, to rows of
    ``scores`` (rows x languages). ``prior`` breaks ties and decides texts of
    which no character is known.
    """

    languages: list[str]
    index: dict[str, int]
    scores: np.ndarray
    prior: np.ndarray


def train(labelled: DataFrame, rows_per_language: int = 1000,
          min_count: int = 2) -> LanguageModel:
    """Fit a model to ``labelled`` (columns ``text``, ``lang``).

    The fit reads about ``rows_per_language`` rows of each language, picked by a
    hash of the text, and keeps words and n-grams seen ``min_count`` times, so
    the model's size does not depend on the table's. Rows with a null text or
    language are left out. Raises ``ValueError`` when no row is left.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        raise ValueError("no labelled text to learn languages from")
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    words = (rows.where(draw < share[F.col("lang")])
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
                     .alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(MAX_GRAM), F.length("word"))),
        lambda size: F.transform(
            F.sequence(F.lit(1), F.length("word") - size + 1),
            lambda at: F.concat(F.lit("\x1f"), size.cast("string"), F.substring(F.col("word"), at, size)))))
    keys = F.explode(F.concat(F.array("word"), grams)).alias("key")
    counts = (words.select("lang", "n", keys).groupBy("key", "lang").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= min_count).toPandas())
    return _model(languages, sizes, counts)


def _model(languages: list[str], sizes: dict[str, int], counts: pd.DataFrame) -> LanguageModel:
    row, keys = pd.factorize(counts["key"])
    table = np.zeros((len(keys), len(languages)))
    table[row, np.searchsorted(languages, counts["lang"].to_numpy(dtype=str))] = counts["n"]
    # Words and each n-gram length are separate distributions.
    kind = np.array([int(k[1]) if k[0] == "\x1f" else 0 for k in keys], dtype=int)
    scores = np.zeros(table.shape, dtype=np.float64)
    for k in np.unique(kind):
        part = kind == k
        total = table[part].sum(axis=0) + 0.5 * part.sum()
        scores[part] = np.log((table[part] + 0.5) / total)
    prior = np.log(np.array([sizes[x] for x in languages], dtype=float) / sum(sizes.values()))
    return LanguageModel(languages, {k: i for i, k in enumerate(keys)}, scores, prior)


class _Scorer(dict):
    """Scores texts. Maps tokens to rows of ``table``: the model's words, then up to
    ``room`` other tokens, whose scores are remembered once worked out."""

    def __init__(self, model: LanguageModel, room: int = 300_000) -> None:
        super().__init__(model.index)
        self.model, self.room = model, room
        self.table = np.vstack([model.scores, np.zeros((room, len(model.languages)))])

    def __missing__(self, token: str) -> int:
        row = self[token] = len(self)
        self.table[row] = sum((self.word(w) for w in _words(token)), start=np.zeros(self.table.shape[1]))
        return row

    def word(self, word: str) -> np.ndarray:
        """Scores of one word, or else of its longest known n-grams."""
        index, scores = self.model.index, self.model.scores
        if (row := index.get(word)) is not None:
            return scores[row]
        for size in range(min(MAX_GRAM, len(word)), 0, -1):
            found = [row for i in range(len(word) - size + 1)
                     if (row := index.get(f"\x1f{size}{word[i:i + size]}")) is not None]
            if found:
                return scores[found].mean(axis=0)
        return np.zeros(scores.shape[1])

    def __call__(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        tokens = text.lower().split()
        total = self.model.prior.copy()
        for i in range(0, len(tokens), 10_000):
            part = tokens[i:i + 10_000]
            if len(self) + len(part) > len(self.table):
                self.clear()
                self.update(self.model.index)
            total += self.table[np.fromiter(map(self.__getitem__, part), dtype=np.int64)].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], 1.0 / float(np.exp(np.minimum(total - total[best], 0)).sum())


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is the posterior probability of the predicted language. A null
    text, or one without any letter, gives ``und`` with score 0. Texts are read
    whole, however long; equal scores go to the first language in name order.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)
    scorers: list[_Scorer] = []

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(_Scorer(shared.value))
        return pd.DataFrame([scorers[0](t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (replacing columns so named).

    Only ``text`` is read. Repeated rows and nulls in other columns pass through;
    an empty table gives an empty table.
    """
    found = docs.select(F.struct("*").alias("doc"), language(F.col("text"), model).alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return found.select(*kept, "found.*")

"""Training passages that leak evaluation items: BM25 retrieval, then verification.

Evaluation items are held in an inverted index with BM25 weights, each item's scaled
so that its whole text scores 1. Every passage of every training text is a query.
Block-max WAND walks the posting lists and skips items that cannot reach the
threshold. What it returns is a leak when the passage also holds enough of the item's
question and of its answer, word pair by word pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAKS = "array<struct<item_id:long,start:int,end:int,score:double>>"
_TOKEN = re.compile(r"\S+")
_K1, _B = 1.2, 0.75


def _pairs(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)}


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer.

    The answer is what follows the word with the last question mark or, without one, the
    last third. Words stay as they stand in a passage, with their punctuation.
    """
    words = text.lower().split()
    asked = max((n for n, w in enumerate(words, 1) if "?" in w), default=0)
    if asked < len(words) and "".join(words[:asked]).strip("?"):
        return words[:asked], words[asked:]
    cut = len(words) - len(words) // 3
    return words[:cut], words[cut:]


class ItemStatistics:
    """What BM25 weights and the length of passages depend on, over all items."""

    def __init__(self) -> None:
        self.texts, self.words, self.longest, self.seen = 0, 0, 1, Counter()

    def add(self, items: list[tuple[int, str]]) -> ItemStatistics:
        for i, text in items:
            if i is not None and text and (words := text.lower().split()):
                self.texts += 1
                self.words += len(words)
                self.longest = max(self.longest, len(words))
                self.seen.update(set(words))
        return self


class ItemIndex:
    """Inverted index of evaluation items with the highest weight of each block of postings.

    ``statistics`` are those of all items where ``items`` is a part of them.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, block: int = 64,
                 narrow: int = 8, statistics: ItemStatistics | None = None) -> None:
        texts = [(i, t.lower().split()) for i, t in items if i is not None and t and t.split()]
        self.ids = [i for i, _ in texts]
        self.parts = [tuple(_pairs(p) for p in question_and_answer(t) if p)
                      for i, t in items if i is not None and t and t.split()]
        self.threshold, self.block = threshold, block
        known = statistics or ItemStatistics().add(items)
        self.longest, mean, seen = known.longest, known.words / max(1, known.texts), known.seen
        weights: dict[str, list[tuple[int, float]]] = {}
        for n, (_, words) in enumerate(texts):
            own = {w: np.log(1 + (known.texts - seen[w] + 0.5) / (seen[w] + 0.5)) * c * (_K1 + 1)
                   / (c + _K1 * (1 - _B + _B * len(words) / mean)) for w, c in Counter(words).items()}
            whole = sum(own.values())
            for w, x in own.items():
                weights.setdefault(w, []).append((n, x / whole))
        self.terms = {w: t for t, w in enumerate(weights)}
        self.postings = [[n for n, _ in p] for p in weights.values()]
        self.weights = [[x for _, x in p] for p in weights.values()]
        self.blocks = [[max(p[i:i + block]) for i in range(0, len(p), block)] for p in self.weights]
        self.most = np.array([max(b) for b in self.blocks])
        self.sizes = np.array([len(p) for p in self.postings], dtype=np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.narrow = self.sizes <= max(narrow, len(texts) // 1000)
        self.flat_items = np.array([n for p in self.postings for n in p], dtype=np.int64)
        self.flat_weights = np.array([x for p in self.weights for x in p])
        # Highest weight of each frequent term in each of up to 256 groups of items.
        self.span = -(-len(texts) // 256) or 1
        self.wide = np.cumsum(~self.narrow) - 1
        self.groups = np.zeros((int((~self.narrow).sum()), max(1, -(-len(texts) // self.span))), dtype=np.float32)
        term = np.repeat(np.arange(len(self.sizes)), self.sizes)
        kept = ~self.narrow[term] if len(term) else np.zeros(0, dtype=bool)
        np.maximum.at(self.groups, (self.wide[term[kept]], self.flat_items[kept] // self.span), self.flat_weights[kept])

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """Items that score ``threshold`` or more for a set of terms."""
        found, least = [], self.threshold - 1e-9
        lists = [[self.postings[t][0], 0, t] for t in terms]
        while lists:
            lists.sort()
            reach, pivot = 0.0, None
            for k, (_, _, t) in enumerate(lists):
                reach += self.most[t]
                if reach >= least:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            # Bring every list up to the pivot item, then test the bound of its blocks.
            bound = score = 0.0
            for entry in lists[:pivot + 1]:
                posting, at = self.postings[entry[2]], entry[1]
                while at < len(posting) and posting[at] < item:
                    at += 1
                entry[1] = at
                if at < len(posting) and posting[at] == item:
                    bound += self.blocks[entry[2]][at // self.block]
            if bound >= least:
                for entry in lists[:pivot + 1]:
                    posting, at = self.postings[entry[2]], entry[1]
                    if at < len(posting) and posting[at] == item:
                        score += self.weights[entry[2]][at]
                if score >= least:
                    found.append((item, score))
            for entry in lists[:pivot + 1]:
                posting = self.postings[entry[2]]
                if entry[1] < len(posting) and posting[entry[1]] == item:
                    entry[1] += 1
                entry[0] = posting[entry[1]] if entry[1] < len(posting) else -1
            lists = [entry for entry in lists if entry[0] >= 0]
        return found

    def _promising(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Passages that may reach the threshold in some group of neighbouring items.

        Terms of few items are summed up item by item. Terms of many items count with
        their highest weight in each group.
        """
        rare = self.narrow[term]
        bound = np.zeros((int(passage.max()) + 1, self.groups.shape[1]), dtype=np.float32)
        there, start = np.unique(passage[~rare], return_index=True)
        if len(there):
            bound[there] = np.add.reduceat(self.groups[self.wide[term[~rare]]], start)
        sizes, first = self.sizes[term[rare]], self.first[term[rare]]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs, where = np.unique(np.repeat(passage[rare], sizes) * len(self.ids) + self.flat_items[at], return_inverse=True)
        most = np.zeros_like(bound)
        np.maximum.at(most, (pairs // len(self.ids), pairs % len(self.ids) // self.span),
                      np.bincount(where, self.flat_weights[at], minlength=len(pairs)))
        return np.flatnonzero((bound + most).max(axis=1) >= self.threshold - 1e-4)

    def leaks(self, texts: list[str | None], overlap: float) -> list[list[tuple[int, int, int, float]]]:
        """For each text the items it leaks: id, offsets of the best passage (code points), score."""
        out: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
        words = [t.lower().split() if t else [] for t in texts]
        terms = np.fromiter(map(self.terms.get, chain.from_iterable(words), repeat(-1)), dtype=np.int64)
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return out
        # Passages are twice the longest item and overlap by half, so one holds any item whole.
        step, size = self.longest, len(self.terms)
        lengths = np.array([len(w) for w in words])
        start, passages = np.cumsum(lengths) - lengths, lengths // step + 1
        first = np.cumsum(passages) - passages
        text = np.searchsorted(start, at, "right") - 1
        half = first[text] + (at - start[text]) // step
        keys = np.unique(np.concatenate((half, np.maximum(half - 1, first[text]))) * size + np.tile(terms[at], 2))
        passage, term = np.divmod(keys, size)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for p in self._promising(passage, term):
            n = int(np.searchsorted(first, p, "right")) - 1
            word = int(p - first[n]) * step
            part = term[np.searchsorted(passage, p):np.searchsorted(passage, p, "right")]
            for item, score in self.search(part.tolist()):
                if (score > best.get((n, item), (0.0, 0))[0]
                        and self._verified(item, words[n][word:word + 2 * step], overlap)):
                    best[n, item] = (score, word)
        for (n, item), (score, word) in sorted(best.items()):
            spans = [m.span() for m in islice(_TOKEN.finditer(texts[n]), word, word + 2 * step)]
            out[n].append((self.ids[item], spans[0][0], spans[-1][1], float(score)))
        return out

    def _verified(self, item: int, words: list[str], overlap: float) -> bool:
        there = _pairs(words) | {(w,) for w in words}
        return all(len(part & there) >= overlap * len(part) for part in self.parts[item])


def _portions(texts: pd.Series, characters: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in lists of about ``characters`` characters, to bound memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def _search(index: Broadcast, overlap: float) -> Callable[[Column], Column]:
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "start", "end", "score"), x, strict=True)) for x in leaks]
                          for part in _portions(texts) for leaks in index.value.leaks(part, overlap)], dtype=object)
    # The search is costly: it must not be repeated for a filter on its own result.
    return search.asNondeterministic()


def leaked_items(text: Column, items: DataFrame, threshold: float = 0.7, overlap: float = 0.6,
                 piece_bytes: int = 16 << 20) -> Column:
    """Array of the items (``item_id``, ``text``) that each text leaks, with passage offsets.

    ``threshold`` is the share of an item's own BM25 score that a passage must reach, and
    ``overlap`` the share of word pairs of the question and of the answer. Texts are read
    whole. Null and empty texts and items leak nothing; equal items are all reported. The
    index goes to every executor in pieces of about ``piece_bytes`` of item text, which
    share one set of word statistics, so their number does not change what is found.
    """
    spark = items.sparkSession
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = -(-total // piece_bytes) or 1
    found, known = [], ItemStatistics()

    def part(piece: int) -> list[tuple[int, str]]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(pieces)) == piece)
        return [tuple(r) for r in own.select("item_id", "text").orderBy("item_id").collect()]

    if pieces > 1:
        for piece in range(pieces):
            known.add(part(piece))
    for piece in range(pieces):
        index = spark.sparkContext.broadcast(ItemIndex(part(piece), threshold, statistics=known if pieces > 1 else None))
        found.append(_search(index, overlap)(text))
    return F.concat(*found)


def find_leaks(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """One row for each document and item that it leaks, with the passage that does.

    Returns ``doc_id``, ``item_id``, ``start``, ``end`` (code points, end exclusive) and
    ``score``. Repeated rows are each reported; documents without a leak have no row.
    """
    leaks = docs.select("doc_id", leaked_items(F.col("text"), items, **limits).alias("leaks"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

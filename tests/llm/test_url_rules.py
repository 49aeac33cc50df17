"""Mined url rules against a plain search of all token combinations. The urls are made up for the test."""

from __future__ import annotations

import math
import random
from itertools import combinations

from shopflow.llm import url_rules
from shopflow.llm.url_rules import Rule


def brute(labelled: list[tuple[list[str], str]], tokens: list[str], support: float, confidence: float) -> str | None:
    best = None
    for size in (1, 2, 3):
        for group in combinations(tokens, size):
            met = [verdict for known, verdict in labelled if set(group) <= set(known)]
            for verdict in set(met):
                n = met.count(verdict)
                if n >= math.ceil(support * len(labelled)) and n / len(met) >= confidence:
                    best = max(best or (0.0, 0, ""), (n / len(met), n, verdict))
    return best and best[2]


def test_mined_verdicts_match_a_plain_search(spark):
    rng = random.Random(5)
    labelled = []
    for _ in range(120):
        tokens = rng.sample("abcdefg", rng.randrange(0, 5))
        # x, y and z always occur together; p, q and r are nested.
        tokens += ["x", "y", "z"] * (rng.random() < 0.3) + ["p", "q", "r"][:rng.randrange(4)]
        block = {"a", "b"} <= set(tokens) or "x" in tokens and "c" in tokens or rng.random() < 0.1
        labelled.append((tokens, "block" if block else "allow"))
    sets = [rng.sample("abcdefgxyzpqr", rng.randrange(1, 6)) for _ in range(60)] + [["unknown"]]
    found = url_rules.mined_verdicts(spark.createDataFrame(labelled, "tokens array<string>, verdict string"),
                                     spark.createDataFrame([(s,) for s in sets], "tokens array<string>"),
                                     min_support=0.03, min_confidence=0.85)
    got = {tuple(r["tokens"]): r["mined"] for r in found.collect()}
    want = {tuple(s): brute(labelled, s, 0.03, 0.85) for s in sets}
    assert {"block", "allow", None} == set(want.values())
    assert got == {s: v for s, v in want.items() if v}


def test_urls_that_share_forty_segments(spark):
    deep = "/".join(f"s{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    urls = [f"http://example.com/{deep}/{i}" for i in range(40)] + [f"http://h{i}.com/" for i in range(40)]
    urls.append("http://elsewhere.org/sab/page")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/", "block")]
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: "allow" if 40 <= i < 80 else "block" for i in range(81)}

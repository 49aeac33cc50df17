"""Corpus operations against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import (benchmarks, graphs, jaccard, jobs, languages, mixing, privacy, repeats,
                          url_rules, vectors)
from shopflow.llm.url_rules import Rule

SCHEMA = "doc_id long, text string, node string, keys string"


def words(rng: random.Random, n: int, pool: int = 5000) -> list[str]:
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def docs_of(spark, texts: list[str | None]):
    """Documents with extra columns whose names an operation uses itself."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_comparing_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "a b c d e f", "a b c d e f"]
    for length in (12, 40, 150, 700):
        base = words(rng, length)
        for changes in range(0, length // 8 + 2, max(1, length // 40)):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(length)] = f"new{rng.random()}"
            texts += [" ".join(copy), " ".join(copy).upper()]
    texts += [" ".join(words(rng, 60)) for _ in range(20)]
    sets = [set(jaccard.shingles(t, size).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = jaccard.near_duplicates(docs_of(spark, texts), size, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}


def test_no_text_is_moved_for_half_equal_documents(spark, tmp_path, monkeypatch):
    """Documents that share a long passage share parts too, but their sizes and parity bits part them."""
    rng, common = random.Random(5), [f"c{i}" for i in range(200)]
    texts = [" ".join(common + words(rng, 100)) for _ in range(60)]
    texts += [texts[0] + " end", texts[1] + " end"]
    monkeypatch.setattr(jaccard, "new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    rows = jaccard.near_duplicates(docs_of(spark, texts)).collect()
    assert spark.read.parquet(f"{tmp_path}/jaccard/shared").select("node").distinct().count() > 50
    assert spark.read.parquet(f"{tmp_path}/jaccard/members").count() == 4
    assert len({r["component_id"] for r in rows}) == 60


@pytest.mark.parametrize("size", [12, 300, 3000])
def test_parity_bits_never_part_linked_sets(size):
    rng = np.random.default_rng(size)
    grams = rng.integers(-2**63, 2**63 - 1, 2 * size)
    for changed in range(0, size // 2, max(1, size // 40)):
        sets = [np.unique(grams[:size]), np.unique(grams[changed:size + changed // 2])]
        bits, sizes = [jaccard.parity(x) for x in sets], np.array([len(x) for x in sets])
        if jaccard.linked_groups(sets, 80):
            assert jaccard.close_groups(sizes, bits, 80) == [(0, 1)]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in graphs.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = {frozenset(n for n in found if found[n] == c) for c in set(found.values())}
    assert groups == {frozenset(range(41)), frozenset(range(100, 140)), frozenset({200, 201})}
    assert graphs.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_best_vectors_match_a_full_sort(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 360)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got: dict[int, list] = {}
    for r in vectors.top_matches(table, F.col("vec_id") % 20 == 0, k=20, shard=50, columns=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    for q in range(0, 360, 20):
        scores = whole @ whole[q]
        want = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:20]
        assert got.pop(q) == [(i, -s) for s, i in want]
    assert not got


def test_leaks_are_found_and_clean_text_is_not(spark):
    rng = random.Random(3)
    items = [" ".join(words(rng, n)) for n in (20, 30, 45)] + [None, ""]
    near = items[2].split()
    near[5] = near[20] = "changed"
    texts = [" ".join(words(rng, 400)) + " " + items[0] + " " + " ".join(words(rng, 90)), items[1].upper(),
             " ".join(words(rng, 30) + near), " ".join(words(rng, 3000)), None, "", items[0][:40]]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = benchmarks.find_leaks(docs_of(spark, texts), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 2)]
    span = next(r for r in found if r["doc_id"] == 0)
    assert items[0] in texts[0][span["start"]:span["end"]]
    assert benchmarks.find_leaks(docs_of(spark, texts), table.limit(0)).count() == 0


def test_items_with_short_questions_are_found(spark):
    rng = random.Random(10)
    items = [f"{asked} {' '.join(words(rng, 12))}" for asked in ("Who won?", "Why?", "Where is it?", "Who won ?")]
    texts = [" ".join([*words(rng, 50), item, *words(rng, 50)]) for item in items]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmarks.find_leaks(docs_of(spark, texts), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(4)]


def test_index_search_matches_scoring_every_item():
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, 15, 60))) for i in range(400)]
    index = benchmarks.ItemIndex(items, threshold=0.4, block=4)
    for _ in range(50):
        terms = sorted({index.terms[w] for w in words(rng, 15, 60) if w in index.terms})
        scores = dict.fromkeys(range(400), 0.0)
        for t in terms:
            for item, weight in zip(index.postings[t], index.weights[t], strict=True):
                scores[item] += weight
        assert {i for i, _ in index.search(terms)} == {i for i, s in scores.items() if s >= 0.4}


def test_earliest_passage_stays(spark):
    rng = random.Random(5)
    shared, line = " ".join(words(rng, 60)), " ".join(words(rng, 30))
    texts = [f"{line}\nfirst {shared} end", f"é {' '.join(words(rng, 20))} {shared} tail", f"short\n{line}\nlast",
             " ".join(words(rng, 80)), None, ""]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    assert set(rows) == {1, 2}
    assert rows[2]["text"] == "short\n\nlast" and rows[2]["removed"][0]["first_doc_id"] == 0
    (cut,) = rows[1]["removed"]
    assert texts[1][cut["start"]:cut["end"]] == shared
    assert rows[1]["text"] == texts[1][:cut["start"]] + texts[1][cut["end"]:]


def test_short_lines_and_whole_passages_go(spark):
    rng = random.Random(9)
    passages = [" ".join(words(rng, n)) for n in (50, 75, 140)]
    # The passage's first part stands alone earlier on, so its blocks have different first places.
    texts = [" ".join([*words(rng, 30), *passages[2].split()[30:75], *words(rng, 30)]), f"Home\n{' '.join(words(rng, 30))}"]
    texts += [" ".join([*words(rng, 40), p, *words(rng, 40)]) for p in passages]
    sides = [(" ".join(words(rng, 35)), " ".join(words(rng, 35))) for _ in passages]
    texts += [f"{a} {p} {b}" for (a, b), p in zip(sides, passages, strict=True)]
    texts += ["new\n home \nlast", " ".join(["round"] * 90)]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    for i, (a, b) in enumerate(sides, 5):
        assert rows[i]["text"] == f"{a}  {b}"
    assert rows[8]["text"] == "new\n  \nlast"
    assert rows[9]["text"].split() == ["round"] * repeats.BLOCK


def test_stated_rules_and_mined_ones(spark):
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow")]
    urls = ["http://A.com/x?q#f", "http://b.example.com/en/1", "http://www.example.com/en/1", "http://notexample.com/en/",
            "http://a.com", None, "no scheme", "http://example.org/spam/1?x=://y"]
    urls += [f"http://example.com/en/spam/{i}" for i in range(30)] + [f"http://h{i}.com/good/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, tokens string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules, min_support=0.1).collect()}
    assert len(got) == len(urls)
    assert [got[i]["rule"] for i in range(8)] == ["com/", "example.com/en/", "www.example.com/en/", "com/", None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[4]["path"], got[6]["host"]) == ("a.com", "/x", "", "")
    assert got[7]["verdict"] == "block" and got[5]["verdict"] == "allow"


def test_language_of_held_out_text(spark):
    rng = random.Random(6)
    stems = {"xx": ["bra", "tul", "mek"], "yy": ["fio", "sua", "leo"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(stems[lang], k=rng.randrange(1, 4))) for _ in range(12))

    known = spark.createDataFrame([(text(k), k) for k in stems for _ in range(60)] + [(None, "xx"), ("bra", None)],
                                  "text string, lang string")
    model = languages.train(known)
    tried = [(i, text("xx" if i % 2 else "yy")) for i in range(40)] + [(100, None), (101, "12 _ ²"), (102, "Ω")]
    rows = languages.identify_languages(spark.createDataFrame(tried, "doc_id long, text string"), model).collect()
    got = {r["doc_id"]: r for r in rows}
    assert all(got[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in range(40))
    assert got[100]["lang_pred"] == got[101]["lang_pred"] == "und" and got[102]["lang_pred"] in stems
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_words_with_combining_marks_are_known_whole(spark):
    """A made-up choice of common words of two languages that share a script."""
    texts = {"hi": "हिन्दी में यह किताब है और मैं पढ़ता हूँ", "mr": "मराठी मध्ये हे पुस्तक आहे आणि मी वाचतो"}
    model = languages.train(spark.createDataFrame([(t, k) for k, t in texts.items() for _ in range(3)], "text string, lang string"))
    scorer = languages._Scorer(model)
    for lang, text in texts.items():
        for word in text.split():
            assert word in model.index and scorer.table[scorer[word]].argmax() == model.languages.index(lang)
        # Punctuation beside a known word leaves it known.
        assert (scorer.table[scorer[f"({word},"]] == model.scores[model.index[word]]).all()


def test_number_of_index_pieces_changes_nothing(spark):
    rng = random.Random(13)
    items = [(i, " ".join(words(rng, rng.randrange(8, 40)))) for i in range(60)]
    texts = [" ".join([*words(rng, 20), *t.split()[:rng.randrange(5, 41)], *words(rng, 20)]) for _, t in items]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = [sorted(map(tuple, benchmarks.find_leaks(docs_of(spark, texts), table, threshold=0.5, piece_bytes=n).collect())) for n in (1 << 20, 3000)]
    assert found[0] and [r[:4] for r in found[0]] == [r[:4] for r in found[1]]


def test_rates_meet_their_targets(spark):
    rng = random.Random(7)
    kinds = {"good": "fine", "bad": "awful"}
    rows = [(i, " ".join(words(rng, 30) + [kinds[k]] * 2), k) for i, k in enumerate(["good", "good", "bad"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs)
    mixed = mixing.mix(docs, model, {"bad": 0.0, "good": 1.5})
    rates = {k: [r["rate"] for r in mixed.where(F.col("domain") == k).collect()] for k in kinds}
    assert max(rates["bad"]) < 0.1 and abs(sum(rates["good"]) / 200 - 1.5) < 0.05
    kept = mixing.repeat_by_rate(mixed)
    assert kept.columns == docs.columns and {r["domain"] for r in kept.collect()} == {"good"}
    assert 250 < kept.count() < 350 and kept.distinct().count() == 200
    with pytest.raises(ValueError):
        mixing.fit_domains(docs.limit(0))


def test_domains_are_thinned_to_targets_between_0_and_1(spark):
    rows = [(i, 10, {"a": float(i % 2), "b": 1.0 - i % 2}, 0.4 if i % 2 else 0.9) for i in range(2000)]
    mixed = spark.createDataFrame(rows, "doc_id long, tokens long, domains map<string,double>, rate double")
    kept = [r["doc_id"] % 2 for r in mixing.repeat_by_rate(mixed, targets={"a": 0.4, "b": 1.0}).collect()]
    assert kept.count(0) == 1000 and 330 < kept.count(1) < 470


def test_mixing_job_moves_the_shares_of_domains(spark, tmp_path):
    rng = random.Random(11)
    kinds = {"fine": (1, 0), "junky": (0, 0), "awful": (1, 1)}
    marks = [m for m in kinds for _ in range(100)]
    spark.createDataFrame([(i, " ".join([*words(rng, 30), m, m])) for i, m in enumerate(marks)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *kinds[m]) for i, m in enumerate(marks)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r["domain"]: r for r in jobs.domain_mix_report(spark, str(tmp_path)).collect()}
    total = sum(r["has"] for r in rows.values())
    assert all(abs(r["expected"] - r["wanted"]) < 0.03 * total for r in rows.values())
    assert rows["prose"]["expected"] > 1.3 * rows["junk"]["expected"] > 20 * rows["toxic"]["expected"]


def test_jobs_on_clean_unlabelled_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"fine text {i}", None) for i in range(20)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for name, texts, marks in (("clean", docs, labels), ("unlabelled", docs, labels.limit(0)), ("empty", docs.limit(0), labels)):
        texts.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        marks.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    rates = {n: [round(r["rate"], 6) for r in jobs.domain_mix_rates(spark, f"{tmp_path}/{n}").collect()]
             for n in ("clean", "unlabelled", "empty")}
    assert rates == {"clean": [jobs.DOMAIN_TARGETS["prose"]] * 20, "unlabelled": [1.0] * 20, "empty": []}
    found = jobs.document_languages(spark, f"{tmp_path}/unlabelled").collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * 20
    assert jobs.document_languages(spark, f"{tmp_path}/empty").count() == 0


def test_personal_data_and_what_discloses_it(spark):
    # All addresses and numbers are made up for the test.
    found = privacy.personal_data("é a@b@c.de x.y@mail.example.org 1.2.3.4 999.1.1.1 x 4111 1111-1111 1111 +49 (30) 1234567 +1 2")
    assert found == [("email", 4, 10), ("email", 11, 31), ("ip", 32, 39), ("card", 52, 71), ("phone", 72, 88)]
    assert privacy.personal_data("a" * 200_000 + "1" * 200_000 + "@") == []
    rng = random.Random(8)
    texts = [" ".join([*words(rng, 8), "Zoltan", "zk@mail.example.org", *words(rng, 8)]) for _ in range(6)]
    texts += [" ".join(words(rng, 30)) for _ in range(60)] + [None, ""]
    rows = {r["doc_id"]: r for r in privacy.find_personal_data(docs_of(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:6]):
        assert [text[s["start"]:s["end"]] for s in rows[i]["terms"]] == ["Zoltan"]
        clean = privacy.sanitise(text, *([tuple(s) for s in rows[i][c]] for c in ("formats", "terms")))
        assert "Zoltan" not in clean and "[email]" in clean and "@" not in clean
    assert all(not r["terms"] for i, r in rows.items() if i >= 6)


def test_disclosing_terms_are_marked_far_from_the_entity(spark):
    # The name and the address are made up for the test.
    rng = random.Random(12)
    texts = [" ".join([*words(rng, 8), "Zoltan", "zk@mail.example.org", *words(rng, 40), "(zoltan)", *words(rng, 3)]) for _ in range(5)]
    texts += [" ".join(["Zoltan,", *words(rng, 60), "zk@mail.example.org"])] + [" ".join(words(rng, 30)) for _ in range(60)]
    rows = {r["doc_id"]: r for r in privacy.find_personal_data(docs_of(spark, texts)).collect()}
    found = [[texts[i][s["start"]:s["end"]] for s in rows[i]["terms"]] for i in range(len(texts))]
    assert found == [["Zoltan", "zoltan"]] * 5 + [["Zoltan"]] + [[]] * 60

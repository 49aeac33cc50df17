"""Document rates that give every domain its target share of tokens.

A classifier fitted to labelled texts gives each document a posterior over domains,
so a document may belong to several in part. Each document then gets a nonnegative
rate, how often it should be read. Projected gradient descent on the squared gap
between expected and target tokens per domain finds the rates; every step is one
aggregate over all documents, and only the gaps, one number per domain, pass through
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopflow.llm.lookup import join_narrow
from shopflow.llm.words import hash_words, run_hashes, split_words
from shopflow.session import new_work_dir


@dataclass
class DomainModel:
    """Naive Bayes over telling words: ``weights`` (words x domains) is what the presence
    of a word adds, ``base`` the score of a text that has none of them."""

    domains: list[str]
    words: dict[str, int]
    weights: np.ndarray
    base: np.ndarray

    def posterior(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the probability of each domain."""
        words = text.lower().split() if text else []
        found = np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        score = self.base + self.weights[np.unique(found[found >= 0])].sum(axis=0)
        odds = np.exp(score - score.max(initial=-np.inf))
        return len(words), odds / odds.sum()


# For a corpus without labels: every text belongs to no domain.
NO_DOMAINS = DomainModel([], {}, np.zeros((0, 0)), np.zeros(0))


@F.pandas_udf(LongType())
def _least_shingle(texts: pd.Series) -> pd.Series:
    """Smallest hash of three words in a row, which near copies mostly share."""
    return texts.map(lambda t: int(run_hashes(hash_words(split_words(t)), 3).min(initial=2**63 - 1)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_domain: int = 2000) -> tuple[DataFrame, dict[str, int]]:
    """Some ``rows_per_domain`` documents of each domain with their texts, and how many each domain has.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``domain``. Ids are picked
    by their hash before any text is read, and the few texts are stored. Null ids and texts are left out.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "labelled")
    docs = docs.where("text is not null").select("doc_id", "text")
    docs.select("doc_id").join(labels.select("doc_id", "domain").where("domain is not null"), "doc_id").distinct().write.parquet(f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")
    sizes = {r["domain"]: r["n"] for r in ids.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    part = F.create_map(*[F.lit(x) for d, n in (sizes or {"": 1}).items() for x in (d, min(1.0, rows_per_domain / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    ids.where(draw < part[F.col("domain")]).write.parquet(f"{path}/picked")
    join_narrow(docs, spark.read.parquet(f"{path}/picked"), ["doc_id"]).select("text", "domain").write.parquet(f"{path}/texts")
    return spark.read.parquet(f"{path}/texts"), sizes


def fit_domains(labelled: DataFrame, rows_per_domain: int = 2000, telling_words: int = 2000,
                sizes: dict[str, int] | None = None) -> DomainModel:
    """Fit a model to ``labelled`` (columns ``text``, ``domain``).

    The fit reads about ``rows_per_domain`` rows of each domain, picked by a hash of the
    text, and one of each group of near copies, whose rare words would else seem to mark
    the domain. It keeps the ``telling_words`` words that say most about the
    domain (G-test), among those at least four times as likely in one domain as in the
    others; common words, which mostly tell a text's length, fall out. ``sizes`` gives the documents of
    each domain where ``labelled`` is a sample. Rows with a null text or domain are left out.
    Raises ``ValueError`` when no row is left.
    """
    rows = labelled.select("text", "domain").where("text is not null and domain is not null")
    there = {r["domain"]: r["n"] for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not there:
        raise ValueError("no labelled text to learn domains from")
    domains, sizes = sorted(there), sizes or there
    part = F.create_map(*[F.lit(x) for d in domains for x in (d, min(1.0, rows_per_domain / there[d]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    picked = (rows.where(draw < part[F.col("domain")]).withColumn("mark", _least_shingle("text"))
              .dropDuplicates(["domain", "mark"]))
    words = F.explode(F.array_append(F.array_remove(F.array_distinct(F.split(F.lower("text"), r"\s+")), ""), "")).alias("word")
    table = picked.select("domain", words).groupBy("word").pivot("domain", domains).agg(F.count(F.lit(1))).na.fill(0)
    # The empty word stands for the document itself: its row holds the rows read per domain.
    read = np.array(table.where("word = ''").select(*domains).first() or [1] * len(domains), dtype=float)
    total, rows_read = sum(F.col(f"`{d}`") for d in domains), float(read.sum())
    gain, lift = F.lit(0.0), F.lit(0.0)
    for d, n in zip(domains, read, strict=True):
        here, away = F.col(f"`{d}`").cast("double"), F.lit(float(n)) - F.col(f"`{d}`")
        gain += F.when(here > 0, here * F.log(here * rows_read / (total * float(n) + 1e-9))).otherwise(0.0)
        gain += F.when(away > 0, away * F.log(away * rows_read / ((rows_read - total) * float(n) + 1e-9))).otherwise(0.0)
        lift = F.greatest(lift, here / float(n) * (rows_read - float(n)) / (total - here + 0.5))
    best = (table.where("word <> ''").withColumn("gain", gain).where((F.col("gain") > 15) & (lift >= 4)).orderBy(F.desc("gain"), "word")
            .limit(telling_words).toPandas())
    counts = best[domains].to_numpy(dtype=float)
    prior = np.log(np.array([sizes[d] for d in domains], dtype=float) / sum(sizes[d] for d in domains))
    share = (counts + 0.5) / (read + 1.0)
    return DomainModel(domains, {w: i for i, w in enumerate(best["word"])},
                       np.log(share / (1 - share)), prior + np.log(1 - share).sum(axis=0))


def score_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with ``tokens`` (words of the text) and ``domains`` (a map to probabilities) added.

    A null or empty text has no tokens, and the domains of a text without telling words. Columns of
    ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("tokens long, p array<double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.posterior(t) for t in texts], columns=["tokens", "p"])

    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("tokens", "domains")]
    names = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    return (docs.select(F.struct("*").alias("doc"), score("text").alias("s"))
            .select(*kept, F.col("s.tokens").alias("tokens"), F.map_from_arrays(names, F.col("s.p")).alias("domains")))


def fit_rates(scored: DataFrame, targets: dict[str, float], tolerance: float = 0.001, steps: int = 50) -> Column:
    """Column of nonnegative rates that bring each domain to its target.

    ``scored`` has ``tokens`` and ``domains`` and should be a stored table, since every step
    reads it. ``targets`` gives the wanted tokens of each domain as a multiple of what it
    has; a domain not named keeps what it has, and the target of one without documents is met. All rates start at 1. A step moves a rate by
    the document's probabilities times the gaps, weighted by the inverse of the domains'
    shared tokens, and cuts it off at 0. It ends when every gap is within ``tolerance`` of
    all tokens; if the targets cannot all be met, when a step narrows the widest gap by less
    than a twentieth, or after ``steps`` steps. An empty table gives rates of 1.
    """
    first = scored.select(F.explode(F.map_keys("domains")).alias("d")).distinct().orderBy("d").collect()
    domains = [r["d"] for r in first]
    p = [F.element_at("domains", F.lit(d)) for d in domains]

    def sums(*terms: Column) -> np.ndarray:
        row = scored.agg(*[F.sum(F.col("tokens") * t).alias(f"s{i}") for i, t in enumerate(terms)]).first()
        return np.array([x or 0.0 for x in row], dtype=float)

    rate = F.lit(1.0)
    if not domains:
        return rate
    has, shared = np.split(sums(*p, *[a * b for a in p for b in p]), [len(p)])
    wanted = has * [targets.get(d, 1.0) for d in domains]
    inverse = np.linalg.pinv(shared.reshape(len(p), len(p)), rcond=1e-9)
    gap = has - wanted
    for _ in range(steps):
        if np.abs(gap).max() <= tolerance * has.sum():
            break
        move = inverse @ gap
        rate = F.greatest(F.lit(0.0), rate - sum(float(m) * x for m, x in zip(move, p, strict=True)))
        widest, gap = np.abs(gap).max(), sums(*[rate * x for x in p]) - wanted
        if np.abs(gap).max() > 0.95 * widest:
            break
    return rate


def mix(docs: DataFrame, model: DomainModel, targets: dict[str, float],
        keep: list[str] | None = None, **limits: float) -> DataFrame:
    """``docs`` with ``tokens``, ``domains`` and the fitted ``rate`` of every row.

    The scored rows are written once to the shared folder, with the columns of ``docs``
    named in ``keep`` (all by default). Repeated rows get equal rates.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "mixing")
    kept = [c for c in keep or docs.columns if c not in ("tokens", "domains")]
    score_domains(docs, model).select(*kept, "tokens", "domains").write.parquet(path)
    scored = spark.read.parquet(path)
    return scored.withColumn("rate", fit_rates(scored, targets, **limits))


def token_report(mixed: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One row for each domain: ``domain`` and its tokens as they are (``has``), as ``wanted``
    by ``targets``, and as ``expected`` at the rates of ``mixed``."""
    multiple = F.lit(1.0)
    for domain, target in targets.items():
        multiple = F.when(F.col("domain") == domain, float(target)).otherwise(multiple)
    tokens = F.col("tokens") * F.col("p")
    return (mixed.select("tokens", "rate", F.explode("domains").alias("domain", "p")).groupBy("domain")
            .agg(F.sum(tokens).alias("has"), F.sum(tokens * F.col("rate")).alias("expected"))
            .select("domain", "has", (F.col("has") * multiple).alias("wanted"), "expected"))


def repeat_by_rate(mixed: DataFrame, key: str = "doc_id", targets: dict[str, float] | None = None) -> DataFrame:
    """Each row as often as its ``rate`` says; ``tokens``, ``domains`` and ``rate`` are dropped.

    Rates of 1 or more are rounded up or down by a hash of the key, so that their expected
    count is the rate. Below 1, a row stays once from a half on, and goes otherwise; but rows
    mostly of domains with ``targets`` between 0 and 1 are drawn by the hash, to thin these out.
    """
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    rate = F.col("rate")
    thinned = sum((F.coalesce(F.element_at("domains", F.lit(d)), F.lit(0.0))
                   for d, target in (targets or {}).items() if 0 < target < 1), start=F.lit(0.0))
    copies = F.when((rate < 1) & (thinned < 0.5), F.round(rate)).otherwise(F.floor(rate + draw)).cast("int")
    kept = [c for c in mixed.columns if c not in ("tokens", "domains", "rate")]
    return (mixed.where(copies > 0).select(*kept, F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
            .select(*kept))

"""URL verdicts: stated rules first, then token combinations mined from their verdicts.

A stated rule covers a host with its subdomains and a path prefix. The urls that
such rules decide are labelled examples. FP-growth finds the combinations of url
tokens that go with one verdict; those with enough support and confidence judge the
urls that no stated rule covers. They are looked up by token in an inverted index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_work_dir

ALLOW, BLOCK = "allow", "block"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host (with subdomains), a path prefix and a verdict."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a url: top-level domain, host labels, path segments, parameter names.

    A run of digits in a segment is written ``0``, since numbers rarely repeat.
    """
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(kind), p))

    host, after = url_host(url), F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    names = F.transform(F.split(after, "&"), lambda p: F.substring_index(p, "=", 1))
    return F.array_distinct(F.concat(
        named("end:", F.array(F.substring_index(host, ".", -1))), named("host:", F.split(host, r"\.")),
        named("path:", F.split(F.regexp_replace(url_path(url), "[0-9]+", "0"), "/")), named("param:", names)))


def stated_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def group_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """Tokens with enough support, and the ``item`` that stands for all that always occur together.

    ``labelled`` has ``tokens`` (distinct). Tokens stand together in all urls when as many urls
    hold them and the hashes of these urls' token sets have the same sum. The item is the
    smallest of them. There are at most as many rows as tokens in a url on average, divided
    by the support.
    """
    mark = F.xxhash64(F.array_sort("tokens")).cast("decimal(20,0)")
    least = labelled.count() * min_support
    found = (labelled.select(F.explode("tokens").alias("token"), mark.alias("mark"))
             .groupBy("token").agg(F.count("*").alias("n"), F.sum("mark").alias("urls")).where(F.col("n") >= least))
    items = found.groupBy("n", "urls").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return items.select(F.explode("tokens").alias("token"), "item")


def as_items(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct ``tokens`` of ``sets`` with the ``items`` of ``groups`` that they hold; sets without one go."""
    return (sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
            .join(groups, "token").groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9,
               most_tokens: int = 3) -> DataFrame:
    """Token combinations that go with a verdict: ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` (distinct) and ``verdict``. A combination is dropped when
    it is longer than ``most_tokens``. Support bounds the number of combinations, whatever
    the number of urls. Every subset of tokens that stand together in enough urls is a
    combination: give tokens that always do so as one (see ``group_tokens``).
    """
    mark = "verdict:"
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(mark), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules
            .where(F.col("consequent")[0].startswith(mark) & (F.size("antecedent") <= most_tokens))
            .select(F.array_sort("antecedent").alias("tokens"),
                    F.substring(F.col("consequent")[0], len(mark) + 1, 100).alias("verdict"), "confidence", "support"))


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict of every distinct token set in ``tokens`` that a mined rule fits.

    The index holds each rule under each of its tokens. A rule fits a set that meets
    it under all of them. The most confident rule decides, then the best supported,
    then ``block`` before ``allow``.
    """
    index = (rules.withColumn("rule", F.array_join("tokens", "\n")).withColumn("needs", F.size("tokens"))
             .select("rule", "needs", "verdict", "confidence", "support", F.explode("tokens").alias("token")))
    met = (tokens.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
           .join(index, "token")
           .groupBy("tokens", "rule", "verdict", "needs", "confidence", "support").agg(F.count("*").alias("n"))
           .where("n = needs"))
    best = F.max_by("verdict", F.struct("confidence", "support", "verdict"))
    return met.groupBy("tokens").agg(best.alias("mined"))


def mined_verdicts(labelled: DataFrame, sets: DataFrame, min_support: float = 0.002, **mining: float) -> DataFrame:
    """Verdict ``mined`` of every distinct token set in ``sets`` that a rule mined from ``labelled`` fits.

    Rules are mined and matched on items. A url has an item if it has one of its tokens,
    since each of them alone goes with the verdict as well as all together.
    """
    path, spark = new_work_dir(labelled.sparkSession, "urls"), labelled.sparkSession
    group_tokens(labelled, min_support).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    # Urls without a frequent token count towards the support too.
    baskets = (labelled.join(as_items(labelled, groups), "tokens", "left")
               .select(F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "verdict"))
    rules = mine_rules(baskets, min_support=min_support, **mining)
    held = as_items(sets, groups)
    found = match_rules(held.select(F.col("items").alias("tokens")), rules).withColumnRenamed("tokens", "items")
    return held.join(found, "items").select("tokens", "mined")


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = ALLOW, **mining: float) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rule`` is the stated rule that decided, or null. Urls that neither a stated nor a
    mined rule fits, and null urls, get ``default``. Repeated rows are judged alike;
    with no labelled url nothing is mined. Only ``page_id`` and ``url`` are read.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                         F.coalesce(url_tokens(url), F.array().cast("array<string>")).alias("tokens"))
    parts = parts.withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules))
    labelled = parts.where("stated is not null").select("tokens", "stated.verdict")
    undecided = parts.where("stated is null")
    if labelled.isEmpty():
        mined = undecided.select("tokens", F.lit(None).cast("string").alias("mined")).limit(0)
    else:
        mined = mined_verdicts(labelled, undecided, **mining)
    # Decided urls need no lookup: a null key keeps them out of the join's groups.
    key = F.when(F.col("stated").isNull(), F.col("tokens"))
    return (parts.withColumn("key", key).join(mined.withColumnRenamed("tokens", "key"), "key", "left")
            .select("page_id", "host", "path", F.col("stated.rule").alias("rule"),
                    F.coalesce("stated.verdict", "mined", F.lit(default)).alias("verdict")))

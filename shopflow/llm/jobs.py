"""Named jobs over a folder of tables, each a function of (spark, data_dir).

They read ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic), always whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (archives, benchmarks, clusters, jaccard, languages, mixing, privacy, repeats, secrets,
                          shards, url_rules, vectors)
from shopflow.llm.url_rules import ALLOW, BLOCK, Rule
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table

URL_RULES = [Rule("com", "/", ALLOW), Rule("example.com", "/en/", BLOCK), Rule("www.example.com", "/en/", ALLOW),
             Rule("net", "/es/", BLOCK), Rule("net", "/fr/", BLOCK)]

# Wanted tokens per domain, as multiples of what the corpus has. Toxic text goes, and prose
# gains on junk by being read more often, so that no clean text is lost.
DOMAIN_TARGETS = {"prose": 1.5, "junk": 1.0, "toxic": 0.0}


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, that no language model learns from."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out.

    Where these name no language, every document's is unknown.
    """
    docs = _documents(spark, data_dir)
    known = docs.where(~_held_out())
    if known.where("text is not null and lang is not null").isEmpty():
        return docs.select("doc_id", _held_out().alias("held_out"), F.lit(languages.UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = languages.train(known)
    return languages.identify_languages(docs.select("doc_id", _held_out().alias("held_out"), "text"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 90% of their three-word shingles, directly or through others."""
    return jaccard.near_duplicates(_documents(spark, data_dir), size=3, percent=90).drop("class_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an evaluation item, with the item and the passage."""
    return benchmarks.find_leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def domain_model(docs: DataFrame, labels: DataFrame) -> mixing.DomainModel:
    """What tells toxic, junk and prose apart, learned from the documents that have labels.

    Without labels there are no domains.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").otherwise("prose")
    sample, sizes = mixing.labelled_sample(docs, labels.select("doc_id", domain.alias("domain")))
    return mixing.NO_DOMAINS if sample.isEmpty() else mixing.fit_domains(sample, sizes=sizes)


def domain_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that every domain meets its target.

    Without domains every document is read once.
    """
    docs = _documents(spark, data_dir)
    model = domain_model(docs, read_table(spark, data_dir, "labels"))
    return mixing.mix(docs.select("doc_id", "text"), model, DOMAIN_TARGETS, keep=["doc_id"])


def domain_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that each domain has, should have and is expected to have at the fitted rates."""
    return mixing.token_report(domain_mix_rates(spark, data_dir), DOMAIN_TARGETS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document among eight shards, and with a ninth."""
    return (shards.assign_shards(_documents(spark, data_dir), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page, by stated rules and by what they teach about urls."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty best matches among all vectors for one vector in twenty."""
    return vectors.top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat earlier text, without it, and where the text stays."""
    return repeats.remove_repeats(_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document and the terms that disclose it."""
    return privacy.personal_data_digest(privacy.find_personal_data(_documents(spark, data_dir)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings of every document."""
    return secrets.secret_digest(secrets.find_secrets(_documents(spark, data_dir).select("doc_id", "text")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's place among eight clusters, with how tight they are."""
    return clusters.with_inertia(*clusters.cluster_vectors(read_table(spark, data_dir, "embeddings")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the web archive says, after writing and reading it."""
    path = new_work_dir(spark, "warc")
    archives.write_archives(read_table(spark, data_dir, "pages"), path)
    return (archives.read_archives(spark, path, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))

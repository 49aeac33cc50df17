"""From raw documents to sharded training data, in five stages.

``run`` applies the stages to the ``documents`` table of a folder. Each stage's result is
written to the shared folder and read again as the next one's input, so a lost executor
costs a task and not the stages before. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import benchmarks, jaccard, jobs, languages, mixing, shards
from shopflow.llm.lookup import join_narrow
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language: those without a letter go."""
    if docs.where("text is not null and lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.language(F.col("text"), languages.train(docs))
    return docs.where(found["lang_pred"] != languages.UNKNOWN)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class that shares 80% of five-word shingles: that with the smallest id.

    Different texts under one id are judged apart; of rows that repeat id and text one stays.
    Rows without an id stay, since nothing tells them apart.
    """
    path, mark = new_work_dir(spark, "classes"), F.xxhash64("text").alias("mark")
    found = jaccard.near_duplicates(docs.select("doc_id", "text", mark), size=5, percent=80, keep=("mark",))
    found.where("doc_id is not null").select("doc_id", "mark", "class_id").write.parquet(f"{path}/all")
    classes, row = spark.read.parquet(f"{path}/all"), F.struct("doc_id", "mark")
    first = classes.where("class_id is not null").groupBy("class_id").agg(F.min(row).alias("first"))
    gone = classes.join(first, "class_id").where(row != F.col("first")).select("doc_id", "mark", F.lit(False).alias("stays"))
    again = classes.groupBy("doc_id", "mark").agg(F.count("*").alias("n")).where("n > 1").select("doc_id", "mark", F.lit(True).alias("stays"))
    # Few rows go: texts stay where they are, and only those of repeated rows are dealt out.
    gone.union(again).groupBy("doc_id", "mark").agg(F.min("stays").alias("stays")).write.parquet(f"{path}/changed")
    changed = spark.read.parquet(f"{path}/changed")
    doc, on = docs.select(F.struct("*").alias("doc"), "doc_id", mark), ["doc_id", "mark"]
    once = join_narrow(doc, changed.where("stays"), on, "left_semi").dropDuplicates(on)
    return join_narrow(doc, changed, on, "left_anti").union(once).select("doc.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no evaluation item."""
    leaks = benchmarks.leaked_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target tokens of their domains ask for; toxic ones go."""
    model = jobs.domain_model(docs, read_table(spark, data_dir, "labels"))
    if not model.domains:
        return docs
    mixed = mixing.mix(docs, model, jobs.DOMAIN_TARGETS)
    return mixing.repeat_by_rate(mixed, targets=jobs.DOMAIN_TARGETS).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the number of their ``shard``, of eight."""
    return docs.withColumn("shard", shards.shard_of(F.col("doc_id"), shards.layout(8)))


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_to_targets),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``data_dir``."""
    docs, path = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs

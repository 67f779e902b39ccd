"""Prepare a text corpus for training: drop poor, repeated and contaminated documents, then encode the rest.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, works
on what the stage before kept and returns the documents that stay, with their
columns unchanged; the last adds the documents' piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontaminate, exact_dedup, jobs, pieces, quality, simhash
from footfall.llm.shared import without, written
from footfall.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.distinct_texts(docs)


def keep_one_of_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near duplicates."""
    found = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.RADIUS)
    return without(docs, written(found.where("id != component").select("id"), "near_duplicates").withColumnRenamed("id", "doc_id"), "doc_id")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.contamination(docs, read_table(spark, folder, "benchmark"))
    return without(docs, written(found.where("n_hit > 0").select(F.col("id").alias("doc_id")), "contaminated"), "doc_id")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their piece ids in a column ``ids``, or ``piece_ids`` where they have an ``ids`` of their own."""
    name = "piece_ids" if "ids" in docs.columns else "ids"
    return docs.withColumn(name, pieces.encoded(F.col("text"), pieces.Vocabulary.load(jobs.vocabulary_path())))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_one_of_near),
    ("benchmark decontamination", keep_uncontaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents, each written and read again before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

"""Corpus jobs: each takes ``(spark, folder)``, reads whole tables ``<folder>/<name>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontaminate, exact_dedup, language_model, main_text, pieces, quality, repeated_strings, simhash, token_counts, toxicity
from footfall.llm.shared import held_out
from footfall.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 4096


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays and the size of its group."""
    found = exact_dedup.groups(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What of every document is left once passages of 200 bytes that occur elsewhere are removed."""
    found = repeated_strings.removable(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked with, directly or through others."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, RADIUS)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fold."""
    model, docs = toxicity.learned(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = docs.select(F.col("id").alias("doc_id"), "held_out", toxicity.score_marked(F.col("buckets"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it shares with benchmark items in runs of ten."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives back its text."""
    vocabulary = pieces.Vocabulary.load(vocabulary_path())
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", pieces.encoded_and_checked(F.col("text"), vocabulary).alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_pieces"), "found.exact")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in tokens, and whether it is longer than a model's context."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_counts.counted(F.col("text"), vocabulary_path()).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's loss under a model of good text minus its loss under a model of all other text, per word.

    Good text is every document that the quality classifier accepts, so it grows with the corpus, not with the labels.
    """
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    found = language_model.loss_differences(docs, quality.accepting(model, QUALITY_THRESHOLD))
    return found.withColumnRenamed("id", "doc_id")

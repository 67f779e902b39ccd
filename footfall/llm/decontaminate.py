"""Benchmark decontamination: find the passages of benchmark items that occur in documents.

A document holds a benchmark window when the window's words follow each other in
it. A window can only occur where its rarest word occurs, so documents are joined
with the benchmark on that one word per window; position and length then fix
where the window would lie, and the words there are compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.shared import written

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
#: No word holds this character, so it can mark the end of a document's words.
END = "\n"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters outside ASCII, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(benchmark: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """Every run of ``window_words`` words of every item: ``item, window``; a shorter item is one window, one without words none."""
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return items.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), F.lit(window_words)).alias("window")).distinct()


def rarest_words(texts: DataFrame, windows: DataFrame, blocks: int) -> DataFrame:
    """Each window with its rarest word over all documents and where that word stands: ``window, token, offset``."""
    vocabulary = windows.select(F.explode("window").alias("token")).distinct()
    counts = None
    for block in range(blocks):
        part = vocabulary.where(F.pmod(F.xxhash64("token"), F.lit(blocks)) == block)
        found = texts.select(F.explode("words").alias("word")).join(F.broadcast(part), F.col("word") == F.col("token"))
        found = found.groupBy("token").agg(F.count("*").alias("times"))
        counts = found if counts is None else counts.unionByName(found)
    placed = windows.select("window", F.posexplode("window").alias("offset", "token")).join(counts, "token", "left")
    rank = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "token", "offset")
    return placed.groupBy("window").agg(F.min(rank).alias("first")).select("window", "first.token", "first.offset")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How much of each document lies in occurrences of benchmark windows.

    Returns ``id, n_words, n_hit, items``: the number of words, how many of them lie
    in an occurrence, and the sorted distinct item ids, as text, that have one. One
    row for each id: texts that share an id are laid over each other, so ``n_words`` is
    that of the longest, and a place counts as hit once any of them is hit there. Null
    texts have no words. An empty benchmark hits nothing.

    The benchmark is a query set held against every document. It is broadcast in
    blocks of about ``block_bytes``; a larger benchmark takes more passes, never more memory.
    """
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    items = written(item_windows(benchmark, window_words, item_id_col, item_text_col), "benchmark_windows")
    windows = items.select("window").distinct()
    volume = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 64 * (1 + F.size("window")))).first()[0] or 0
    blocks = 1 + volume // block_bytes
    index = written(rarest_words(texts, windows, blocks), "benchmark_index")
    end = index.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"), F.lit(END).alias("token"), F.lit(0).alias("offset"))

    found = None
    for block in range(blocks):
        part = index.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        part = F.broadcast(part.unionByName(end) if block == 0 else part)
        # The end mark always matches, which leaves one row for every document.
        placed = texts.select("id", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("at", "word"))
        start = F.col("at") - F.col("offset")
        there = (start >= 0) & (start + F.size("window") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        hits = placed.join(part, F.col("word") == F.col("token")).where(there & same).select(
            "id", F.size("words").alias("n_words"), start.alias("start"), "window")
        found = hits if found is None else found.unionByName(hits)
    found = written(found, "benchmark_hits")

    spans = found.groupBy("id", "start").agg(
        F.max(F.col("start") + F.size("window")).alias("end"), F.max("n_words").alias("n_words"))
    covered = F.max("end").over(Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0))), F.lit(0))
    totals = spans.select("id", "n_words", new.alias("new")).groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum("new").alias("n_hit"))
    named = found.where(F.size("window") > 0).select("id", "window").distinct().join(items, "window")
    named = named.groupBy(F.col("id").alias("hit_id")).agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return totals.join(named, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        "id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))

"""Token counts against the SentencePiece library and against merging by hand."""

import random

import sentencepiece
from pyspark.sql import functions as F

from footfall.llm import jobs, token_counts
from footfall.llm.units import Cutter

PARTS = [" ", "  ", "\n", "\t", "the", "ing", "un", "stand", "é", "日本", "🙂", "1", "2024", ".", "▁", "<s>", "<0x0A>", "A", "qz", "ß", " ", "er", "\x00"]


def merges_by_hand(symbols: str, ranks: dict) -> int:
    parts, merges = list(symbols), 0
    while options := [(ranks[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in ranks]:
        at = min(options)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        merges += 1
    return merges


def test_merges_come_by_rank_and_then_from_the_left():
    ranks = {piece: i for i, piece in enumerate(["ab", "bc", "aa", "abc", "aab", "abab", "cab", "bcab"])}
    pick = random.Random(7)
    for word in {"".join(pick.choice("abcd") for _ in range(pick.randrange(14))) for _ in range(3000)}:
        assert token_counts.merge_count(word, ranks) == merges_by_hand(word, ranks), word


def test_counts_equal_those_of_the_sentencepiece_library(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(60))) for _ in range(1500)]
    texts += ["", None, "a" * 3000, " " * 100, "word" * 20_000, "".join(map(chr, range(1, 3000)))]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, tokens string")
    found = docs.withColumn("n", token_counts.counted(F.col("text"), jobs.vocabulary_path())).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.vocabulary_path())
    assert [r["n"] for r in found] == [len(ids) for ids in library.encode([text or "" for text in texts])]
    assert docs.limit(0).select(token_counts.counted(F.col("text"), jobs.vocabulary_path())).count() == 0


def test_units_are_cut_where_no_piece_reaches_across():
    units = Cutter(["ab", "bca", "d"]).units("abcabddé a")
    assert units == ["abcab", "d", "d", "é", " ", "a"]
    assert Cutter([]).units("ab") == ["a", "b"]

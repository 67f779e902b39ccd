import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from footfall.llm import jobs, pieces

#: A made-up vocabulary; the earlier a piece, the sooner it merges.
MERGED = ["ab", "▁a", "bc", "▁▁", "abc", "aa", "abab", "▁abc", "bcab"]
SCORES = {piece: -float(i) for i, piece in enumerate([*MERGED, *"abc▁é"])}
IDS = {piece: i + 300 for i, piece in enumerate(SCORES)}
VOCABULARY = pieces.Vocabulary(IDS, SCORES, list(range(256)))
TEXTS = ["abc ab", "", None, "a  b", " a", "a ", "▁ is a mark", "日本 é\nabc\n\n", "abcabc" * 3000, "\x00﻿", "a\tb\r\n"]


def merged(word: str) -> list[str]:
    """A word's pieces by joining, again and again, the leftmost of the pairs with the best score."""
    parts = list(word)
    while True:
        options = [(SCORES[x + y], -i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in SCORES]
        if not options:
            return parts
        at = -max(options)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def test_words_split_as_merging_splits_them():
    pick = random.Random(2)
    words = sorted({"".join(pick.choice(" abc") for _ in range(pick.randrange(1, 12))) for _ in range(3000)})
    merges = pieces.Merges(VOCABULARY)
    found = pieces.split_words(words, merges, merges.trie())
    for word in words:
        assert np.frombuffer(found[word], np.int32).tolist() == [IDS[piece] for piece in merged(word.replace(" ", "▁"))], word


def test_ids_equal_those_of_the_sentencepiece_library():
    path = jobs.vocabulary_path()
    vocabulary, library = pieces.Vocabulary.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "the", "ing", "un", "stand", "é", "日本", "🙂", "1", "2024", ".", "--", "'s", "A", "qz", "ß", "\u00a0", "er"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(1500)]
    texts += [" " * n + "a" for n in range(70)] + ["a" * n for n in range(1, 40)] + ["word" * 5000]
    merges = pieces.Merges(vocabulary)
    found = pieces.encode(texts, merges, merges.trie(), {})
    assert [x.tolist() for x in found] == library.encode(texts)


def test_decoding_returns_every_text(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id int, text string")
    ids = docs.withColumn("ids", pieces.encoded(F.col("text"), VOCABULARY))
    checked = docs.select("doc_id", pieces.encoded_and_checked(F.col("text"), VOCABULARY).alias("x")).select("doc_id", "x.*")
    assert all(r["exact"] for r in checked.collect())
    assert checked.drop("exact").exceptAll(ids.select("doc_id", "ids")).count() == 0
    rows = ids.withColumn("again", pieces.decoded(F.col("ids"), VOCABULARY)).orderBy("doc_id").collect()
    assert [r["again"] for r in rows] == [text or "" for text in TEXTS]
    assert rows[1]["ids"] == rows[2]["ids"] == []

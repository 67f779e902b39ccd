"""Spelling variants against plain statements of their rules, on made-up words."""

import random

import pytest

from footfall.llm import spelling
from tests.llm import brute


def made_up_words(seed: int, letters: str, lengths: range, many: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(letters) for _ in range(pick.choice(lengths))) for _ in range(many)]


@pytest.mark.parametrize("most", [20_000, 4])
def test_near_words_are_all_pairs_once(spark, most):
    """A small bound cuts most parts again and again."""
    words = [*made_up_words(1, "ab", range(6, 9), 150), *made_up_words(2, "abcé", range(6, 14), 300), "a" * 5000, "a" * 5001, "a" * 5000 + "b"]
    counts = {word: n for n, word in enumerate(words)}
    found = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), most).collect()
    assert all((r["n"], r["near_n"]) == (counts[r["word"]], counts[r["near"]]) for r in found)
    pairs = [tuple(sorted((r["word"], r["near"]))) for r in found]
    assert sorted(pairs) == sorted(brute.near_words(counts))


def test_forms_follow_the_more_usual_word(spark):
    chain = ["receive"] * 50 + ["receeve"] * 10 + ["receeves"] * 2 + ["recxeves"] * 2 + ["recyeves"] * 2
    words = chain + [w for w in made_up_words(3, "abc", range(5, 8), 3000)] + [None, "", "short"]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spelling.variants(rows, least_uses=2, times=2)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == brute.spelling_variants(words, 6, 2, 2)
    assert found.where("word = 'receeves'").first()["root"] == "receive"


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Straße ÉCOLES naïveté-ABCDEFG x1 abcdef7ghijkl", "x"), (2, None, "y"), (3, "", "z"), (None, "écoles", "w")]
    found = spelling.occurrences(spark.createDataFrame(rows, "doc_id int, text string, run string"))
    expected = [(1, "straße"), (1, "Écoles"), (1, "naïveté"), (1, "abcdefg"), (1, "abcdef"), (1, "ghijkl"), (None, "écoles")]
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(expected, "doc_id int, word string").collect())


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert spelling.variants(spelling.occurrences(docs)).count() == 0

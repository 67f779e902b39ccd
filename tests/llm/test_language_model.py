import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import language_model

SCHEMA = "doc_id long, text string, good boolean, block string"


def made_up_documents():
    """Texts of random letters; target texts use other letters than the rest. One id is too large for a float."""
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice("abcd," if i % 2 else "bdfg,") for _ in range(100)), bool(i % 2), "x") for i in range(60)]
    return rows + [(90, None, False, None), (91, "", None, "x"), (2**60 + 1, "日 " * 9, False, "x"), (None, "a b", True, "x"), (3, "A b", True, "x")]


def plain_scores(rows, weight=5.0):
    """The definition, document by document."""
    tokens = [re.findall(r"\w+|[^\w\s]", (text or "").lower()) for _, text, _, _ in rows]
    size = sum(map(len, tokens))
    def loss(at, side):
        """A text's loss under the model of all other texts of a side."""
        pairs, last, first = Counter(), Counter(), Counter()
        for i, ((_, _, good, _), ts) in enumerate(zip(rows, tokens)):
            if bool(good) == side and i != at:
                pairs.update(zip([None, *ts], ts))
                last.update(ts)
                first.update([None, *ts] if ts else [])
        total = sum(last.values())
        return sum(-math.log((pairs[a, b] + weight * (last[b] + weight / size) / (total + weight)) / (first[a] + weight))
                   for a, b in zip([None, *tokens[at]], tokens[at]))

    return [(row[0], len(ts), (loss(i, True) - loss(i, False)) / max(1, len(ts))) for i, (row, ts) in enumerate(zip(rows, tokens))]


def test_sides_drawn_by_chance_do_not_show_in_the_scores(spark):
    """Made-up texts of one kind; scores that repeated the side they were given would part them perfectly."""
    pick = random.Random(9)
    words = [f"w{int(pick.paretovariate(0.8))}" for _ in range(3000)]
    rows = [(i, " ".join(pick.choice(words) for _ in range(60)), pick.random() < 0.5, "x") for i in range(400)]
    found = {row[0]: row[2] for row in language_model.loss_differences(spark.createDataFrame(rows, SCHEMA), F.col("good")).collect()}
    good, rest = ([found[i] for i, _, is_good, _ in rows if is_good == side] for side in (True, False))
    lower = sum((a < b) + (a == b) / 2 for a in good for b in rest) / len(good) / len(rest)
    assert 0.4 < lower < 0.6


def test_target_text_may_be_told_by_a_predicate(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    by_text = language_model.loss_differences(docs, lambda: lambda text: "a" in (text or "").lower())
    by_column = language_model.loss_differences(docs, F.lower("text").contains("a"))
    assert sorted(map(str, by_text.collect())) == sorted(map(str, by_column.collect()))


@pytest.mark.parametrize("block_tokens", [250, 2_000_000])
def test_scores_follow_the_definition(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    rows = made_up_documents()
    found = language_model.loss_differences(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("good")).collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    found, expected = sorted(map(tuple, found), key=order), sorted(plain_scores(rows), key=order)
    assert [row[:2] for row in found] == [row[:2] for row in expected]
    assert [row[2] for row in found] == pytest.approx([row[2] for row in expected])
    scores = {row[0]: row[2] for row in found}
    assert max(scores[i] for i in range(5, 60, 2)) < min(scores[i] for i in range(0, 60, 2))
    assert scores[90] == scores[91] == 0


def test_rare_words_count_under_their_own_names(spark):
    # Made-up texts: one long text makes every other word rarer than one in 50,000.
    rows = [(0, "a b " * 60_000, False, "x"), (1, "river mill heron", True, "x"), (2, "river mill bridge", True, "x"),
            (3, "stone lamp heron", False, "x"), (4, "stone lamp bridge", False, "x")]
    found = language_model.loss_differences(spark.createDataFrame(rows, SCHEMA), F.col("good")).collect()
    assert [row[2] for row in sorted(found)] == pytest.approx([row[2] for row in plain_scores(rows)])


def test_no_documents_give_no_scores(spark):
    assert language_model.loss_differences(spark.createDataFrame([], SCHEMA), F.col("good")).collect() == []

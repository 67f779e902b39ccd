import random

import pytest

from footfall.llm import decontaminate
from tests.llm import brute

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, token string, window string"


def run(spark, docs, items, length, **limits):
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    found = decontaminate.contamination(table, spark.createDataFrame(items, ITEMS), length, **limits)
    return sorted((r["id"], r["n_words"], r["n_hit"], list(r["items"])) for r in found.collect())


@pytest.mark.parametrize("block_bytes", [8 << 20, 2000])
def test_hits_match_brute_force(spark, block_bytes):
    pick = random.Random(1)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(pick.choice(words) for _ in range(pick.randrange(1, 9)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "W1, w1-W1 w1; w1"), (23, items[0][1]), (24, "Éa é")]
    docs = [(i, " ".join(pick.choice(words) for _ in range(pick.randrange(60)))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "w1 " * 30), (53, "...!"), (54, "éa É; Éa é"), (55, items[3][1].upper())]
    assert run(spark, docs, items, 4, block_bytes=block_bytes) == brute.benchmark_hits(docs, items, 4)


def test_texts_that_share_an_id_are_laid_over_each_other(spark):
    docs = [(1, "w1 w2 w3 w4"), (1, "x x w1 w2 w3 w4 x x x"), (2, "x")]
    assert run(spark, docs, [(7, "w1 w2 w3 w4")], 4) == [(1, 9, 6, ["7"]), (2, 1, 0, [])]


def test_empty_tables(spark):
    assert run(spark, [(1, "a b")], [], 4) == [(1, 2, 0, [])]
    assert run(spark, [], [(1, "a b")], 4) == []

import random

import pytest

from footfall.llm import exact_dedup, repeated_strings, simhash
from footfall.llm.components import components
from tests.llm import brute

SCHEMA = "doc_id long, text string"
#: Invented sentences.
WORDS = "the river bends slowly past old mills while grey herons wait for silver fish under a cold bridge".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def test_exact_duplicates_match_brute_force(spark):
    docs = [(1, "a b"), (2, "a b"), (3, "A b"), (4, None), (5, ""), (6, "a b "), (7, "é"), (8, "é"), (8, "é"), *((i, "copy") for i in range(10, 90))]
    found = exact_dedup.groups(spark.createDataFrame(docs, SCHEMA), salts=3)
    assert sorted(map(tuple, found.collect())) == brute.equal_texts(docs)


def test_distinct_texts_keep_columns_and_nulls(spark):
    docs = spark.createDataFrame(
        [(1, "x", "a", 1), (2, "x", "b", None), (3, None, None, 3), (None, "y", "c", 4)], "doc_id long, text string, digest string, n int")
    kept = exact_dedup.distinct_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(2, "x", "b", None), (3, None, None, 3), (None, "y", "c", 4)]))


def test_distinct_texts_keep_map_columns(spark):
    docs = spark.createDataFrame([(1, "x", {"b": 1, "a": None}), (1, "x", {"a": 2}), (2, "y", None), (3, "z", {})], "doc_id long, text string, tags map<string,int>")
    kept = exact_dedup.distinct_texts(docs)
    assert kept.schema["tags"].dataType == docs.schema["tags"].dataType
    assert sorted(map(tuple, kept.collect())) == [(1, "x", {"a": 2}), (2, "y", None), (3, "z", {})]


def passages():
    shared, other = prose(1, 60), prose(2, 40)
    docs = [
        (1, shared), (2, prose(3, 20) + shared[10:300] + prose(4, 20)), (3, other * 3), (4, "a" * 450), (5, None), (6, ""), (7, shared[:40]),
        (8, "é" * 70 + prose(5, 9)), (9, "x" + "é" * 70 + prose(5, 9)), (10, shared), (11, prose(6, 200)), (11, prose(6, 200)),
        (12, "ab" * 60), (13, prose(7, 90) + other[5:230]),
    ]
    return docs + [(i, prose(i, 5) + shared[i:i + 101] + prose(-i, 5)) for i in range(20, 60)]


@pytest.mark.parametrize("length, first, crowded", [(100, 25, 20_000), (100, 25, 2), (37, 16, 20_000), (200, 50, 20_000)])
def test_repeated_strings_match_brute_force(spark, length, first, crowded):
    docs = passages()
    found = repeated_strings.removable(spark.createDataFrame(docs, SCHEMA), length, first, crowded=crowded)
    got = sorted((r["id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in found.collect())
    assert got == brute.repeated_bytes(docs, length)


def test_long_texts_are_read_in_overlapping_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", 300)
    whole = prose(1, 200)
    pieces = [(row, base) for _, _, rows, bases in repeated_strings.blocks([b"short", whole.encode()], 100) for row, base in zip(rows, bases)]
    assert pieces == [(1, base) for base in range(0, len(whole) - 99, 300)]


def near_texts():
    base = prose(1, 300)
    docs = [(1, None), (2, " \t\n"), (3, "one"), (4, "One"), (5, "two words"), (6, "é É"), (7, "")]
    for i in range(10, 60):
        words = base.split()
        words[i * 4] = f"changed{i}"
        docs.append((i, " ".join(words[:300 - i % 3])))
    return docs + [(i, prose(i, 30)) for i in range(100, 140)] + [(200, base.upper()), (201, base)]


@pytest.mark.parametrize("radius, bucket_rows", [(4, 4096), (4, 7), (12, 4096)])
def test_near_duplicates_match_brute_force(spark, radius, bucket_rows, monkeypatch):
    monkeypatch.setattr(simhash.near_links, "__defaults__", (bucket_rows,))
    docs = near_texts()
    found = simhash.near_duplicates(spark.createDataFrame(docs, SCHEMA), 4, radius, radius + 2)
    got = sorted((r["id"], r["print"] % 2**64, r["component"]) for r in found.collect())
    expected = brute.near_components(docs, 4, radius)
    assert got == expected
    assert len({component for _, _, component in expected}) < len(docs) - 10


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(501, 560)]
    found = components(spark.createDataFrame([*chain, *star, (7, 7), (101, 100)], "a long, b long"))
    assert dict(map(tuple, found.collect())) == {**{i: 100 for i in range(101, 181)}, **{i: 500 for i in range(501, 560)}}


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.groups(empty).count() == 0
    assert exact_dedup.distinct_texts(empty).count() == 0
    assert repeated_strings.removable(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0

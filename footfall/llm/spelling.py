"""Grouping the spelling variants of a corpus: words one letter apart, each with its much more usual form.

Near words are found by finite-state composition. The words are a minimised acceptor;
composed with a transducer for one edit, and with the acceptor again, it accepts just
the pairs of near words. The composition is enumerated in parts that share no pair:
two near words differ in one half only, so for each half the words that agree in the
other half are one part, whose acceptor starts at the state that the shared half leads
to. A part with too many words is cut into the halves of its half, and so on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.shared import written

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 6
LEAST_USES = 5
TIMES_MORE_USUAL = 5
MOST_WORDS = 20_000
BATCH_ROWS = 10_000

PART = ["size", "cuts", "place", "left", "right"]


def occurrences(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of at least ``shortest`` letters of the whole texts, as ``doc_id, word``, with A-Z in lower case; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Spark's lower() also changes letters beyond A-Z, which only words with such letters show.
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", upper, upper.lower())).alias("word"))


class Acceptor:
    """The smallest automaton that accepts a sorted list of distinct words. States are numbers; 0 accepts nothing but the end."""

    def __init__(self, words: Iterable[str]) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [True]
        known = {(True, ()): 0}
        # The states along the word before, not yet compared with known ones: whether a word ends there, and the arcs.
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        before = ""

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                key = final, tuple(arcs.items())
                if key not in known:
                    known[key] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(final)
                path[-1][1][before[len(path) - 1]] = known[key]

        for word in words:
            shared = 0
            while shared < len(before) and before[shared] == word[shared]:
                shared += 1
            settle(shared)
            path.extend((False, {}) for _ in word[shared:])
            path[-1] = True, path[-1][1]
            before = word
        settle(0)
        self.start = len(self.arcs)
        self.arcs.append(path[0][1])
        self.final.append(path[0][0])


def shared_endings(one: Acceptor, a: int, other: Acceptor, b: int, not_first: str = "") -> Iterator[str]:
    """What both automata accept from the states ``a`` and ``b`` on, unless it begins with ``not_first``."""
    going = [(a, b, "")]
    while going:
        a, b, so_far = going.pop()
        if one.final[a] and other.final[b]:
            yield so_far
        ahead = other.arcs[b]
        for letter, after in one.arcs[a].items():
            if letter in ahead and (so_far or letter != not_first):
                going.append((after, ahead[letter], so_far + letter))


def near_pairs(short: list[str], long: list[str], at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs that one edit turns into each other: two of ``short``, or one of ``short`` and one of ``long``.

    All words of ``short`` have one length, those of ``long`` one letter more; both are
    sorted. The edit is made at the first letter in which the two differ, so every pair
    comes once. An insertion after the last letter counts only with ``at_end``.
    """
    one, other = Acceptor(short), Acceptor(long)
    going: list[tuple[int, int | None, str]] = [(one.start, other.start if long else None, "")]
    while going:
        a, b, so_far = going.pop()
        arcs = list(one.arcs[a].items())
        for i, (letter, after) in enumerate(arcs):
            for instead, there in arcs[i + 1:]:
                for ending in shared_endings(one, after, one, there):
                    yield so_far + letter + ending, so_far + instead + ending
        ahead = other.arcs[b] if b is not None else {}
        if arcs or at_end:
            for inserted, after in ahead.items():
                for ending in shared_endings(one, a, other, after, inserted):
                    yield so_far + ending, so_far + inserted + ending
        going.extend((after, ahead.get(letter), so_far + letter) for letter, after in arcs)


def in_part(place: Column, cuts: Column, size: Column) -> Column:
    """Where the part with number ``place`` of ``cuts`` parts begins in a word of ``size`` letters."""
    return F.floor(size * place / cuts).cast("int")


def parted(words: DataFrame, places: Column) -> DataFrame:
    """Words by the part of them that may differ: ``PART`` with what stands before and after it, the part itself, and ``long``.

    ``size`` is the length of the shorter word of a pair. A word thus appears under its
    own length and, as the longer one, under one less.
    """
    cut = words.withColumn("place", F.explode(places))
    begin, end = in_part(F.col("place"), F.col("cuts"), F.col("size")), in_part(F.col("place") + 1, F.col("cuts"), F.col("size"))
    cut = cut.withColumn("begin", begin).withColumn("end", end).where("begin < end").withColumn("end", F.col("end") + F.col("long").cast("int"))
    return cut.select(
        "word", "n", "size", "cuts", "place", "long", F.expr("left(word, begin)").alias("left"), F.expr("substring(word, end + 1)").alias("right"),
        F.expr("substring(word, begin + 1, end - begin)").alias("middle"))


def parts_of_bounded_size(words: DataFrame, most: int) -> DataFrame:
    """``parted`` words such that no part has more than ``most``, unless it differs in one letter or two only."""
    sizes = F.array(F.struct(F.length("word").alias("size"), F.lit(False).alias("long")),
                    F.struct((F.length("word") - 1).alias("size"), F.lit(True).alias("long")))
    both = words.select("word", "n", F.inline(sizes)).withColumn("cuts", F.lit(2))
    done, rows = [], parted(both, F.array(F.lit(0), F.lit(1)))
    while True:
        large = written(rows.groupBy(*PART).agg(F.count("*").alias("words"), F.max(F.length("middle")).alias("letters"))
                        .where((F.col("words") > most) & (F.col("letters") > 2)).select(*PART), "large_parts")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, rows)
        done.append(rows.join(large, PART, "left_anti"))
        split = rows.join(large, PART, "left_semi").select("word", "n", "size", "long", F.col("place").alias("half"), (2 * F.col("cuts")).alias("cuts"))
        rows = written(parted(split, F.array(2 * F.col("half"), 2 * F.col("half") + 1)), "split_parts")


def pairs_of_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, each pair once, from rows sorted by part."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple] = []
    for (_, cuts, place, left, right), part in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        uses: tuple[dict[str, int], dict[str, int]] = {}, {}
        for *_, long, middle, n in part:
            uses[long][middle] = n
        short, long = uses
        if not short or len(short) + len(long) == 1:
            continue
        for a, b in near_pairs(list(short), list(long), place == cuts - 1):
            found.append((left + a + right, short[a], left + b + right, (short if len(a) == len(b) else long)[b]))
        if len(found) >= BATCH_ROWS:
            yield pair_batch(found)
            found = []
    if found:
        yield pair_batch(found)


def pair_batch(found: list[tuple]) -> pa.RecordBatch:
    a, n_a, b, n_b = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(n_a, pa.int64()), pa.array(b, pa.string()), pa.array(n_b, pa.int64())],
                                      names=["word", "n", "near", "near_n"])


def near_words(words: DataFrame, most: int = MOST_WORDS) -> DataFrame:
    """All pairs of distinct ``words`` (``word, n``) that one inserted, deleted or replaced letter tells apart, each once."""
    columns = [*PART, "long", "middle", "n"]
    parts = parts_of_bounded_size(words, most).repartition(*PART).sortWithinPartitions(*PART, "long", "middle")
    return parts.select(*columns).mapInArrow(pairs_of_parts, "word string, n long, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: ``word, root`` for links ``word, form`` without cycles.

    Each round replaces a word's link by that of the word it leads to, which halves the chains.
    """
    links = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(links.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
    return links.drop("moved")


def variants(found: DataFrame, shortest: int = SHORTEST, least_uses: int = LEAST_USES, times: int = TIMES_MORE_USUAL) -> DataFrame:
    """Every usual word of the occurrences ``found`` (``word``, one row each) with its usual form.

    Words count from ``shortest`` letters and ``least_uses`` occurrences on. Returns ``n``,
    their number; ``n_near``, how many words are one letter away; ``form``, the most
    frequent of these if it is at least ``times`` as frequent (of equals, the first in
    code-point order), else null, with its number ``form_n``; and ``root``, where forms
    of forms end, the word itself if it has none. Null words are left out.
    """
    words = written(found.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= shortest) & (F.col("n") >= least_uses)), "words")
    pairs = written(near_words(words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    formed = written(best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "nearest")
    return (
        words.join(formed, "word", "left").join(roots(formed.where("form IS NOT NULL")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )

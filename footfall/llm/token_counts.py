"""Counting the tokens of text under a SentencePiece BPE vocabulary without making them.

Byte-pair merging starts from the characters and joins two neighbours at a time, so
a text has as many tokens as it had symbols at first, less one for each merge. The
neighbours stand in a linked list and the pairs that may be merged in a heap, best
rank first. Only distinct parts of text are merged; a worker process remembers short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.pieces import MARK, Vocabulary
from footfall.llm.units import Cutter

REMEMBERED_UNITS = 300_000
LONGEST_REMEMBERED = 40


def merge_count(symbols: str, ranks: dict[str, float]) -> int:
    """How many merges byte-pair merging makes in a row of symbols.

    Of all neighbours whose joined text has a rank, those with the lowest are joined
    first; of equal ranks, the leftmost.
    """
    parts, end = list(symbols), len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = [(ranks[pair], i, pair) for i in range(end - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, left, joined = heappop(heap)
        right = after[left]
        if right == end or parts[left] + parts[right] != joined:
            continue  # One of the two was merged with another neighbour since.
        parts[left], parts[right] = joined, ""
        after[left] = following = after[right]
        merges += 1
        if following < end:
            before[following] = left
            if (pair := joined + parts[following]) in ranks:
                heappush(heap, (ranks[pair], left, pair))
        if (previous := before[left]) >= 0 and (pair := parts[previous] + joined) in ranks:
            heappush(heap, (ranks[pair], previous, pair))
    return merges


class TokenCounter:
    """Counts tokens as the SentencePiece library does, without begin and end tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        plain = {piece.replace(MARK, " "): -score for piece, score in vocabulary.scores.items()}
        self.ranks = {piece: rank for piece, rank in plain.items() if len(piece) > 1}
        self.characters = {piece for piece in plain if len(piece) == 1}
        self.cutter = Cutter(self.ranks)
        self.known: dict[str, int] = {}

    def tokens(self, unit: str) -> int:
        """Tokens of one part of text; a character without a piece has a token for each of its bytes."""
        symbols = sum(1 if c in self.characters else len(c.encode("utf-8", "surrogatepass")) for c in unit)
        return symbols - merge_count(unit, self.ranks)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        # The library begins a text with a space, and takes the mark that stands for spaces in pieces for one.
        units = self.cutter.units(" " + text.replace(MARK, " "))
        new = set(units).difference(self.known)
        self.known.update((unit, self.tokens(unit)) for unit in new)
        total = sum(map(self.known.__getitem__, units))
        full = len(self.known) > REMEMBERED_UNITS
        for unit in new:
            if full or len(unit) > LONGEST_REMEMBERED:
                del self.known[unit]
        return total


@lru_cache(maxsize=1)
def worker_counter(model: bytes) -> TokenCounter:
    """The counter of this worker process, kept from task to task."""
    return TokenCounter(Vocabulary.parse(model))


def counted(text: Column, model_file: str) -> Column:
    """The number of tokens of a text column under the SentencePiece model in ``model_file``, which the driver reads.

    Null and empty texts have 0. Every row is counted by itself, whatever its length.
    """
    model = Path(model_file).read_bytes()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(model)
        for batch in batches:
            yield pd.Series([counter.count(text) for text in batch], dtype="int64")

    return tokens(text)

"""Cross-entropy difference: how much better a model of target text predicts a document than a model of the rest.

Both models are word bigram models over every word of the corpus, with the same
smoothing, so their losses can be subtracted word by word. Documents are grouped into
blocks. Each block sends the counts of its words and bigrams to Spark tasks that add
them up, each for a range of codes, and gets back the sums of what it holds. So the
tables of words and bigrams grow with the corpus, and no task needs to hold them whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.shared import written

TOKEN = re.compile(r"\w+|[^\w\s]")
BLOCK_TOKENS = 1_000_000
#: The lowest bit of a code tells a bigram from a word. The others are a hash.
PAIR = 1
#: The code of a text's beginning, which counts as the word before its first.
START = np.iinfo(np.int64).min
BLOCKS = "block long, ids array<string>, targets array<boolean>, sizes array<long>, tokens binary, words binary"


class Places(dict):
    """Words numbered from 1 in the order in which they first come; 0 is a text's beginning."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self) + 1
        return place


def word_codes(words) -> bytes:
    digests = (blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest() for word in words)
    return (np.frombuffer(b"".join(digests), np.int64) & ~PAIR).tobytes()


def packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: the upper ones are mostly alike and compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(numbers: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(numbers, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def narrowed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, which the first byte tells, and compressed."""
    kind = np.min_scalar_type(counts.max())
    return bytes([kind.itemsize]) + zlib.compress(packed(counts.astype(kind)), 1)


def widened(counts: bytes) -> np.ndarray:
    return unpacked(zlib.decompress(counts[1:]), np.dtype(f"u{counts[0]}")).astype(np.int64)


def blocks(texts: DataFrame, target: Column | Callable[[], Callable[[str | None], bool]], id_col: str, text_col: str) -> DataFrame:
    """The texts as places in the list of their block's words, one row for each block."""
    by_text, target = (None, target) if isinstance(target, Column) else (target, F.lit(False))
    # Ids travel as text: pandas would turn whole numbers with a null among them into inexact floats.
    rows = texts.select(F.col(id_col).cast("string").alias("id"), F.coalesce(target, F.lit(False)).alias("target"), F.col(text_col).alias("t"))

    def encoded(batches):
        block = TaskContext.get().partitionId() << 32
        ids, targets, found, words, size = [], [], [], Places(), 0
        is_target = by_text() if by_text else None

        def row():
            tokens = zlib.compress(packed(np.concatenate(found)), 1)
            return pd.DataFrame({"block": [block], "ids": [ids], "targets": [targets], "sizes": [[len(x) for x in found]],
                                 "tokens": [tokens], "words": [word_codes(words)]})

        for batch in batches:
            for key, wanted, text in zip(batch["id"], batch["target"], batch["t"]):
                tokens = TOKEN.findall((text or "").lower())
                found.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
                ids.append(key)
                targets.append(is_target(text) if is_target else wanted)
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield row()
                    block += 1
                    ids, targets, found, words, size = [], [], [], Places(), 0
        if ids:
            yield row()

    return rows.mapInPandas(encoded, BLOCKS)


class Block:
    """What a block holds: ``codes`` of its words and then of its bigrams, and where each token's word, the word before it and the two have theirs."""

    def __init__(self, sizes: np.ndarray, tokens: bytes, words: bytes) -> None:
        known = np.concatenate([np.array([START]), np.frombuffer(words, np.int64)])
        self.sizes = np.asarray(sizes, np.int64)
        self.last = unpacked(zlib.decompress(tokens), np.int32)
        self.first = np.concatenate([np.zeros(1, np.int32), self.last[:-1]])[:len(self.last)]
        self.first[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = 0
        pairs, which = np.unique(self.first * np.int64(len(known)) + self.last, return_inverse=True)
        self.pair = (which + len(known)).astype(np.int32)
        self.codes = np.concatenate([known, known[pairs // len(known)] * np.int64(0x1E3779B97F4A7C15) + known[pairs % len(known)] | PAIR])
        self.order = np.argsort(self.codes)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each code occurs in the texts that are ``chosen``, in the order of codes."""
        tokens = np.repeat(chosen, self.sizes)
        found = sum(np.bincount(x[tokens], minlength=len(self.codes)) for x in (self.last, self.pair))
        found[0] = np.count_nonzero(chosen & (self.sizes > 0))
        return found[self.order]

    def own_counts(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each token's bigram, the word before it and its word occur in the token's own text."""
        pair, last = (times_in_text(found, text) for found in (self.pair, self.last))
        first = np.concatenate([np.ones(1, last.dtype), last[:-1]])[:len(last)]
        first[self.first == 0] = 1
        return pair, first, last


def times_in_text(found: np.ndarray, text: np.ndarray) -> np.ndarray:
    _, which, times = np.unique(text * (np.int64(found.max(initial=0)) + 1) + found, return_inverse=True, return_counts=True)
    return times.astype(np.int32)[which]


def block_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """How often the codes of each block occur in its target and other texts, a row for each of the ``ranges`` of codes."""
    edges = np.array([START + i * (2**64 // ranges) for i in range(1, ranges)], np.int64)

    def counted(batches):
        for batch in batches:
            for row in batch.itertuples():
                block, chosen = Block(row.sizes, row.tokens, row.words), np.asarray(row.targets, bool)
                codes = block.codes[block.order]
                sides = block.counts(chosen), block.counts(~chosen)
                cuts = [0, *np.searchsorted(codes, edges), len(codes)]
                parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pd.DataFrame({
                    "part": [i for i, _ in parts], "block": row.block, "codes": [packed(np.diff(codes[x], prepend=np.int64(0))) for _, x in parts],
                    **{name: [narrowed(side[x]) for _, x in parts] for name, side in zip(("target", "other"), sides)}})

    return texts.select("block", "targets", "sizes", "tokens", "words").mapInPandas(
        counted, "part long, block long, codes binary, target binary, other binary")


def summed(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of one range of codes added up over all blocks, for each block's codes."""
    runs = [np.cumsum(unpacked(x)) for x in rows["codes"]]
    codes, which = np.unique(np.concatenate(runs), return_inverse=True)
    cuts = np.cumsum([len(x) for x in runs])[:-1]
    sums = {side: np.bincount(which, np.concatenate([widened(x) for x in rows[side]]), len(codes)).astype(np.int64) for side in ("target", "other")}
    return pd.DataFrame({"part": rows["part"], "block": rows["block"],
                         **{side: [narrowed(x) for x in np.split(found[which], cuts)] for side, found in sums.items()}})


def losses(pair: np.ndarray, first: np.ndarray, last: np.ndarray, total: np.ndarray, size: int, weight: float) -> np.ndarray:
    """A model's loss for each token, given how often its bigram, the word before and the word itself were seen.

    The bigram's share is mixed with the word's as if that had been seen ``weight``
    times, and the word's in the same way with a chance of one in ``size``. A word is
    followed by another or by the end of its text, so its own count is that of its bigrams.
    """
    alone = (last + weight / size) / (total + weight)
    return -np.log((pair + weight * alone) / (first + weight))


def loss_differences(docs: DataFrame, target: Column | Callable[[], Callable[[str | None], bool]], id_col: str = "doc_id", text_col: str = "text", weight: float = 5.0) -> DataFrame:
    """Each document's mean loss a word under the target's model minus that under the model of all other text.

    Returns ``id, n_tokens, score``, one row for each row of ``docs``; the lower the
    score, the more a text is like the target. Rows where ``target`` is true train the
    one model, all others (null too) the other; every text is counted whole, and every
    word under its own name, however rare. Null and empty texts score 0. Repeated rows
    count and are scored each. Other columns are not looked at.

    No text is judged by a model that has learned it: a text's own counts are taken
    off its side before its loss. So texts dealt to the sides by chance score about 0.
    Instead of a column, ``target`` may be a function that makes a predicate on text; it
    is called once in each task, and runs in the process that reads the texts.
    """
    texts = written(blocks(docs, target, id_col, text_col), "text_blocks", batch_rows=1000)
    in_target = F.aggregate(F.zip_with("sizes", "targets", lambda n, wanted: F.when(wanted, n).otherwise(0)), F.lit(0).cast("long"), lambda a, b: a + b)
    in_all = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    n_blocks, target_words, all_words = texts.agg(F.count(F.lit(1)), F.sum(in_target), F.sum(in_all)).first()
    totals = {"target": target_words or 0, "other": (all_words or 0) - (target_words or 0)}
    # Enough ranges to keep all tasks busy, each small enough for one, and no more: every block sends a row for each.
    ranges = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_blocks // 4)
    sums = block_counts(texts, ranges).groupBy("part").applyInPandas(summed, "part long, block long, target binary, other binary")
    # Both models leave the same room for words they have not seen: as many as the corpus has words in all.
    size = max(1, all_words or 0)

    def scored(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row, counts = rows.iloc[0], counts.sort_values("part")
        block = Block(row["sizes"], row["tokens"], row["words"])
        text = np.repeat(np.arange(len(block.sizes)), block.sizes)
        places = block.pair, block.first, block.last
        own = *block.own_counts(text), block.sizes[text]
        wanted = np.asarray(row["targets"], bool)[text]
        found = {}
        for side, total in totals.items():
            seen = np.empty(len(block.codes))
            seen[block.order] = np.concatenate([widened(x) for x in counts[side]])
            learned = wanted if side == "target" else ~wanted
            pair, first, last, rest = (all_seen - learned * mine for all_seen, mine in zip((*(seen[x] for x in places), total), own))
            found[side] = losses(pair, first, last, rest, size, weight)
        sums = np.bincount(text, found["target"] - found["other"], len(block.sizes))
        return pd.DataFrame({"id": row["ids"], "n_tokens": block.sizes, "score": sums / np.maximum(block.sizes, 1)})

    grouped = texts.select("block", "ids", "targets", "sizes", "tokens", "words").groupBy("block").cogroup(sums.groupBy("block"))
    scores = grouped.applyInPandas(scored, "id string, n_tokens long, score double")
    return scores.select(F.col("id").cast(docs.schema[id_col].dataType).alias("id"), "n_tokens", "score")

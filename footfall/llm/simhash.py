"""Near duplicates by SimHash: 64-bit fingerprints of word shingles, linked when few bits differ.

Any two fingerprints within the radius agree on some of the blocks their bits are
cut into, so they meet in the bucket of those blocks. Within sorted buckets the
distances of many pairs are counted at once on vertical bit planes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from footfall.llm.components import components
from footfall.llm.shared import written

BITS = 64
BUCKET_ROWS = 4096
PAIR_WORDS = 1 << 15
ONE = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text: a bit is set when it is set in over half the hashes of its shingles.

    Letters A-Z are lower-cased, words are what ASCII white space separates, and
    repeated shingles count. A text shorter than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts[:count].tolist(), last.tolist())), np.uint64, count)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        set_bits += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit integer of the same bits."""

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64))

    return hashed(text)


def vertical(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all values, 64 values a word, with two empty words at the end."""
    padded = np.zeros((len(values) + 63) // 64 * 64 + 128, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(values: np.ndarray, group_ends: np.ndarray, radius: int):
    """Yield arrays ``i, j`` of all pairs i < j < group_ends[i] whose values differ in at most ``radius`` bits.

    Word w of a plane is compared with the same plane shifted by d, which compares
    64 values with those d places on. Carry-save counters add up the differing bits
    of all 64 pairs; words in which every pair has left the radius are abandoned.
    """
    planes = vertical(values)
    n = len(values)
    reach = np.zeros((n + 63) // 64 * 64, np.int64)
    reach[:n] = group_ends - np.arange(n) - 1
    furthest = reach.reshape(-1, 64).max(axis=1)
    words = np.repeat(np.arange(len(furthest)), furthest)
    shifts = np.arange(len(words)) - np.repeat(np.cumsum(furthest) - furthest, furthest) + 1
    levels = radius.bit_length() + 1
    for at in range(0, len(words), PAIR_WORDS):
        word, shift = words[at:at + PAIR_WORDS], shifts[at:at + PAIR_WORDS]
        lanes = reach.reshape(-1, 64)[word] >= shift[:, None]
        alive = np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)[:, 0]
        counters = [np.zeros(len(word), np.uint64) for _ in range(levels)]
        beyond = np.zeros(len(word), np.uint64)
        far, low = word + (shift >> 6), (shift & 63).astype(np.uint64)
        for bit in range(BITS):
            plane = planes[bit]
            carry = plane[word] ^ ((plane[far] >> low) | ((plane[far + 1] << (np.uint64(63) - low)) << ONE))
            for k in range(levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            beyond |= carry
            if bit % 8 == 7:
                above, equal = beyond.copy(), ~np.zeros(len(word), np.uint64)
                for k in reversed(range(levels)):
                    if radius >> k & 1:
                        equal &= counters[k]
                    else:
                        above |= equal & counters[k]
                        equal &= ~counters[k]
                alive &= ~above
                left = alive != 0
                if not left.all():
                    word, shift, alive, beyond = word[left], shift[left], alive[left], beyond[left]
                    far, low = far[left], low[left]
                    counters = [c[left] for c in counters]
                if not len(word):
                    break
        if len(word):
            which, lane = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i = word[which] * 64 + lane
            j = i + shift[which]
            yield i, j


def spanning_links(n: int, pairs) -> np.ndarray:
    """For n nodes and batches of linked pairs, the smallest node each is connected with."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, radius: int, blocks: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits, from distinct ``node, print``.

    Bits are cut into ``blocks`` blocks; two prints within the radius agree on at
    least ``blocks - radius`` of them. A bucket larger than ``bucket_rows`` is cut
    into parts, and every pair of parts is compared in its own group, so that one
    crowded bucket spreads over many tasks. Each group returns a spanning forest of its links.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for k, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(signed)).alias("bits")))
    keyed = prints.select("node", "print", F.explode(F.array(*keys)).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / F.lit(bucket_rows)).cast("int")
    crowded = written(sizes.where(F.col("n") > bucket_rows).select(F.col("bucket").alias("crowded"), parts.alias("parts")), "crowded_buckets")
    placed = keyed.join(crowded, F.col("bucket") == F.col("crowded"), "left").select(
        "node", "print", "bucket", F.coalesce("parts", F.lit(1)).alias("parts"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.withColumn("other", other).select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"), "node", "print")

    def compare(batches):
        held = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            meeting = rows["meeting"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]]))
            sizes = np.diff(np.append(starts, len(rows)))
            ends = np.repeat(starts + sizes, sizes)
            shared = np.repeat(sizes > 1, sizes)
            at = np.flatnonzero(shared)
            ends = np.searchsorted(at, ends[at])
            values, nodes = rows["print"].to_numpy()[at].view(np.uint64), rows["node"].to_numpy()[at]
            root = spanning_links(len(at), close_pairs(values, ends, radius)) if len(at) else np.arange(0)
            linked = root != np.arange(len(at))
            return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            last = batch["meeting"].iloc[-1]
            if held[0]["meeting"].iloc[0] == last:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_from = int(np.argmax(rows["meeting"].to_numpy() == last))
            yield links(rows[:open_from])
            held = [rows[open_from:]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    met = placed.repartition("meeting").sortWithinPartitions("meeting")
    return met.mapInPandas(compare, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, blocks: int = 6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest document id reachable over links of at most ``radius`` bits.

    Returns ``id, print, component``, one row for each row of ``docs``; ids are
    whole numbers. Null texts count as empty, and all texts without words share
    fingerprint 0. Rows with a null id belong to the component of their fingerprint,
    which is null when no row with an id has it. Equal fingerprints are compared
    once, so thousands of copies cost no more than one.
    """
    prints = written(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("id").alias("node")), "distinct_fingerprints")
    reached = components(near_links(distinct.where("node IS NOT NULL"), radius, blocks))
    resolved = distinct.join(reached, "node", "left").select(F.col("print").alias("of"), F.coalesce("component", "node").alias("component"))
    return prints.join(resolved, F.col("print") == F.col("of")).select("id", "print", "component")

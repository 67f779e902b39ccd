"""Repeated passages: bytes of documents covered by a string of fixed length that also starts elsewhere.

Each task names the strings of its own texts: the name of a string is made from the
names of its two halves, so equal strings get equal 64-bit names at every length, 1,
2, 4, ... up to the threshold. Spark then groups rows by name; a row whose name is
unique is out, since no longer string there can repeat.

Not every position needs a row. The *anchor* of a threshold-long window is the
position of the smallest name of the first length in it. It depends on the window's
bytes alone, so equal windows have equally named anchors, and neighbouring windows
share theirs. One row stands for all windows of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.shared import written

BLOCK_BYTES = 1 << 18
PLACE = np.uint64((1 << 20) - 1)
CROWDED = 20_000


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def doubled(names: np.ndarray, length: int, target: int) -> np.ndarray:
    """Names of the strings of ``target`` bytes at every position, from those of ``length`` bytes."""
    while length < target:
        offset = min(length, target - length)
        names = pair(names[:max(0, len(names) - offset)], names[offset:])
        length += offset
    return names


def byte_names(data: bytes) -> np.ndarray:
    """Names of single bytes."""
    return pair(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), np.uint64(0x2545F4914F6CDD1D))


def anchors(data: bytes, ends: np.ndarray, length: int, first: int):
    """The windows of joined texts that end at ``ends``, gathered by anchor.

    Returns arrays: the first and last window start of each anchor, its place, its
    name, and a name for all bytes its windows cover.
    """
    short = doubled(byte_names(data), 1, first)
    whole = doubled(short, first, length)
    lengths = np.diff(np.concatenate([[0], ends]))
    valid = np.flatnonzero(np.repeat(ends, lengths)[:len(whole)] - np.arange(len(whole)) >= length)
    if not len(valid):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    smallest, width = (short & ~PLACE) | np.arange(len(short), dtype=np.uint64), 1
    wanted = length - first + 1
    while width < wanted:
        offset = min(width, wanted - width)
        smallest = np.minimum(smallest[:len(smallest) - offset], smallest[offset:])
        width += offset
    place = (smallest[valid] & PLACE).astype(np.int64)
    new = np.concatenate([[True], (place[1:] != place[:-1]) | (valid[1:] != valid[:-1] + 1)])
    low = valid[new]
    high = valid[np.append(np.flatnonzero(new)[1:] - 1, len(valid) - 1)]
    extent = pair(pair(whole[low], whole[high]), (high - low).astype(np.uint64))
    return low, high, place[new], short[place[new]], extent


def blocks(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks of bounded size: bytes, ends, and of each piece the text it is from and its place there.

    A long text is cut into pieces that overlap, so that each of its windows lies in exactly one.
    """
    data, rows, bases, size = [], [], [], 0
    for row, text in enumerate(texts):
        for base in range(0, max(1, len(text) - length + 1), BLOCK_BYTES):
            piece = text[base:base + BLOCK_BYTES + length - 1]
            if len(piece) < length:
                continue
            data.append(piece)
            rows.append(row)
            bases.append(base)
            size += len(piece)
            if size >= BLOCK_BYTES:
                yield b"".join(data), np.cumsum([len(x) for x in data]), np.array(rows), np.array(bases)
                data, rows, bases, size = [], [], [], 0
    if data:
        yield b"".join(data), np.cumsum([len(x) for x in data]), np.array(rows), np.array(bases)


def repeated_windows(slices: pd.DataFrame, length: int):
    """All windows of text slices: the slice each is in, its start there, and its name."""
    data = list(slices["slice"])
    sizes = np.array([len(x) for x in data])
    names = doubled(byte_names(b"".join(data)), 1, length)
    ends = np.repeat(np.cumsum(sizes), sizes)[:len(names)]
    inside = np.flatnonzero(ends - np.arange(len(names)) >= length)
    row = np.repeat(np.arange(len(data)), sizes)[inside]
    return row, inside - (np.cumsum(sizes) - sizes)[row], names[inside]


def removable(docs: DataFrame, length: int = 200, first: int = 50, id_col: str = "doc_id", text_col: str = "text",
              crowded: int = CROWDED) -> DataFrame:
    """What each document keeps once every byte covered by a repeated string of ``length`` bytes is removed.

    Returns ``id, n_bytes, spans, kept``, one row for each row of ``docs``: the size
    of the text in UTF-8, the maximal removed runs as ``start, end``, and the other
    bytes joined. Strings are judged on the input and never cross documents;
    occurrences may overlap and may lie in one document. Null texts count as empty.
    Rows repeated with one id and text count as two documents. Texts of any length are read in pieces.

    An anchor whose covered bytes occur twice settles all its windows. In the others,
    at the edges of matches, each window is compared: within a task by anchor name,
    or, for anchors with more than ``crowded`` different surroundings, through a
    shuffle by the windows' own names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    # Two hashes of the id and the whole text tell rows apart, whatever the type of the id and also when it is null.
    texts = texts.select("id", F.xxhash64("id", "data").alias("key"), F.xxhash64("data", "id").alias("key2"), "data")

    def found(batches):
        for batch in batches:
            data, keys, keys2 = list(batch["data"]), batch["key"].to_numpy(), batch["key2"].to_numpy()
            for block, ends, rows, bases in blocks(data, length):
                low, high, place, name, extent = anchors(block, ends, length, first)
                piece = np.searchsorted(ends, low, side="right")
                begins = ends - np.diff(np.concatenate([[0], ends]))
                yield pd.DataFrame({
                    "key": keys[rows[piece]], "key2": keys2[rows[piece]], "at": low - begins[piece] + bases[piece],
                    "more": (high - low).astype(np.int32), "name": name.view(np.int64), "extent": extent.view(np.int64)})

    positions = texts.select("key", "key2", "data").mapInPandas(
        found, "key long, key2 long, at long, more int, name long, extent long")
    positions = written(positions, "anchors")
    # Written first, so that Spark may split a passage that is in very many documents between tasks of the join.
    repeated = written(positions.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "repeated_names")
    live = written(positions.join(repeated, "name"), "repeated_anchors")

    extents = live.groupBy("name", "extent").agg(F.count("*").alias("n"), F.min(F.struct("key", "key2", "at", "more")).alias("sample"))
    extents = written(extents, "anchor_extents")
    settled = live.join(extents.where("n > 1").select("name", "extent"), ["name", "extent"]).select(
        "key", "key2", F.col("at").alias("start"), (F.col("at") + F.col("more") + length).alias("end"))
    unsettled = extents.groupBy("name").agg(F.min("n").alias("least"), F.count("*").alias("surroundings")).where("least = 1")
    compared = extents.join(unsettled, "name").select("name", "n", "surroundings", "sample.*")

    slices = texts.drop("id").join(compared, ["key", "key2"]).select(
        "key", "key2", "at", "name", "n", "surroundings",
        F.substring("data", F.col("at").cast("int") + 1, F.col("more") + length).alias("slice"))
    slices = written(slices.dropDuplicates(["key", "key2", "at"]), "edges")

    def spans(rows: pd.DataFrame, row: np.ndarray, start: np.ndarray) -> pd.DataFrame:
        begins = rows["at"].to_numpy()[row] + start
        return pd.DataFrame({"key": rows["key"].to_numpy()[row], "key2": rows["key2"].to_numpy()[row], "start": begins, "end": begins + length})

    def compare(batches):
        def resolved(rows: pd.DataFrame) -> pd.DataFrame:
            row, start, names = repeated_windows(rows, length)
            _, which, times = np.unique(names, return_inverse=True, return_counts=True)
            total = np.bincount(which, rows["n"].to_numpy()[row], len(times))
            again = (total[which] > 1)
            row, start = row[again], start[again]
            # Of neighbouring starts only the first and last matter, as long as they overlap.
            inner = np.zeros(len(row), bool)
            inner[1:-1] = (row[1:-1] == row[:-2]) & (row[1:-1] == row[2:]) & (start[2:] - start[:-2] == 2)
            return spans(rows, row[~inner], start[~inner])

        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            last = batch["name"].iloc[-1]
            if held[0]["name"].iloc[0] == last:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_from = int(np.argmax(rows["name"].to_numpy() == last))
            yield resolved(rows[:open_from].reset_index(drop=True))
            held = [rows[open_from:]]
        if held:
            yield resolved(pd.concat(held, ignore_index=True))

    def by_window(batches):
        for batch in batches:
            row, start, names = repeated_windows(batch, length)
            yield spans(batch, row, start).assign(window=names.view(np.int64), n=batch["n"].to_numpy()[row])

    span = "key long, key2 long, start long, end long"
    few = slices.where(F.col("surroundings") <= crowded).drop("surroundings")
    edges = few.repartition("name").sortWithinPartitions("name").mapInPandas(compare, span)
    windows = slices.where(F.col("surroundings") > crowded).mapInPandas(by_window, f"{span}, window long, n long")
    again = windows.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
    edges = edges.unionByName(windows.join(again, "window").select("key", "key2", "start", "end"))

    removed = settled.unionByName(edges).groupBy("key", "key2").agg(F.collect_set(F.struct("start", "end")).alias("found"))

    @F.pandas_udf("spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        runs, left = [], []
        for data, covered in zip(texts, found):
            merged: list[list[int]] = []
            for start, end in sorted((x["start"], x["end"]) for x in (covered if covered is not None else [])):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            borders = [0, *(x for run in merged for x in run), len(data)]
            left.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            runs.append([{"start": a, "end": b} for a, b in merged])
        return pd.DataFrame({"spans": runs, "kept": left})

    parts = texts.join(removed, ["key", "key2"], "left").select("id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "found").alias("cut"))
    return parts.select("id", "n_bytes", "cut.spans", "cut.kept")

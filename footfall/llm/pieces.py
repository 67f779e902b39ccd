"""Encoding text into the pieces of a SentencePiece BPE vocabulary, and decoding it exactly.

White space is marked, so pieces hold it and decoding needs no rules. Byte-pair
merging splits each word in one way, found by a Viterbi search in which a piece may
follow another only where merging leaves the two apart. The distinct words of a
batch are sorted, which lines them up as a depth-first walk through their trie: a
word starts from the forward states of the beginning it shares with the word before.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.units import Cutter

MARK = "▁"
BATCH_CHARACTERS = 1_000_000
CACHED_WORDS = 200_000
LONGEST_CACHED = 40
NEVER = float("-inf")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with ids and scores, and the ids of the 256 single bytes that stand for characters without a piece."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Read a SentencePiece model file with byte fallback."""
        return Vocabulary.parse(Path(path).read_bytes())

    @staticmethod
    def parse(content: bytes) -> "Vocabulary":
        """The vocabulary in the content of a SentencePiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ordinary = [i for i in range(model.get_piece_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        ids = {model.id_to_piece(i): i for i in ordinary}
        scores = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return Vocabulary(ids, scores, byte_ids)

    def halves(self) -> dict[str, tuple[str, str]]:
        """The two pieces that the last merge joins to each longer piece; pieces that merging never makes are left out."""
        found = {}
        for piece in self.ids:
            parts, last = list(piece), None
            while len(parts) > 1:
                score, at = max((self.scores.get(parts[i] + parts[i + 1], NEVER), -i) for i in range(len(parts) - 1))
                if score == NEVER:
                    break
                last = parts[-at], parts[1 - at]
                parts[-at:2 - at] = ["".join(last)]
            if last and len(parts) == 1:
                found[piece] = last
        return found

    def pieces_by_id(self) -> dict[int, bytes]:
        """What each id stands for, as bytes of the decoded text."""
        known = {i: piece.replace(MARK, " ").encode() for piece, i in self.ids.items()}
        return known | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}


class Merges:
    """What merging does to the characters of two pieces that stand side by side."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.scores, halves = vocabulary.scores, vocabulary.halves()
        self.pieces = [piece for piece in vocabulary.ids if len(piece) == 1 or piece in halves]
        # Ids as 32-bit numbers, of pieces and of single bytes.
        self.packed = {piece: np.int32(vocabulary.ids[piece]).tobytes() for piece in self.pieces}
        self.single = [np.int32(i).tobytes() for i in vocabulary.byte_ids]
        # What stands at a piece's last and first character while it is merged, from the character to the piece.
        self.last: dict[str, list[str]] = {}
        self.first: dict[str, list[str]] = {}
        for piece in sorted(self.pieces, key=len):
            before, after = halves.get(piece, (None, None))
            self.last[piece] = [*self.last.get(after, [after] if after else []), piece]
            self.first[piece] = [*self.first.get(before, [before] if before else []), piece]
        self.cutter = Cutter(piece.replace(MARK, " ") for piece in self.pieces)

    def apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two where they meet. The best score merges first, of equal ones the leftmost."""
        if not left:
            return True
        ends, begins, scores = self.last[left], self.first[right], self.scores
        i = j = 0
        while True:
            joined = scores.get(ends[i] + begins[j], NEVER)
            grown_left = scores[ends[i + 1]] if i + 1 < len(ends) else NEVER
            grown_right = scores[begins[j + 1]] if j + 1 < len(begins) else NEVER
            if joined > grown_left and joined >= grown_right:
                return False
            if grown_left == grown_right == NEVER:
                return True
            if grown_left >= grown_right:
                i += 1
            else:
                j += 1

    def trie(self) -> dict:
        """The pieces as nested dictionaries by character; the key "" holds a complete piece."""
        root: dict = {}
        for piece in self.pieces:
            node = root
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = piece
        return root


def split_words(words: Iterable[str], merges: Merges, trie: dict) -> dict[str, bytes]:
    """The ids of the pieces that merging splits each word into, as 32-bit numbers.

    Words are given with plain spaces. A character without a piece is written in
    bytes, and so is a literal mark, which thereby differs from a space.
    """
    packed, single = merges.packed, merges.single
    result: dict[str, bytes] = {}
    before = ""
    # By position in the word: where the last piece up to there starts, that piece, and the pieces begun but not ended.
    forward: list[tuple] = [(0, "", [])]
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((before, word)))
        del forward[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            character = word[end - 1]
            character = MARK if character == " " else "" if character == MARK else character
            came, piece, going = end - 1, "", []
            for start, node in [*forward[end - 1][2], (end - 1, trie)]:
                child = node.get(character) if character else None
                if child:
                    going.append((start, child))
                    if not piece and "" in child and merges.apart(forward[start][1], child[""]):
                        came, piece = start, child[""]
            forward.append((came, piece, going))
        parts, end = [], len(word)
        while end:
            start, piece, _ = forward[end]
            parts.append(packed[piece] if piece else b"".join(single[b] for b in word[start:end].encode("utf-8", "surrogatepass")))
            end = start
        result[word] = b"".join(reversed(parts))
        before = word
    return result


def encode(texts: list[str | None], merges: Merges, trie: dict, known: dict[str, bytes]) -> list[np.ndarray]:
    """Ids of whole texts; null counts as empty and has none.

    A space is put before each text, as the vocabulary's words begin with one.
    Texts are cut where no piece reaches across. ``known`` keeps the ids of short
    parts between calls, as 32-bit numbers, until it is full.
    """
    found = [merges.cutter.units(f" {text}") if text else [] for text in texts]
    new = {word for words in found for word in words if word not in known}
    known.update(split_words(new, merges, trie))
    encoded = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in found]
    full = len(known) > CACHED_WORDS
    for word in new:
        if full or len(word) > LONGEST_CACHED:
            del known[word]
    return encoded


def decode(ids: np.ndarray, pieces: dict[int, bytes]) -> str:
    """The text that ids stand for, without the space put before it."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encoder(merges: Merges) -> Callable[[pd.Series], Iterator[tuple[pd.Series, list[np.ndarray]]]]:
    """A function that splits a series of texts into parts of bounded size and gives each with its ids."""
    trie, known = merges.trie(), {}

    def ids(texts: pd.Series) -> Iterator[tuple[pd.Series, list[np.ndarray]]]:
        sizes = texts.str.len().fillna(0).cumsum().to_numpy() // BATCH_CHARACTERS
        borders = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
        for start, end in zip(borders, borders[1:]):
            part = texts.iloc[start:end]
            yield part, encode(list(part), merges, trie, known)

    return ids


@lru_cache(maxsize=1)
def worker_encoder(merges: bytes) -> Callable[[pd.Series], Iterator[tuple[pd.Series, list[np.ndarray]]]]:
    """The encoder of this worker process for pickled merges, kept with the parts it knows from task to task."""
    return encoder(pickle.loads(merges))


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """The piece ids of a text column, as an array; null and empty texts have an empty one."""
    merges = pickle.dumps(Merges(vocabulary))

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_all = worker_encoder(merges)
        for batch in batches:
            for _, found in encode_all(batch):
                yield pd.Series(found, dtype=object)

    return ids(text)


def encoded_and_checked(text: Column, vocabulary: Vocabulary) -> Column:
    """A structure of the piece ids of a text column and ``exact``: whether decoding them gives back the text, null being empty."""
    merges = pickle.dumps(Merges(vocabulary))

    @F.pandas_udf("ids array<int>, exact boolean")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_all, pieces = worker_encoder(merges), vocabulary.pieces_by_id()
        for batch in batches:
            for texts, ids in encode_all(batch):
                exact = [decode(x, pieces) == (text or "") for x, text in zip(ids, texts)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=bool)})

    return checked(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text an array of piece ids stands for; a null array gives null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = vocabulary.pieces_by_id()
        for batch in batches:
            yield pd.Series([None if x is None else decode(x, pieces) for x in batch], dtype=object)

    return texts(ids)

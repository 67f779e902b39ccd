"""Cutting text where no piece of a vocabulary can reach across, so that each part can be handled on its own and only once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

CODE_POINTS = 0x110000


class Cutter:
    """Cuts text between two characters unless some piece holds them side by side.

    Merging only ever makes pieces, so no merge crosses such a cut and the parts
    can be merged separately.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        pairs = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        characters = sorted({character for pair in pairs for character in pair})
        number = {character: i for i, character in enumerate(characters, 1)}
        # Number 0 stands for every character that no longer piece holds.
        self.numbers = np.zeros(CODE_POINTS, np.uint16)
        self.numbers[[ord(character) for character in characters]] = range(1, len(characters) + 1)
        self.apart = np.ones((len(characters) + 1, len(characters) + 1), bool)
        for left, right in pairs:
            self.apart[number[left], number[right]] = False

    def units(self, text: str) -> list[str]:
        """The parts of ``text`` in order; joined, they give it back."""
        if not text:
            return []
        numbers = self.numbers[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        cuts = (np.flatnonzero(self.apart[numbers[:-1], numbers[1:]]) + 1).tolist()
        return [text[start:end] for start, end in zip([0, *cuts], [*cuts, len(text)])]

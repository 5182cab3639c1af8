"""Texts cut into units that a tokenizer encodes apart from each other, such as words with the space
before them. A worker encodes a repeated unit once and looks it up from then on.

A cut lies before a single space that follows neither white space nor U+2581. Byte-level BPE of the
usual pattern begins a new word there, and no piece of the piece vocabulary goes on across it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from scarcity.llm.bpe import Codec

SPACE = "▁"  # stands for a space in pieces
CUT = re.compile(rf"(?<=[^\s{SPACE}]) (?=[\s\S])")
#: Units that a worker remembers before it starts anew.
MOST_UNITS = 300_000


class Vocabularies:
    """A byte-level BPE and a piece vocabulary with byte fallback, both applied to the same units."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        self.codec = Codec(bpe_json)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
            raise ValueError("the piece vocabulary has pieces that go on after a word's end")
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
                            for i, name in enumerate(names)]

    def encode(self, units: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of each unit, led by a space, in the byte-level BPE and in the piece vocabulary."""
        return list(zip([self.codec.encode_plain(" " + u) for u in units], self.pieces.encode(units, num_threads=1)))


@lru_cache(maxsize=1)
def worker_vocabularies(bpe_json: str, piece_model: bytes) -> Vocabularies:
    return Vocabularies(bpe_json, piece_model)


def read_piece_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class UnitNumbers:
    """Numbers for units, given in the order in which they are first met. ``learn`` is called with
    the new units of every call."""

    def __init__(self, learn: Callable[[list[str]], None]):
        self.learn, self.numbers = learn, {}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The unit numbers of all texts in a row, and how many each text has; an empty text has none."""
        numbers, cut = self.numbers, [CUT.split(t) if t else [] for t in texts]
        known = len(numbers)
        found = [numbers.setdefault(u, len(numbers)) for units in cut for u in units]
        if len(numbers) > known:
            self.learn(list(numbers)[known:])
        return np.array(found, np.int64), np.fromiter(map(len, cut), np.int64, len(cut))


class Ragged:
    """Rows of whole numbers, however long each is, in one growing array."""

    def __init__(self):
        self.values, self.ends = np.empty(1 << 16, np.int64), np.zeros(1, np.int64)

    def extend(self, rows: list[list[int]]) -> None:
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
        while len(self.values) < ends[-1]:
            self.values = np.concatenate([self.values, np.empty_like(self.values)])
        self.values[self.ends[-1]:ends[-1]] = [v for row in rows for v in row]
        self.ends = np.concatenate([self.ends, ends])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the given rows in a row, and how many each has."""
        begins, counts = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        before = np.cumsum(counts) - counts
        return self.values[np.repeat(begins - before, counts) + np.arange(counts.sum())], counts

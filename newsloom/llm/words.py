"""Words and word shingles as 64-bit hashes, for use inside tasks.

A word is a run of Unicode letters and digits. Case is ignored.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

# Longer input is hashed in pieces of about this many characters, cut at a space.
_CHUNK_CHARS = 1 << 18


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts; those of text ``i`` lie from ``offsets[i]`` to the next one."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def spans(self) -> Iterator[slice]:
        """Where each text's words lie."""
        offsets = self.offsets.tolist()
        return map(slice, offsets, offsets[1:])

    def per_text(self) -> list[np.ndarray]:
        """The hashes of each text."""
        return [self.hashes[span] for span in self.spans()]


class WordHasher:
    """Splits texts into words and hashes them without making a Python object per word."""

    def __init__(self) -> None:
        characters = all_characters()
        in_words = np.strings.isalnum(characters)
        self._folded = np.where(in_words, characters.view(np.uint32), 0)
        for code in np.flatnonzero(in_words & np.strings.isupper(characters)):
            self._folded[code] = ord(chr(code).lower()[0])
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> WordBatch:
        decoded = [text.decode(errors="replace") for text in texts]
        joined = " ".join(decoded) + " "
        pieces, start = [], 0
        while start < len(joined):
            end = joined.find(" ", start + _CHUNK_CHARS) + 1 or len(joined)
            hashes, starts, lengths = self._hash_piece(joined[start:end])
            pieces.append((hashes, starts + start, lengths))
            start = end
        hashes, starts, lengths = map(np.concatenate, zip(*pieces))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded)])
        return WordBatch(hashes, lengths, np.searchsorted(starts, text_starts))

    def _hash_piece(self, piece: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A word's hash is a polynomial of its characters, taken from running sums."""
        codes = self._folded.take(code_points(piece))
        if len(codes) > len(self._powers):
            size = len(codes) + _CHUNK_CHARS // 2
            self._powers = np.full(size, _BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(size, _INVERSE_BASE, np.uint64).cumprod()
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self._inverse_powers[starts]
        return mix_bits(hashes), starts, ends - starts


def all_characters() -> np.ndarray:
    """Every Unicode character, at the index of its code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of the bits of unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * _BASE
    return values ^ (values >> 29)


def combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine equally long arrays of hashes element by element; their order matters."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * _BASE + part
    return mix_bits(combined)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, in text order."""
    count = max(len(words) - width + 1, 0)
    return combine_hashes([words[shift : shift + count] for shift in range(width)])


def make_permutation_multipliers(count: int, seed: int) -> np.ndarray:
    """Odd factors. Multiplying by one permutes the 32-bit hashes that ``narrow`` makes."""
    return (
        np.random.default_rng(seed).integers(1 << 32, size=count, dtype=np.uint32) | 1
    )


def high_32_bits(hashes: np.ndarray) -> np.ndarray:
    """The upper halves of 64-bit hashes."""
    return (hashes >> 32).astype(np.uint32)

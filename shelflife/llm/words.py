"""Words, lines and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than the space and ``\\x09-\\x0D``. Words and lines
are named by 64-bit hashes that are the same in every process, so that sets made
in different tasks can be compared.
"""

from __future__ import annotations

import numpy as np

_SEEDED = np.random.Generator(np.random.PCG64(20240930))
_BYTE_CODE = _SEEDED.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_CODE = _SEEDED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Texts:
    """A run of texts in one byte buffer, with the places of their words and lines."""

    def __init__(self, texts: list[bytes]) -> None:
        self.raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        white = _WHITE[self.raw]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], white))))
        self.word_starts, self.word_ends = edges[::2], edges[1::2]
        self.white = white
        self.first_word = np.searchsorted(self.word_starts, np.append(self.starts, len(self.raw)))
        self._sums: np.ndarray | None = None

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return np.add.reduceat(flags, self.starts, dtype=np.int64) if len(self.starts) else np.zeros(0, np.int64)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        power, inverse = _powers_to(len(self.raw) + 1)
        if self._sums is None:
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODE[self.raw] * power[:len(self.raw)])))
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line, and the text it stands in."""
        ends = np.flatnonzero(self.raw == 10)
        starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        return starts, ends, np.searchsorted(self.ends, starts, side="right")


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ``size - 1`` words begin none."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _PLACE_CODE[k]
    return mixed(total)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    hashes = texts.word_hashes()
    shingles = windows(hashes, size)
    found = []
    for start, end in zip(texts.first_word[:-1].tolist(), texts.first_word[1:].tolist(), strict=True):
        if end - start >= size:
            found.append(np.unique(shingles[start:end - size + 1]))
        else:
            found.append(windows(hashes[start:end], end - start) if end > start else hashes[:0])
    return found

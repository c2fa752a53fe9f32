"""Hashes of word windows of one text, computed for the whole text at once."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_128_digest

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words:
    """The words of a text (runs of anything but ASCII white space) as UTF-8."""

    def __init__(self, text: str | None) -> None:
        self.parts = (text or "").encode().split()
        self.data = b" ".join(self.parts)
        data = np.frombuffer(self.data, np.uint8)
        gaps = np.flatnonzero(data == 32)
        self.begin = np.concatenate([[0], gaps + 1]) if len(data) else np.empty(0, np.int64)
        self.end = np.append(gaps, len(data)) if len(data) else np.empty(0, np.int64)
        up, self._down = _up_and_down(len(data) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])

    def __len__(self) -> int:
        return len(self.parts)

    def digest(self, begin: int, end: int) -> bytes:
        """128 bits that stand for the words from ``begin`` up to ``end``."""
        return xxh3_128_digest(self.data[self.begin[begin] : self.end[end - 1]])

    def hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash of each window of ``size`` words, the same in every text."""
        n = max(0, len(self) - size + 1)
        begin, end = self.begin[:n], self.end[size - 1 :]
        mixed = (self._sums[end] - self._sums[begin]) * self._down[begin]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


def _up_and_down(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2 to the 64, kept as far as the longest text so far needs."""
    if n > len(_powers[0]):
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that starts at one of ``starts``."""
    change = np.zeros(n + size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:n] > 0

"""String similarity of one text against many at a time, for use inside Spark tasks.

``ratio(a, b) = 200 * LCS(a, b) / (len(a) + len(b))`` (100 when both are empty), the
indel-based similarity of common fuzzy-matching libraries; it is case-sensitive and is
not Levenshtein (a substitution costs two edits).

LCS uses the bit-parallel method: the positions of each character of ``a`` are bits of 64-bit
words, and one pass over the characters of ``b`` gives the length. The pass runs over the same
place of many texts at once. What two texts share of each character bounds their LCS from above,
which costs far less and rules out most pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ratio(shared: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Similarity 0-100 from the length of what two texts share and the sum of their lengths."""
    return np.where(total == 0, 100.0, 200.0 * shared / np.maximum(total, 1))


class Texts:
    """Many texts laid out by character position, longest first; ``order`` has their places in the given list."""

    def __init__(self, texts: Sequence[str]) -> None:
        codes = [_codes(t) for t in texts]
        lengths = np.array([len(c) for c in codes], np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        alphabet = np.unique(np.concatenate([*codes, np.zeros(0, np.uint32)]))
        self.numbers = {int(c): i for i, c in enumerate(alphabet)}
        longest = int(lengths.max(initial=0))
        #: Number of the character at each place of each text.
        self.at = np.zeros((longest, len(codes)), np.int32)
        #: How often each text has each character.
        self.bags = np.zeros((len(alphabet), len(codes)), np.min_scalar_type(longest))
        for to, i in enumerate(self.order.tolist()):
            found = np.searchsorted(alphabet, codes[i])
            self.at[: len(found), to] = found
            self.bags[:, to] = np.bincount(found, minlength=len(alphabet))

    def at_least(self, length: int) -> int:
        """Number of texts with at least so many characters; they come first."""
        return int(np.searchsorted(-self.lengths, -length, side="right"))

    def common(self, text: str, first: int) -> np.ndarray:
        """Characters that ``text`` shares with each of the ``first`` texts in any order: no LCS is longer."""
        shared = np.zeros(first, np.uint32)
        for c, n in Counter(_codes(text).tolist()).items():
            if c in self.numbers:
                bag = self.bags[self.numbers[c], :first]
                shared += np.minimum(bag, bag.dtype.type(min(n, np.iinfo(bag.dtype).max)))
        return shared.astype(np.int64)

    def lcs(self, text: str, chosen: np.ndarray) -> np.ndarray:
        """LCS length of ``text`` and each of the ``chosen`` texts, whose places must ascend."""
        places: dict[int, int] = {}
        for i, c in enumerate(_codes(text).tolist()):
            places[c] = places.get(c, 0) | 1 << i
        words = max(1, -(-len(text) // 64))
        masks = np.zeros((words, max(1, len(self.numbers))), np.uint64)
        for c, bits in places.items():
            if c in self.numbers:
                for w in range(words):
                    masks[w, self.numbers[c]] = bits >> (64 * w) & 0xFFFF_FFFF_FFFF_FFFF
        lengths = self.lengths[chosen]
        longest = int(lengths.max(initial=0))
        at = self.at[:longest, chosen]
        longer = np.searchsorted(-lengths, -np.arange(longest), side="left")
        free = np.full((words, len(chosen)), ~np.uint64(0))
        for row, n in zip(at, longer.tolist()):
            carry = None
            for w in range(words):
                v = free[w, :n]
                hit = v & masks[w].take(row[:n])
                total = v + hit
                if words > 1:
                    over = total < hit
                    if carry is not None:
                        total += carry
                        over |= total < carry
                    carry = over.astype(np.uint64)
                v ^= hit
                v |= total
        return 64 * words - np.bitwise_count(free).sum(axis=0, dtype=np.int64)

"""Token counts and token ids of whole texts, as a vocabulary file's own library gives them.

For tokenizers that drop white space, a word always has the same tokens. Vocabulary
strings that the library provably encodes as one token are looked up directly; any other word is merged by the
library once and remembered. Splitting and looking up is done with numpy for some hundred thousand characters at
a time, so the work per text is small and memory stays bounded for any length of text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that are encoded together, and words that a process remembers.
BLOCK, REMEMBERED = 1 << 18, 600_000
#: Code points whose kind is asked from the library; words with others are left to it whole.
KNOWN = 0x530
SPACE, LETTER, DIGIT, OTHER, HARD = range(5)
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")  # split off after an apostrophe


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, to be sent to tasks; by default word_bpe_49k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def with_token_counts(docs: DataFrame, vocabulary: str, text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without tokens that a model would add.

    A null or empty text has none. Special strings inside texts count as the library's default has it. Other
    columns stay, but for one already named ``to``, which is replaced.
    """

    def count(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(vocabulary)
        for texts in frames:
            yield pd.Series([n for _, n in encoder.encode(texts, ids=False)], dtype="int64")

    return docs.withColumn(to, F.pandas_udf(count, "long")(text_col))


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per process, with the words that it remembers."""
    return WordEncoder(vocabulary)


class WordEncoder:
    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_str(vocabulary)
        self.specials = [x.content for x in self.library.get_added_tokens_decoder().values()]
        if len(self._library("a b\n b")) != len(self._library("a")) + 2 * len(self._library("b")):
            raise ValueError("this tokenizer keeps white space, so that words have no tokens of their own")
        self.kind, self.low = np.full(KNOWN + 1, HARD, np.uint8), np.arange(KNOWN + 1, dtype=np.uint32)
        joins = lambda x: len(self.library.pre_tokenizer.pre_tokenize_str(x)) == 1
        for c in range(KNOWN):
            plain = self.library.normalizer.normalize_str(chr(c))
            if plain == " ":
                self.kind[c] = SPACE
            elif len(plain) == 1 and ord(plain) < KNOWN and not 0x300 <= ord(plain) < 0x370 and joins(plain):
                self.kind[c] = LETTER if joins("a" + plain) else OTHER if joins("!" + plain) else DIGIT
                self.low[c] = ord(plain)
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytewise = {c: spell(chr(c))[0][0] for c in range(KNOWN) if self.kind[c]}
        self.powers = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, 257)], np.uint64)
        end = self.library.model.end_of_word_suffix or ""
        own = {x[: len(x) - len(end)]: i for x, i in self.library.get_vocab(with_added_tokens=False).items() if x.endswith(end)}
        whole = [(x, i) for x, i in own.items() if x.isascii() and x.isalpha() and x.islower()]
        self.whole = {x: i for x, i in whole if [t.id for t in self.library.model.tokenize(x)] == [i]}
        self._forget()

    def encode(self, texts: Iterable[str | None], ids: bool = True) -> Iterator[tuple[np.ndarray | None, int]]:
        """For each text its ids (None if not wanted) and their number."""
        group: list[str] = []
        size = 0
        for text in texts:
            if text is not None and len(text) > BLOCK:
                yield from self._block(group, ids)
                group, size = [], 0
                parts = [x for part in _cut(text) for x in self._block([part], ids)]
                yield np.concatenate([x for x, _ in parts]) if ids else None, sum(n for _, n in parts)
                continue
            group.append(text or "")
            size += len(group[-1])
            if size > BLOCK:
                yield from self._block(group, ids)
                group, size = [], 0
        yield from self._block(group, ids)

    def _block(self, texts: list[str], ids: bool) -> Iterator[tuple[np.ndarray | None, int]]:
        if not texts:
            return
        joined = "\n".join(texts) + "\n\n\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        known = np.minimum(codes, KNOWN)
        kind, low = self.kind[known], self.low[known]
        for special in self.specials:
            at = joined.find(special)
            while at >= 0:
                kind[at] = HARD
                at = joined.find(special, at + 1)
        filled = kind != SPACE
        before = np.concatenate([[SPACE], kind[:-1]])
        start = filled & ((kind != before) | (kind == DIGIT))
        self._split_endings(start, kind, low)
        self._join_hard(start, kind, low, codes, filled, before)
        begin = np.flatnonzero(start)
        end = np.flatnonzero(filled & (~np.append(filled[1:], False) | np.append(start[1:], False))) + 1
        token = self._look_up(joined, kind, low, begin, end)
        n = self.count[token]
        total = np.concatenate([[0], np.cumsum(n)])
        sizes = np.array([len(x) + 1 for x in texts])
        cuts = total[np.searchsorted(begin, np.concatenate([[0], np.cumsum(sizes)]))]
        every = self.ids[np.repeat(self.at[token] - total[:-1], n) + np.arange(total[-1])] if ids else None
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield every[a:b] if ids else None, int(b - a)

    def _split_endings(self, start: np.ndarray, kind: np.ndarray, low: np.ndarray) -> None:
        for i in np.flatnonzero(start & (low == ord("'"))):
            for ending in ENDINGS:
                if all(low[i + 1 + k] == ord(c) for k, c in enumerate(ending)):
                    start[i + 1] = False
                    start[i + 1 + len(ending)] = kind[i + 1 + len(ending)] != SPACE

    def _join_hard(self, start, kind, low, codes, filled, before) -> None:
        """A word with a character that only the library knows is one piece, told apart from plain ones."""
        hard = kind == HARD
        if hard.any():
            word = np.cumsum(filled & (before == SPACE))
            whole = filled & np.isin(word, word[hard])
            start[whole] = (before == SPACE)[whole]
            kind[whole] = HARD
            low[whole] = codes[whole] | 1 << 24

    def _look_up(self, joined: str, kind: np.ndarray, low: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number under which each piece is remembered."""
        if not len(begin):
            return begin
        mixed = (low.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        size = end - begin
        inside = np.zeros(len(low), np.int64)
        inside[begin] = begin
        inside = np.arange(len(low)) - np.maximum.accumulate(inside)
        if (longest := size.max()) > len(self.powers):
            more = np.full(longest - len(self.powers), self.powers[0])
            self.powers = np.concatenate([self.powers, self.powers[-1] * np.multiply.accumulate(more)])
        mixed *= np.where(kind == SPACE, np.uint64(0), self.powers[np.minimum(inside, longest - 1)])
        keys, first, which = np.unique(np.add.reduceat(mixed, begin), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        slots, new = [], []
        for key, i in zip(keys.tolist(), first.tolist(), strict=True):
            slot = self.known.get(key)
            if slot is None:
                slot = self.known[key] = len(self.known)
                a, b = begin[i], end[i]
                new.append(self._merge(joined[a:b], kind[a] == HARD, low[a:b]))
            slots.append(slot)
        if new:
            sizes = np.array([len(x) for x in new])
            self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(sizes) - sizes])
            self.count = np.concatenate([self.count, sizes])
            self.ids = np.concatenate([self.ids, np.array([i for x in new for i in x], np.uint32)])
        return np.array(slots)[which]

    def _merge(self, piece: str, hard: bool, low: np.ndarray) -> list[int]:
        if hard:
            return self._library(piece)
        plain = low.tobytes().decode("utf-32-le")
        one = self.whole.get(plain)
        return [one] if one is not None else [t.id for t in self.library.model.tokenize(plain.translate(self.bytewise))]

    def _library(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.at, self.count, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)


def _cut(text: str) -> Iterator[str]:
    """Parts of about BLOCK characters, cut at white space only."""
    at = 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and text[end] not in " \t\n\v\f\r":
            end += 1
        yield text[at:end]
        at = end

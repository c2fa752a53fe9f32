"""A modified Kneser-Ney model of character n-grams that grows with the corpus.

No task ever holds the whole model. Texts are dealt into blocks, and each block sends its different n-grams, as sorted arrays, to the parts
of the model. A part holds all n-grams that agree in the two characters before the last, so it can estimate their probabilities
alone. It sends them back to the blocks, which score their texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters in the longest and the shortest n-grams, and bits of each.
ORDER, LOWEST, BITS = 4, 3, 15
SYMBOLS = 1 << BITS
SPACE, DIGIT, MARK = 0, 1, 2
#: Characters in a block of texts, about.
BLOCK = 4_000_000


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """The symbol of each code point. Accents and case are dropped; white space, digits and other marks are one symbol each.

    Every letter up to U+7FFA has a symbol of its own. Beyond, some share one.
    """
    table = (np.arange(0x110000) % (SYMBOLS - 3) + 3).astype(np.uint16)
    for c in range(1 << 16):
        base = unicodedata.normalize("NFD", chr(c))[0].lower()[0]
        table[c] = SPACE if base.isspace() else DIGIT if base.isnumeric() else ord(base) % (SYMBOLS - 3) + 3 if base.isalpha() else MARK
    return table


def _last(grams: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` symbols of packed n-grams."""
    return grams & ((1 << (BITS * n)) - 1)


def grams(text: str | None) -> np.ndarray:
    """The packed n-gram that ends at each symbol of a text; runs of white space are one symbol."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    symbols = _fold()[codes]
    symbols = symbols[(symbols != SPACE) | np.append(symbols[1:] != SPACE, True)].astype(np.int64)
    packed = symbols.copy()
    for back in range(1, ORDER):
        packed[back:] |= symbols[:-back] << (BITS * back)
    return packed


def _levels(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams with their counts, the shortest first. Shorter ones count after how many characters they were seen."""
    levels = [(keys, counts)]
    for order in range(ORDER - 1, LOWEST - 1, -1):
        levels.insert(0, np.unique(_last(levels[0][0], order), return_counts=True))
    return levels


def rare(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many n-grams of each length were counted once, twice, three and four times."""
    return np.array([[(n == i).sum() for i in range(1, 5)] for _, n in _levels(keys, counts)], np.int64)


class NgramModel:
    """Probabilities of symbols after up to three others, from counts of the longest n-grams (sorted) and how many are rare."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, found: np.ndarray | None = None) -> None:
        self.levels = []
        for (known, n), few in zip(_levels(keys, counts), rare(keys, counts) if found is None else found, strict=True):
            ones, twos, threes, fours = np.maximum(few, 1)
            y = ones / (ones + 2 * twos)
            off = np.clip([1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes], 0.05, [0.95, 1.9, 2.9])
            cuts = np.concatenate([[0], off])
            contexts, which = np.unique(known >> BITS, return_inverse=True)
            self.levels.append((known, n, cuts, contexts, np.bincount(which, n), np.bincount(which, cuts[np.minimum(n, 3)])))

    def log_probability(self, grams: np.ndarray, again: bool = False) -> np.ndarray:
        """Natural log of the probability of the last symbol of each n-gram.

        ``again``: as if it had been counted once less. A text that the model was counted from does not vouch for itself then.
        """
        seen = []
        own = np.full(len(grams), int(again))
        for order, (known, counts, *_) in zip(range(ORDER, LOWEST - 1, -1), reversed(self.levels), strict=True):
            n = _find(known, counts, _last(grams, order))
            own = np.minimum(own, n)
            seen.insert(0, (n, own))
            own = own * (n == own)  # a shorter one loses this n-gram if nothing is left of it
        p = np.full(len(grams), 1 / SYMBOLS)
        for order, (n, own), (_, _, cuts, contexts, totals, spares) in zip(range(LOWEST, ORDER + 1), seen, self.levels, strict=True):
            context = _last(grams, order) >> BITS
            total = _find(contexts, totals, context) - own
            cut = cuts[np.minimum(n - own, 3)]
            spare = _find(contexts, spares, context) - cuts[np.minimum(n, 3)] + cut
            p = np.where(total > 0, (n - own - cut + spare * p) / np.maximum(total, 1), p)
        return np.log(p)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], values.dtype.type(0))


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts n-grams by their part of the model, and where each part begins and ends in it."""
    context = _last(keys >> BITS, LOWEST - 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    part = ((context >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _different(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of some texts, sorted, and their counts."""
    keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *map(grams, texts)]), return_counts=True)
    return keys, counts


def _values(table: pa.Table, name: str) -> list:
    """A column as a list. A group that one side lacks comes as a table without columns."""
    return table[name].to_pylist() if name in table.column_names else []


def _summed(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The n-grams of one part with their counts over all blocks, and each block's own n-grams."""
    own = [np.cumsum(_unpack(x, np.int64)) for x in _values(requests, "grams")]
    counts = [_unpack(x, np.uint32) for x in _values(requests, "counts")]
    keys, which = np.unique(np.concatenate([np.empty(0, np.int64), *own]), return_inverse=True)
    total = np.bincount(which, np.concatenate([np.empty(0, np.uint32), *counts]), len(keys)).astype(np.int64)
    return keys[total > 0], total[total > 0], own


def measure_texts(
    docs: DataFrame, text_col: str, text_hash: Column, place: Column, measures: Callable[[str | None], tuple], names: list[str]
) -> DataFrame:
    """Add each text's log perplexity and other measures (long) to the rows of a table, in place of the text.

    The model is counted over all texts with different ``text_hash``, each once. ``place`` is a long that deals the rows to blocks.
    The texts are shuffled once.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = max(2 * tasks, size // BLOCK)
    parts = max(tasks, blocks // 8)
    texts = docs.select("*", text_hash.alias("text_hash"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    # A cogroup loses columns that both sides inherit, so this one gets a name of its own.
    homes = texts.groupBy("text_hash").agg(F.min("block").alias("block")).select(F.col("text_hash").alias("home"), "block")

    def count(rows: pa.Table, homes: pa.Table) -> pa.Table:
        own, hashes, block = _values(rows, text_col), _values(rows, "text_hash"), _values(rows, "block")[:1]
        counted = set(_values(homes, "home"))
        first = {h: text for h, text in zip(hashes, own, strict=True) if h in counted}
        keys, counts = _different(list(first.values()))
        if len(first) < len(own):  # copies are not counted, but need the probabilities too
            every, _ = _different(own)
            keys, counts = every, _find(keys, counts, every)
        order, ends = _by_part(keys, parts)
        keys, counts = keys[order], counts[order].astype(np.uint32)
        out = [(p, *block, _pack(np.diff(keys[a:b], prepend=0)), _pack(counts[a:b])) for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return _table(out, {"part": pa.int32(), "block": pa.int32(), "grams": pa.binary(), "counts": pa.binary()})

    def count_rare(requests: pa.Table) -> pa.Table:
        keys, counts, _ = _summed(requests)
        return _table([tuple(rare(keys, counts).ravel().tolist())], {name: pa.int64() for name in few})

    def estimate(requests: pa.Table, found: pa.Table) -> pa.Table:
        keys, counts, own = _summed(requests)
        model = NgramModel(keys, counts, np.array([found[name][0].as_py() for name in few]).reshape(-1, 4))
        known = model.log_probability(keys, again=True).astype(np.float16)
        out = [
            (block, part, _pack(_find(keys, known, x)))
            for block, part, x in zip(_values(requests, "block"), _values(requests, "part"), own, strict=True)
        ]
        return _table(out, {"block": pa.int32(), "part": pa.int32(), "known": pa.binary()})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = _values(rows, text_col)
        keys, _ = _different(own)
        order, _ = _by_part(keys, parts)
        known = np.empty(len(keys), np.float32)
        if len(keys):
            known[order] = np.concatenate([_unpack(x, np.float16) for x in answers.sort_by("part")["known"].to_pylist()])
        out = []
        for text in own:
            packed = grams(text)
            mean = -known[np.searchsorted(keys, packed)].mean(dtype=np.float64) if len(packed) else 0.0
            out.append((*measures(text), float(mean)))
        new = _table(out, {**{name: pa.int64() for name in names}, "log_perplexity": pa.float64()})
        kept = rows.drop_columns([text_col, "block"])
        return pa.table([*kept.columns, *new.columns], names=[*kept.column_names, *new.column_names])

    few = [f"n{order}_{times}" for order in range(LOWEST, ORDER + 1) for times in range(1, 5)]
    requests = (
        texts.groupBy("block").cogroup(homes.groupBy("block")).applyInArrow(count, "part int, block int, grams binary, counts binary")
    )
    found = requests.groupBy("part").applyInArrow(count_rare, ", ".join(f"{name} long" for name in few))
    found = found.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in few])
    each = spark.range(parts).select(F.col("id").cast("int").alias("part")).crossJoin(F.broadcast(found))
    answers = requests.groupBy("part").cogroup(each.groupBy("part")).applyInArrow(estimate, "block int, part int, known binary")
    fields = [x for x in texts.schema if x.name not in (text_col, "block")]
    fields += [T.StructField(name, T.LongType()) for name in names] + [T.StructField("log_perplexity", T.DoubleType())]
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, T.StructType(fields))


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.table([pa.array(x, t) for x, t in zip(columns, types.values(), strict=True)], names=list(types))

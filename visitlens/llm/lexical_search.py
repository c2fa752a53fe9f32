"""Ranked search for the documents that share the most telling terms with given items.

Documents are read once for each block of items. A task keeps a bitmap per term of its documents; for each item, the bitmaps of its
terms group these documents by which terms they hold. No document of a group can score more than the group's terms allow,
so groups are scored from the most promising one on, until no other can reach the best documents so far.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.common import stored

#: A term is a run of ASCII letters, digits and anything outside ASCII. Bytes outside terms become blanks, A-Z lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or re.match(rb"[0-9a-z]", bytes([b])) else 32 for b in range(256))
#: Different terms of a block of items (more only for a single item), and terms of documents that are searched together.
TERMS, TOGETHER = 20_000, 1 << 21
#: Stands for a null id, so that it comes last.
NO_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def search(
    docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """Rank the documents for each item and return the first ``most`` with a score above 0.

    With N documents that have terms, df of them holding a term, tf its occurrences in a document and n that document's terms, a term weighs
    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and adds its weight times 10^9 * tf div (1000 * tf + 12 * m), where m is 75 plus 25 times n over its
    mean, rounded down. Repeated terms of an item add again. Returns the item's id, ``rank`` (from 1), the document's id and ``score``; equal scores go by
    ascending id, null last. Null texts have no terms. Each row of ``items`` is ranked by itself and each row of ``docs`` is a document, also where
    they repeat an id. Ids of documents are longs. Other columns are ignored.
    """
    found = None
    for block in _blocks(items.select(F.col(item_col).alias("id"), F.col(query_col).cast("string").alias("text"))):
        part = _search_block(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")), [c for _, c in block], most)
        ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], items.select(F.lit(0).alias("item"), item_col).schema)
        part = part.join(ids, "item").select(item_col, "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")
        found = part if found is None else found.union(part)
    if found is None:
        return items.select(item_col, F.lit(0).alias("rank"), F.lit(None).cast("long").alias(id_col), F.lit(None).cast("long").alias("score")).limit(0)
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items with the counts of their terms, as many at a time as have ``TERMS`` different ones. They pass the driver block by block."""
    block, known = [], set()
    for row in items.toLocalIterator():
        own = Counter(terms(row["text"]))
        if block and len(known | {*own}) > TERMS:
            yield block
            block, known = [], set()
        block.append((row["id"], own))
        known |= {*own}
    if block:
        yield block


def _search_block(docs: DataFrame, items: list[Counter], most: int) -> DataFrame:
    spark = docs.sparkSession
    number = {t: i for i, t in enumerate(sorted({t for own in items for t in own}))}
    sent = spark.sparkContext.broadcast(number)
    held = stored(docs.mapInArrow(lambda batches: _count_terms(batches, sent.value), "id long, n long, terms array<int>, times array<long>"))
    total = held.agg(F.count("*").alias("n"), F.sum("n").alias("terms")).first()
    weight = np.zeros(len(number), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one row per term of the block
        weight[row["term"]] = floor(1000 * log((2 * total["n"] + 2) / (2 * row["count"] + 1)))
    asked = []
    for own in items:
        at = np.array([number[t] for t in own], np.int64)
        times = np.array([*own.values()], np.int64) * weight[at]
        asked.append((at[times > 0], times[times > 0]))
    plan = spark.sparkContext.broadcast((asked, len(number), total["n"], total["terms"] or 1))
    best = held.mapInArrow(lambda batches: _best(batches, *plan.value, most), "item int, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _count_terms(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document with terms: how many it has, and how often it holds each term of ``number``."""
    for batch in batches:
        rows = []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            if own := terms(text.as_py()):
                counts = Counter(own)
                mine = sorted((number[t], counts[t]) for t in counts.keys() & number.keys())
                rows.append((NO_ID if key is None else key, len(own), [t for t, _ in mine], [c for _, c in mine]))
        columns = [*zip(*rows, strict=True)] or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "n", "terms", "times"])


def _best(batches: Iterator[pa.RecordBatch], asked: list[tuple], width: int, total: int, all_terms: int, most: int) -> Iterator[pa.RecordBatch]:
    """The first ``most`` documents of a task for each item."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
    for batch in batches:
        sizes = np.cumsum(np.diff(batch.column("terms").offsets.to_numpy()))
        cuts = [0, *np.searchsorted(sizes, np.arange(TOGETHER, sizes[-1], TOGETHER)).tolist(), len(sizes)] if len(sizes) else []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if begin < end:
                docs = Documents(batch.slice(begin, end - begin), width, total, all_terms)
                best = [docs.search(*item, *own, most) for item, own in zip(asked, best, strict=True)]
    for i, (ids, scores) in enumerate(best):
        yield pa.RecordBatch.from_pydict({"item": pa.array([i] * len(ids), pa.int32()), "id": ids, "score": scores})


class Documents:
    """Some documents with a bitmap and the gains of each term: what one occurrence in an item adds for a weight of one."""

    def __init__(self, batch: pa.RecordBatch, width: int, total: int, all_terms: int) -> None:
        self.ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
        held = np.diff(batch.column("terms").offsets.to_numpy())
        terms, times = batch.column("terms").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
        length = 75 + np.array([25 * x * total // all_terms for x in n.tolist()], np.int64)
        at = np.repeat(np.arange(len(n)), held)
        gains = 1_000_000_000 * times // (1000 * times + 12 * length[at])
        order = np.argsort(terms, kind="stable")
        self.docs, self.gains = at[order], gains[order]
        self.begin = np.searchsorted(terms[order], np.arange(width + 1))
        self.bitmaps: dict[int, np.ndarray] = {}

    def bitmap(self, term: int) -> np.ndarray:
        if term not in self.bitmaps:
            bits = np.zeros(len(self.ids), bool)
            bits[self.docs[self.begin[term] : self.begin[term + 1]]] = True
            self.bitmaps[term] = np.packbits(bits)
        return self.bitmaps[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge an item's best documents so far with those found here."""
        here = self.begin[terms] < self.begin[terms + 1]
        terms, weights = terms[here], weights[here]
        if not len(terms):
            return ids, scores
        greatest = weights * np.array([self.gains[self.begin[t] : self.begin[t + 1]].max() for t in terms.tolist()])
        group, limits = self._groups(terms, greatest)
        order = np.argsort(-limits[group], kind="stable")  # documents by falling limit of their group
        limits = limits[group][order]
        at, step = 0, 4 * most
        while at < len(order) and limits[at] > 0 and (len(scores) < most or limits[at] >= scores[-1]):
            end = int(np.searchsorted(-limits, -limits[min(at + step, len(order)) - 1], side="right"))  # whole groups only
            some = np.sort(order[at:end])
            ids, scores = np.append(ids, self.ids[some]), np.append(scores, self._scores(terms, weights, some))
            first = np.lexsort((ids, -scores))[:most]
            ids, scores, at, step = ids[first], scores[first], end, 2 * step
        return ids, scores

    def _groups(self, terms: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document, by the set of terms it holds, and what each group can score at most."""
        group, limits = np.zeros(len(self.ids), np.int64), np.zeros(1)
        for i in range(0, len(terms), 32):
            some = terms[i : i + 32].tolist()
            bits = np.unpackbits(np.stack([self.bitmap(t) for t in some]), axis=1, count=len(self.ids))
            masks = np.packbits(bits, axis=0, bitorder="little")
            word = sum(row.astype(np.int64) << (8 * k) for k, row in enumerate(masks))
            words, word = np.unique(word, return_inverse=True)
            held = (words[:, None] >> np.arange(len(some))) & 1
            pairs, group = np.unique(group * len(words) + word, return_inverse=True)
            limits = limits[pairs // len(words)] + (held.astype(float) @ greatest[i : i + 32])[pairs % len(words)]
        return group, limits

    def _scores(self, terms: np.ndarray, weights: np.ndarray, some: np.ndarray) -> np.ndarray:
        """Exact scores of documents in ascending order."""
        scores = np.zeros(len(some), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            docs, gains = self.docs[self.begin[term] : self.begin[term + 1]], self.gains[self.begin[term] : self.begin[term + 1]]
            at = np.minimum(np.searchsorted(docs, some), len(docs) - 1)
            scores += np.where(docs[at] == some, weight * gains[at], 0)
        return scores

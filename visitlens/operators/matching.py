"""Scalable fuzzy name matching: every name is held against every canonical name, block by block.

The similarity is ``ratio = 200 * LCS / (len a + len b)``. Names are alike by nature ("... National
Park"), so an index on shared pieces leads to long lists of pairs that have to be moved and sorted. Here
only names move: both sides are dealt to blocks of bounded size, and each task compares one block of names
with one block of canonical names in memory. What a task holds doesn't grow with the tables; the number of
tasks does.

Within a task few pairs get an exact LCS. The characters that two names share in any order bound it from
above, so a pair whose bound misses the threshold, or the best score found so far, is ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.similarity import Texts, ratio

#: Names and canonical names that a task compares.
BLOCK, CANON_BLOCK = 1_000, 8_000
#: Canonical names with the highest bounds, which are scored first in the search for the best.
LIKELY = 32


def _bounded(text: str, canon: Texts, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the canonical names that may reach the threshold, and the highest score that each can have."""
    needed = len(text) - prefix_budget(len(text), threshold) + 1
    first = canon.at_least(needed)
    most = ratio(canon.common(text, first), canon.lengths[:first] + len(text))
    places = np.flatnonzero(most >= threshold - 1e-9)
    return places, most[places]


def _scores(text: str, canon: Texts, places: np.ndarray) -> np.ndarray:
    return ratio(canon.lcs(text, places), canon.lengths[places] + len(text))


def _reaching(text: str, canon: Texts, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Canonical names at or above the threshold, with their scores."""
    places, _ = _bounded(text, canon, threshold)
    scores = _scores(text, canon, places)
    return places[scores >= threshold], scores[scores >= threshold]


def _best(text: str, canon: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The canonical names that share the highest score; none if all score 0."""
    places, most = _bounded(text, canon, 0.0)
    if len(places) > LIKELY:
        likely = np.sort(np.argpartition(-most, LIKELY)[:LIKELY])
        places = places[most >= _scores(text, canon, places[likely]).max() - 1e-9]
    scores = _scores(text, canon, places)
    top = max(scores.max(initial=0.0), 1e-9)
    return places[scores >= top], scores[scores >= top]


class _Index:
    """Both sides of a comparison, without repeats."""

    def __init__(self, left: DataFrame, right: DataFrame):
        self.left = left.select("key", "text").dropDuplicates(["key"])
        self.right = right.select("code", "name", "text").dropDuplicates(["code", "name"])

    def _compare(self, find: Callable[[str, Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """What ``find`` gives for each name and each block of canonical names: key, code, name, score."""
        left, right = self.left.dropna(), self.right.dropna()
        rows, columns = (max(1, math.ceil(side.count() / size)) for side, size in ((left, BLOCK), (right, CANON_BLOCK)))
        row, column = F.pmod(F.xxhash64("key"), F.lit(rows)), F.pmod(F.xxhash64("code", "name"), F.lit(columns))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = left.select("*", row.alias("row"), every(columns).alias("column"))
        right = right.select("*", column.alias("column"), every(rows).alias("row"))
        block = (F.col("row") * columns + F.col("column")).cast("long").alias("block")
        left, right = (side.select(*kept, block).repartition(rows * columns, "block") for side, kept in ((left, ("key", "text")), (right, ("code", "name", "text"))))

        def compare(names: pd.DataFrame, units: pd.DataFrame) -> pd.DataFrame:
            canon = Texts(units["text"])
            found = [find(text, canon) for text in names["text"]]
            of = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
            places = canon.order[np.concatenate([np.zeros(0, np.int64), *(places for places, _ in found)])]
            scores = np.concatenate([np.zeros(0), *(scores for _, scores in found)])
            return pd.DataFrame(
                {"key": names["key"].to_numpy()[of], "code": units["code"].to_numpy()[places], "name": units["name"].to_numpy()[places], "score": scores}
            )

        return left.groupBy("block").cogroup(right.groupBy("block")).applyInPandas(compare, "key string, code string, name string, score double")

    def candidates(self, threshold: float) -> DataFrame:
        """Pairs that may reach the threshold and have to be scored; ``score`` is the most that they can have."""
        return self._compare(lambda text, canon: _bounded(text, canon, threshold))

    def pairs(self, threshold: float) -> DataFrame:
        return self._compare(lambda text, canon: _reaching(text, canon, threshold))

    def best(self) -> DataFrame:
        """The best pair of each name that shares a character with any canonical name."""
        order = F.struct((-F.col("score")).alias("s"), F.col("code"), F.col("name"))
        best = self._compare(_best).groupBy("key").agg(F.min_by(F.struct("code", "name", "score"), order).alias("b"))
        return best.select("key", "b")


def similar_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """All (key, code, name) pairs whose ratio of ``text`` columns reaches ``threshold``.

    ``left`` has columns key, text; ``right`` has code, name, text. Output: key, code, name, score.
    """
    return _Index(left, right).pairs(threshold)


def best_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Best canonical (code, name, score) per left key; ties go to the smaller code, then name.

    A name that shares no character with any canonical name scores 0 against all, so it gets the smallest code.
    """
    index = _Index(left, right)
    smallest = index.right.select(F.min(F.struct("code", "name", F.lit(0.0).alias("score")))).scalar()
    found = index.left.select("key").join(index.best(), "key", "left").withColumn("b", F.coalesce("b", smallest))
    return found.select("key", "b.code", "b.name", F.coalesce("b.score", F.lit(0.0)).alias("score"))


def prefix_budget(length: int, threshold: float) -> int:
    """Characters that a name can spare, and one more, if it is to reach the threshold with its shortest possible partner."""
    if threshold <= 0:
        return length + 1
    partner_min = math.ceil(length * threshold / (200.0 - threshold) - 1e-9)
    overlap = math.ceil(threshold / 200.0 * (length + partner_min) - 1e-9)
    return max(length - overlap + 1, 1)

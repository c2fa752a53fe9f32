"""Removal of long word sequences that an earlier document already holds.

Every window of 50 words is an edge of a de Bruijn graph of the corpus. Almost all of them
lie on paths without a branch, so they are compacted first: places chosen by a hash of the next words
cut each document into paths, the same in every document that holds them. A path found in an earlier document is
settled as a whole by a join, and is left out of all later steps. Only windows near a branch, where rare
word sequences recur in other paths, are compared one by one. Word sequences are compared by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import numbered, stored
from visitlens.llm.windows import Words, covered
from visitlens.session import WHOLE_TEXTS, prepare

#: Words whose hash decides whether a path starts, and words per path on average.
NODE, STRIDE = 8, 64
#: Words of a seed. Each window is known by the seed with the lowest hash among those it holds.
SEED = 14
#: Windows that leave a Python process together.
PER_BATCH = 20_000


def remove_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each word covered by a window of ``size`` words that a document with a smaller id also holds.

    All windows are judged on the input. Words are separated by ASCII white space and otherwise compared as they are.
    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined
    by blanks, in UTF-8) and ``kept_text``, which is null where nothing was removed. A null text has no words; a text of fewer
    words than a window loses none. Repeats inside one document stay. Ids are longs. Rows that share one count as equally early: they never
    remove each other's words, and each is cut by its own text. A row without an id loses nothing and takes nothing from others. Other columns are ignored.
    """

    def paths(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_paths(Words(x), size) for x in texts], columns=["n", "sha", "paths"])

    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: zstandard.compress((x or "").encode()))

    prepare(docs.sparkSession, WHOLE_TEXTS)
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    kind = "n long, sha string, paths array<struct<begin: int, end: int, digest: binary, seeds: array<long>, starts: array<int>>>"
    found = stored(texts.select("row", "id", F.pandas_udf(paths, kind)("text").alias("d")).select("row", "id", "d.*"))
    edges = found.select("row", "id", F.inline("paths"))
    edges = edges.join(_repeated(edges, "digest"), "digest", "left")
    edges = edges.withColumn("known", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array("end"))
    runs = F.arrays_zip(F.col("seeds").alias("seed"), F.col("starts").alias("begin"), ends.alias("end"))
    seeds = edges.filter("NOT known").select("row", "id", F.inline(runs))
    near = seeds.join(_repeated(seeds, "seed"), "seed").select("row", "begin", "end", F.lit(False).alias("known"))
    regions = edges.filter("known").select("row", "begin", "end", "known").union(near)
    regions = regions.groupBy("row").agg(F.collect_list(F.struct("begin", "end", "known")).alias("regions"))
    work = stored(texts.select("row", "id", F.pandas_udf(packed, "binary")("text").alias("text")).join(regions, "row"))
    return _cut(found, work, size).withColumnRenamed("id", id_col)


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Keys found in several documents, with the first one; stored, so that Spark can split a join on a frequent key."""
    ends = rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return stored(ends.filter("first < last").drop("last"))


def _paths(words: Words, size: int) -> tuple[int, str, list[tuple]]:
    """Number of words, checksum, and the paths of a text.

    A path is a range of window starts with the digest of all words that these windows cover. Within it, each run of
    windows with the same seed has the seed and its first start.
    """
    n, total, checksum = len(words) - size + 1, len(words), sha256(words.data).hexdigest()
    if n < 1:
        return total, checksum, []
    nodes = np.flatnonzero(words.hashes(NODE)[1:n] % np.uint64(STRIDE) == 0) + 1
    edges = np.concatenate([[0], nodes, [n]])
    seed = min(SEED, size)
    lowest = np.lib.stride_tricks.sliding_window_view(words.hashes(seed), size - seed + 1).min(axis=1).view(np.int64)
    runs = np.union1d(edges[:-1], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1)
    cuts = np.searchsorted(runs, edges).tolist()
    seeds, starts, edges = lowest[runs].tolist(), runs.tolist(), edges.tolist()
    parts = zip(edges, edges[1:], cuts, cuts[1:], strict=False)
    return total, checksum, [(a, b, words.digest(a, b + size - 1), seeds[i:j], starts[i:j]) for a, b, i, j in parts]


def _cut(found: DataFrame, work: DataFrame, size: int) -> DataFrame:
    """Compare the windows still open one by one, and drop the covered words. Texts travel compressed."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, key, text, own = (column[i].as_py() for column in batch.columns)
                words = Words(zstandard.decompress(text).decode())
                starts = sorted({i for r in own if not r["known"] for i in range(r["begin"], r["end"])})
                for at in range(0, len(starts), PER_BATCH):
                    some = starts[at : at + PER_BATCH]
                    digests = pa.array([words.digest(i, i + size) for i in some], pa.binary())
                    columns = [pa.array([row] * len(some), pa.int64()), pa.array([key] * len(some), pa.int64()), pa.array(some, pa.int32()), digests]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "id", "start", "digest"])

    def drop(texts: pd.Series, regions: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, more in zip(texts, regions, starts, strict=True):
            words = Words(zstandard.decompress(text).decode())
            known = [np.arange(r["begin"], r["end"]) for r in own if r["known"]]
            gone = covered(np.concatenate([*known, [] if more is None else more]).astype(np.int64), size, len(words))
            kept = b" ".join([w for w, x in zip(words.parts, gone.tolist(), strict=True) if not x])
            rows.append((int(gone.sum()), sha256(kept).hexdigest(), kept.decode()))
        return pd.DataFrame(rows, columns=["n", "sha", "kept"])

    some = work.filter(F.exists("regions", lambda r: ~r["known"])).select("row", "id", "text", "regions")
    opened = some.mapInArrow(windows, "row long, id long, start int, digest binary")
    later = opened.join(_repeated(opened, "digest"), "digest").filter("id > first")
    starts = later.groupBy("row").agg(F.collect_set("start").alias("starts"))
    cut = F.pandas_udf(drop, "n long, sha string, kept string")("text", "regions", "starts")
    changed = work.join(starts, "row", "left").select("row", cut.alias("c")).filter("c.n > 0")
    return found.select("row", "id", "n", "sha").join(changed, "row", "left").select(
        "id",
        F.col("n").alias("n_words"),
        F.coalesce("c.n", F.lit(0)).alias("n_removed"),
        F.coalesce("c.sha", "sha").alias("kept_sha256"),
        F.col("c.kept").alias("kept_text"),
    )

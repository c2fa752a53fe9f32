"""Removal of lines that many documents repeat: menus, notices, licence lines.

Hashes of lines are kept in sorted runs on several levels. Each new batch of documents is merged against the runs: only hashes
that no run holds become a run of their own, so every hash is in one run. When a level is full, its runs are
compacted into one of the next level, which keeps the number of runs to merge small.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from visitlens.llm.common import stored
from visitlens.session import run_dir

BLANKS = b" \t\n\v\f\r"
#: Hashes of lines that leave a Python process together.
PER_BATCH = 50_000


class LineRuns:
    """Sorted runs of line hashes with how many documents of their batch hold a line, and the last of them.

    Batches come by falling document id. A run is a table bucketed and sorted by hash, in the shared folder: merging a batch
    with it moves the batch only. ``close`` takes the runs out of the session's catalog.
    """

    def __init__(self, spark: SparkSession, per_level: int = 3) -> None:
        self.spark, self.per_level = spark, per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.again: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Merge a batch (``line``, ``id``; one row per document and line) with all runs, and add what they don't hold."""
        own = stored(lines.groupBy("line").agg(F.count("*").alias("holders"), F.max("id").alias("last")))
        fresh = own
        for run in self.runs():
            fresh = fresh.join(run, "line", "left_anti")
        self.levels[0].append(self._write(fresh))
        if len(self.runs()) > 1:
            self.again.append(stored(own.join(self.spark.table(self.levels[0][-1]), "line", "left_anti").select("line", "holders")))
        self._compact()

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def held_by(self, least: int) -> DataFrame:
        """Lines that ``least`` documents or more hold, with the ``last`` of these."""
        more = None
        for part in self.again:
            more = part if more is None else more.union(part)
        if more is not None:
            more = stored(more.groupBy("line").agg(F.sum("holders").alias("more")))
        found = None
        for run in self.runs():
            run = run.withColumn("more", F.lit(0)) if more is None else run.join(more, "line", "left")
            run = run.filter(F.col("holders") + F.coalesce("more", F.lit(0)) >= least).select("line", "last")
            found = run if found is None else found.union(run)
        return stored(found)

    def close(self) -> None:
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = rows.repartition(self.buckets, "line")
        dealt.write.bucketBy(self.buckets, "line").sortBy("line").option("path", run_dir(self.spark, "lines")).saveAsTable(name)
        return name

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) < self.per_level:
                return
            merged = self.spark.table(level[0])
            for name in level[1:]:
                merged = merged.union(self.spark.table(name))
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._write(merged))
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")
            level.clear()


def drop_repeated_lines(
    docs: DataFrame, shortest: int = 20, least: int = 3, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop lines that ``least`` documents or more hold, except in the document with the largest id among them.

    Lines end at line feeds. They are compared without ASCII white space at their ends and in lower case (A-Z), by 128-bit
    hashes; shorter ones than ``shortest`` characters always stay. Documents are merged into the runs in ``batches`` of
    equal size, by falling id. Returns one row per input row: the id, ``n_lines``, ``n_dropped``, ``kept_sha256`` (of the other
    lines, joined by line feeds, in UTF-8) and ``kept_text``.

    A null or empty text is one empty line. Ids are numbers. Rows that repeat an id count as documents of their own, and all
    rows with the largest id keep the line; a null id is smaller than all others. Other columns are ignored.
    """
    spark = docs.sparkSession
    # A row is known by its content: equal rows lose the same lines.
    row = [F.xxhash64("id", "text").alias("row"), F.xxhash64(F.lit(1), "id", "text").alias("row2")]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.select("id", *row, "text")
    lines = stored(texts.mapInArrow(_hasher(shortest), "id long, row long, row2 long, at int, opens boolean, line binary"))

    cuts = sorted({*texts.approxQuantile("id", [i / batches for i in range(1, batches)], 0.01)}, reverse=True) if batches > 1 else []
    runs = LineRuns(spark)
    for high, low in zip([None, *cuts], [*cuts, None], strict=True):
        inside = F.lit(True) if high is None else F.col("id").isNull() | (F.col("id") <= high)
        inside = inside if low is None else inside & (F.col("id") > low)
        runs.add(lines.filter(inside & F.col("opens")).select("line", "id"))
    repeated = runs.held_by(least)
    runs.close()

    earlier = F.col("last").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("last")))
    gone = lines.select("id", "row", "row2", "at", "line").join(repeated, "line").filter(earlier)
    gone = gone.groupBy("row", "row2").agg(F.collect_set("at").alias("gone"))
    kept = F.pandas_udf(_without, "n_lines long, n_dropped long, kept_sha256 string, kept_text string")("text", "gone")
    return texts.join(gone, ["row", "row2"], "left").select(F.col("id").alias(id_col), kept.alias("k")).select(id_col, "k.*")


def _hasher(shortest: int):
    """One row per line of at least ``shortest`` characters: its place, whether it's the document's first such line, its hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, bool, bytes]] = []
            for i, text in enumerate(batch.column("text")):
                seen = set()
                for at, line in enumerate(text.as_py().encode().split(b"\n")):
                    line = line.strip(BLANKS).lower()  # bytes: only A-Z change
                    if len(line) < shortest or len(line) < 4 * shortest and len(line.decode()) < shortest:
                        continue
                    digest = xxh3_128_digest(line)
                    found.append((i, at, digest not in seen, digest))
                    seen.add(digest)
                    if len(found) == PER_BATCH:
                        yield table(batch, found)
                        found = []
            if found:
                yield table(batch, found)

    def table(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        i, at, opens, line = zip(*found, strict=True)
        own = [batch.column(c).take(pa.array(i)) for c in ("id", "row", "row2")]
        return pa.RecordBatch.from_arrays([*own, pa.array(at, pa.int32()), pa.array(opens), pa.array(line, pa.binary())], ["id", "row", "row2", "at", "opens", "line"])

    return hashed


def _without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    rows = []
    for text, places in zip(texts, gone, strict=True):
        count = text.count("\n") + 1
        if places is not None:
            stay = np.ones(count, bool)
            stay[places] = False
            text = "\n".join([line for line, x in zip(text.split("\n"), stay.tolist(), strict=True) if x])
        rows.append((count, 0 if places is None else len(places), sha256(text.encode()).hexdigest(), text))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_sha256", "kept_text"])

"""Whitening of embeddings: principal components scaled to variance one, fitted on distinct vectors.

Equal vectors are grouped first. The fit and the projection then handle each distinct vector once, however often it
occurs, and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import durable, stored


def whiten(
    rows: DataFrame, components: int = 4, scale: int = 256, by_count: bool = False, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Project every vector on the ``components`` directions of greatest variance, each scaled to variance one.

    Entries are first rounded down to multiples of 1 / ``scale``, as integers x. Each distinct x weighs one in the fit, or as
    many as rows have it (``by_count``). Returns one row per input row and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (weight of the fit), ``deviation`` (sum over dimensions of (n * x - sum of all x) squared, exact; null
    beyond a long), ``whitened``, ``explained`` (share of all variance) and ``identity_error`` (how far the whitened
    vectors' covariance strays from the identity).

    Rows whose vector is null or holds null, NaN or an infinity are left out. Shorter vectors are filled with zeros to the length of
    the longest. A direction without variance has null in ``whitened``. Repeated ids are fine; other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = vector.isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    named = rows.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), vector.alias("c"))
    width = named.agg(F.max(F.size("c"))).first()[0] or 0
    whole = F.transform("c", lambda c: F.floor(c * scale))
    filled = named.select("id", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("c"))).alias("x"))
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    # Stored, so that Spark can split the join below on a vector that very many rows share.
    vectors = stored(filled.groupBy("x").agg(weight.alias("weight")))

    n, sums = _sums(vectors, width)
    mean = np.array([float(s) / n if n else 0.0 for s in sums])
    spread = _covariance(vectors, mean) / max(n, 1)
    values, directions = np.linalg.eigh(spread)
    first = np.argsort(-values, kind="stable")[: min(components, width)]
    values, directions = np.maximum(values[first], 0.0), directions[:, first]
    total = float(np.trace(spread))
    flat = values <= total * width * np.finfo(float).eps

    each = stored(vectors.mapInArrow(_projection(n, sums, mean, values, directions, flat), "x array<long>, weight long, deviation long, whitened array<double>"))
    explained = F.array(*[F.lit(float(v) / total if total else 0.0) for v in values]).cast("array<double>")
    return (
        filled.join(each, "x")
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias(id_col),
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("at")].alias("explained"),
            F.lit(_identity_error(each, np.flatnonzero(~flat).tolist())).cast("double").alias("identity_error"),
        )
    )


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """Total weight and exact weighted sum of each dimension. High and low halves are summed apart, so that none overflows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, weight = _matrix(batch, width), batch.column("weight").to_numpy()
            high, low = weight @ (x >> 32), weight @ (x & 0xFFFFFFFF)
            yield pa.RecordBatch.from_pydict({"at": np.arange(width), "high": high, "low": low})

    total = vectors.agg(F.sum("weight")).first()[0] or 0
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    found = vectors.mapInArrow(add, "at long, high long, low long").groupBy("at").agg(*exact).collect()  # one row per dimension
    sums = {r["at"]: (int(r["high"]) << 32) + int(r["low"]) for r in found}
    return total, [sums.get(i, 0) for i in range(width)]


def _covariance(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Weighted sum of the outer products of centred vectors: one matrix per task, summed in two steps."""
    width = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            centred = _matrix(batch, width) - mean
            yield (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (np.frombuffer(m).reshape(width, width) for m in batch.column("part").to_pylist())

    def summed(matrices: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for matrix in matrices(batches):
                total += matrix
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        return run

    parts = durable(vectors.mapInArrow(summed(multiply), "part binary"))
    few = isqrt(parts.count()) + 1
    totals = parts.repartition(few).mapInArrow(summed(add), "part binary").toLocalIterator()
    return sum((np.frombuffer(r["part"]).reshape(width, width) for r in totals), np.zeros((width, width)))


def _projection(n: int, sums: list[int], mean: np.ndarray, values: np.ndarray, directions: np.ndarray, flat: np.ndarray) -> Callable:
    width = len(mean)
    scaled = directions / np.sqrt(np.where(flat, 1.0, values))
    wrap = lambda i: np.uint64(i % (1 << 64))
    wrapped = np.array([wrap(s) for s in sums], np.uint64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            # Integers modulo 2 ** 64 are exact wherever the true value fits.
            far = x.astype(np.uint64) * wrap(n) - wrapped
            deviation = (far * far).sum(axis=1, dtype=np.uint64).astype(np.int64)
            fits = (((x - mean) * float(n)) ** 2).sum(axis=1) < 2.0**63
            whitened = (x - mean) @ scaled
            entries = pa.array(whitened.ravel(), mask=np.tile(flat, len(x)))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_pydict(
                {
                    "x": batch.column("x"),
                    "weight": batch.column("weight"),
                    "deviation": pa.array(deviation, mask=~fits),
                    "whitened": pa.ListArray.from_arrays(offsets, entries),
                }
            )

    return project


def _identity_error(each: DataFrame, having: list[int]) -> float | None:
    """Largest entry of the whitened vectors' covariance minus the identity, over the directions with variance."""
    if not having:
        return None
    mean = each.agg(F.sum("weight").alias("n"), *[(F.sum(F.col("weight") * F.col("whitened")[i]) / F.sum("weight")).alias(f"m{i}") for i in having]).first()
    off = [
        F.abs(F.sum(F.col("weight") * (F.col("whitened")[i] - mean[f"m{i}"]) * (F.col("whitened")[j] - mean[f"m{j}"])) / mean["n"] - int(i == j))
        for i in having
        for j in having
        if i <= j
    ]
    return max(each.agg(*off).first())

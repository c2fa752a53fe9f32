"""Global ranking without a single-partition window.

``ntile`` over an unpartitioned window moves every row into one task. Here rows are
range-partitioned on the order, numbered locally, and shifted by the row counts of
the preceding partitions; only one count per partition (a table with as many rows as
there are partitions, a proven bound) travels to the driver side of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import shared_dir

_SHIFT = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position of every row under ``order`` (which must be a total order)."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", _SHIFT)
    counts = ranged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    local = F.col("_id") - F.shiftleft(part, _SHIFT)
    out = ranged.join(F.broadcast(offsets), part == F.col("_p"))
    return out.withColumn(name, F.coalesce("_off", F.lit(0)) + local + 1).drop("_id", "_p", "_off")


def ntile(df: DataFrame, n: int, order: Sequence[Column], name: str = "ntile") -> DataFrame:
    """NTILE(n) under ``order``: group sizes differ by at most one, larger groups first."""
    numbered = global_row_number(df, order, "_rn")
    total = df.select(F.count(F.lit(1))).scalar()
    q = F.floor(total / F.lit(n)).cast("bigint")
    rem = (total % F.lit(n)).cast("bigint")
    rn = F.col("_rn")
    big = rem * (q + 1)
    bucket = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((rn - 1 - big) / F.greatest(q, F.lit(1))) + 1
    )
    return numbered.withColumn(name, bucket.cast("int")).drop("_rn")

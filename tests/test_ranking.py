"""Global row numbers and NTILE without one-task windows, checked against Spark windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from visitlens.operators.ranking import global_row_number, ntile


def _data(spark, n: int):
    # Repeated scores (one value holds a third of the rows), nulls and a unique tiebreak key.
    return spark.range(0, n, numPartitions=5).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, F.lit(7.0)).otherwise(F.col("id") * 0.5).alias("v"),
    )


def test_global_row_number_matches_window(spark):
    df = _data(spark, 997)
    order = [F.col("v").desc_nulls_last(), F.col("k")]
    got = {r["k"]: r["row_number"] for r in global_row_number(df, order).collect()}
    want = {r["k"]: r["rn"] for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_ntile_matches_window(spark):
    for n_rows, buckets in ((997, 10), (7, 10), (30, 3), (1, 4)):
        df = _data(spark, n_rows)
        order = [F.col("v").asc_nulls_first(), F.col("k")]
        got = {r["k"]: r["ntile"] for r in ntile(df, buckets, order).collect()}
        want = {r["k"]: r["t"] for r in df.select("k", F.ntile(buckets).over(Window.orderBy(*order)).alias("t")).collect()}
        assert got == want, (n_rows, buckets)

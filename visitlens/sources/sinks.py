"""Writers for published tables: Parquet replacing earlier output, CSV copies with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` replacing earlier output; return the written table.

    With ``partition_by`` (for example year) readers prune partitions; ``sort_by`` clusters
    rows inside each file so that Parquet min/max statistics skip row groups.
    """
    out = df
    if partition_by:
        # Spark splits what would be a large task, so one busy year is written by several.
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV copy of a published table (one file per task, replacing earlier output)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

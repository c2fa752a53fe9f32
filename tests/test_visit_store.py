"""Stored visit facts: which files a delivery touches, and joins that move nothing."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from visitlens.sources.keyed_tables import KeyedTable


def same(a, b) -> bool:
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_tables_with_one_key_join_in_place(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 50).alias("unit_code"), "id", (F.col("id") % 3).cast("int").alias("year"))
    a = KeyedTable(spark, str(tmp_path / "a"), partition_by=["year"]).write(rows)
    b = KeyedTable(spark, str(tmp_path / "b")).write(rows.groupBy("unit_code").count())
    plan = a.hint("merge").join(b, "unit_code")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert "Exchange" not in a.groupBy("unit_code").count()._jdf.queryExecution().executedPlan().toString()
    assert a.join(b, "unit_code").count() == 1000

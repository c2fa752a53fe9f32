"""Publishing, replaced deliveries and figures that must be rounded once."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from samples import data_dir
from visitlens.functions.text import is_rejected_count, parse_count
from visitlens.operators import metrics
from visitlens.plans import queries
from visitlens.sources.sinks import write_table


def test_yearly_change_is_rounded_once(spark):
    years = spark.createDataFrame([("A", 2007, 664486), ("A", 2008, 587738), ("A", 2010, 1)], "unit_code string, year int, annual_visits long")
    rows = {r["year"]: r for r in metrics.yoy_consecutive(years).collect()}
    assert rows[2008]["yoy_pct"] == Decimal("-11.5") and rows[2010]["yoy_pct"] is None and rows[2010]["gap_before"]


def test_type_share_is_rounded_once(spark):
    v = spark.createDataFrame([("a", "A", 2020, 1044999), ("b", "B", 2020, 98955001)], "unit_code string, park_type string, year int, recreation_visits long")
    shares = {r["park_type"]: r["pct_of_system"] for r in metrics.type_share(v).collect()}
    assert shares == {"A": Decimal("1.04"), "B": Decimal("98.96")}


def test_long_counts_are_numbers(spark):
    cells = spark.createDataFrame([("9" * 30,), (" 1,2 ",), ("N/A",), ("",), (None,)], "x string")
    rows = cells.select(is_rejected_count("x"), parse_count("x")).collect()
    assert [r[0] for r in rows] == [False, False, True, True, False] and [r[1] for r in rows] == [None, 12, None, None, None]


def test_replaced_file_gives_new_results(spark, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    before = queries.yearly_visits(spark, str(folder)).agg(F.sum("annual_visits")).first()[0]
    part = spark.read.parquet(f"{data_dir('sf0.001')}/visit_counts.parquet").where("year < 2000").toPandas()
    part.to_parquet(folder / "visit_counts.parquet", coerce_timestamps="us")
    after = queries.yearly_visits(spark, str(folder)).agg(F.sum("annual_visits")).first()[0]
    assert 0 < after < before


def test_a_large_year_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"), F.lit(2020).alias("year"))
        assert write_table(rows, str(tmp_path / "t"), ["year"]).count() == 100_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([*(tmp_path / "t" / "year=2020").glob("*.parquet")]) > 3

"""Profiling and data-quality reports over the raw and clean tables.

Each report is one pass: column profiles are a single aggregate unpivoted with
``inline``; per-key reports are grouped aggregations with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.config import MEASURES, Settings
from visitlens.functions.text import trim_ws
from visitlens.operators.visits import POINT_KEY, repeated_deliveries


def visitation_profile(raw: DataFrame) -> DataFrame:
    """One row about all rows. Exact distinct counts copy each row once per count, so equal combinations are merged first."""
    merged = raw.groupBy("park_name", "unit_code", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return merged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.countDistinct("park_name").alias("distinct_names"),
        F.countDistinct(trim_ws("park_name")).alias("distinct_trimmed_names"),
        F.countDistinct("unit_code").alias("distinct_units"),
        F.min("first_year").alias("min_year"),
        F.max("last_year").alias("max_year"),
        F.countDistinct("source_file").alias("distinct_sources"),
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column of one table (empty strings are not null)."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    rows = F.array(
        *[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("nulls"), F.col("_rows").alias("rows"))
            for c in df.columns
        ]
    )
    return one.select(F.inline(rows))


def missing_attribute_units(raw: DataFrame) -> DataFrame:
    missing = F.col("state").isNull()
    g = raw.groupBy("unit_code").agg(
        F.count(F.when(missing, 1)).alias("rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.min(F.when(missing, F.col("year"))).alias("first_year"),
        F.max(F.when(missing, F.col("year"))).alias("last_year"),
    )
    return g.where(F.col("rows") > 0).select(
        "unit_code", "rows", "first_year", "last_year", (F.col("rows") == F.col("all_rows")).alias("always_missing")
    )


def presence_shift(raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    cut = settings.presence_cut_year
    g = raw.select(trim_ws("park_name").alias("park_name"), "year", "unit_code").groupBy("park_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("unit_code").alias("units"),
    )
    status = F.when(F.col("last_year") < cut, "only_before").when(F.col("first_year") >= cut, "only_after")
    return g.select("park_name", status.alias("status"), "first_year", "last_year", "units").where(F.col("status").isNotNull())


def visit_duplicate_keys(raw: DataFrame) -> DataFrame:
    measures = F.struct(*[F.col(m) for m in MEASURES])
    g = repeated_deliveries(raw).groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*[F.col(c) for c in raw.columns])).alias("distinct_rows"),
        F.min(measures).alias("lo"),
        F.max(measures).alias("hi"),
    )
    return g.select(
        *POINT_KEY, "rows", "distinct_rows", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting")
    )


ODD_CHARACTER = r"(?U)[^0-9,.$#\s-]"


def odd_characters(raw: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("text")) for m in measures])).alias("c")
    ).select("c.column_name", "c.text")
    odd = cells.where(F.col("text").rlike(ODD_CHARACTER)).select(
        "column_name", F.regexp_extract_all("text", F.lit(ODD_CHARACTER), 0).alias("chars")
    )
    per_cell = odd.select(
        "column_name",
        "chars",
        F.explode(F.array_distinct("chars")).alias("ch"),
    ).select("column_name", "ch", F.size(F.filter("chars", lambda x: x == F.col("ch"))).alias("n"))
    return per_cell.groupBy("column_name", "ch").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("cells")
    )


def stage_row_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of named stages; a stage may also come as its count, in a single column ``rows``."""
    out = None
    for name, df in stages:
        counted = df if df.columns == ["rows"] else df.agg(F.count(F.lit(1)).alias("rows"))
        one = counted.select(F.lit(name).alias("stage"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def sample_rows(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Seeded Bernoulli sample that does not depend on partitioning: a hash of key and seed.

    Each row is kept when a 53-bit slice of ``xxhash64(seed, keys)`` falls below the
    fraction, so every row has the same chance, independently of the others, and the
    same seed gives the same rows on the same input however it is split.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def state_fix_audit(fixes: DataFrame, detail: DataFrame, raw: DataFrame) -> DataFrame:
    f = fixes.where(F.col("field") == "state").select("fix_id", F.col("from_value").alias("unit_code"), "to_value")
    months = detail.groupBy("unit_code").agg(
        F.count(F.when(F.col("state_source") == "fix", 1)).alias("filled_months"),
        F.count(F.when(F.col("state_source") == "raw", 1)).alias("raw_months_with_state"),
    )
    seen = raw.select("unit_code").distinct().withColumn("unit_found", F.lit(True))
    j = f.join(months, "unit_code", "left").join(seen, "unit_code", "left")
    return j.select(
        "fix_id",
        "unit_code",
        "to_value",
        F.coalesce("filled_months", F.lit(0)).cast("bigint").alias("filled_months"),
        F.coalesce("raw_months_with_state", F.lit(0)).cast("bigint").alias("raw_months_with_state"),
        F.coalesce("unit_found", F.lit(False)).alias("unit_found"),
    )

"""Economic impact: name resolution of report and export rows, yearly table per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import Settings
from visitlens.functions.text import clean_report_name, trim_ws
from visitlens.operators import matching
from visitlens.operators.fees import name_fixes
from visitlens.operators.reports import FIGURES


def impact_inputs(rows: DataFrame, impact_yearly: DataFrame) -> DataFrame:
    """Report rows and yearly-export rows in one shape: name, year, six figures, origin."""
    from_reports = rows.select(trim_ws("raw_name").alias("name"), "year", *FIGURES, F.lit("report").alias("origin"))
    from_exports = impact_yearly.select(trim_ws("park_name").alias("name"), "year", *FIGURES, F.lit("export").alias("origin"))
    return from_reports.unionByName(from_exports)


def canonical_names(registry: DataFrame) -> DataFrame:
    """Current and former names of every unit: (unit_code, canonical)."""
    current = registry.select("unit_code", trim_ws("unit_name").alias("canonical"))
    former = registry.where(F.col("former_name").isNotNull()).select("unit_code", trim_ws("former_name").alias("canonical"))
    return current.unionByName(former)


def resolve_detail(inputs: DataFrame, registry: DataFrame, fixes: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per distinct name: manual fix, exact, cleaned or fuzzy match, with the automatic result kept.

    Columns: name, clean_name, unit_code, matched_name, score, method, auto_code,
    auto_method, best_code, best_name, best_score.
    """
    names = inputs.select("name").distinct().withColumn("clean_name", clean_report_name("name"))
    canon = (
        canonical_names(registry)
        .groupBy("canonical")
        .agg(F.min("unit_code").alias("code"))
    )
    exact = canon.select(F.col("canonical").alias("name"), F.col("code").alias("exact_code"))
    cleaned = canon.select(F.col("canonical").alias("clean_name"), F.col("code").alias("clean_code"))
    step = names.join(exact, "name", "left").join(cleaned, "clean_name", "left")
    open_names = step.where(F.col("exact_code").isNull() & F.col("clean_code").isNull()).select(
        F.col("name").alias("key"), F.col("clean_name").alias("text")
    )
    right = canonical_names(registry).select(
        F.col("unit_code").alias("code"), F.col("canonical").alias("name"), F.col("canonical").alias("text")
    )
    fuzzy = matching.best_matches(open_names, right).select(
        F.col("key").alias("name"),
        F.col("code").alias("best_code"),
        F.col("name").alias("best_name"),
        F.col("score").alias("best_score"),
    )
    manual = (
        name_fixes(fixes, registry)
        .where(F.col("unit_code").isNotNull())
        .groupBy(F.col("from_value").alias("name"))
        .agg(F.min_by(F.struct("unit_code", "to_value"), "unit_code").alias("m"))
    )
    j = step.join(fuzzy, "name", "left").join(manual, "name", "left")
    accepted = F.col("best_score") >= settings.impact_fuzzy_min
    is_exact = F.col("exact_code").isNotNull()
    is_clean = F.col("clean_code").isNotNull()
    auto_method = F.when(is_exact, "exact").when(is_clean, "cleaned").when(accepted, "fuzzy").otherwise("unmatched")
    auto_code = F.when(is_exact, F.col("exact_code")).when(is_clean, F.col("clean_code")).when(accepted, F.col("best_code"))
    auto_name = F.when(is_exact, F.col("name")).when(is_clean, F.col("clean_name")).when(accepted, F.col("best_name"))
    auto_score = F.when(is_exact | is_clean, F.lit(100.0)).otherwise(F.col("best_score"))
    has_manual = F.col("m").isNotNull()
    return j.select(
        "name",
        "clean_name",
        F.when(has_manual, F.col("m.unit_code")).otherwise(auto_code).alias("unit_code"),
        F.when(has_manual, F.col("m.to_value")).otherwise(auto_name).alias("matched_name"),
        F.when(has_manual, F.lit(100.0)).otherwise(auto_score).alias("score"),
        F.when(has_manual, F.lit("manual")).otherwise(auto_method).alias("method"),
        auto_code.alias("auto_code"),
        auto_method.alias("auto_method"),
        "best_code",
        "best_name",
        "best_score",
    )


def impact_history(inputs: DataFrame, resolved: DataFrame, registry: DataFrame) -> DataFrame:
    """I: one row per (unit_code, year), figures summed over matched rows (nulls as 0)."""
    matched = resolved.where(F.col("method") != "unmatched").select("name", "unit_code")
    rows = inputs.join(matched, "name")
    agg = rows.groupBy("unit_code", "year").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in FIGURES],
        F.count(F.lit(1)).alias("sources"),
    )
    names = registry.select("unit_code", trim_ws("unit_name").alias("park_name"))
    return agg.join(names, "unit_code", "left").select("unit_code", "year", "park_name", *FIGURES, "sources")


def duplicate_keys(impact_yearly: DataFrame) -> DataFrame:
    """(park_name, year) keys of the yearly export that occur more than once."""
    g = impact_yearly.groupBy("park_name", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("recreation_visits").alias("visits_sum")
    )
    return g.where(F.col("rows") > 1)


def state_report(i: DataFrame, units: DataFrame) -> DataFrame:
    """Impact figures per state and year, with the state's share of the year's spending in percent.

    Units without a state share one row per year, so the rows of a year add up to the whole system.
    """
    states = units.groupBy("unit_code").agg(F.max("state").alias("state"))
    sums = i.join(states, "unit_code", "left").groupBy("state", "year").agg(
        F.count_distinct("unit_code").alias("units"), *[F.sum(c).alias(c) for c in FIGURES]
    )
    whole = F.sum("visitor_spending").over(Window.partitionBy("year"))
    return sums.withColumn("spending_share_pct", F.col("visitor_spending") / F.nullif(whole, F.lit(0.0)) * 100)


def spending_per_visit_trend(i: DataFrame, registry: DataFrame, prices: DataFrame, base_year: int = 2024) -> DataFrame:
    """Spending per visit of each unit type and year, also in dollars of the base year.

    A unit counts for the type it has today in all years. The adjusted figure is null where the price index lacks a year.
    """
    types = registry.groupBy("unit_code").agg(F.max("unit_type").alias("unit_type"))
    sums = i.join(types, "unit_code").groupBy("unit_type", "year").agg(
        F.count_distinct("unit_code").alias("units"),
        F.sum("recreation_visits").alias("recreation_visits"),
        F.sum("visitor_spending").alias("visitor_spending"),
    )
    # The price index has one row per year, so that one task can look at all of it.
    base = F.max(F.when(F.col("year") == base_year, F.col("index_value"))).over(Window.partitionBy(F.lit(0)))
    factors = prices.select("year", (base / F.nullif("index_value", F.lit(0.0))).alias("factor"))
    per_visit = F.col("visitor_spending") / F.nullif("recreation_visits", F.lit(0.0))
    return sums.join(factors, "year", "left").select(
        "unit_type",
        "year",
        "units",
        "recreation_visits",
        "visitor_spending",
        per_visit.alias("spending_per_visit"),
        (per_visit * F.col("factor")).alias(f"spending_per_visit_{base_year}_usd"),
    )

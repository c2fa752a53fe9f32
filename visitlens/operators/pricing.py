"""Fee eligibility, candidate selection, revenue projection and sensitivity grids.

Rules are ordered ladders (first match wins) over unit names and types; the name
lists come from the policy table. The revenue model is linear, so every scenario
grid is the candidate visit total (one scalar aggregate) times fee times capture.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.config import (
    CLASS_CANDIDATE,
    CLASS_MEMORIAL,
    CLASS_PARKWAY,
    CLASS_URBAN,
    REASON_MEMORIAL,
    REASON_PARKWAY,
    REASON_URBAN,
    Settings,
)
from visitlens.functions.rules import decimal_mean, first_match, to_decimal
from visitlens.operators.metrics import flag_in_list, in_years


def memorial_name(col: str) -> F.Column:
    c = F.col(col)
    return c.ilike("%mem%") | c.ilike("%memorial%")


def parkway_name(col: str) -> F.Column:
    c = F.col(col)
    return c.ilike("%pkwy%") | c.ilike("%parkway%")


def candidates_basic(metrics: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Free units averaging at least the candidate visit level, before exclusions."""
    return metrics.where(
        (F.col("per_person_fee") == 0) & (F.col("avg_annual_visits") >= settings.candidate_min_visits)
    ).select(
        "unit_code",
        "park_name",
        "park_type",
        "state",
        "region",
        "avg_annual_visits",
        "spending_per_visit",
        F.col("per_person_fee").alias("current_fee"),
    )


def _with_policy_flags(df: DataFrame, policy: DataFrame) -> DataFrame:
    df = flag_in_list(df, "park_name", policy, "urban_exclusion", "is_urban")
    df = flag_in_list(df, "park_name", policy, "case_study", "is_case_study")
    return flag_in_list(df, "park_type", policy, "tier1_type", "is_tier1_type")


def fee_candidates(basic: DataFrame, policy: DataFrame) -> DataFrame:
    """Fee-eligible candidates after memorial, parkway, urban and case-study exclusions."""
    f = _with_policy_flags(basic, policy)
    keep = ~memorial_name("park_name") & ~parkway_name("park_name") & ~F.col("is_urban") & ~F.col("is_case_study")
    return f.where(keep).select(
        "unit_code",
        "park_name",
        "park_type",
        "state",
        "region",
        "avg_annual_visits",
        "spending_per_visit",
        F.col("current_fee").alias("per_person_fee"),
        F.when(F.col("is_tier1_type"), "Tier 1").otherwise("Tier 2").alias("cluster_tier"),
    )


def exclusion_classes(basic: DataFrame, policy: DataFrame) -> DataFrame:
    """Every free high-traffic unit labelled by the first exclusion rule it meets."""
    f = _with_policy_flags(basic, policy)
    label = first_match(
        [
            (memorial_name("park_name"), CLASS_MEMORIAL),
            (parkway_name("park_name"), CLASS_PARKWAY),
            (F.col("is_urban"), CLASS_URBAN),
        ],
        CLASS_CANDIDATE,
    )
    return f.select("unit_code", "park_name", "park_type", "state", "avg_annual_visits", label.alias("classification"))


def tier_by_type(cands: DataFrame) -> DataFrame:
    return cands.groupBy("park_type", "cluster_tier").agg(F.count(F.lit(1)).alias("unit_count"))


def cluster_compare(metrics: DataFrame, cands: DataFrame) -> DataFrame:
    """Candidate, paying and surcharge clusters side by side; always three rows."""
    flagged = metrics.join(cands.select("unit_code").withColumn("is_cand", F.lit(True)), "unit_code", "left")
    clusters = {
        "candidate": F.coalesce(F.col("is_cand"), F.lit(False)),
        "paid": (F.col("per_person_fee") > 0) & (F.col("is_surcharge") == 0),
        "surcharge": F.col("is_surcharge") == 1,
    }
    aggs = []
    for name, cond in clusters.items():
        aggs += [
            F.count(F.when(cond, 1)).alias(f"{name}__n"),
            decimal_mean(F.when(cond, F.col("avg_annual_visits"))).alias(f"{name}__v"),
            F.avg(F.when(cond, F.col("spending_per_visit"))).alias(f"{name}__s"),
            F.avg(F.when(cond, F.col("per_person_fee"))).alias(f"{name}__f"),
        ]
    one = flagged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("cluster"),
                F.col(f"{name}__n").alias("unit_count"),
                to_decimal(F.col(f"{name}__v"), 38, 0).cast("bigint").alias("avg_visits"),
                to_decimal(F.col(f"{name}__s"), 18, 2).alias("avg_spending_per_visit"),
                to_decimal(F.col(f"{name}__f"), 10, 2).alias("avg_fee"),
            )
            for name in clusters
        ]
    )
    return one.select(F.inline(rows))


def case_study_yearly(a: DataFrame, units: DataFrame, policy: DataFrame, settings: Settings = Settings()) -> DataFrame:
    case = units.join(
        policy.where(F.col("list_name") == "case_study").select("value").distinct(),
        F.col("unit_name") == F.col("value"),
        "left_semi",
    ).select("unit_code", F.col("unit_name").alias("park_name"))
    rows = a.where(in_years("year", settings.window)).join(case, "unit_code")
    period = F.when(F.col("year") >= settings.case_study_cut_year, "Post-fee").otherwise("Pre-fee")
    return rows.select("park_name", "year", "annual_visits", period.alias("period"))


def case_study_prepost(yearly: DataFrame, settings: Settings = Settings()) -> DataFrame:
    cut = settings.case_study_cut_year
    lo, hi = settings.window
    label = F.when(F.col("year") < cut, f"Pre-fee ({lo}-{cut - 1})").otherwise(f"Post-fee ({cut}-{hi})")
    return (
        yearly.select(label.alias("period"), "annual_visits")
        .groupBy("period")
        .agg(to_decimal(decimal_mean(F.col("annual_visits")), 18, 2).alias("avg_visits"))
    )


def _revenue(visits: F.Column, fee: float, capture: float) -> F.Column:
    return visits.cast("decimal(38,0)") * F.lit(fee).cast("decimal(10,2)") * F.lit(capture).cast("decimal(4,2)")


def projection_by_tier(cands: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return cands.groupBy("cluster_tier").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.sum("avg_annual_visits").alias("total_annual_visits"),
        to_decimal(F.sum(_revenue(F.col("avg_annual_visits"), settings.base_fee, settings.base_capture)), 20, 0).alias(
            "projected_revenue"
        ),
    )


def projection_per_unit(cands: DataFrame, settings: Settings = Settings(), tier: str | None = None) -> DataFrame:
    rows = cands if tier is None else cands.where(F.col("cluster_tier") == tier)
    return rows.select(
        "unit_code",
        "park_name",
        "park_type",
        "state",
        "cluster_tier",
        "avg_annual_visits",
        "spending_per_visit",
        to_decimal(_revenue(F.col("avg_annual_visits"), settings.base_fee, settings.base_capture), 20, 0).alias(
            "projected_revenue"
        ),
    )


def _scenario_frame(spark: SparkSession, fees: Sequence[float], captures: Sequence[float]) -> DataFrame:
    schema = T.StructType([T.StructField("fee_level", T.IntegerType()), T.StructField("capture_rate", T.DecimalType(4, 2))])
    rows = [(int(f), Decimal(str(c)).quantize(Decimal("0.01"))) for f in fees for c in captures]
    return spark.createDataFrame(rows, schema)


def sensitivity(cands: DataFrame, fees: Sequence[float], captures: Sequence[float]) -> DataFrame:
    """Projected revenue for every (fee, capture) scenario; linear in both, so one sum suffices."""
    total = cands.select(F.coalesce(F.sum("avg_annual_visits"), F.lit(0)).cast("decimal(38,0)")).scalar()
    grid = _scenario_frame(cands.sparkSession, fees, captures)
    revenue = total * F.col("fee_level").cast("decimal(10,2)") * F.col("capture_rate")
    return grid.select("fee_level", "capture_rate", to_decimal(revenue, 20, 0).alias("projected_revenue"))


def sensitivity_fee(cands: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return sensitivity(cands, settings.fee_levels, (settings.base_capture,)).select("fee_level", "projected_revenue")


def sensitivity_demand(cands: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return sensitivity(cands, (settings.base_fee,), settings.capture_rates).select("capture_rate", "projected_revenue")


def sensitivity_grid(cands: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return sensitivity(cands, settings.grid_fees, settings.grid_captures)


def summary_eligibility(measures: DataFrame, units: DataFrame, policy: DataFrame) -> DataFrame:
    j = measures.select("unit_code").join(units.select("unit_code", "unit_name"), "unit_code", "left")
    j = flag_in_list(j, "unit_name", policy, "urban_exclusion", "is_urban")
    j = flag_in_list(j, "unit_name", policy, "surcharge", "is_surcharge_hit")
    name = F.col("unit_name")
    reason = first_match(
        [
            (name.ilike("%mem%"), REASON_MEMORIAL),
            (name.ilike("%pkwy%") | name.ilike("%parkway%"), REASON_PARKWAY),
            (F.col("is_urban"), REASON_URBAN),
        ],
        None,
    )
    return j.select(
        "unit_code",
        F.when(reason.isNull(), 1).otherwise(0).cast("int").alias("is_fee_eligible"),
        reason.cast("string").alias("exclusion_reason"),
        F.col("is_surcharge_hit").cast("int").alias("is_surcharge"),
    )


def summary_pricing(
    measures: DataFrame,
    unit_fee: DataFrame,
    eligibility: DataFrame,
    units: DataFrame,
    policy: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    j = (
        measures.select("unit_code", "avg_annual_visits")
        .join(unit_fee.select("unit_code", "per_person_fee"), "unit_code", "left")
        .join(eligibility.select("unit_code", "is_fee_eligible"), "unit_code", "left")
        .join(units.select("unit_code", "unit_name", "unit_type"), "unit_code", "left")
    )
    j = flag_in_list(j, "unit_name", policy, "case_study", "is_case_study")
    j = flag_in_list(j, "unit_type", policy, "tier1_type", "is_tier1_type")
    a = F.col("avg_annual_visits")
    ppf = F.col("per_person_fee")
    traffic = first_match([(a > c, lbl) for c, lbl in settings.traffic_tiers], settings.traffic_default)
    fee_tier = first_match(
        [(ppf.isNull() | (ppf == 0), settings.summary_fee_free)] + [(ppf < c, lbl) for c, lbl in settings.summary_fee_tiers],
        settings.summary_fee_top,
    )
    free = fee_tier == settings.summary_fee_free
    low = fee_tier == settings.summary_fee_tiers[0][1]
    high = fee_tier == settings.summary_fee_top
    big = a > settings.candidate_min_visits
    diagnosis = first_match(
        [
            (free & big, "Untapped: Free + High Traffic"),
            (low & big, "Underpriced: Low Fee + High Traffic"),
            (high & ~big, "Possibly Overpriced"),
        ],
        "Aligned",
    )
    q = (F.col("is_fee_eligible") == 1) & free & (a >= settings.candidate_min_visits)
    cluster = first_match(
        [
            (q & F.col("is_case_study"), "Case Study"),
            (q & F.col("is_tier1_type"), "Tier 1"),
            (q, "Tier 2"),
        ],
        None,
    ).cast("string")
    projected = F.when(cluster.isin("Tier 1", "Tier 2"), _revenue(a, settings.base_fee, settings.base_capture)).otherwise(F.lit(0))
    return j.select(
        "unit_code",
        traffic.alias("traffic_tier"),
        fee_tier.alias("fee_tier"),
        diagnosis.alias("pricing_diagnosis"),
        cluster.alias("cluster_tier"),
        to_decimal(projected, 20, 0).alias("projected_fee_revenue_5_usd"),
    )

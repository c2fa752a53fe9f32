"""The two published extracts (one row per unit; one row per unit and year) and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import CLASS_CANDIDATE, Settings
from visitlens.functions.rules import exact_ratio, to_decimal, to_whole
from visitlens.operators.metrics import in_years, policy_values

SUMMARY_COLUMNS = (
    "unit_code",
    "park_name",
    "park_type",
    "state",
    "region",
    "entrance_fee",
    "fee_type",
    "per_person_fee",
    "total_visits_8yr",
    "avg_annual_visits",
    "visits_2024",
    "total_visitor_spending_8yr",
    "avg_visitor_spending_8yr",
    "total_economic_output_8yr",
    "avg_economic_output_8yr",
    "avg_jobs_supported_8yr",
    "avg_labor_income_8yr",
    "spending_per_visit",
    "traffic_tier",
    "fee_tier",
    "is_fee_eligible",
    "exclusion_reason",
    "is_surcharge",
    "pricing_diagnosis",
    "cluster_tier",
    "projected_fee_revenue_5_usd",
)


def summary_measures(v: DataFrame, i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    rv = F.col("recreation_visits")
    visits = v.where(in_years("year", settings.window)).groupBy("unit_code").agg(
        F.sum(rv).alias("total_visits_8yr"),
        F.coalesce(F.sum(F.when(F.col("year") == settings.latest_year, rv)), F.lit(0)).alias("visits_2024"),
    )
    def whole(c: F.Column) -> F.Column:
        return to_decimal(c, 20, 0)

    imp = i.where(in_years("year", settings.window)).groupBy("unit_code").agg(
        whole(F.sum("visitor_spending")).alias("total_visitor_spending_8yr"),
        whole(F.avg("visitor_spending")).alias("avg_visitor_spending_8yr"),
        whole(F.sum("economic_output")).alias("total_economic_output_8yr"),
        whole(F.avg("economic_output")).alias("avg_economic_output_8yr"),
        whole(F.avg("jobs_supported")).alias("avg_jobs_supported_8yr"),
        whole(F.avg("labor_income")).alias("avg_labor_income_8yr"),
        to_decimal(F.avg(F.col("visitor_spending") / F.nullif(F.col("recreation_visits"), F.lit(0.0))), 18, 2).alias(
            "spending_per_visit"
        ),
    )
    avg = to_whole(F.col("total_visits_8yr").cast("decimal(38,0)") / F.lit(settings.calendar_years))
    return visits.join(imp, "unit_code", "left").select(
        "unit_code",
        "total_visits_8yr",
        avg.alias("avg_annual_visits"),
        "visits_2024",
        "total_visitor_spending_8yr",
        "avg_visitor_spending_8yr",
        "total_economic_output_8yr",
        "avg_economic_output_8yr",
        "avg_jobs_supported_8yr",
        "avg_labor_income_8yr",
        "spending_per_visit",
    )


def entity_summary(
    measures: DataFrame, eligibility: DataFrame, pricing: DataFrame, unit_fee: DataFrame, units: DataFrame
) -> DataFrame:
    """One row per unit: attributes, fee, 8-year measures, tiers, eligibility, projection."""
    attrs = units.select(
        "unit_code",
        F.col("unit_name").alias("park_name"),
        F.col("unit_type").alias("park_type"),
        "state",
        "region",
    )
    fee = unit_fee.select("unit_code", "entrance_fee", "fee_type", "per_person_fee")
    j = (
        measures.join(attrs, "unit_code", "left")
        .join(fee, "unit_code", "left")
        .join(eligibility, "unit_code", "left")
        .join(pricing, "unit_code", "left")
    )
    return j.select(*SUMMARY_COLUMNS)


def entity_yearly(a: DataFrame, i: DataFrame, unit_fee: DataFrame, pricing: DataFrame, units: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per unit and year of the yearly visits: visits, YoY change, impact figures, fee and tier."""
    yearly = a.where(in_years("year", settings.extract_years)).select("unit_code", "year", "annual_visits")
    prev = F.lag("annual_visits").over(Window.partitionBy("unit_code").orderBy("year"))
    yearly = yearly.withColumn("prev", prev)
    yoy = (exact_ratio(F.col("annual_visits"), F.col("prev")) - 1) * 100
    imp = i.select("unit_code", "year", "visitor_spending", "economic_output", "jobs_supported", "labor_income")
    attrs = units.select(
        "unit_code", F.col("unit_name").alias("park_name"), F.col("unit_type").alias("park_type"), "state", "region"
    )
    j = (
        yearly.join(imp, ["unit_code", "year"], "left")
        .join(unit_fee.select("unit_code", "per_person_fee"), "unit_code", "left")
        .join(pricing.select("unit_code", "cluster_tier"), "unit_code", "left")
        .join(attrs, "unit_code", "left")
    )
    spv = F.col("visitor_spending") / F.nullif(F.col("annual_visits").cast("double"), F.lit(0.0))
    spv = F.when(F.col("visitor_spending") != 0, spv)
    def whole(c: str) -> F.Column:
        return to_decimal(F.col(c), 20, 0).alias(c)

    return j.select(
        "unit_code",
        "year",
        "park_name",
        "park_type",
        "state",
        "region",
        "annual_visits",
        to_decimal(yoy, 10, 1).alias("yoy_pct"),
        whole("visitor_spending"),
        whole("economic_output"),
        whole("jobs_supported"),
        whole("labor_income"),
        to_decimal(spv, 12, 2).alias("spending_per_visit"),
        "per_person_fee",
        "cluster_tier",
    )


def extract_checks(
    written_yearly: DataFrame,
    v: DataFrame,
    cands: DataFrame,
    classes: DataFrame,
    metrics: DataFrame,
    by_tier: DataFrame,
    per_unit: DataFrame,
    policy: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Five validations of the written extracts: check_name, actual, expected, ok."""
    case_names = policy_values(policy, "case_study")
    eligible = classes.where(F.col("classification") == CLASS_CANDIDATE).join(
        case_names, F.col("park_name") == F.col("value"), "left_anti"
    )
    surcharge = cands.join(metrics.where(F.col("is_surcharge") == 1).select("unit_code"), "unit_code", "left_semi")
    keys = v.where(in_years("year", settings.extract_years)).select("unit_code", "year").distinct()
    dups = written_yearly.groupBy("unit_code", "year").count().where(F.col("count") > 1)

    def musd(df: DataFrame, col: str) -> F.Column:
        return to_decimal(F.coalesce(F.sum(col), F.lit(0)) / F.lit(1_000_000), 20, 2).cast("double")

    checks = [
        ("yearly_rows", written_yearly.select(F.count(F.lit(1)).cast("double")), keys.select(F.count(F.lit(1)).cast("double"))),
        ("yearly_key_dups", dups.select(F.count(F.lit(1)).cast("double")), None),
        ("candidate_rows", cands.select(F.count(F.lit(1)).cast("double")), eligible.select(F.count(F.lit(1)).cast("double"))),
        ("candidate_and_surcharge", surcharge.select(F.count(F.lit(1)).cast("double")), None),
        ("projected_revenue_musd", by_tier.select(musd(by_tier, "projected_revenue")), per_unit.select(musd(per_unit, "projected_revenue"))),
    ]
    rows = []
    for name, actual, expected in checks:
        exp = F.lit(0.0) if expected is None else expected.scalar()
        rows.append(
            F.struct(F.lit(name).alias("check_name"), actual.scalar().alias("actual"), exp.cast("double").alias("expected"))
        )
    one = v.sparkSession.range(1).select(F.inline(F.array(*rows)))
    return one.select("check_name", "actual", "expected", (F.col("actual") == F.col("expected")).alias("ok"))


def assert_checks(checks: DataFrame) -> None:
    """Raise when any extract check fails (the check table has five rows)."""
    failed = [r["check_name"] for r in checks.where(~F.col("ok")).select("check_name").collect()]
    if failed:
        raise AssertionError(f"extract checks failed: {', '.join(failed)}")

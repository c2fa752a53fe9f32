"""Reviews of name resolution: coverage, confidence bands, unresolved names, fix audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.config import Settings
from visitlens.operators.fees import name_fixes


def coverage(source: str, units_with_counts: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row: how many counted units a source covers, unmatched names, matched units without counts."""
    counted = units_with_counts.select("unit_code").distinct().withColumn("_c", F.lit(True))
    matched = resolved.where(F.col("method") != "unmatched").select("unit_code").distinct().withColumn("_m", F.lit(True))
    j = counted.join(matched, "unit_code", "full_outer")
    unmatched = resolved.where(F.col("method") == "unmatched").select(F.count(F.lit(1))).scalar()
    c, m = F.coalesce("_c", F.lit(False)), F.coalesce("_m", F.lit(False))
    return j.agg(
        F.count(F.when(c, 1)).alias("units_with_counts"),
        F.count(F.when(c & m, 1)).alias("covered"),
        F.count(F.when(m & ~c, 1)).alias("extra_units"),
    ).select(
        F.lit(source).alias("source"),
        "units_with_counts",
        "covered",
        (F.col("units_with_counts") - F.col("covered")).alias("not_covered"),
        unmatched.alias("unmatched_names"),
        "extra_units",
    )


def confidence_bands(fee_resolved: DataFrame, impact_resolved: DataFrame, settings: Settings = Settings()) -> DataFrame:
    s = F.col("score")
    fee_band = F.when(s >= settings.band_high, "high").when(s >= settings.band_medium, "medium").otherwise("low")
    impact_band = F.when(s == 100, "exact").otherwise("review")
    rows = fee_resolved.select(F.lit("fees").alias("source"), fee_band.alias("band"), "method").unionByName(
        impact_resolved.select(F.lit("impact").alias("source"), impact_band.alias("band"), "method")
    )
    return rows.groupBy("source", "band").agg(
        F.count(F.lit(1)).alias("names"), F.count(F.when(F.col("method") == "manual", 1)).alias("manual")
    )


def unresolved_names(fee_resolved: DataFrame, listing: DataFrame, impact_resolved: DataFrame, inputs: DataFrame) -> DataFrame:
    fee_occ = listing.groupBy(F.col("fee_name").alias("name")).agg(F.count(F.lit(1)).alias("occurrences"))
    imp_occ = inputs.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))
    fees = (
        fee_resolved.where(F.col("method") == "unmatched")
        .select(F.lit("fees").alias("source"), F.col("fee_name").alias("name"), F.col("best_code").alias("best_guess_code"), "best_score")
        .join(fee_occ, "name", "left")
    )
    impact = (
        impact_resolved.where(F.col("method") == "unmatched")
        .select(F.lit("impact").alias("source"), "name", F.col("best_code").alias("best_guess_code"), "best_score")
        .join(imp_occ, "name", "left")
    )
    out = fees.unionByName(impact)
    return out.select(
        "source", "name", "best_guess_code", "best_score", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")
    )


def name_override_audit(fixes: DataFrame, registry: DataFrame, fee_resolved: DataFrame, impact_resolved: DataFrame) -> DataFrame:
    f = name_fixes(fixes, registry).select("fix_id", "from_value", F.col("unit_code").alias("manual_code"))
    fee_auto = fee_resolved.select(
        F.col("fee_name").alias("from_value"), F.col("auto_code").alias("fee_code"), F.col("auto_method").alias("fee_method")
    ).withColumn("in_fees", F.lit(True))
    imp_auto = impact_resolved.select(
        F.col("name").alias("from_value"), F.col("auto_code").alias("imp_code"), F.col("auto_method").alias("imp_method")
    ).withColumn("in_impact", F.lit(True))
    j = f.join(fee_auto, "from_value", "left").join(imp_auto, "from_value", "left")
    in_fees = F.coalesce("in_fees", F.lit(False))
    in_imp = F.coalesce("in_impact", F.lit(False))
    auto_code = F.when(in_fees, F.col("fee_code")).when(in_imp, F.col("imp_code"))
    auto_method = F.when(in_fees, F.col("fee_method")).when(in_imp, F.col("imp_method"))
    return j.select(
        "fix_id",
        "from_value",
        "manual_code",
        auto_code.alias("auto_code"),
        auto_method.alias("auto_method"),
        (in_fees | in_imp).alias("used"),
        F.coalesce(auto_code == F.col("manual_code"), F.lit(False)).alias("agrees"),
    )

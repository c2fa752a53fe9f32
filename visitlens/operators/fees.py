"""Entrance-fee listing: cleaning, name resolution to units, per-unit fees and audits.

The listing is small next to the counts but grows with the number of units; every
step is a grouped aggregation or a join on names, never a driver-side dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import Settings
from visitlens.functions.text import parse_fee, short_fee_name, token_sort, trim_ws, unit_long_name
from visitlens.operators import matching

FEE_COLUMNS = ("fee_name", "entrance_fee", "fee_type", "per_person_fee", "locations", "listed_at")


def parsed_listing(fee_schedule: DataFrame) -> DataFrame:
    """Listing rows with the trimmed name and the parsed fee."""
    return fee_schedule.select(
        trim_ws("unit_name_long").alias("fee_name"),
        parse_fee("typical_fee").alias("entrance_fee"),
        "fee_type",
        "location",
        "listed_at",
        trim_ws("typical_fee").alias("fee_text"),
    )


def clean_fees(fee_schedule: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per fee name from its latest listing: greatest fee, its type, per-person fee."""
    rows = parsed_listing(fee_schedule)
    latest = rows.withColumn("last_at", F.max("listed_at").over(Window.partitionBy("fee_name"))).where(
        F.col("listed_at") == F.col("last_at")
    )
    agg = latest.groupBy("fee_name").agg(
        F.max(F.struct("entrance_fee", "fee_type")).alias("chosen"),
        F.countDistinct("location").cast("int").alias("locations"),
        F.max("listed_at").alias("listed_at"),
    )
    fee = F.col("chosen.entrance_fee")
    fee_type = F.col("chosen.fee_type")
    per_person = F.when(
        fee_type == "per-vehicle", F.round(fee / F.lit(settings.vehicle_fee_divisor).cast("decimal(10,2)"), 2)
    ).otherwise(fee)
    return agg.select(
        "fee_name",
        fee.cast("decimal(10,2)").alias("entrance_fee"),
        fee_type.alias("fee_type"),
        per_person.cast("decimal(10,2)").alias("per_person_fee"),
        "locations",
        "listed_at",
    )


def unit_names(registry: DataFrame) -> DataFrame:
    """Units with their short name and long name (type spelled out)."""
    return registry.select(
        "unit_code",
        trim_ws("unit_name").alias("unit_name"),
        "unit_type",
        unit_long_name(trim_ws("unit_name"), F.col("unit_type")).alias("long_name"),
    )


def name_fixes(fixes: DataFrame, registry: DataFrame) -> DataFrame:
    """Analyst name fixes joined to the unit they name: fix_id, from_value, to_value, unit_code."""
    units = unit_names(registry).groupBy("unit_name").agg(F.min("unit_code").alias("unit_code"))
    return (
        fixes.where(F.col("field") == "name")
        .select("fix_id", "from_value", "to_value")
        .join(units, F.col("to_value") == F.col("unit_name"), "left")
        .drop("unit_name")
    )


def _manual_map(fixes: DataFrame, registry: DataFrame) -> DataFrame:
    return (
        name_fixes(fixes, registry)
        .where(F.col("unit_code").isNotNull())
        .groupBy(F.col("from_value").alias("name"))
        .agg(F.min("unit_code").alias("manual_code"))
    )


def resolve_detail(fees: DataFrame, registry: DataFrame, fixes: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per fee name: automatic result (exact or best fuzzy), the manual fix, and the final match.

    Columns: fee_name, unit_code, score, method, auto_code, auto_score, auto_method,
    best_code, best_score.
    """
    names = fees.select("fee_name").distinct()
    units = unit_names(registry)
    by_text = (
        units.select("unit_code", F.col("long_name").alias("t"))
        .unionByName(units.select("unit_code", F.col("unit_name").alias("t")))
        .groupBy("t")
        .agg(F.min("unit_code").alias("exact_code"))
    )
    exact = names.join(by_text, F.col("fee_name") == F.col("t"), "left").drop("t")
    open_names = exact.where(F.col("exact_code").isNull()).select(
        F.col("fee_name").alias("key"), token_sort("fee_name").alias("text")
    )
    canon = units.select(F.col("unit_code").alias("code"), F.col("long_name").alias("name"), token_sort("long_name").alias("text"))
    fuzzy = matching.best_matches(open_names, canon).select(
        F.col("key").alias("fee_name"), F.col("code").alias("best_code"), F.col("score").alias("best_score")
    )
    manual = _manual_map(fixes, registry).withColumnRenamed("name", "fee_name")
    joined = exact.join(fuzzy, "fee_name", "left").join(manual, "fee_name", "left")
    accepted = F.col("best_score") >= settings.fee_fuzzy_min
    auto_method = F.when(F.col("exact_code").isNotNull(), "exact").when(accepted, "fuzzy").otherwise("unmatched")
    auto_code = F.when(F.col("exact_code").isNotNull(), F.col("exact_code")).when(accepted, F.col("best_code"))
    auto_score = F.when(F.col("exact_code").isNotNull(), F.lit(100.0)).otherwise(F.col("best_score"))
    with_auto = joined.select(
        "fee_name",
        "manual_code",
        auto_code.alias("auto_code"),
        auto_score.alias("auto_score"),
        auto_method.alias("auto_method"),
        "best_code",
        "best_score",
    )
    has_manual = F.col("manual_code").isNotNull()
    return with_auto.select(
        "fee_name",
        F.when(has_manual, F.col("manual_code")).otherwise(F.col("auto_code")).alias("unit_code"),
        F.when(has_manual, F.lit(100.0)).otherwise(F.col("auto_score")).alias("score"),
        F.when(has_manual, F.lit("manual")).otherwise(F.col("auto_method")).alias("method"),
        "auto_code",
        "auto_score",
        "auto_method",
        "best_code",
        "best_score",
    )


def unit_fees(registry: DataFrame, fees: DataFrame, resolved: DataFrame) -> DataFrame:
    """F: each unit's current fee from the resolved listing; units without one are free."""
    mapped = (
        resolved.where(F.col("method") != "unmatched")
        .select("fee_name", "unit_code")
        .join(fees, "fee_name")
        .groupBy("unit_code")
        .agg(
            F.max_by(
                F.struct("fee_name", "entrance_fee", "fee_type", "per_person_fee"),
                F.struct("listed_at", "per_person_fee", "fee_name"),
            ).alias("f")
        )
    )
    out = registry.select("unit_code").join(mapped, "unit_code", "left")
    ppf = F.col("f.per_person_fee")
    return out.select(
        "unit_code",
        F.col("f.fee_name").alias("fee_name"),
        F.col("f.entrance_fee").alias("entrance_fee"),
        F.col("f.fee_type").alias("fee_type"),
        ppf.alias("per_person_fee"),
        (ppf.isNull() | (ppf == 0)).alias("is_free"),
    )


def state_refresh(resolved: DataFrame, v: DataFrame) -> DataFrame:
    """Replace listed locations by the distinct states the matched unit reports in V."""
    matched = resolved.where(F.col("method") != "unmatched").select("fee_name", "unit_code")
    states = v.where(F.col("state").isNotNull()).select("unit_code", "state").distinct()
    return matched.join(states, "unit_code", "left").select("fee_name", "unit_code", "state")


def normalize_names(fees: DataFrame, registry: DataFrame) -> DataFrame:
    """Short form of every fee name and whether it equals a unit name."""
    names = unit_names(registry).select(F.col("unit_name").alias("short_name")).distinct().withColumn("hit", F.lit(True))
    short = fees.select("fee_name", short_fee_name("fee_name").alias("short_name"))
    return short.join(names, "short_name", "left").select(
        "fee_name", "short_name", F.coalesce("hit", F.lit(False)).alias("matches_unit")
    )


def match_pairs(fees: DataFrame, registry: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """All fee-name / unit pairs at or above the review score, ranked per fee name."""
    left = fees.select(F.col("fee_name").alias("key"), token_sort("fee_name").alias("text")).distinct()
    units = unit_names(registry)
    right = units.select(F.col("unit_code").alias("code"), F.col("long_name").alias("name"), token_sort("long_name").alias("text"))
    pairs = matching.similar_pairs(left, right, settings.review_pair_min)
    w = Window.partitionBy("key").orderBy(F.desc("score"), "code")
    return pairs.select(
        F.col("key").alias("fee_name"),
        F.col("code").alias("unit_code"),
        F.col("name").alias("long_name"),
        "score",
        F.row_number().over(w).alias("rank"),
    )


def duplicate_listings(fee_schedule: DataFrame) -> DataFrame:
    """Fee names listed more than once, with their distinct locations, fees and listings."""
    rows = parsed_listing(fee_schedule)
    g = rows.groupBy("fee_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("location").alias("locations"),
        F.countDistinct("fee_text").alias("fees"),
        F.countDistinct("listed_at").alias("listings"),
    )
    return g.where(F.col("rows") > 1)


def fee_changes(fee_schedule: DataFrame) -> DataFrame:
    """Fee names whose greatest fee differs between the first and the last listing time."""
    per_time = parsed_listing(fee_schedule).groupBy("fee_name", "listed_at").agg(F.max("entrance_fee").alias("fee"))
    g = per_time.groupBy("fee_name").agg(
        F.count(F.lit(1)).alias("times"),
        F.min_by("fee", "listed_at").alias("old_fee"),
        F.max_by("fee", "listed_at").alias("new_fee"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
    )
    return g.where((F.col("times") >= 2) & ~F.col("old_fee").eqNullSafe(F.col("new_fee"))).select(
        "fee_name",
        F.col("old_fee").cast("decimal(10,2)").alias("old_fee"),
        F.col("new_fee").cast("decimal(10,2)").alias("new_fee"),
        "first_listed_at",
        "last_listed_at",
    )


# DuckDB statements of the same results over the raw tables, used as test references.
_LISTING_SQL = r"""
SELECT regexp_replace(unit_name_long, '^\s+|\s+$', '', 'g') AS fee_name,
       CASE WHEN regexp_replace(translate(regexp_replace(typical_fee, '^\s+|\s+$', '', 'g'), '$,#', ''), '^\s+|\s+$', '', 'g') <> ''
            THEN TRY_CAST(regexp_replace(translate(regexp_replace(typical_fee, '^\s+|\s+$', '', 'g'), '$,#', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS fee,
       fee_type, location, listed_at, regexp_replace(typical_fee, '^\s+|\s+$', '', 'g') AS fee_text
FROM fee_schedule
"""

CLEAN_FEES_SQL = f"""
WITH l AS ({_LISTING_SQL}),
latest AS (SELECT * FROM l WHERE listed_at = (SELECT max(listed_at) FROM l l2 WHERE l2.fee_name = l.fee_name)),
g AS (
  SELECT fee_name, max(fee) AS entrance_fee,
         arg_max(fee_type, (fee IS NOT NULL, fee, fee_type)) AS fee_type,
         CAST(count(DISTINCT location) AS INTEGER) AS locations, max(listed_at) AS listed_at
  FROM latest GROUP BY fee_name
)
SELECT fee_name, CAST(entrance_fee AS DECIMAL(10,2)) AS entrance_fee, fee_type,
       CAST(CASE WHEN fee_type = 'per-vehicle' THEN round(entrance_fee / 2.5, 2) ELSE entrance_fee END AS DECIMAL(10,2)) AS per_person_fee,
       locations, listed_at
FROM g
"""

DUPLICATE_LISTINGS_SQL = f"""
WITH l AS ({_LISTING_SQL})
SELECT fee_name, count(*) AS rows, count(DISTINCT location) AS locations, count(DISTINCT fee_text) AS fees,
       count(DISTINCT listed_at) AS listings
FROM l GROUP BY fee_name HAVING count(*) > 1
"""

FEE_CHANGES_SQL = f"""
WITH l AS ({_LISTING_SQL}),
t AS (SELECT fee_name, listed_at, max(fee) AS fee FROM l GROUP BY fee_name, listed_at),
g AS (SELECT fee_name, count(*) AS times, arg_min(fee, listed_at) AS old_fee, arg_max(fee, listed_at) AS new_fee,
             min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at FROM t GROUP BY fee_name)
SELECT fee_name, CAST(old_fee AS DECIMAL(10,2)) AS old_fee, CAST(new_fee AS DECIMAL(10,2)) AS new_fee, first_listed_at, last_listed_at
FROM g WHERE times >= 2 AND old_fee IS DISTINCT FROM new_fee
"""

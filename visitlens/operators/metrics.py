"""Analytical queries over the clean facts V, the yearly table A, impact I and fees F.

Every query reduces the grain first (month -> year -> unit) and joins only the small
results, so the only shuffle of fact rows is the first, partially aggregated one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import Settings
from visitlens.functions.rules import bucket_above, bucket_below, decimal_mean, exact_ratio, first_match, to_decimal, to_whole
from visitlens.operators.ranking import ntile


def in_years(col: str, years: tuple[int, int]) -> F.Column:
    return F.col(col).between(years[0], years[1])


def window_units(a: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Per unit with rows in the window: total of A and the exact mean of non-null A."""
    return (
        a.where(in_years("year", years))
        .groupBy("unit_code")
        .agg(
            F.sum("annual_visits").alias("total_visits"),
            decimal_mean(F.col("annual_visits")).alias("mean_visits"),
            F.count("annual_visits").cast("int").alias("years_observed"),
        )
    )


def annual_trend(a: DataFrame) -> DataFrame:
    return a.groupBy("year").agg(
        to_decimal(F.sum("annual_visits").cast("decimal(38,0)") / F.lit(1_000_000), 18, 2).alias("total_visits_million")
    )


def type_distribution(v: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return (
        v.where(in_years("year", settings.window))
        .groupBy("park_type")
        .agg(F.countDistinct("unit_code").alias("unit_count"), F.sum("recreation_visits").alias("total_visits"))
    )


def unit_sketches(v: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per type and year, a HyperLogLog sketch of the units that have facts; its error is about 1.04 / sqrt(2 ** ``sketch_precision``)."""
    return v.groupBy("park_type", "year").agg(F.hll_sketch_agg("unit_code", settings.sketch_precision).alias("units"))


def approx_units_per_type(sketches: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Approximate distinct units per type in any range of years, from the sketches of its years alone."""
    merged = sketches.where(in_years("year", years)).groupBy("park_type").agg(F.hll_union_agg("units").alias("units"))
    return merged.select("park_type", F.hll_sketch_estimate("units").alias("approx_units"))


def type_share(v: DataFrame, settings: Settings = Settings()) -> DataFrame:
    w = v.where(in_years("year", settings.window))
    grand = w.select(F.sum("recreation_visits").cast("decimal(38,0)")).scalar()
    g = w.groupBy("park_type").agg(F.sum("recreation_visits").alias("total_visits"))
    pct = exact_ratio(F.col("total_visits") * 100, grand)
    return g.select("park_type", "total_visits", to_decimal(pct, 10, 2).alias("pct_of_system"))



def monthly_seasonality(v: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per unit and calendar month: window visits and the month's share of the unit's total.

    One aggregation on the unit with twelve conditional sums (partially aggregated before
    the shuffle, one row per unit after it), then an unpivot to the months that have clean
    rows: no second shuffle and no window, and a unit holding a large share of all rows is
    spread over map-side partial sums.
    """
    w = v.where(in_years("year", settings.window))
    visits, month = F.col("recreation_visits"), F.col("month")
    per_month = []
    for m in range(1, 13):
        per_month += [
            F.sum(F.when(month == m, visits)).alias(f"v{m}"),
            F.count(F.when(month == m, F.lit(1))).alias(f"n{m}"),
        ]
    per_unit = w.groupBy("unit_code").agg(F.sum(visits).alias("unit_total"), *per_month)
    cells = F.array(
        *[F.struct(F.lit(m).alias("month"), F.col(f"v{m}").alias("visits"), F.col(f"n{m}").alias("n")) for m in range(1, 13)]
    )
    rows = per_unit.select("unit_code", "unit_total", F.explode(cells).alias("c")).where(F.col("c.n") > 0)
    share = F.col("c.visits").cast("decimal(38,0)") * 100 / F.nullif(F.col("unit_total").cast("decimal(38,0)"), F.lit(0))
    return rows.select(
        "unit_code",
        F.col("c.month").alias("month"),
        F.col("c.visits").alias("visits"),
        "unit_total",
        to_decimal(share, 8, 2).alias("share_pct"),
    )

def top_units(v: DataFrame, units: DataFrame, settings: Settings = Settings()) -> DataFrame:
    per_unit = v.where(in_years("year", settings.window)).groupBy("unit_code").agg(
        F.sum("recreation_visits").alias("total_visits")
    )
    top = per_unit.orderBy(F.desc_nulls_last("total_visits"), F.asc("unit_code")).limit(settings.top_n)
    # At most top_n rows: the final numbering window is bounded by the limit.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("total_visits"), F.asc("unit_code"))).cast("int"),
    )
    return ranked.join(units, "unit_code", "left").select(
        "rank",
        "unit_code",
        F.col("unit_name").alias("park_name"),
        F.col("unit_type").alias("park_type"),
        "state",
        "total_visits",
    )


def traffic_tiers(a: DataFrame, settings: Settings = Settings()) -> DataFrame:
    u = window_units(a, settings.window)
    label, rank = bucket_above(F.col("mean_visits"), settings.traffic_tiers, settings.traffic_default)
    return u.select(
        "unit_code",
        "total_visits",
        to_whole(F.col("mean_visits")).alias("avg_visits"),
        label.alias("tier"),
        rank.cast("int").alias("tier_rank"),
    )


def traffic_tier_counts(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy("tier", "tier_rank").agg(F.count(F.lit(1)).alias("unit_count")).select("tier", "tier_rank", "unit_count")


def period_compare(v: DataFrame, settings: Settings = Settings()) -> DataFrame:
    rv = F.col("recreation_visits")
    pre = in_years("year", settings.pre_period)
    post = in_years("year", settings.post_period)
    g = v.where(in_years("year", settings.window)).groupBy("unit_code").agg(
        F.sum(F.when(pre, rv)).alias("pre_total"),
        F.sum(F.when(post, rv)).alias("post_total"),
        decimal_mean(F.when(pre, rv)).alias("pre_avg"),
        decimal_mean(F.when(post, rv)).alias("post_avg"),
        F.count(F.when(pre, rv)).alias("pre_n"),
        F.count(F.when(post, rv)).alias("post_n"),
    )
    recovery = exact_ratio(F.col("post_total") * F.col("pre_n"), F.col("pre_total") * F.col("post_n"))
    return g.select(
        "unit_code",
        "pre_total",
        "post_total",
        to_whole(F.col("pre_avg")).alias("pre_avg_monthly"),
        to_whole(F.col("post_avg")).alias("post_avg_monthly"),
        to_decimal(recovery, 12, 2).alias("recovery_index"),
    )


def fee_tier_counts(fees: DataFrame, settings: Settings = Settings()) -> DataFrame:
    ppf = F.col("per_person_fee")
    free = ppf.isNull() | (ppf == 0)
    cuts = settings.fee_brackets
    label = first_match([(free, settings.fee_free_label)] + [(ppf < c, lbl) for c, lbl in cuts], settings.fee_top_label)
    rank = first_match([(free, 1)] + [(ppf < c, i + 2) for i, (c, _) in enumerate(cuts)], len(cuts) + 2)
    return (
        fees.select(label.alias("fee_tier"), rank.cast("int").alias("tier_rank"))
        .groupBy("fee_tier", "tier_rank")
        .agg(F.count(F.lit(1)).alias("fee_count"))
    )


def free_units(a: DataFrame, unit_fee: DataFrame, units: DataFrame, settings: Settings = Settings()) -> DataFrame:
    u = window_units(a, settings.window)
    free = unit_fee.where(F.col("entrance_fee").isNull()).select("unit_code")
    return (
        u.join(free, "unit_code", "left_semi")
        .join(units, "unit_code", "left")
        .select(
            "unit_code",
            F.col("unit_name").alias("park_name"),
            F.col("unit_type").alias("park_type"),
            to_whole(F.col("mean_visits")).alias("avg_visits"),
        )
    )


def policy_values(policy: DataFrame, list_name: str) -> DataFrame:
    """Distinct values of one configuration list, as a one-column frame ``value``."""
    return policy.where(F.col("list_name") == list_name).select(F.col("value")).distinct()


def flag_in_list(df: DataFrame, col: str, policy: DataFrame, list_name: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` equals a value of the list (exact, case-sensitive)."""
    values = policy_values(policy, list_name).withColumn(flag, F.lit(True))
    out = df.join(values, df[col] == values["value"], "left").drop("value")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def surcharge_estimate(a: DataFrame, unit_fee: DataFrame, units: DataFrame, policy: DataFrame, settings: Settings = Settings()) -> DataFrame:
    listed = units.join(policy_values(policy, "surcharge"), F.col("unit_name") == F.col("value"), "left_semi")
    fee = unit_fee.where(F.col("per_person_fee").isNotNull()).select("unit_code", "per_person_fee")
    mean = a.groupBy("unit_code").agg(decimal_mean(F.col("annual_visits")).alias("mean_visits"))
    j = listed.join(fee, "unit_code").join(mean, "unit_code")
    revenue = F.col("mean_visits") * F.lit(settings.surcharge_share) * (F.col("per_person_fee") + F.lit(settings.surcharge_amount))
    return j.select(
        "unit_code",
        F.col("unit_name").alias("park_name"),
        F.col("unit_type").alias("park_type"),
        "state",
        "per_person_fee",
        to_whole(F.col("mean_visits")).alias("avg_visits"),
        to_decimal(revenue, 20, 0).alias("revenue"),
    )


def impact_window(i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per unit over the window: visits and spending sums of I."""
    return (
        i.where(in_years("year", settings.window))
        .groupBy("unit_code")
        .agg(
            F.max("park_name").alias("park_name"),
            F.sum("recreation_visits").alias("visits"),
            F.sum("visitor_spending").alias("spending"),
        )
    )


def spend_ratio(num: str, den: str) -> F.Column:
    return F.col(num).cast("decimal(38,6)") / F.nullif(F.col(den).cast("decimal(38,6)"), F.lit(0))


def top_spending(i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    w = impact_window(i, settings)
    top = w.orderBy(F.desc_nulls_last("spending"), F.asc("unit_code")).limit(settings.top_n)
    # Bounded by the limit: numbering top_n rows.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("spending"), F.asc("unit_code"))).cast("int")
    )
    return ranked.select(
        "rank",
        "unit_code",
        "park_name",
        "visits",
        "spending",
        to_decimal(F.col("spending") / F.nullif(F.col("visits"), F.lit(0.0)), 18, 2).alias("spending_per_visit"),
    )


def spending_tiers(i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    w = impact_window(i, settings)
    spv = to_decimal(F.col("spending") / F.nullif(F.col("visits"), F.lit(0.0)), 18, 2)
    per = w.select(spv.alias("spv")).where(F.col("spv").isNotNull())
    label, rank = bucket_below(F.col("spv"), settings.spending_tiers, settings.spending_top)
    return (
        per.select(label.alias("spending_tier"), rank.cast("int").alias("tier_rank"), "spv")
        .groupBy("spending_tier", "tier_rank")
        .agg(F.count(F.lit(1)).alias("unit_count"), to_decimal(F.avg("spv"), 18, 2).alias("avg_spv"))
    )


def spending_deciles(i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    per = i.where(in_years("year", settings.window)).groupBy("unit_code").agg(F.sum("visitor_spending").alias("total"))
    grand = per.select(F.sum("total")).scalar()
    ranked = ntile(per, settings.deciles, [F.desc_nulls_last("total"), F.asc("unit_code")], "decile")
    g = ranked.groupBy("decile").agg(F.count(F.lit(1)).alias("unit_count"), F.sum("total").alias("group_total"))
    pct = F.col("group_total") / F.nullif(grand, F.lit(0.0)) * 100
    return g.select(
        "decile",
        "unit_count",
        to_decimal(F.col("group_total"), 20, 0).alias("total_spending"),
        to_decimal(pct, 10, 2).alias("pct_of_system"),
    )


def entity_metrics(a: DataFrame, i: DataFrame, unit_fee: DataFrame, units: DataFrame, policy: DataFrame, settings: Settings = Settings()) -> DataFrame:
    u = window_units(a, settings.window)
    imp = impact_window(i, settings).select("unit_code", "visits", "spending")
    j = u.join(imp, "unit_code", "left").join(unit_fee.select("unit_code", "per_person_fee"), "unit_code", "left")
    j = flag_in_list(j.join(units, "unit_code", "left"), "unit_name", policy, "surcharge", "surcharge_hit")
    spv = to_decimal(F.col("spending") / F.nullif(F.col("visits"), F.lit(0.0)), 18, 2)
    return j.select(
        "unit_code",
        F.col("unit_name").alias("park_name"),
        F.col("unit_type").alias("park_type"),
        "state",
        "region",
        to_whole(F.col("mean_visits")).alias("avg_annual_visits"),
        spv.alias("spending_per_visit"),
        F.coalesce(F.col("per_person_fee"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("per_person_fee"),
        F.col("surcharge_hit").cast("int").alias("is_surcharge"),
    )


def annual_visit_means(a: DataFrame, settings: Settings = Settings()) -> DataFrame:
    u = (
        a.where(in_years("year", settings.window))
        .groupBy("unit_code")
        .agg(
            F.count("annual_visits").cast("int").alias("years_observed"),
            decimal_mean(F.col("annual_visits")).alias("mean_visits"),
            F.sum("annual_visits").alias("total"),
        )
    )
    calendar = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(38,0)") / F.lit(settings.calendar_years)
    return u.select(
        "unit_code",
        "years_observed",
        to_whole(F.col("mean_visits")).alias("observed_mean"),
        to_decimal(calendar, 20, 2).alias("calendar_mean"),
    )


def yoy_consecutive(a: DataFrame) -> DataFrame:
    w = Window.partitionBy("unit_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_visits = F.lag("annual_visits").over(w)
    step = a.select("unit_code", "year", "annual_visits", prev_year.alias("py"), prev_visits.alias("pv"))
    adjacent = F.col("py") == F.col("year") - 1
    prev = F.when(adjacent, F.col("pv"))
    yoy = (exact_ratio(F.col("annual_visits"), prev) - 1) * 100
    return step.select(
        "unit_code",
        "year",
        "annual_visits",
        prev.alias("prev_visits"),
        to_decimal(yoy, 10, 1).alias("yoy_pct"),
        (F.col("py").isNotNull() & ~adjacent).alias("gap_before"),
    )


def spending_modes(a: DataFrame, i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    iw = i.where(in_years("year", settings.window)).select("unit_code", "year", "recreation_visits", "visitor_spending")
    j = iw.join(a.select("unit_code", "year", "annual_visits"), ["unit_code", "year"], "left")
    per_year = F.col("visitor_spending") / F.nullif(F.col("recreation_visits"), F.lit(0.0))
    cross = F.col("visitor_spending") / F.nullif(F.col("annual_visits").cast("double"), F.lit(0.0))
    g = j.groupBy("unit_code").agg(
        F.sum("visitor_spending").alias("s"),
        F.sum("recreation_visits").alias("v"),
        F.avg(per_year).alias("mr"),
        F.avg(cross).alias("cs"),
    )
    return g.select(
        "unit_code",
        to_decimal(F.col("s") / F.nullif(F.col("v"), F.lit(0.0)), 18, 2).alias("ratio_of_sums"),
        to_decimal(F.col("mr"), 18, 2).alias("mean_of_ratios"),
        to_decimal(F.col("cs"), 18, 2).alias("cross_source"),
    )


def impact_count_reconcile(a: DataFrame, i: DataFrame, settings: Settings = Settings()) -> DataFrame:
    iw = i.where(in_years("year", settings.window)).select("unit_code", "year", F.col("recreation_visits").alias("impact_visits"))
    aw = a.where(in_years("year", settings.window)).select("unit_code", "year", F.col("annual_visits").alias("count_visits"))
    j = iw.withColumn("_i", F.lit(True)).join(aw.withColumn("_a", F.lit(True)), ["unit_code", "year"], "full_outer")
    diff = (F.col("impact_visits") / F.nullif(F.col("count_visits").cast("double"), F.lit(0.0)) - 1) * 100
    status = F.when(F.col("_i") & F.col("_a"), "both").when(F.col("_i"), "impact_only").otherwise("counts_only")
    return j.select(
        "unit_code",
        "year",
        "impact_visits",
        "count_visits",
        F.when(F.col("impact_visits").isNotNull() & F.col("count_visits").isNotNull(), to_decimal(diff, 12, 1)).alias("diff_pct"),
        status.alias("status"),
    )


# DuckDB statements of the same results over the raw tables, used as test references.
def _with_v(body: str) -> str:
    from visitlens.operators.visits import CLEAN_FACTS_SQL

    head = f"WITH v AS ({CLEAN_FACTS_SQL}), a AS (SELECT unit_code, year, sum(recreation_visits) AS av FROM v GROUP BY 1, 2)"
    return f"{head}{body}" if body.startswith(",") else f"{head} {body}"


ANNUAL_TREND_SQL = _with_v(
    "SELECT year, CAST(round(CAST(sum(recreation_visits) AS DECIMAL(38,0)) / 1000000, 2) AS DECIMAL(18,2)) AS total_visits_million "
    "FROM v GROUP BY year"
)

TYPE_DISTRIBUTION_SQL = _with_v(
    "SELECT park_type, count(DISTINCT unit_code) AS unit_count, sum(recreation_visits) AS total_visits "
    "FROM v WHERE year BETWEEN 2017 AND 2024 GROUP BY park_type"
)

TRAFFIC_TIERS_SQL = _with_v(
    """, u AS (SELECT unit_code, sum(av) AS total_visits,
                  CAST(sum(av) AS DECIMAL(38,6)) / count(av) AS m
           FROM a WHERE year BETWEEN 2017 AND 2024 GROUP BY unit_code)
    SELECT unit_code, total_visits, CAST(round(m, 0) AS BIGINT) AS avg_visits,
           CASE WHEN m > 3000000 THEN 'Major (>3M/yr)' WHEN m > 1000000 THEN 'Significant (1M-3M/yr)'
                WHEN m > 100000 THEN 'Moderate (100K-1M/yr)' ELSE 'Low (<100K/yr)' END AS tier,
           CASE WHEN m > 3000000 THEN 1 WHEN m > 1000000 THEN 2 WHEN m > 100000 THEN 3 ELSE 4 END AS tier_rank
    FROM u"""
)

PERIOD_COMPARE_SQL = _with_v(
    """, g AS (
      SELECT unit_code,
             sum(recreation_visits) FILTER (WHERE year BETWEEN 2017 AND 2019) AS pre_total,
             sum(recreation_visits) FILTER (WHERE year BETWEEN 2022 AND 2024) AS post_total,
             CAST(sum(recreation_visits) FILTER (WHERE year BETWEEN 2017 AND 2019) AS DECIMAL(38,6))
               / count(recreation_visits) FILTER (WHERE year BETWEEN 2017 AND 2019) AS pre_avg,
             CAST(sum(recreation_visits) FILTER (WHERE year BETWEEN 2022 AND 2024) AS DECIMAL(38,6))
               / count(recreation_visits) FILTER (WHERE year BETWEEN 2022 AND 2024) AS post_avg
      FROM v WHERE year BETWEEN 2017 AND 2024 GROUP BY unit_code)
    SELECT unit_code, pre_total, post_total, CAST(round(pre_avg, 0) AS BIGINT) AS pre_avg_monthly,
           CAST(round(post_avg, 0) AS BIGINT) AS post_avg_monthly,
           CAST(round(CAST(post_avg AS DOUBLE) / nullif(CAST(pre_avg AS DOUBLE), 0), 2) AS DECIMAL(12,2)) AS recovery_index
    FROM g"""
)

ANNUAL_VISIT_MEANS_SQL = _with_v(
    """SELECT unit_code, CAST(count(av) AS INTEGER) AS years_observed,
              CAST(round(CAST(sum(av) AS DECIMAL(38,6)) / count(av), 0) AS BIGINT) AS observed_mean,
              CAST(round(CAST(coalesce(sum(av), 0) AS DECIMAL(38,6)) / 8, 2) AS DECIMAL(20,2)) AS calendar_mean
       FROM a WHERE year BETWEEN 2017 AND 2024 GROUP BY unit_code"""
)

YOY_CONSECUTIVE_SQL = _with_v(
    """, l AS (SELECT unit_code, year, av, lag(year) OVER w AS py, lag(av) OVER w AS pv
             FROM a WINDOW w AS (PARTITION BY unit_code ORDER BY year))
    SELECT unit_code, year, av AS annual_visits, CASE WHEN py = year - 1 THEN pv END AS prev_visits,
           CAST(round((CAST(av AS DECIMAL(38,6)) / nullif(CAST(CASE WHEN py = year - 1 THEN pv END AS DECIMAL(38,6)), 0) - 1) * 100, 1)
                AS DECIMAL(10,1)) AS yoy_pct,
           (py IS NOT NULL AND py <> year - 1) AS gap_before
    FROM l"""
)

TYPE_SHARE_SQL = _with_v(
    """, w AS (SELECT * FROM v WHERE year BETWEEN 2017 AND 2024)
    SELECT park_type, sum(recreation_visits) AS total_visits,
           CAST(round(CAST(sum(recreation_visits) AS DECIMAL(38,6)) * 100
                      / nullif((SELECT sum(recreation_visits) FROM w), 0), 2) AS DECIMAL(10,2)) AS pct_of_system
    FROM w GROUP BY park_type"""
)

TOP_UNITS_SQL = _with_v(
    r""", u AS (SELECT unit_code, sum(recreation_visits) AS total_visits FROM v WHERE year BETWEEN 2017 AND 2024 GROUP BY 1),
    r AS (SELECT *, row_number() OVER (ORDER BY total_visits DESC NULLS LAST, unit_code) AS rank FROM u)
    SELECT CAST(rank AS INTEGER) AS rank, r.unit_code, regexp_replace(g.unit_name, '^\s+|\s+$', '', 'g') AS park_name,
           g.unit_type AS park_type, coalesce(g.state, s.st, f.fs) AS state, total_visits
    FROM r LEFT JOIN unit_registry g ON r.unit_code = g.unit_code
           LEFT JOIN (SELECT unit_code, max(state) AS st FROM visit_counts GROUP BY 1) s ON r.unit_code = s.unit_code
           LEFT JOIN (SELECT from_value, max(to_value) AS fs FROM manual_fixes WHERE field = 'state' GROUP BY 1) f
                  ON r.unit_code = f.from_value
    WHERE rank <= 25"""
)

MONTHLY_SEASONALITY_SQL = _with_v(
    """, w AS (SELECT * FROM v WHERE year BETWEEN 2017 AND 2024),
    t AS (SELECT unit_code, sum(recreation_visits) AS unit_total FROM w GROUP BY unit_code),
    m AS (SELECT unit_code, month, sum(recreation_visits) AS visits FROM w GROUP BY unit_code, month)
    SELECT m.unit_code, CAST(m.month AS INTEGER) AS month, visits, unit_total,
           CAST(round(CAST(visits AS DECIMAL(38,6)) * 100 / nullif(unit_total, 0), 2) AS DECIMAL(8,2)) AS share_pct
    FROM m JOIN t ON m.unit_code = t.unit_code"""
)

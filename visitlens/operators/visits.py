"""Monthly visitation: clean facts, rejected cells, revisions, lateness, units, years.

Grain of the raw deliveries: unit x year x month x count point, possibly delivered
several times (period overlap, revisions, exact copies). The clean facts ``V`` keep the
latest delivery per count point and sum count points per unit-month.

Scale notes. The parsed deliveries move and are sorted once, by unit-month: the latest delivery of each
count point and the sums over count points both follow from that order. A task holds one row per key at a
time, however often a key was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import MEASURES
from visitlens.functions.text import is_rejected_count, parse_count, trim_ws

POINT_KEY = ("unit_code", "year", "month", "count_point")
MONTH_KEY = ("unit_code", "year", "month")
ATTRIBUTES = ("park_name", "park_type", "region", "state")

V_COLUMNS = (
    "unit_code",
    "year",
    "month",
    "park_name",
    "park_type",
    "region",
    "state",
    "count_points",
) + MEASURES


def delivery_order() -> F.Column:
    """Order of deliveries of one key: later load wins, then the greater file name."""
    return F.struct(F.col("loaded_at"), F.col("source_file"))


def kept_order(measures: tuple[str, ...] = MEASURES) -> F.Column:
    """Full order of deliveries of one key over parsed rows; the maximum is kept."""
    return F.struct("loaded_at", "source_file", *measures, "park_name", "park_type", "region", "state")


def parsed_deliveries(raw: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Raw rows with measures parsed to BIGINT and name and region trimmed; totals dropped."""
    return raw.select(
        *POINT_KEY,
        trim_ws("park_name").alias("park_name"),
        "park_type",
        trim_ws("region").alias("region"),
        "state",
        "source_file",
        "loaded_at",
        *[parse_count(m).alias(m) for m in measures],
    )


def latest_deliveries(raw: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per (unit_code, year, month, count_point): the latest delivery, parsed.

    Two deliveries with the same load time and file are told apart by their values, so
    the kept row never depends on the order rows arrive in.
    """
    payload = ("park_name", "park_type", "region", "state", "source_file", "loaded_at") + measures
    parsed = parsed_deliveries(raw, measures).repartition(*MONTH_KEY)
    kept = parsed.groupBy(*POINT_KEY).agg(F.max(kept_order(measures)).alias("r"))
    return kept.select(*POINT_KEY, *[F.col(f"r.{c}").alias(c) for c in payload])


def state_fixes(fixes: DataFrame) -> DataFrame:
    """Analyst state corrections as (unit_code, fix_state); one per unit."""
    return (
        fixes.where(F.col("field") == "state")
        .groupBy(F.col("from_value").alias("unit_code"))
        .agg(F.max("to_value").alias("fix_state"))
    )


def visit_facts_detail(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Clean unit-month facts plus ``state_source`` ('raw', 'fix' or null)."""
    latest = latest_deliveries(raw)
    month = latest.groupBy(*MONTH_KEY).agg(
        F.max_by(
            F.struct("park_name", "park_type", "region"),
            F.struct("loaded_at", "source_file", "count_point"),
        ).alias("a"),
        F.max("state").alias("raw_state"),
        F.count(F.lit(1)).cast("int").alias("count_points"),
        *[F.sum(m).alias(m) for m in MEASURES],
    )
    with_fix = month.join(state_fixes(fixes), "unit_code", "left")
    return with_fix.select(
        *MONTH_KEY,
        F.col("a.park_name").alias("park_name"),
        F.col("a.park_type").alias("park_type"),
        F.col("a.region").alias("region"),
        F.coalesce("raw_state", "fix_state").alias("state"),
        "count_points",
        *MEASURES,
        F.when(F.col("raw_state").isNotNull(), "raw")
        .when(F.col("fix_state").isNotNull(), "fix")
        .alias("state_source"),
    )


def visit_facts(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """V: one clean row per (unit_code, year, month) with the 11 measures summed."""
    return visit_facts_detail(raw, fixes).select(*V_COLUMNS)


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Raw rows whose count-point month was delivered more than once.

    Finding the keys reads four columns and sums counts before the shuffle; only repeated rows move after that.
    """
    keys = raw.groupBy(*[F.col(c).alias(f"_{c}") for c in POINT_KEY]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POINT_KEY]
    return raw.join(keys, same, "left_semi")


def rejected_cells(raw: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Every present measure text that is not a number, counted per distinct cell."""
    keys = (*POINT_KEY, "source_file", "loaded_at")
    any_bad = None
    for m in measures:
        bad = is_rejected_count(m)
        any_bad = bad if any_bad is None else (any_bad | bad)
    stacked = raw.where(any_bad).select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("raw_text")) for m in measures])
        ).alias("cell"),
    )
    cells = stacked.select(*keys, "cell.column_name", "cell.raw_text").where(is_rejected_count("raw_text"))
    return cells.groupBy(*keys, "column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))


def revisions(raw: DataFrame) -> DataFrame:
    """Count-point months delivered more than once, first versus kept recreation visits."""
    visits = F.col("recreation_visits")
    grouped = parsed_deliveries(repeated_deliveries(raw)).groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("source_file").alias("distinct_files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(visits, F.struct("loaded_at", "source_file", visits)).alias("first_visits"),
        F.max_by(visits, kept_order()).alias("kept_visits"),
    )
    return grouped.select(
        *POINT_KEY,
        "deliveries",
        "distinct_files",
        "first_loaded_at",
        "last_loaded_at",
        "first_visits",
        "kept_visits",
        (~F.col("first_visits").eqNullSafe(F.col("kept_visits"))).alias("changed"),
    )


def late_deliveries(raw: DataFrame, late_days: int = 90, very_late_days: int = 365) -> DataFrame:
    """Rows per data month and how many arrived more than ``late_days`` after month end."""
    month_end_day = F.unix_date(F.add_months(F.make_date("year", "month", F.lit(1)), 1))
    lag = (F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)) - month_end_day).cast("bigint")
    return (
        raw.select("year", "month", lag.alias("lag_days"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag_days") > late_days, 1)).alias("late_rows"),
            F.count(F.when(F.col("lag_days") > very_late_days, 1)).alias("very_late_rows"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def unit_dimension(registry: DataFrame, raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """One clean attribute row per registry unit, state repaired from counts and fixes."""
    # The greatest text of a group needs sorted rows, so only the few different states of a unit are compared.
    states = raw.groupBy("unit_code", "state").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    seen = states.groupBy("unit_code").agg(
        F.max("state").alias("count_state"),
        F.min("first").alias("first_count_year"),
        F.max("last").alias("last_count_year"),
    )
    joined = registry.join(seen, "unit_code", "left").join(state_fixes(fixes), "unit_code", "left")
    return joined.select(
        "unit_code",
        "unit_id",
        trim_ws("unit_name").alias("unit_name"),
        "unit_type",
        trim_ws("region").alias("region"),
        F.coalesce("state", "count_state", "fix_state").alias("state"),
        "established_year",
        "closed_year",
        "first_count_year",
        "last_count_year",
        F.col("closed_year").isNull().alias("is_open"),
    )


def attribute_history(v: DataFrame) -> DataFrame:
    """Per unit, the periods in which its name, type and region stayed the same.

    A unit has one row per month at most, so its months fit one window. A missing month ends nothing; a
    designation that returns after another starts a new period.
    """
    months = Window.partitionBy("unit_code").orderBy("year", "month")
    same = ["park_name", "park_type", "region"]
    bearing = F.struct(*same)
    new = F.when(bearing.eqNullSafe(F.lag(bearing).over(months)), 0).otherwise(1)
    spans = (
        v.select("unit_code", "year", "month", *same, new.alias("new"))
        .withColumn("span", F.sum("new").over(months))
        .groupBy("unit_code", "span", *same)
        .agg(F.min(F.make_date("year", "month", F.lit(1))).alias("valid_from"), F.count(F.lit(1)).alias("months"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("unit_code").orderBy("span"))
    return spans.select("unit_code", "valid_from", F.date_sub(following, 1).alias("valid_to"), *same, "months")


def yearly_visits(v: DataFrame) -> DataFrame:
    """Unit-by-year visits from the clean monthly facts (A(u, y) = annual_visits)."""
    # Summed per type first: the greatest text of a group needs sorted rows, sums don't.
    types = v.groupBy("unit_code", "year", "park_type").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("recreation_visits").alias("months_with_visits"),
        F.sum("recreation_visits").alias("annual_visits"),
        F.sum("recreation_hours").alias("annual_hours"),
    )
    return types.groupBy("unit_code", "year").agg(
        F.max("park_type").alias("park_type"),
        F.sum("months").cast("int").alias("months"),
        F.sum("months_with_visits").cast("int").alias("months_with_visits"),
        F.sum("annual_visits").alias("annual_visits"),
        F.sum("annual_hours").alias("annual_hours"),
    )



def annual_visits(raw: DataFrame) -> DataFrame:
    """Visits per unit and year as in ``yearly_visits``, from the few raw columns that decide them.

    Visits come first among the measures that tell deliveries of the same time and file apart, so the others can't change them.
    """
    visits = parse_count("recreation_visits").alias("visits")
    order = F.struct("loaded_at", "source_file", "visits")
    latest = raw.select(*POINT_KEY, "loaded_at", "source_file", visits).repartition(*MONTH_KEY).groupBy(*POINT_KEY).agg(F.max(order).alias("r"))
    return latest.groupBy("unit_code", "year").agg(F.sum("r.visits").alias("annual_visits"))


def count_point_coverage(raw: DataFrame, v: DataFrame) -> DataFrame:
    """Per unit and year: count points seen in the year and months reporting fewer of them.

    A yearly total summed over months that miss count points understates the year, so
    ``short_months`` flags years to review. The distinct count per unit-year aggregates
    partially on (unit, year, count point) before the shuffle; the unit-month facts meet
    the unit-year grain in one join and one aggregation.
    """
    points = raw.groupBy("unit_code", "year").agg(F.countDistinct("count_point").cast("int").alias("points_in_year"))
    cp = F.col("count_points")
    return (
        v.select("unit_code", "year", "count_points")
        .join(points, ["unit_code", "year"])
        .groupBy("unit_code", "year", "points_in_year")
        .agg(
            F.count(F.lit(1)).cast("int").alias("months_reported"),
            F.min(cp).alias("min_points"),
            F.max(cp).alias("max_points"),
            F.count(F.when(cp < F.col("points_in_year"), 1)).cast("int").alias("short_months"),
        )
    )

def total_vintages(raw: DataFrame) -> DataFrame:
    """Each year's visits as known at the end of every later year, from its first delivery to the latest of all.

    A count point's figure changes the total in the year in which it was delivered or revised. The changes are summed
    per data year and delivery year; only that small table is turned into running totals.
    """
    utc = F.to_utc_timestamp("loaded_at", F.current_timezone())
    figure = parse_count("recreation_visits").alias("visits")
    rows = raw.select(*POINT_KEY, "loaded_at", "source_file", figure, F.year(utc).alias("loaded"))
    order = F.struct("loaded_at", "source_file", "visits")
    points = rows.groupBy(*POINT_KEY, "loaded").agg(F.max_by("visits", order).alias("visits"))
    before = F.lag("visits").over(Window.partitionBy(*POINT_KEY).orderBy("loaded"))
    given = lambda c: c.isNotNull().cast("long")
    changes = points.withColumn("before", before).groupBy("year", "loaded").agg(
        F.sum(F.coalesce("visits", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("visits"),
        F.sum(given(F.col("visits")) - given(F.col("before"))).alias("given"),
        F.lit(0).cast("long").alias("months"),
    )
    months = points.groupBy(*MONTH_KEY).agg(F.min("loaded").alias("loaded")).groupBy("year", "loaded").agg(
        F.lit(0).cast("long").alias("visits"), F.lit(0).cast("long").alias("given"), F.count(F.lit(1)).alias("months")
    )
    steps = F.struct("loaded", "visits", "given", "months")
    years = changes.unionByName(months).groupBy("year").agg(
        F.min("loaded").alias("first"), F.max("loaded").alias("last"), F.collect_list(steps).alias("steps")
    )
    # One row per data year is left, so that one task can look at all of them.
    span = F.sequence("first", F.max("last").over(Window.partitionBy(F.lit(0))))
    known = years.withColumn("span", span).select("year", "steps", F.explode("span").alias("as_of_year"))
    so_far = F.filter("steps", lambda s: s["loaded"] <= F.col("as_of_year"))
    total = lambda c: F.aggregate(so_far, F.lit(0).cast("long"), lambda a, s: a + s[c])
    totals = known.select(
        "year", "as_of_year", total("months").alias("unit_months"), F.when(total("given") > 0, total("visits")).alias("total_visits")
    )
    earlier = F.lag("total_visits").over(Window.partitionBy("year").orderBy("as_of_year"))
    return totals.withColumn("change", F.col("total_visits") - earlier)


# DuckDB statements of the same results over the raw tables, used as test references.
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _count_sql(c: str) -> str:
    t = f"replace({_TRIM.format(c=c)}, ',', '')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN CAST({t} AS BIGINT) END"


CLEAN_FACTS_SQL = f"""
WITH parsed AS (
  SELECT unit_code, year, month, count_point, {_TRIM.format(c='park_name')} AS park_name, park_type,
         {_TRIM.format(c='region')} AS region, state, source_file, loaded_at,
         {', '.join(f'{_count_sql(m)} AS {m}' for m in MEASURES)},
         row_number() OVER (PARTITION BY unit_code, year, month, count_point
                            ORDER BY loaded_at DESC, source_file DESC,
                                     {', '.join(f'{m} DESC NULLS LAST' for m in MEASURES)},
                                     park_name DESC, park_type DESC, region DESC, state DESC NULLS LAST) AS rn
  FROM visit_counts
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY unit_code, year, month
                               ORDER BY loaded_at DESC, source_file DESC, count_point DESC) AS an
  FROM parsed WHERE rn = 1
), fix AS (
  SELECT from_value AS unit_code, max(to_value) AS fix_state FROM manual_fixes WHERE field = 'state' GROUP BY 1
), month AS (
  SELECT unit_code, year, month,
         max(CASE WHEN an = 1 THEN park_name END) AS park_name,
         max(CASE WHEN an = 1 THEN park_type END) AS park_type,
         max(CASE WHEN an = 1 THEN region END) AS region,
         max(state) AS raw_state,
         CAST(count(*) AS INTEGER) AS count_points,
         {', '.join(f'sum({m}) AS {m}' for m in MEASURES)}
  FROM kept GROUP BY unit_code, year, month
)
SELECT m.unit_code, m.year, m.month, m.park_name, m.park_type, m.region,
       coalesce(m.raw_state, f.fix_state) AS state, m.count_points, {', '.join(f'm.{m}' for m in MEASURES)}
FROM month m LEFT JOIN fix f ON m.unit_code = f.unit_code
"""

LATE_DELIVERIES_SQL = """
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE lag_days > 90) AS late_rows,
       count(*) FILTER (WHERE lag_days > 365) AS very_late_rows,
       max(lag_days) AS max_lag_days
FROM (SELECT year, month,
             CAST(floor(epoch(loaded_at - (make_date(year, month, 1) + INTERVAL 1 MONTH)) / 86400) AS BIGINT) AS lag_days
      FROM visit_counts)
GROUP BY year, month
"""

YEARLY_VISITS_SQL = f"""
WITH v AS ({CLEAN_FACTS_SQL})
SELECT unit_code, year, max(park_type) AS park_type, CAST(count(*) AS INTEGER) AS months,
       CAST(count(recreation_visits) AS INTEGER) AS months_with_visits,
       sum(recreation_visits) AS annual_visits, sum(recreation_hours) AS annual_hours
FROM v GROUP BY unit_code, year
"""

UNIT_DIMENSION_SQL = """
WITH seen AS (
  SELECT unit_code, max(state) AS count_state, min(year) AS first_count_year, max(year) AS last_count_year
  FROM visit_counts GROUP BY unit_code
), fix AS (
  SELECT from_value AS unit_code, max(to_value) AS fix_state FROM manual_fixes WHERE field = 'state' GROUP BY 1
)
SELECT r.unit_code, r.unit_id, regexp_replace(r.unit_name, '^\\s+|\\s+$', '', 'g') AS unit_name, r.unit_type,
       regexp_replace(r.region, '^\\s+|\\s+$', '', 'g') AS region,
       coalesce(r.state, s.count_state, f.fix_state) AS state, r.established_year, r.closed_year,
       s.first_count_year, s.last_count_year, r.closed_year IS NULL AS is_open
FROM unit_registry r LEFT JOIN seen s USING (unit_code) LEFT JOIN fix f USING (unit_code)
"""

REVISIONS_SQL = f"""
WITH p AS (
  SELECT *, {_count_sql('recreation_visits')} AS rv,
         row_number() OVER (PARTITION BY unit_code, year, month, count_point
                            ORDER BY loaded_at DESC, source_file DESC,
                                     {', '.join(f'{_count_sql(m)} DESC NULLS LAST' for m in MEASURES)},
                                     {_TRIM.format(c='park_name')} DESC, park_type DESC,
                                     {_TRIM.format(c='region')} DESC, state DESC NULLS LAST) AS kn,
         row_number() OVER (PARTITION BY unit_code, year, month, count_point
                            ORDER BY loaded_at, source_file,
                                     {_count_sql('recreation_visits')} NULLS FIRST) AS fn
  FROM visit_counts
), g AS (
  SELECT unit_code, year, month, count_point, count(*) AS deliveries, count(DISTINCT source_file) AS distinct_files,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         max(CASE WHEN fn = 1 THEN rv END) AS first_visits,
         max(CASE WHEN kn = 1 THEN rv END) AS kept_visits
  FROM p GROUP BY unit_code, year, month, count_point
)
SELECT *, first_visits IS DISTINCT FROM kept_visits AS changed FROM g WHERE deliveries > 1
"""

COUNT_POINT_COVERAGE_SQL = f"""
WITH v AS ({CLEAN_FACTS_SQL}),
p AS (SELECT unit_code, year, CAST(count(DISTINCT count_point) AS INTEGER) AS points_in_year
      FROM visit_counts GROUP BY unit_code, year)
SELECT v.unit_code, v.year, p.points_in_year, CAST(count(*) AS INTEGER) AS months_reported,
       min(v.count_points) AS min_points, max(v.count_points) AS max_points,
       CAST(count(*) FILTER (WHERE v.count_points < p.points_in_year) AS INTEGER) AS short_months
FROM v JOIN p ON v.unit_code = p.unit_code AND v.year = p.year
GROUP BY v.unit_code, v.year, p.points_in_year
"""

# Every past state is rebuilt from the deliveries up to then.
TOTAL_VINTAGES_SQL = f"""
WITH d AS (
  SELECT unit_code, year, month, count_point, loaded_at, source_file, year(loaded_at) AS loaded,
         {_count_sql('recreation_visits')} AS n
  FROM visit_counts
), span AS (
  SELECT year, CAST(unnest(generate_series(min(loaded), (SELECT max(loaded) FROM d))) AS INTEGER) AS as_of_year
  FROM d GROUP BY year
), known AS (
  SELECT d.*, as_of_year,
         row_number() OVER (PARTITION BY as_of_year, unit_code, d.year, month, count_point
                            ORDER BY loaded_at DESC, source_file DESC, n DESC NULLS LAST) AS rn
  FROM d JOIN span ON d.year = span.year AND loaded <= as_of_year
), totals AS (
  SELECT year, as_of_year, count(DISTINCT (unit_code, month)) AS unit_months, CAST(sum(n) AS BIGINT) AS total_visits
  FROM known WHERE rn = 1 GROUP BY ALL
)
SELECT *, total_visits - lag(total_visits) OVER (PARTITION BY year ORDER BY as_of_year) AS change FROM totals
"""

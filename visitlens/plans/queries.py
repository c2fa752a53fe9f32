"""Named jobs: each takes a Spark session and the folder of raw tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls; each builds an ``Analysis``
over the folder and selects the published columns of one result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitlens.config import Settings
from visitlens.operators import audits, fee_history, fees, impact, metrics, pricing, quality, reports, visits
from visitlens.plans.model import Analysis
from visitlens.sources.csv_files import read_visit_files
from visitlens.sources.tables import RawTables, delivery


# One analysis per application, folder and settings, with the delivery that it read. Jobs in the same session share
# its built plans and persisted dimension-grain results, as they would share published tables. A changed delivery
# gets a new analysis, and what the old one persisted is released.
_MODELS: dict[tuple[str, str, Settings], tuple[tuple, Analysis]] = {}


def _model(spark: SparkSession, source_dir: str, settings: Settings = Settings()) -> Analysis:
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), settings)
    files = delivery(spark, source_dir)
    if key in _MODELS and _MODELS[key][0] != files:
        _MODELS.pop(key)[1].release()
    if key not in _MODELS:
        _MODELS[key] = (files, Analysis(RawTables(spark, source_dir), settings))
    return _MODELS[key][1]


# Visitation ingest and its reviews.
def visitation_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean unit-month facts: latest delivery per count point, parsed and summed."""
    return _model(spark, source_dir).v


def visitation_from_csv(spark: SparkSession, files: Sequence[str], fixes: DataFrame, set_aside: str) -> DataFrame:
    """Clean unit-month facts from CSV deliveries; records that can't be read are written to the new folder ``set_aside``."""
    rows, rejected = read_visit_files(spark, files)
    rejected.write.parquet(set_aside)
    return visits.visit_facts(rows, fixes)


def visit_total_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's visit total as it was known at the end of every later year, to trace restatements."""
    return visits.total_vintages(RawTables(spark, source_dir).visit_counts)


def visitation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every present raw measure text that is not a number, with its delivery."""
    return visits.rejected_cells(RawTables(spark, source_dir).visit_counts)


def visitation_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count-point months delivered more than once and how recreation visits changed."""
    return visits.revisions(RawTables(spark, source_dir).visit_counts)


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per data month arriving more than 90 / 365 days after the month ended."""
    return _model(spark, source_dir).late()


def unit_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One repaired attribute row per registry unit."""
    return _model(spark, source_dir).units


def yearly_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-by-year visits from the clean monthly facts."""
    return _model(spark, source_dir).a.select(
        "unit_code", "year", "park_type", "months", "months_with_visits", "annual_visits", "annual_hours"
    )



def count_point_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per unit and year, count points in use and months reporting fewer of them."""
    m = _model(spark, source_dir)
    return visits.count_point_coverage(m.t.visit_counts, m.v)


def unit_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which each unit bore the same name, type and region."""
    return visits.attribute_history(_model(spark, source_dir).v)


# Impact reports.
def report_row_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All extracted report rows, numbered per year in reading order."""
    m = _model(spark, source_dir)
    return reports.row_positions(m.report_rows, m.t.report_pages)


def state_impact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What visitors bring to each state and year, and the state's share of all spending."""
    m = _model(spark, source_dir)
    return impact.state_report(m.i, m.units)


def impact_per_visit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending per visit by unit type and year, in dollars of the year and of 2024."""
    m = _model(spark, source_dir)
    return impact.spending_per_visit_trend(m.i, m.t.unit_registry, m.t.price_index)


# Fees.
def fee_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean fee listing: one row per listed name from its latest listing."""
    return _model(spark, source_dir).fees


def fee_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee name to unit by manual fix, exact name or best token-sort score."""
    return _model(spark, source_dir).fee_resolve_view()


def unit_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current per-person fee of every unit; units without one are free."""
    return _model(spark, source_dir).unit_fee


def fee_state_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee names with the states their matched unit reports in the counts."""
    m = _model(spark, source_dir)
    return fees.state_refresh(m.fee_resolution, m.v)


def fee_name_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long fee names rewritten to the short form of the count files."""
    m = _model(spark, source_dir)
    return fees.normalize_names(m.fees, m.t.unit_registry)


def fee_match_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee-name / unit pairs with token-sort similarity of at least 70, ranked."""
    m = _model(spark, source_dir)
    return fees.match_pairs(m.fees, m.t.unit_registry, m.s)


def fee_duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee names listed more than once."""
    return fees.duplicate_listings(RawTables(spark, source_dir).fee_schedule)


def fee_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee names whose fee changed between the first and the last listing."""
    return fees.fee_changes(RawTables(spark, source_dir).fee_schedule)


def fee_revenue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past fee income per unit and year, from the fees in force at the time, beside the projected income."""
    m = _model(spark, source_dir)
    return fee_history.revenue_history(m.v, m.monthly_fees, m.s)


def fee_change_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """How visits moved after each fee change, against units whose fee stayed the same."""
    m = _model(spark, source_dir)
    return fee_history.change_response(m.annual, m.monthly_fees)


def fee_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed fee names per per-person fee bracket."""
    m = _model(spark, source_dir)
    return metrics.fee_tier_counts(m.fees, m.s)


# Reports and impact.
def report_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit rows of the report pages, from cells when present, else from text lines."""
    return _model(spark, source_dir).report_rows


def report_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: extraction method, rows, header and blank cell rows, status."""
    m = _model(spark, source_dir)
    return reports.page_status(m.t.report_pages, m.t.report_cells, m.report_rows)


def report_name_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct report names with footnotes, parentheses and symbols removed."""
    return reports.name_clean(_model(spark, source_dir).report_rows)


def name_clean_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report names cleaned by the rules for earlier reports and for the latest, and which results are unit names."""
    m = _model(spark, source_dir)
    return reports.name_clean_profiles(m.report_rows, m.t.unit_registry)


def short_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned report names shorter than five characters."""
    m = _model(spark, source_dir)
    return reports.short_names(reports.name_clean(m.report_rows), m.s.short_name_length)


def impact_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report and export names mapped to units."""
    return _model(spark, source_dir).impact_resolve_view()


def impact_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly economic impact per unit, duplicate keys summed."""
    return _model(spark, source_dir).i


def impact_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(name, year) keys of the yearly export that occur more than once."""
    return impact.duplicate_keys(RawTables(spark, source_dir).impact_yearly)


def match_confidence_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved names per source and confidence band."""
    m = _model(spark, source_dir)
    return audits.confidence_bands(m.fee_resolution, m.impact_resolution, m.s)


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted units covered by the fee and impact sources, unmatched names."""
    return _model(spark, source_dir).coverage()


def unresolved_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names no rule matched, with their best guess and how often they occur."""
    m = _model(spark, source_dir)
    return audits.unresolved_names(m.fee_resolution, m.fee_listing_names(), m.impact_resolution, m.impact_inputs)


def name_override_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each manual name fix against the match the automatic rules would make."""
    m = _model(spark, source_dir)
    return audits.name_override_audit(m.t.manual_fixes, m.t.unit_registry, m.fee_resolution, m.impact_resolution)


def state_fix_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per analyst state fix: unit-months it filled and whether the unit exists."""
    m = _model(spark, source_dir)
    return quality.state_fix_audit(m.t.manual_fixes, m.v_detail, m.t.visit_counts)


def impact_count_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impact visits against counted visits per unit and year."""
    m = _model(spark, source_dir)
    return metrics.impact_count_reconcile(m.annual, m.i, m.s)


# Analytics.
def annual_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """System-wide recreation visits per year, in millions."""
    return metrics.annual_trend(_model(spark, source_dir).annual)


def type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and visits per unit type over the analysis window."""
    m = _model(spark, source_dir)
    return metrics.type_distribution(m.v, m.s)


def approx_units_per_type(spark: SparkSession, source_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Approximate distinct units per type in a range of years, by default the analysis window, from stored sketches."""
    m = _model(spark, source_dir)
    return metrics.approx_units_per_type(m.unit_sketches, years or m.s.window)


def type_share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unit type's share of all recreation visits in the window."""
    m = _model(spark, source_dir)
    return metrics.type_share(m.v, m.s)



def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each calendar month's share of a unit's recreation visits in the window, for timing peak-season fees."""
    m = _model(spark, source_dir)
    return metrics.monthly_seasonality(m.v, m.s)

def top_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 units with the most recreation visits in the window."""
    m = _model(spark, source_dir)
    return metrics.top_units(m.v, m.units, m.s)


def traffic_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unit classified by mean annual visits into four traffic tiers."""
    m = _model(spark, source_dir)
    return metrics.traffic_tiers(m.annual, m.s)


def traffic_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per traffic tier."""
    m = _model(spark, source_dir)
    return metrics.traffic_tier_counts(metrics.traffic_tiers(m.annual, m.s))


def period_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre- and post-pandemic visits and the recovery index per unit."""
    m = _model(spark, source_dir)
    return metrics.period_compare(m.v, m.s)


def free_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units without an entrance fee and their mean annual visits."""
    m = _model(spark, source_dir)
    return metrics.free_units(m.annual, m.unit_fee, m.units, m.s)


def surcharge_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue of a surcharge at listed surcharge units that have a fee."""
    m = _model(spark, source_dir)
    return metrics.surcharge_estimate(m.annual, m.unit_fee, m.units, m.t.policy_lists, m.s)


def top_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 units with the most visitor spending in the window."""
    m = _model(spark, source_dir)
    return metrics.top_spending(m.i, m.s)


def spending_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and mean spending per visit per spending bracket."""
    m = _model(spark, source_dir)
    return metrics.spending_tiers(m.i, m.s)


def spending_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-count groups by total spending and their share of the system total."""
    m = _model(spark, source_dir)
    return metrics.spending_deciles(m.i, m.s)


def entity_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One metrics row per unit: mean visits, spending per visit, fee, surcharge flag."""
    return _model(spark, source_dir).metrics


def spending_per_visit_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending per visit by the three definitions side by side."""
    m = _model(spark, source_dir)
    return metrics.spending_modes(m.annual, m.i, m.s)


def annual_visit_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed-year and calendar means of annual visits per unit."""
    m = _model(spark, source_dir)
    return metrics.annual_visit_means(m.annual, m.s)


def yoy_consecutive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change only between adjacent calendar years."""
    return metrics.yoy_consecutive(_model(spark, source_dir).annual)


# Eligibility, candidates, projections.
def candidates_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free units with at least one million mean annual visits."""
    return _model(spark, source_dir).candidates_basic


def fee_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee-eligible candidates after the exclusion rules, with their tier."""
    return _model(spark, source_dir).candidates


def exclusion_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free high-traffic units labelled by the first exclusion rule met."""
    return _model(spark, source_dir).exclusion_classes


def tier_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates per unit type and cluster tier."""
    return pricing.tier_by_type(_model(spark, source_dir).candidates)


def cluster_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate, paying and surcharge clusters compared."""
    m = _model(spark, source_dir)
    return pricing.cluster_compare(m.metrics, m.candidates)


def case_study_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly visits of the case-study unit, before and after its fee year."""
    m = _model(spark, source_dir)
    return pricing.case_study_yearly(m.annual, m.units, m.t.policy_lists, m.s)


def case_study_prepost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean annual visits of the case-study unit before and after its fee year."""
    m = _model(spark, source_dir)
    return pricing.case_study_prepost(pricing.case_study_yearly(m.annual, m.units, m.t.policy_lists, m.s), m.s)


def projection_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates, visits and projected revenue per cluster tier."""
    m = _model(spark, source_dir)
    return pricing.projection_by_tier(m.candidates, m.s)


def projection_per_unit(spark: SparkSession, source_dir: str, tier: str | None = None) -> DataFrame:
    """Projected yearly revenue per candidate, optionally for one tier."""
    m = _model(spark, source_dir)
    return pricing.projection_per_unit(m.candidates, m.s, tier)


def sensitivity_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate revenue at several fee levels."""
    m = _model(spark, source_dir)
    return pricing.sensitivity_fee(m.candidates, m.s)


def sensitivity_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate revenue at several capture rates."""
    m = _model(spark, source_dir)
    return pricing.sensitivity_demand(m.candidates, m.s)


def sensitivity_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate revenue over the fee x capture grid."""
    m = _model(spark, source_dir)
    return pricing.sensitivity_grid(m.candidates, m.s)


# Extracts.
def summary_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """8-year visit and impact measures per unit."""
    return _model(spark, source_dir).summary_measures


def summary_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee eligibility, exclusion reason and surcharge flag per unit."""
    return _model(spark, source_dir).summary_eligibility


def summary_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic and fee tiers, diagnosis, cluster tier and projection per unit."""
    return _model(spark, source_dir).summary_pricing


def extract_entity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row-per-unit summary extract."""
    return _model(spark, source_dir).entity_summary


def extract_entity_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit-by-year extract."""
    return _model(spark, source_dir).entity_yearly


# Profiles.
def visitation_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the raw count table."""
    return quality.visitation_profile(RawTables(spark, source_dir).visit_counts)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw count table and of the clean facts."""
    return _model(spark, source_dir).null_counts()


def missing_attribute_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units with raw rows lacking a state and the years affected."""
    return quality.missing_attribute_units(RawTables(spark, source_dir).visit_counts)


def presence_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names seen only before or only from the cut year on."""
    return quality.presence_shift(RawTables(spark, source_dir).visit_counts)


def visit_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys delivered more than once: exact repeats versus conflicting versions."""
    return quality.visit_duplicate_keys(RawTables(spark, source_dir).visit_counts)


def odd_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unexpected characters in raw measure texts, with counts."""
    return quality.odd_characters(RawTables(spark, source_dir).visit_counts)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts at each cleaning stage."""
    return _model(spark, source_dir).stage_rows()


def sample_unit_months(spark: SparkSession, source_dir: str, fraction: float | None = None, seed: int | None = None) -> DataFrame:
    """A seeded, partition-independent random sample of clean unit-month rows."""
    m = _model(spark, source_dir)
    f = m.s.sample_fraction if fraction is None else fraction
    sd = m.s.sample_seed if seed is None else seed
    sample = quality.sample_rows(m.v, ["unit_code", "year", "month"], f, sd)
    return sample.select("unit_code", "year", "month", "park_name", "recreation_visits")

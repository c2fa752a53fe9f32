"""Metrics, fee eligibility and projections over eight invented units, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from visitlens.operators import metrics, pricing

UNITS = {
    "A": ("Alder Ridge NP", "National Park"),
    "B": ("Birch NMEM", "National Memorial"),
    "C": ("Cedar Shore NRA", "National Recreation Area"),
    "D": ("Dune Lake NL", "National Lakeshore"),
    "E": ("Elm Heights NP", "National Park"),
    "F": ("Fern Hollow NM", "National Monument"),
    "G": ("Gorse PKWY", "Parkway"),
    "H": ("Hazel Woods NHP", "National Historical Park"),
}
VISITS = [
    ("A", 2023, 2_000_000), ("A", 2024, 2_000_003), ("A", 2016, 9), ("B", 2023, 1_500_000), ("C", 2023, 1_200_000), ("D", 2023, 1_000_000),
    ("E", 2023, 4_000_000), ("F", 2023, 50_000), ("G", 2023, 1_100_000), ("H", 2022, 1_200_000), ("H", 2023, 1_400_000),
]
IMPACT = [("A", 2023, 100.0, 5000.0), ("A", 2024, 300.0, 27000.0), ("B", 2024, 0.0, 100.0), ("E", 2023, 200.0, 30000.0), ("F", 2024, 10.0, 299.0)]
POLICY = [("surcharge", "Elm Heights NP"), ("urban_exclusion", "Cedar Shore NRA"), ("case_study", "Hazel Woods NHP"), ("tier1_type", "National Park")]


@pytest.fixture(scope="module")
def t(spark):
    """The input tables and, from them, the metrics and candidates."""
    make = spark.createDataFrame
    units = make([(c, n, k, "XX", "West") for c, (n, k) in UNITS.items()], "unit_code string, unit_name string, unit_type string, state string, region string")
    a = make(VISITS, "unit_code string, year int, annual_visits long")
    i = make([(UNITS[c][0], c, *r) for c, *r in IMPACT], "park_name string, unit_code string, year int, recreation_visits double, visitor_spending double")
    fees = {"E": D("12.00"), "F": D("4.00")}
    unit_fee = make([(c, fees.get(c), fees.get(c)) for c in UNITS], "unit_code string, entrance_fee decimal(10,2), per_person_fee decimal(10,2)")
    policy = make(POLICY * 2, "list_name string, value string")
    measured = metrics.entity_metrics(a, i, unit_fee, units, policy)
    basic = pricing.candidates_basic(measured)
    return SimpleNamespace(a=a, i=i, units=units, unit_fee=unit_fee, policy=policy, metrics=measured, basic=basic, candidates=pricing.fee_candidates(basic, policy))


def rows(frame, *columns: str) -> set[tuple]:
    found = [tuple(r) for r in (frame.select(*columns) if columns else frame).collect()]
    assert len({*found}) == len(found)
    return {*found}


def test_unit_metrics(t):
    found = rows(t.metrics, "unit_code", "avg_annual_visits", "spending_per_visit", "per_person_fee", "is_surcharge")
    assert found == {
        ("A", 2_000_002, D("80.00"), D("0.00"), 0), ("B", 1_500_000, None, D("0.00"), 0), ("C", 1_200_000, None, D("0.00"), 0),
        ("D", 1_000_000, None, D("0.00"), 0), ("E", 4_000_000, D("150.00"), D("12.00"), 1), ("F", 50_000, D("29.90"), D("4.00"), 0),
        ("G", 1_100_000, None, D("0.00"), 0), ("H", 1_300_000, None, D("0.00"), 0),
    }


def test_traffic_tiers_exclude_their_lower_bound(t):
    assert rows(metrics.traffic_tier_counts(metrics.traffic_tiers(t.a)), "tier_rank", "unit_count") == {(1, 1), (2, 5), (3, 1), (4, 1)}


def test_fee_brackets(spark):
    fees = [None, "0", "9.99", "10", "15", "19.99", "20"]
    listing = spark.createDataFrame([(f and D(f),) for f in fees], "per_person_fee decimal(10,2)")
    assert rows(metrics.fee_tier_counts(listing)) == {("$0 (free)", 1, 2), ("$1-9", 2, 1), ("$10-14", 3, 1), ("$15-19", 4, 2), ("$20+", 5, 1)}


def test_free_units(t):
    assert rows(metrics.free_units(t.a, t.unit_fee, t.units), "unit_code") == {(c,) for c in "ABCDGH"}


def test_surcharge_revenue(t):
    found = metrics.surcharge_estimate(t.a, t.unit_fee, t.units, t.policy)
    assert rows(found, "unit_code", "avg_visits", "revenue") == {("E", 4_000_000, D(44_800_000))}


def test_spending(t):
    top = rows(metrics.top_spending(t.i), "rank", "unit_code", "spending_per_visit")
    assert top == {(1, "A", D("80.00")), (2, "E", D("150.00")), (3, "F", D("29.90")), (4, "B", None)}
    assert rows(metrics.spending_tiers(t.i)) == {
        ("$0-29 (urban trip)", 1, 1, D("29.90")), ("$60-99 (destination)", 3, 1, D("80.00")), ("$150+ (premium)", 5, 1, D("150.00"))
    }
    shares = rows(metrics.spending_deciles(t.i), "decile", "unit_count", "pct_of_system")
    assert shares == {(1, 1, D("51.28")), (2, 1, D("48.08")), (3, 1, D("0.48")), (4, 1, D("0.16"))}


def test_definitions_of_spending_per_visit_differ(t):
    found = rows(metrics.spending_modes(t.a, t.i).where("unit_code = 'A'"))
    assert found == {("A", D("80.00"), D("70.00"), D("0.01"))}


def test_reconciled_counts(t):
    found = rows(metrics.impact_count_reconcile(t.a, t.i), "unit_code", "year", "diff_pct", "status")
    assert {("A", 2023, D("-100.0"), "both"), ("F", 2024, None, "impact_only"), ("F", 2023, None, "counts_only")} <= found
    assert len(found) == 12


def test_candidates(t):
    assert rows(t.basic, "unit_code") == {(c,) for c in "ABCDGH"}
    assert rows(t.candidates, "unit_code", "cluster_tier") == {("A", "Tier 1"), ("D", "Tier 2")}
    assert rows(pricing.tier_by_type(t.candidates)) == {("National Park", "Tier 1", 1), ("National Lakeshore", "Tier 2", 1)}


def test_exclusion_classes(t):
    found = {c: label.split(":")[-1].split("(")[0].strip() for c, label in rows(pricing.exclusion_classes(t.basic, t.policy), "unit_code", "classification")}
    assert found == {"B": "Memorial", "C": "Urban NRA", "G": "Parkway"} | dict.fromkeys("ADH", "Fee-eligible candidate")


def test_summary_eligibility(t):
    found = {c: (ok, reason and reason.split(":")[0], extra) for c, ok, reason, extra in rows(pricing.summary_eligibility(t.a.select("unit_code").distinct(), t.units, t.policy))}
    assert found == {"B": (0, "Memorial", 0), "C": (0, "Urban NRA/NHP", 0), "G": (0, "Parkway", 0), "E": (1, None, 1)} | dict.fromkeys("ADFH", (1, None, 0))


def test_clusters(t):
    assert rows(pricing.cluster_compare(t.metrics, t.candidates)) == {
        ("candidate", 2, 1_500_001, D("80.00"), D("0.00")), ("paid", 1, 50_000, D("29.90"), D("4.00")), ("surcharge", 1, 4_000_000, D("150.00"), D("12.00"))
    }


def test_case_study(t):
    yearly = pricing.case_study_yearly(t.a, t.units, t.policy)
    assert rows(yearly) == {("Hazel Woods NHP", 2022, 1_200_000, "Pre-fee"), ("Hazel Woods NHP", 2023, 1_400_000, "Post-fee")}
    assert rows(pricing.case_study_prepost(yearly)) == {("Pre-fee (2017-2022)", D("1200000.00")), ("Post-fee (2023-2024)", D("1400000.00"))}


def test_projections(t):
    assert rows(pricing.projection_by_tier(t.candidates)) == {("Tier 1", 1, 2_000_002, D(7_000_007)), ("Tier 2", 1, 1_000_000, D(3_500_000))}
    assert rows(pricing.projection_per_unit(t.candidates, tier="Tier 2"), "unit_code", "projected_revenue") == {("D", D(3_500_000))}


def test_sensitivity(t):
    assert rows(pricing.sensitivity_fee(t.candidates)) == {(3, D(6_300_004)), (5, D(10_500_007)), (7, D(14_700_010)), (10, D(21_000_014))}
    demand = dict(rows(pricing.sensitivity_demand(t.candidates)))
    assert len(demand) == 6 and demand[D("0.65")] == 9_750_007
    grid = {(f, c): r for f, c, r in rows(pricing.sensitivity_grid(t.candidates))}
    assert len(grid) == 25 and grid[3, D("0.50")] == 4_500_003 and grid[7, D("0.90")] == 18_900_013

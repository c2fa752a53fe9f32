"""Fee names matched to invented units, and the reviews of such matches."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from visitlens.operators import audits, fees


@pytest.fixture(scope="module")
def t(spark):
    make = spark.createDataFrame
    registry = make(
        [("A", "Alder Ridge NP", "National Park"), ("B", "Birch NM", "National Monument"), ("C", "Cedar NS", "National Seashore")],
        "unit_code string, unit_name string, unit_type string",
    )
    fixes = make([(1, "name", "The Old Place", "Birch NM"), (2, "name", "Nowhere", "No Such Unit")], "fix_id long, field string, from_value string, to_value string")
    listing = [
        ("Alder Ridge National Park", "$20", "per-vehicle", 1),
        ("Alder Ridge Natl Park", "$9", "per-person", 2),
        ("The Old Place", "$0", "per-person", 1),
        ("Qqq Zzz", "$1", "per-person", 1),
        ("Qqq Zzz", "$1", "per-person", 1),
    ]
    schedule = make([(n, "XX", f, k, datetime(2024, 1, day)) for n, f, k, day in listing], "unit_name_long string, location string, typical_fee string, fee_type string, listed_at timestamp")
    clean = fees.clean_fees(schedule)
    resolved = fees.resolve_detail(clean, registry, fixes).persist()
    return SimpleNamespace(registry=registry, fixes=fixes, schedule=schedule, fees=clean, resolved=resolved)


def rows(frame) -> set[tuple]:
    return {tuple(r) for r in frame.collect()}


def test_names_are_matched_by_fix_text_or_likeness(t):
    found = {r["fee_name"]: (r["unit_code"], r["method"]) for r in t.resolved.collect()}
    assert found == {
        "Alder Ridge National Park": ("A", "exact"),
        "Alder Ridge Natl Park": ("A", "fuzzy"),
        "The Old Place": ("B", "manual"),
        "Qqq Zzz": (None, "unmatched"),
    }


def test_latest_listing_sets_a_units_fee(t):
    found = fees.unit_fees(t.registry, t.fees, t.resolved).select("unit_code", "fee_name", "per_person_fee", "is_free")
    assert rows(found) == {("A", "Alder Ridge Natl Park", D("9.00"), False), ("B", "The Old Place", D("0.00"), True), ("C", None, None, True)}


def test_short_names(t):
    found = {r["fee_name"]: (r["short_name"], r["matches_unit"]) for r in fees.normalize_names(t.fees, t.registry).collect()}
    assert found["Alder Ridge National Park"] == ("Alder Ridge NP", True) and found["Qqq Zzz"] == ("Qqq Zzz", False)


def test_states_come_from_the_counts(spark, t):
    v = spark.createDataFrame([("A", "XX"), ("A", "YY"), ("A", "YY"), ("B", None)], "unit_code string, state string")
    first = "Alder Ridge National Park"
    found = rows(fees.state_refresh(t.resolved, v))
    assert {(first, "A", "XX"), (first, "A", "YY"), ("The Old Place", "B", None)} <= found and len(found) == 5


def test_coverage(spark, t):
    counted = spark.createDataFrame([("A",), ("A",), ("C",)], "unit_code string")
    assert rows(audits.coverage("fees", counted, t.resolved)) == {("fees", 2, 1, 1, 1, 1)}


def test_confidence_bands(t):
    found = rows(audits.confidence_bands(t.resolved, t.resolved))
    assert found == {("fees", "high", 3, 1), ("fees", "low", 1, 0), ("impact", "exact", 2, 1), ("impact", "review", 2, 0)}


def test_unresolved_names_count_their_listings(t):
    inputs = t.schedule.selectExpr("unit_name_long AS name")
    none = t.resolved.where("false").withColumnRenamed("fee_name", "name")
    found = audits.unresolved_names(t.resolved, inputs.withColumnRenamed("name", "fee_name"), none, inputs).select("source", "name", "occurrences")
    assert rows(found) == {("fees", "Qqq Zzz", 2)}

"""Past fees, answers to fee changes, forecasts and designations over a few invented units."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from visitlens.functions.text import clean_latest_report_name
from visitlens.operators import fee_history, reports, visits

PERIODS = "unit_name_long string, typical_fee string, fee_type string, valid_from timestamp, valid_to timestamp"


def rows(frame) -> set[tuple]:
    return {tuple(r) for r in frame.collect()}


def resolved(spark):
    return spark.createDataFrame([("Alder", "A", "exact"), ("Elsewhere", None, "unmatched")], "fee_name string, unit_code string, method string")


def test_income_uses_the_fee_of_each_month(spark):
    later = ("Alder", "$20", "per-vehicle", datetime(2020, 3, 1), None)
    periods = spark.createDataFrame(
        [
            (" Alder ", "$5 ", "per-person", datetime(2020, 1, 1), datetime(2020, 3, 31)),
            later,
            later,
            ("Alder", "", "per-person", datetime(2020, 4, 1), datetime(2020, 4, 1)),
            ("Alder", "$99", "per-person", datetime(2020, 5, 2), datetime(2020, 5, 31)),
            ("Elsewhere", "$50", "per-person", datetime(2020, 1, 1), None),
        ],
        PERIODS,
    )
    months = [("A", 2020, 1, 100), ("A", 2020, 2, None), ("A", 2020, 3, 10), ("A", 2020, 4, 1), ("A", 2020, 5, 1), ("B", 2020, 1, None)]
    v = spark.createDataFrame(months, "unit_code string, year int, month int, recreation_visits long")
    fees = fee_history.monthly_fees(periods, resolved(spark), v)
    # January and February cost 5, March and May 20 / 2.5; April's latest period has no readable fee.
    assert rows(fee_history.revenue_history(v, fees)) == {
        ("A", 2020, 112, Decimal("0.00"), Decimal("8.00"), Decimal("588.00"), Decimal(392)),
        ("B", 2020, None, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None),
    }


def test_fee_change_is_measured_against_unchanged_units(spark):
    periods = spark.createDataFrame([("Alder", "$5", "per-person", datetime(2020, 6, 1), None)], PERIODS)
    years = [("A", 2019, 100), ("A", 2021, 80), ("B", 2019, 40), ("B", 2021, 100), ("C", 2019, 60), ("C", 2021, 100), ("D", 2019, 9)]
    a = spark.createDataFrame(years, "unit_code string, year int, annual_visits long")
    found = fee_history.change_response(a, fee_history.monthly_fees(periods, resolved(spark), a)).collect()
    assert [tuple(r)[:7] for r in found] == [("A", 2020, Decimal("0.00"), Decimal("5.00"), 100, 80, 2.0)]
    assert found[0]["demand_factor"] == pytest.approx(0.4)


def test_designation_that_returns_starts_a_new_period(spark):
    months = [(2020, 1, "Alder NM"), (2020, 3, "Alder NM"), (2020, 4, "Alder NP"), (2021, 1, "Alder NM")]
    v = spark.createDataFrame([("A", y, m, n, "T", None) for y, m, n in months], "unit_code string, year int, month int, park_name string, park_type string, region string")
    assert rows(visits.attribute_history(v)) == {
        ("A", date(2020, 1, 1), date(2020, 3, 31), "Alder NM", "T", None, 2),
        ("A", date(2020, 4, 1), date(2020, 12, 31), "Alder NP", "T", None, 1),
        ("A", date(2021, 1, 1), None, "Alder NM", "T", None, 1),
    }


def test_latest_report_names(spark):
    names = {"Alder NP A,B": "Alder NP", "Alder NP d": "Alder NP", "Alder NPA": "Alder NPA", "Alder (Ohio) NP": "Alder NP", "NP&PRES": "NP & PRES", "NP&": "NP & "}
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    assert dict(frame.select("name", clean_latest_report_name("name")).collect()) == names


def test_name_profiles_tell_known_names(spark):
    report = spark.createDataFrame([("Alder NRA",), ("Alder NRA",), ("Old Alder D",)], "raw_name string")
    registry = spark.createDataFrame([("Alder NRA", "Old Alder"), ("Alder NRA", None)], "unit_name string, former_name string")
    assert rows(reports.name_clean_profiles(report, registry)) == {
        ("Alder NRA", "Alder NR", "Alder NRA", True, False, True),
        ("Old Alder D", "Old Alder D", "Old Alder", False, False, True),
    }

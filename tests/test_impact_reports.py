"""Impact by state and by unit type, against figures worked out by hand."""

from __future__ import annotations

import pytest

from visitlens.operators.impact import spending_per_visit_trend, state_report

HISTORY = "unit_code string, year int, recreation_visits double, visitor_spending double, jobs_supported double, labor_income double, value_added double, economic_output double"


@pytest.fixture
def history(spark):
    rows = [("AAAA", 2023, 10.0, 300.0), ("BBBB", 2023, 30.0, 100.0), ("CCCC", 2023, 0.0, 0.0), ("AAAA", 2024, 0.0, 0.0)]
    return spark.createDataFrame([(*r, 1.0, 2.0, 3.0, 4.0) for r in rows], HISTORY)


def test_state_report(spark, history):
    units = spark.createDataFrame([("AAAA", "OH"), ("BBBB", None), ("CCCC", None)], "unit_code string, state string")
    rows = {(r["state"], r["year"]): r for r in state_report(history, units).collect()}
    assert {k: (r["units"], r["visitor_spending"], r["spending_share_pct"]) for k, r in rows.items()} == {
        ("OH", 2023): (1, 300.0, 75.0),
        (None, 2023): (2, 100.0, 25.0),
        ("OH", 2024): (1, 0.0, None),
    }
    assert rows[None, 2023]["economic_output"] == 8.0


def test_spending_per_visit(spark, history):
    registry = spark.createDataFrame([("AAAA", "Park"), ("BBBB", "Park"), ("CCCC", "Lake")], "unit_code string, unit_type string")
    prices = spark.createDataFrame([(2023, 100.0), (2024, 150.0)], "year int, index_value double")
    rows = spending_per_visit_trend(history, registry, prices).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == {
        ("Park", 2023): (2, 40.0, 400.0, 10.0, 15.0),
        ("Lake", 2023): (1, 0.0, 0.0, None, None),
        ("Park", 2024): (1, 0.0, 0.0, None, None),
    }

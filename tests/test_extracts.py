"""Extracts, their checks and smaller reports against rows worked out by hand. All names and figures are made up."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from visitlens.operators import extracts, impact, metrics, quality, reports
from visitlens.sources.sinks import export_csv

IMPACT = "unit_code string, year int, recreation_visits double, visitor_spending double, economic_output double, jobs_supported double, labor_income double"


def values(df) -> dict:
    """Rows by their first column."""
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def units(spark):
    return spark.createDataFrame([("A", "Elm NP", "National Park", "UT", "West"), ("B", "Oak NM", "National Monument", None, "East")], "unit_code string, unit_name string, unit_type string, state string, region string")


def test_yearly_extract(spark, units):
    a = spark.createDataFrame([("A", 1978, 5), ("A", 2019, 1000), ("A", 2021, 1155), ("A", 2022, 0), ("A", 2023, 10), ("A", 2025, 1), ("B", 2020, None), ("B", 2021, 3)], "unit_code string, year int, annual_visits long")
    i = spark.createDataFrame([("A", 2021, 9.0, 2310.5, 2.5, 1.4, 7.0), ("A", 2022, 9.0, 50.0, 1.0, 1.0, 1.0), ("B", 2021, 9.0, 0.0, 1.0, 1.0, 1.0)], IMPACT)
    fee = spark.createDataFrame([("A", D("7.50"))], "unit_code string, per_person_fee decimal(10,2)")
    tier = spark.createDataFrame([("B", "Tier 2")], "unit_code string, cluster_tier string")
    got = {(r["unit_code"], r["year"]): tuple(r)[6:] for r in extracts.entity_yearly(a, i, fee, tier, units).collect()}
    rest = (None,) * 5
    assert got == {
        ("A", 2019): (1000, None, *rest, D("7.50"), None),
        ("A", 2021): (1155, D("15.5"), D(2311), D(3), D(1), D(7), D("2.00"), D("7.50"), None),
        ("A", 2022): (0, D("-100.0"), D(50), D(1), D(1), D(1), None, D("7.50"), None),
        ("A", 2023): (10, None, *rest, D("7.50"), None),
        ("B", 2020): (None, None, *rest, None, "Tier 2"),
        ("B", 2021): (3, None, D(0), D(1), D(1), D(1), None, None, "Tier 2"),
    }


def test_summary_extract(spark, units, tmp_path):
    v = spark.createDataFrame([("A", 2016, 99), ("A", 2017, 10), ("A", 2024, 18), ("A", 2024, None), ("B", 2020, 5)], "unit_code string, year int, recreation_visits long")
    i = spark.createDataFrame([("A", 2017, 10.0, 25.0, 5.0, 1.0, 2.0), ("A", 2018, 0.0, 10.0, 6.0, 2.0, 3.0), ("A", 2025, 1.0, 9.0, 9.0, 9.0, 9.0)], IMPACT)
    measures = extracts.summary_measures(v, i)
    assert values(measures) == {"A": (28, 4, 18, D(35), D(18), D(11), D(6), D(2), D(3), D("2.50")), "B": (5, 1, 0, *(None,) * 7)}
    fee = spark.createDataFrame([("A", D("30.00"), "per-vehicle", D("7.50"))], "unit_code string, entrance_fee decimal(10,2), fee_type string, per_person_fee decimal(10,2)")
    eligible = spark.createDataFrame([("A", 0, "has a fee", 1)], "unit_code string, is_fee_eligible int, exclusion_reason string, is_surcharge int")
    pricing = spark.createDataFrame([("B", "low", "free", "fine", "Tier 1", D(9))], "unit_code string, traffic_tier string, fee_tier string, pricing_diagnosis string, cluster_tier string, projected_fee_revenue_5_usd decimal(20,0)")
    out = extracts.entity_summary(measures, eligible, pricing, fee, units)
    assert out.columns == [*extracts.SUMMARY_COLUMNS] and len(out.columns) == 26
    rows = {r["unit_code"]: r.asDict() for r in out.collect()}
    assert (rows["A"]["park_name"], rows["A"]["entrance_fee"], rows["A"]["exclusion_reason"], rows["A"]["traffic_tier"]) == ("Elm NP", D("30.00"), "has a fee", None)
    assert (rows["B"]["region"], rows["B"]["entrance_fee"], rows["B"]["is_surcharge"], rows["B"]["cluster_tier"], rows["B"]["projected_fee_revenue_5_usd"]) == ("East", None, None, "Tier 1", D(9))
    export_csv(out.coalesce(1), str(tmp_path / "csv"))
    lines = [x for p in (tmp_path / "csv").glob("*.csv") for x in p.read_text().splitlines()]
    assert lines[0] == ",".join(extracts.SUMMARY_COLUMNS) and len(lines) == 3


def test_extract_checks(spark):
    frame = spark.createDataFrame
    v = frame([("A", 2020), ("A", 2020), ("A", 2021), ("B", 2025)], "unit_code string, year int")
    classes = frame([("Elm NP", "Fee-eligible candidate"), ("Case NP", "Fee-eligible candidate"), ("Oak NM", "other")], "park_name string, classification string")
    policy = frame([("case_study", "Case NP")], "list_name string, value string")
    money = lambda *x: frame([(D(y),) for y in x], "projected_revenue decimal(20,0)")
    def checks(written, surcharge, total):
        cands, flags = frame([("A",)], "unit_code string"), frame([("A", surcharge)], "unit_code string, is_surcharge int")
        return values(extracts.extract_checks(frame(written, "unit_code string, year int"), v, cands, classes, flags, money(3_000_000, 1_500_000), money(total), policy))

    good = checks([("A", 2020), ("A", 2021)], 0, 4_501_000)
    assert good == {"yearly_rows": (2, 2, True), "yearly_key_dups": (0, 0, True), "candidate_rows": (1, 1, True), "candidate_and_surcharge": (0, 0, True), "projected_revenue_musd": (4.5, 4.5, True)}
    bad = checks([("A", 2020), ("A", 2020), ("A", 2021)], 1, 4_600_000)
    assert bad == {"yearly_rows": (3, 2, False), "yearly_key_dups": (1, 0, False), "candidate_rows": (1, 1, True), "candidate_and_surcharge": (1, 0, False), "projected_revenue_musd": (4.5, 4.6, False)}


def test_impact_history_sums_matched_rows(spark):
    rows = [("Elm NP", 2020, 1.0), ("Elm", 2020, None), ("Elm NP", 2021, 4.0), ("who", 2020, 8.0)]
    inputs = spark.createDataFrame([(n, y, *[x] * 6) for n, y, x in rows], "name string, year int, " + ", ".join(f"{c} double" for c in impact.FIGURES))
    names = spark.createDataFrame([("Elm NP", "A", "exact"), ("Elm", "A", "fuzzy"), ("who", None, "unmatched")], "name string, unit_code string, method string")
    registry = spark.createDataFrame([("A", "Elm NP ")], "unit_code string, unit_name string")
    got = {tuple(r) for r in impact.impact_history(inputs, names, registry).collect()}
    assert got == {("A", 2020, "Elm NP", *[1.0] * 6, 2), ("A", 2021, "Elm NP", *[4.0] * 6, 1)}
    export = spark.createDataFrame([("a", 1, 2.0), ("a", 1, None), ("a", 2, 1.0), (None, 1, 1.0), (None, 1, 1.0)], "park_name string, year int, recreation_visits double")
    assert {tuple(r) for r in impact.duplicate_keys(export).collect()} == {("a", 1, 2, 2.0), (None, 1, 2, 2.0)}


def test_page_status_and_names(spark):
    pages = spark.createDataFrame([(1, 2010, 1), (2, 2010, 2), (3, 2011, 1)], "doc_id long, report_year int, page_no int")
    cells = spark.createDataFrame([(1, ["Unit", "x"]), (1, [" ", ""]), (1, ["Elm NP", "1"]), (3, ["Unit"])], "doc_id long, cells array<string>")
    rows = spark.createDataFrame([(1, "Elm (UT) A,B"), (2, "Oak & Ash*"), (2, "X (Y)"), (2, "(UT)")], "doc_id long, raw_name string")
    assert values(reports.page_status(pages, cells, rows)) == {1: (2010, 1, "cells", 1, 1, 1, "ok"), 2: (2010, 2, "text", 3, 0, 0, "ok"), 3: (2011, 1, "cells", 0, 1, 0, "failed")}
    clean = reports.name_clean(rows)
    short = values(reports.short_names(clean))
    assert short.keys() == {r["raw_name"] for r in clean.collect() if len(r["clean_name"]) < 5} >= {"X (Y)", "(UT)"}
    assert "(" not in "".join(r["clean_name"] for r in clean.collect()) and values(clean)["Oak & Ash*"] == ("Oak & Ash",)


def test_state_fixes_and_stage_counts(spark):
    fixes = spark.createDataFrame([(1, "state", "A", "UT"), (2, "state", "Z", "CA"), (3, "name", "A", "b")], "fix_id long, field string, from_value string, to_value string")
    detail = spark.createDataFrame([("A", "fix"), ("A", "fix"), ("A", "raw"), ("B", "raw")], "unit_code string, state_source string")
    assert values(quality.state_fix_audit(fixes, detail, detail)) == {1: ("A", "UT", 2, 1, True), 2: ("Z", "CA", 0, 0, False)}
    assert values(quality.stage_row_counts([("all", detail), ("known", spark.sql("SELECT 7L AS rows"))])) == {"all": (4,), "known": (7,)}


def test_unit_counts_from_sketches(spark):
    v = spark.range(30_000).selectExpr("'T' || id % 2 AS park_type", "cast(2015 + id % 7 AS int) AS year", "'U' || id % 9000 AS unit_code").union(spark.sql("SELECT 'small', 2018, 'U1' UNION ALL SELECT 'small', 2019, 'U1' UNION ALL SELECT null, 2018, null"))
    sketches = metrics.unit_sketches(v)
    for years in ((2017, 2024), (2018, 2018), (2019, 2020)):
        want = values(v.where(f"year BETWEEN {years[0]} AND {years[1]}").groupBy("park_type").agg({"unit_code": "approx_count_distinct"}))
        exact = values(v.where(f"year BETWEEN {years[0]} AND {years[1]}").selectExpr("park_type", "unit_code").distinct().groupBy("park_type").agg({"unit_code": "count"}))
        got = values(metrics.approx_units_per_type(sketches, years))
        assert got.keys() == want.keys() and all(abs(got[t][0] - n) <= 0.03 * n for t, (n,) in exact.items())

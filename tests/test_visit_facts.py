"""How the clean visit facts are computed."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlens.operators import pricing, visits
from visitlens.plans.model import Analysis
from visitlens.sources.tables import VISIT_COUNTS, RawTables


def test_deliveries_are_moved_once(spark):
    """Count points and months are grouped where the rows are after one exchange."""
    raw = spark.range(1).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in VISIT_COUNTS])
    months = visits.latest_deliveries(raw).groupBy(*visits.MONTH_KEY).count()
    assert months._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(unit_code") == 1


def test_yearly_totals_from_few_columns_are_those_of_the_clean_facts(spark, sample_dir):
    tables = RawTables(spark, sample_dir)
    rows = tables.visit_counts.limit(500)
    # The same deliveries again, with other figures: made up for the test.
    again = rows.withColumns({"recreation_visits": F.reverse("recreation_visits"), "recreation_hours": F.lit("7")})
    raw = tables.visit_counts.union(again)
    clean = visits.yearly_visits(visits.visit_facts(raw, tables.manual_fixes)).select("unit_code", "year", "annual_visits")
    assert sorted(map(tuple, visits.annual_visits(raw).collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_yearly_visits_do_not_need_all_clean_facts(spark, sample_dir):
    model = Analysis(RawTables(spark, sample_dir))
    assert pricing.case_study_yearly(model.annual, model.units, model.t.policy_lists).columns
    assert "v_detail" not in vars(model)

"""The analysis model: every clean table and derived result of one delivery, built lazily.

``Analysis`` wires the operators together in dependency order. Each property is
built once per instance, so a query that needs V in several branches refers to one
logical plan and Spark reuses its exchanges. ``refresh_all`` replaces the heavy
intermediate results by the tables it has just written, which cuts lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.config import Settings
from visitlens.operators import audits, extracts, fee_history, fees, impact, metrics, pricing, quality, reports, visits
from visitlens.session import run_dir, shared_dir
from visitlens.sources.sinks import write_table
from visitlens.sources.tables import RawTables


class Analysis:
    """Lazily built clean tables and results over one folder of raw tables."""

    def __init__(self, tables: RawTables, settings: Settings = Settings(), written: dict[str, DataFrame] | None = None):
        self.t = tables
        self.s = settings
        self.written = written or {}
        self._kept: list[DataFrame] = []

    def _cut(self, name: str, build) -> DataFrame:
        """A written table when given, else the built result checkpointed to the shared folder.

        Used for the name-resolution maps: they are dimension grain, and their plans (token
        prefix joins and LCS expressions over several levels) are large, so cutting their
        lineage keeps every downstream plan small and a lost executor recomputes nothing
        upstream of the checkpoint.
        """
        if name in self.written:
            return self.written[name]
        shared_dir(self.t.spark)
        return build().checkpoint()

    def _pick(self, name: str, build, keep: bool = False) -> DataFrame:
        """A written table when given, else the built result.

        ``keep`` persists results whose grain is a dimension (units, names, unit-years):
        they are small next to the facts and read by many jobs. Spark's cache manager
        matches later identical plans to the persisted data, so jobs in the same session
        share one computation of them, as they would share a published table.
        """
        if name in self.written:
            return self.written[name]
        out = build()
        if keep:
            out = out.persist()
            self._kept.append(out)
        return out

    def release(self) -> None:
        """Unpersist every result this analysis persisted."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # Visitation.
    @cached_property
    def v_detail(self) -> DataFrame:
        """Clean facts, stored once: everything else reads them, column by column, in place of the raw counts."""
        if "visits_detail" in self.written:
            return self.written["visits_detail"]
        facts = visits.visit_facts_detail(self.t.visit_counts, self.t.manual_fixes)
        return write_table(facts, f"{run_dir(self.t.spark, 'facts')}/visits_detail")

    def _has_facts(self) -> bool:
        return "v_detail" in vars(self) or "visits" in self.written

    @cached_property
    def v(self) -> DataFrame:
        return self._pick("visits", lambda: self.v_detail.select(*visits.V_COLUMNS))

    @cached_property
    def units(self) -> DataFrame:
        return self._pick(
            "units", lambda: visits.unit_dimension(self.t.unit_registry, self.t.visit_counts, self.t.manual_fixes), True
        )

    @cached_property
    def a(self) -> DataFrame:
        return self._pick("yearly_visits", lambda: visits.yearly_visits(self.v), True)

    @cached_property
    def annual(self) -> DataFrame:
        """Visits per unit and year alone. The clean facts take long to build, so they are only read if they are at hand."""
        if self._has_facts():
            return self.a
        return self._pick("annual_visits", lambda: visits.annual_visits(self.t.visit_counts), True)

    @cached_property
    def unit_sketches(self) -> DataFrame:
        return self._pick("unit_sketches", lambda: metrics.unit_sketches(self.v, self.s), True)

    # Fees.
    @cached_property
    def fees(self) -> DataFrame:
        return self._pick("fees", lambda: fees.clean_fees(self.t.fee_schedule, self.s))

    @cached_property
    def fee_resolution(self) -> DataFrame:
        return self._cut(
            "fee_name_map",
            lambda: fees.resolve_detail(self.fees, self.t.unit_registry, self.t.manual_fixes, self.s),
        )

    @cached_property
    def unit_fee(self) -> DataFrame:
        return self._pick("unit_fees", lambda: fees.unit_fees(self.t.unit_registry, self.fees, self.fee_resolution), True)

    @cached_property
    def fee_period_resolution(self) -> DataFrame:
        names = fee_history.period_names(self.t.fee_periods)
        return self._cut(
            "fee_period_name_map", lambda: fees.resolve_detail(names, self.t.unit_registry, self.t.manual_fixes, self.s)
        )

    @cached_property
    def monthly_fees(self) -> DataFrame:
        return fee_history.monthly_fees(self.t.fee_periods, self.fee_period_resolution, self.annual, self.s)

    # Reports and impact.
    @cached_property
    def report_rows(self) -> DataFrame:
        return self._pick("report_rows", lambda: reports.report_rows(self.t.report_pages, self.t.report_cells))

    @cached_property
    def impact_inputs(self) -> DataFrame:
        return impact.impact_inputs(self.report_rows, self.t.impact_yearly)

    @cached_property
    def impact_resolution(self) -> DataFrame:
        return self._cut(
            "impact_name_map",
            lambda: impact.resolve_detail(self.impact_inputs, self.t.unit_registry, self.t.manual_fixes, self.s),
        )

    @cached_property
    def i(self) -> DataFrame:
        return self._pick(
            "impact",
            lambda: impact.impact_history(self.impact_inputs, self.impact_resolution, self.t.unit_registry),
            True,
        )

    # Unit metrics and candidates.
    @cached_property
    def metrics(self) -> DataFrame:
        return metrics.entity_metrics(self.annual, self.i, self.unit_fee, self.units, self.t.policy_lists, self.s)

    @cached_property
    def candidates_basic(self) -> DataFrame:
        return pricing.candidates_basic(self.metrics, self.s)

    @cached_property
    def candidates(self) -> DataFrame:
        cands = pricing.fee_candidates(self.candidates_basic, self.t.policy_lists)
        cands.createOrReplaceTempView("fee_candidates")
        return cands

    @cached_property
    def exclusion_classes(self) -> DataFrame:
        return pricing.exclusion_classes(self.candidates_basic, self.t.policy_lists)

    # Summary extract parts.
    @cached_property
    def summary_measures(self) -> DataFrame:
        return extracts.summary_measures(self.annual.withColumnRenamed("annual_visits", "recreation_visits"), self.i, self.s)

    @cached_property
    def summary_eligibility(self) -> DataFrame:
        return pricing.summary_eligibility(self.summary_measures, self.units, self.t.policy_lists)

    @cached_property
    def summary_pricing(self) -> DataFrame:
        return pricing.summary_pricing(
            self.summary_measures, self.unit_fee, self.summary_eligibility, self.units, self.t.policy_lists, self.s
        )

    @cached_property
    def entity_summary(self) -> DataFrame:
        return self._pick(
            "entity_summary",
            lambda: extracts.entity_summary(
                self.summary_measures, self.summary_eligibility, self.summary_pricing, self.unit_fee, self.units
            ),
        )

    @cached_property
    def entity_yearly(self) -> DataFrame:
        return self._pick(
            "entity_yearly",
            lambda: extracts.entity_yearly(self.annual, self.i, self.unit_fee, self.summary_pricing, self.units, self.s),
        )

    def extract_checks(self, written_yearly: DataFrame) -> DataFrame:
        return extracts.extract_checks(
            written_yearly,
            self.v if self._has_facts() else self.t.visit_counts,  # units and years are the same in both
            self.candidates,
            self.exclusion_classes,
            self.metrics,
            pricing.projection_by_tier(self.candidates, self.s),
            pricing.projection_per_unit(self.candidates, self.s),
            self.t.policy_lists,
            self.s,
        )

    # Reviews.
    def coverage(self) -> DataFrame:
        counted = self.v.select("unit_code")
        return audits.coverage("fees", counted, self.fee_resolution).unionByName(
            audits.coverage("impact", counted, self.impact_resolution)
        )

    def stage_rows(self) -> DataFrame:
        # Each clean month knows how many latest deliveries it sums up.
        latest = self.v.select(F.coalesce(F.sum("count_points"), F.lit(0)).alias("rows"))
        return quality.stage_row_counts(
            [
                ("visits_raw", self.t.visit_counts),
                ("visits_latest", latest),
                ("visits_clean", self.v),
                ("fees_raw", self.t.fee_schedule),
                ("fees_clean", self.fees),
                ("impact_input", self.impact_inputs),
                ("impact_clean", self.i),
            ]
        )

    def fee_listing_names(self) -> DataFrame:
        return fees.parsed_listing(self.t.fee_schedule).select("fee_name")

    def null_counts(self) -> DataFrame:
        return quality.null_counts(self.t.visit_counts, "visit_counts").unionByName(quality.null_counts(self.v, "clean"))

    def fee_resolve_view(self) -> DataFrame:
        return self.fee_resolution.select("fee_name", "unit_code", "score", "method")

    def impact_resolve_view(self) -> DataFrame:
        return self.impact_resolution.select("name", "clean_name", "unit_code", "matched_name", "score", "method")

    def unit_fees_view(self) -> DataFrame:
        return self.unit_fee

    def late(self) -> DataFrame:
        return visits.late_deliveries(self.t.visit_counts, self.s.late_days, self.s.very_late_days)

    def matched_fee_units(self) -> DataFrame:
        return self.fee_resolution.where(F.col("method") != "unmatched")

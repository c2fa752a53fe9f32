"""DuckDB statements of what some jobs return, keyed by job name.

The statements live beside the operators they describe; they are plain SQL over the
raw tables registered as views under their own names and serve as test references.
"""

from visitlens.operators import fees, metrics, reports, visits

ORACLE_SQL: dict[str, str] = {
    "visitation_ingest": visits.CLEAN_FACTS_SQL,
    "late_deliveries": visits.LATE_DELIVERIES_SQL,
    "unit_dimension": visits.UNIT_DIMENSION_SQL,
    "visitation_revisions": visits.REVISIONS_SQL,
    "yearly_visits": visits.YEARLY_VISITS_SQL,
    "count_point_coverage": visits.COUNT_POINT_COVERAGE_SQL,
    "fee_ingest": fees.CLEAN_FEES_SQL,
    "fee_duplicate_listings": fees.DUPLICATE_LISTINGS_SQL,
    "fee_changes": fees.FEE_CHANGES_SQL,
    "report_extract": reports.REPORT_ROWS_SQL,
    "report_row_positions": reports.ROW_POSITIONS_SQL,
    "visit_total_vintages": visits.TOTAL_VINTAGES_SQL,
    "annual_trend": metrics.ANNUAL_TREND_SQL,
    "type_distribution": metrics.TYPE_DISTRIBUTION_SQL,
    "traffic_tiers": metrics.TRAFFIC_TIERS_SQL,
    "period_compare": metrics.PERIOD_COMPARE_SQL,
    "annual_visit_means": metrics.ANNUAL_VISIT_MEANS_SQL,
    "yoy_consecutive": metrics.YOY_CONSECUTIVE_SQL,
    "type_share_of_total": metrics.TYPE_SHARE_SQL,
    "top_units": metrics.TOP_UNITS_SQL,
    "monthly_seasonality": metrics.MONTHLY_SEASONALITY_SQL,
}

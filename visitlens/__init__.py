"""visitlens: Spark jobs for visitation, entrance-fee and economic-impact analytics.

Raw monthly counts, a fee listing, annual report pages and yearly impact exports are
cleaned, reconciled by name, profiled and turned into tiers, eligibility classes,
revenue projections and two published extracts. Every operator takes and returns
Spark DataFrames; thresholds, name lists and scenario grids come from ``Settings``.
"""

from visitlens.config import Settings

__all__ = ["Settings"]

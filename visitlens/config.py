"""Analysis settings: year windows, cut-offs, labels and scenario grids.

Everything a data team would tune lives here so that operators stay free of literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Measure columns of the raw monthly count deliveries, in file order.
MEASURES: tuple[str, ...] = (
    "recreation_visits",
    "non_recreation_visits",
    "recreation_hours",
    "non_recreation_hours",
    "concessioner_lodging",
    "concessioner_camping",
    "tent_campers",
    "rv_campers",
    "backcountry",
    "non_recreation_overnight_stays",
    "misc_overnight_stays",
)

# Derived total columns carried by the count files; they are recomputable and dropped.
TOTAL_COLUMNS: tuple[str, ...] = ("visits_total", "overnight_stays_total")

# Long unit-type phrases and their short forms used by the count files, applied in this
# order (longer phrases before the phrases they contain).
FEE_NAME_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("National Park & Preserve", "NP & PRES"),
    ("National Historical Park", "NHP"),
    ("National Historic Site", "NHS"),
    ("National Military Park", "NMP"),
    ("National Recreation Area", "NRA"),
    ("National Scenic Riverway", "NSR"),
    ("Wild & Scenic River", "WSR"),
    ("National Battlefield", "NB"),
    ("National Monument", "NM"),
    ("National Memorial", "NMEM"),
    ("National Seashore", "NS"),
    ("National Lakeshore", "NL"),
    ("National Preserve", "NPRES"),
    ("National River", "NR"),
    ("National Park", "NP"),
    ("Parkway", "PKWY"),
)

# Exclusion reasons of the summary extract, in rule order.
REASON_MEMORIAL = "Memorial: practice and political precedent (no memorial currently charges)"
REASON_PARKWAY = "Parkway: deed restrictions and diffuse multi-jurisdiction access"
REASON_URBAN = "Urban NRA/NHP: uncontrolled multi-point access"

# Labels of the candidate classification, in rule order.
CLASS_MEMORIAL = "Excluded: Memorial (practice/statutory)"
CLASS_PARKWAY = "Excluded: Parkway (deed restriction/diffuse access)"
CLASS_URBAN = "Excluded: Urban NRA (uncontrolled access)"
CLASS_CANDIDATE = "Fee-eligible candidate"


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the analyses. Defaults follow the project's methodology."""

    window: tuple[int, int] = (2017, 2024)
    calendar_years: int = 8
    extract_years: tuple[int, int] = (1979, 2024)
    pre_period: tuple[int, int] = (2017, 2019)
    post_period: tuple[int, int] = (2022, 2024)
    latest_year: int = 2024
    case_study_cut_year: int = 2023
    presence_cut_year: int = 2005

    # Traffic tiers on mean annual visits (strictly greater than).
    traffic_tiers: tuple[tuple[float, str], ...] = (
        (3_000_000, "Major (>3M/yr)"),
        (1_000_000, "Significant (1M-3M/yr)"),
        (100_000, "Moderate (100K-1M/yr)"),
    )
    traffic_default: str = "Low (<100K/yr)"
    candidate_min_visits: int = 1_000_000

    # Fee brackets of the fee listing (strictly less than), free first.
    fee_brackets: tuple[tuple[float, str], ...] = ((10, "$1-9"), (15, "$10-14"), (20, "$15-19"))
    fee_free_label: str = "$0 (free)"
    fee_top_label: str = "$20+"

    # Fee tiers of the summary extract.
    summary_fee_tiers: tuple[tuple[float, str], ...] = ((10, "Low ($1-9)"), (20, "Mid ($10-19)"))
    summary_fee_free: str = "Free"
    summary_fee_top: str = "High ($20+)"

    # Spending-per-visit brackets (strictly less than).
    spending_tiers: tuple[tuple[float, str], ...] = (
        (30, "$0-29 (urban trip)"),
        (60, "$30-59 (day trip)"),
        (100, "$60-99 (destination)"),
        (150, "$100-149 (high-end)"),
    )
    spending_top: str = "$150+ (premium)"
    deciles: int = 10
    top_n: int = 25

    vehicle_fee_divisor: float = 2.5
    surcharge_amount: float = 100.0
    surcharge_share: float = 0.1

    base_fee: float = 5.0
    base_capture: float = 0.7
    fee_levels: tuple[int, ...] = (3, 5, 7, 10)
    capture_rates: tuple[float, ...] = (0.65, 0.70, 0.75, 0.80, 0.85, 0.90)
    grid_fees: tuple[int, ...] = (3, 4, 5, 6, 7)
    grid_captures: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9)

    # Name matching.
    fee_fuzzy_min: float = 85.0
    impact_fuzzy_min: float = 90.0
    review_pair_min: float = 70.0
    band_high: float = 85.0
    band_medium: float = 70.0

    # Data-quality checks.
    late_days: int = 90
    very_late_days: int = 365
    short_name_length: int = 5
    sketch_precision: int = 14
    sample_fraction: float = 0.01
    sample_seed: int = 42

    measures: tuple[str, ...] = field(default=MEASURES)

"""Rule ladders and rounding helpers shared by the classification operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN ladder: the value of the first true predicate, else ``default``."""
    out = None
    for predicate, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(predicate, v) if out is None else out.when(predicate, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def bucket_above(value: Column, cuts: Sequence[tuple[float, str]], default: str) -> tuple[Column, Column]:
    """Label and 1-based rank of the first cut that ``value`` strictly exceeds."""
    label = first_match([(value > c, lbl) for c, lbl in cuts], default)
    rank = first_match([(value > c, i + 1) for i, (c, _) in enumerate(cuts)], len(cuts) + 1)
    return label, rank


def bucket_below(value: Column, cuts: Sequence[tuple[float, str]], default: str) -> tuple[Column, Column]:
    """Label and 1-based rank of the first cut that ``value`` is strictly below."""
    label = first_match([(value < c, lbl) for c, lbl in cuts], default)
    rank = first_match([(value < c, i + 1) for i, (c, _) in enumerate(cuts)], len(cuts) + 1)
    return label, rank


def round_half_up(col: Column, scale: int = 0, precision: int = 38) -> Column:
    """Round half away from zero on an exact decimal, whatever the input type."""
    return F.round(col.cast(f"decimal({precision},10)"), scale)


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round half up and cast to DECIMAL(precision, scale)."""
    return round_half_up(col, scale).cast(f"decimal({precision},{scale})")


def to_whole(col: Column) -> Column:
    """Round half up to a whole BIGINT."""
    return round_half_up(col, 0).cast("bigint")


def exact_ratio(num: Column, den: Column) -> Column:
    """Ratio of two whole numbers with 18 decimal places, so that rounding it later rounds once; null for a zero or null divisor."""
    return num.cast("decimal(20,0)") / F.nullif(den.cast("decimal(20,0)"), F.lit(0))


def decimal_mean(col: Column) -> Column:
    """Exact mean of an integer column as a decimal (sum over count of non-null values)."""
    return F.sum(col.cast("decimal(38,0)")) / F.count(col).cast("decimal(20,0)")

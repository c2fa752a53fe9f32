"""Past entrance fees per month, the income they brought, and how visits answered a change of fee.

Fee periods are dimension grain: a unit has a few of them, and each covers a bounded number of months. They are
turned into one row per unit and month, so that the monthly facts meet them in a plain equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import Settings
from visitlens.functions.rules import to_decimal
from visitlens.functions.text import parse_fee, trim_ws

def _or_free(fee: Column | str) -> Column:
    """The fee, or 0 where there is none."""
    return F.coalesce(fee, F.lit(0).cast("decimal(10,2)"))


def period_names(fee_periods: DataFrame) -> DataFrame:
    """The distinct names of the periods as ``fee_name``, to be matched to units."""
    return fee_periods.select(trim_ws("unit_name_long").alias("fee_name")).where("fee_name IS NOT NULL").distinct()


def _utc_day(column: str) -> Column:
    return F.to_utc_timestamp(column, F.current_timezone()).cast("date")


def monthly_fees(fee_periods: DataFrame, resolved: DataFrame, a: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per unit, year and month with a period on the month's first day: the per-person fee.

    Of several periods the latest ``valid_from`` counts, then the greatest readable fee; an unreadable fee is 0. Covers
    the years of the yearly visits ``a`` and one more.
    """
    fee = parse_fee("typical_fee")
    divisor = F.lit(settings.vehicle_fee_divisor).cast("decimal(10,2)")
    per_person = F.when(F.col("fee_type") == "per-vehicle", F.round(fee / divisor, 2)).otherwise(fee)
    periods = fee_periods.select(
        trim_ws("unit_name_long").alias("fee_name"),
        _utc_day("valid_from").alias("valid_from"),
        _utc_day("valid_to").alias("valid_to"),
        per_person.cast("decimal(10,2)").alias("fee"),
    ).distinct()
    units = resolved.where("method <> 'unmatched'").select("fee_name", "unit_code")
    earliest = F.make_date(a.select(F.min("year")).scalar(), F.lit(1), F.lit(1))
    latest = F.make_date(a.select(F.max("year") + 1).scalar(), F.lit(12), F.lit(1))
    begins = F.greatest(F.trunc(F.date_add("valid_from", -1), "month") + F.expr("INTERVAL 1 MONTH"), earliest)
    ends = F.least(F.trunc("valid_to", "month"), latest)
    bounds = periods.join(units, "fee_name").select("unit_code", "valid_from", "fee", begins.alias("begins"), ends.alias("ends"))
    months = F.when(F.col("begins") <= F.col("ends"), F.sequence("begins", "ends", F.expr("INTERVAL 1 MONTH")))
    return (
        bounds.select("unit_code", "valid_from", "fee", F.explode(months).alias("day"))
        .groupBy("unit_code", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(_or_free(F.max(F.struct("valid_from", "fee"))["fee"]).alias("fee"))
    )


def revenue_history(v: DataFrame, fees: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per unit and year: visits times the fee of each month, beside the income that the projection would give."""
    fee = _or_free("fee")
    income = F.coalesce("recreation_visits", F.lit(0)).cast("decimal(20,0)") * fee
    years = (
        v.select("unit_code", "year", "month", "recreation_visits")
        .join(fees, ["unit_code", "year", "month"], "left")
        .groupBy("unit_code", "year")
        .agg(
            F.sum("recreation_visits").alias("annual_visits"),
            F.min(fee).alias("lowest_fee"),
            F.max(fee).alias("highest_fee"),
            F.sum(income).cast("decimal(20,2)").alias("fee_revenue"),
        )
    )
    rate = F.lit(settings.base_fee).cast("decimal(10,2)") * F.lit(settings.base_capture).cast("decimal(4,2)")
    projected = to_decimal(F.col("annual_visits").cast("decimal(20,0)") * rate, 20, 0)
    return years.withColumn("projected_revenue", projected)


def change_response(a: DataFrame, fees: DataFrame) -> DataFrame:
    """Per change of a unit's January fee: visits in the years around it, against units whose fee stayed the same.

    ``control_ratio`` is the growth of all units without a change in the year, the one before and the one after.
    ``demand_factor`` is the unit's own growth divided by it.
    """
    first, last = a.select(F.min("year")).scalar(), a.select(F.max("year") + 1).scalar()
    grid = a.select("unit_code").distinct().select("unit_code", F.explode(F.sequence(first, last)).alias("year"))
    january = fees.where("month = 1").select("unit_code", "year", "fee")
    known = grid.join(january, ["unit_code", "year"], "left").join(a.select("unit_code", "year", "annual_visits"), ["unit_code", "year"], "left")
    order = Window.partitionBy("unit_code").orderBy("year")
    fee = known.withColumn("fee", _or_free("fee"))
    steps = fee.select(
        "unit_code",
        F.col("year").alias("change_year"),
        F.col("fee").alias("old_fee"),
        F.lead("fee").over(order).alias("new_fee"),
        F.lag("annual_visits").over(order).alias("visits_before"),
        F.lead("annual_visits").over(order).alias("visits_after"),
    ).withColumn("changed", F.coalesce(F.col("old_fee") != F.col("new_fee"), F.lit(False)))
    near = F.max("changed").over(Window.partitionBy("unit_code").orderBy("change_year").rowsBetween(-1, 1))
    around = steps.withColumn("near", near).where("visits_before IS NOT NULL AND visits_after IS NOT NULL")
    before = F.nullif(F.sum("visits_before").cast("double"), F.lit(0.0))
    controls = around.where("NOT near").groupBy("change_year").agg((F.sum("visits_after") / before).alias("control_ratio"))
    factor = F.col("visits_after") / F.col("visits_before") / F.nullif(F.col("control_ratio"), F.lit(0.0))
    return (
        around.where("changed AND visits_before > 0")
        .join(controls, "change_year", "left")
        .select("unit_code", "change_year", "old_fee", "new_fee", "visits_before", "visits_after", "control_ratio", factor.alias("demand_factor"))
    )

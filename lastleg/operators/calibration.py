"""Calibrate the grocery order weight from riders' daily order throughput.

Two cohorts of rider-days are compared: "bb" days have only grocery orders, and "hl" (hyperlocal)
days have neither grocery nor ecom orders. If riders complete 20 orders on a bb day and 16 on an hl
day, a grocery order has a weight of 0.8 relative to a standard order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.attendance import attended_units
from lastleg.functions.numbers import from_weight_units, scaled_ratio
from lastleg.operators.activity import deduplicate_attendance
from lastleg.operators.dimensions import (
    select_outlets,
    select_riders,
    with_profile,
    join_riders,
)
from lastleg.operators.orders import deliveries_to_orders, with_order_class, with_outlet
from lastleg.rules import UNITS_PER_WEIGHT, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

COHORTS = ("bb", "hl")
# Efficiencies are rounded to four decimal places and the weight to two.
_EFFICIENCY_SCALE, _WEIGHT_SCALE = 10_000, 100


def select_known_outlet_orders(tables: Tables, rules: Rules) -> DataFrame:
    """Select all orders from known outlets, regardless of status, rider or cluster."""
    return with_outlet(
        deliveries_to_orders(tables.deliveries), select_outlets(tables, rules)
    )


def count_order_mix(tables: Tables, rules: Rules) -> DataFrame:
    """Count total, grocery and ecom orders per rider-day and assign its ``cohort``."""
    orders = with_order_class(
        select_known_outlet_orders(tables, rules).dropna(subset=list(RIDER_DAY_KEY)),
        rules,
    )
    order_counts = orders.groupBy(*RIDER_DAY_KEY).agg(
        F.count("*").alias("total_orders"),
        F.count_if("is_bb").alias("bb_orders"),
        F.count_if("is_ecom").alias("ecom_orders"),
    )
    is_bb_only = F.col("bb_orders") == F.col("total_orders")
    is_hyperlocal = F.col("bb_orders") + F.col("ecom_orders") == 0
    return order_counts.withColumn(
        "cohort", F.when(is_bb_only, "bb").when(is_hyperlocal, "hl").otherwise("mixed")
    )


def with_attended_share(
    attendance_days: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    """Filter to riders with a profile, and add their ``role`` and the fraction of the day they attended."""
    roles = with_profile(select_riders(tables), tables, "inner").select(
        "rider_id", "role"
    )
    units = attended_units(F.col("attendance_status"), F.col("role"), rules)
    rider_days = join_riders(attendance_days, roles)
    return rider_days.withColumns(
        {"attended_units": units, "attendance_weight": from_weight_units(units)}
    )


def label_cohort_days(tables: Tables, rules: Rules) -> DataFrame:
    """Return rider-days that have both orders and attendance, with their cohort and attended share."""
    tables.open("deliveries", "sellers", "attendance", "riders", "rider_profiles")
    rider_days = count_order_mix(tables, rules).join(
        deduplicate_attendance(tables.attendance), list(RIDER_DAY_KEY)
    )
    return with_attended_share(rider_days, tables, rules)


def aggregate_cohorts(cohort_days: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each cohort's ``_days``, ``_orders`` and attended ``_units`` by ``keys``. Empty sums are null."""
    aggregations = []
    for cohort in COHORTS:
        in_cohort = F.col("cohort") == cohort
        aggregations += [
            F.count_if(in_cohort).alias(f"{cohort}_days"),
            F.sum(F.when(in_cohort, F.col("total_orders"))).alias(f"{cohort}_orders"),
            F.sum(F.when(in_cohort, F.col("attended_units"))).alias(f"{cohort}_units"),
        ]
    return cohort_days.groupBy(*keys).agg(*aggregations)


def with_grocery_weight(totals: DataFrame) -> DataFrame:
    """Add each cohort's efficiency (orders per attended day) and ``bb_weight``, the rounded hl over the rounded bb."""
    bb_efficiency = _efficiency("bb")
    hl_efficiency = _efficiency("hl")
    return totals.withColumns(
        {
            "bb_eff": bb_efficiency / _EFFICIENCY_SCALE,
            "hl_eff": hl_efficiency / _EFFICIENCY_SCALE,
            "bb_weight": scaled_ratio(hl_efficiency, bb_efficiency, _WEIGHT_SCALE)
            / _WEIGHT_SCALE,
        }
    )


def _efficiency(cohort: str) -> Column:
    return scaled_ratio(
        F.col(f"{cohort}_orders"),
        F.col(f"{cohort}_units"),
        _EFFICIENCY_SCALE * UNITS_PER_WEIGHT,
    )


def calibrate(tables: Tables, rules: Rules) -> DataFrame:
    """Return a single row with both cohorts' totals, the calibrated weight and the weight to apply.

    ``applied_weight`` falls back to the configured weight when the calibrated weight is null.
    """
    return with_grocery_weight(
        aggregate_cohorts(label_cohort_days(tables, rules))
    ).select(
        "bb_orders",
        from_weight_units(F.col("bb_units")).alias("bb_attendance"),
        "bb_eff",
        "hl_orders",
        from_weight_units(F.col("hl_units")).alias("hl_attendance"),
        "hl_eff",
        "bb_weight",
        F.coalesce("bb_weight", F.lit(float(rules.bb_weight))).alias("applied_weight"),
    )

"""Steps that compute each cohort's efficiency from the orders and attendance in the calibration window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.operators.activity import deduplicate_attendance
from lastleg.operators.calibration import (
    COHORTS,
    count_order_mix,
    label_cohort_days,
    select_known_outlet_orders,
    with_attended_share,
)
from lastleg.plans.calibration import calibrate_bb_weight, select_calibration_window
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables


def join_orders_sellers(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join the orders in the calibration window to their outlets."""
    orders_df = select_known_outlet_orders(
        select_calibration_window(Tables.from_parquet(spark, data_dir), day, rules),
        rules,
    )
    return orders_df.select(
        "order_id", *RIDER_DAY_KEY, "source", "chain_id", "outlet_name"
    )


def agg_daily_order_mix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's total, grocery and ecom order counts, and the resulting cohort."""
    return count_order_mix(Tables.from_parquet(spark, data_dir), rules)


def filter_bb_only_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rider-days with only grocery orders."""
    return agg_daily_order_mix(spark, data_dir, rules).where("cohort = 'bb'")


def filter_hl_only_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rider-days with neither grocery nor ecom orders."""
    return agg_daily_order_mix(spark, data_dir, rules).where("cohort = 'hl'")


def attendance_weight(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the fraction of a working day that each attendance record represents, given the rider's role."""
    tables = Tables.from_parquet(spark, data_dir)
    rider_days_df = with_attended_share(
        deduplicate_attendance(tables.attendance), tables, rules
    )
    return rider_days_df.select(
        *RIDER_DAY_KEY, "attendance_status", "role", "attendance_weight"
    )


def join_attendance_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated attendance records with the rider's role, excluding riders without a profile."""
    return attendance_weight(spark, data_dir).drop("attendance_weight")


def join_cohort_attendance(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rider-days that calibration aggregates: those in its window that belong to either cohort."""
    rider_days_df = label_cohort_days(
        select_calibration_window(Tables.from_parquet(spark, data_dir), day, rules),
        rules,
    )
    return rider_days_df.where(F.col("cohort").isin(*COHORTS)).select(
        "cohort", *RIDER_DAY_KEY, "total_orders", "attendance_weight"
    )


def bb_efficiency(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return orders per attended day for the grocery-only cohort in the calibration window."""
    return _select_cohort_efficiency(
        calibrate_bb_weight(spark, data_dir, day, rules), "bb"
    )


def hl_efficiency(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return orders per attended day for the hyperlocal cohort in the calibration window."""
    return _select_cohort_efficiency(
        calibrate_bb_weight(spark, data_dir, day, rules), "hl"
    )


def _select_cohort_efficiency(calibration_df: DataFrame, cohort: str) -> DataFrame:
    columns = (f"{cohort}_orders", f"{cohort}_attendance", f"{cohort}_eff")
    return calibration_df.select(*columns).toDF(
        "total_orders", "total_attendance", "eff"
    )

"""Calibrate the grocery order weight from recent history and compute ratings with it."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.operators.calibration import calibrate, label_cohort_days
from lastleg.operators.ratings import select_current_ratings
from lastleg.periods import Period
from lastleg.plans.daily import preview_day
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables


def select_calibration_window(tables: Tables, day: date, rules: Rules) -> Tables:
    """Return the tables with events filtered to the ``rules.calibration_days`` days ending on ``day``."""
    return tables.during(Period.ending(day, rules.calibration_days))


def calibrate_rules(tables: Tables, day: date, rules: Rules = DEFAULT_RULES) -> Rules:
    """Return the rules with the grocery weight calibrated from recent history, if one can be estimated."""
    result = calibrate(select_calibration_window(tables, day, rules), rules).first()
    return replace(rules, bb_weight=result.applied_weight)


def calibrate_bb_weight(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the grocery weight estimated over the calibration window ending on ``day``, with supporting statistics."""
    return calibrate(
        select_calibration_window(Tables.from_parquet(spark, data_dir), day, rules),
        rules,
    )


def calibrated_daily_rating(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rider's latest rating using the recalibrated grocery weight, included as ``bb_weight``."""
    tables = Tables.from_parquet(spark, data_dir)
    rules = calibrate_rules(tables, day, rules)
    return select_current_ratings(preview_day(tables, day, rules)).withColumn(
        "bb_weight", F.lit(rules.bb_weight)
    )


def calibration_cohort_days(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the order mix, cohort and attendance weight of every rider-day with both orders and attendance."""
    cohort_days = label_cohort_days(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )
    return cohort_days.select(
        *RIDER_DAY_KEY,
        "total_orders",
        "bb_orders",
        "ecom_orders",
        "cohort",
        "attendance_weight",
    )

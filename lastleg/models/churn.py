"""Predict which active riders will churn within two weeks.

Each past day on which a rider was present in the trailing week is a training example, provided its
two-week label horizon has ended. Features and labels are computed with per-rider window functions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.defaults import REPORTING_PERIOD
from lastleg.functions.attendance import is_absent, is_present
from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.functions.times import day_literal
from lastleg.models.logistic import fit_logistic_regression
from lastleg.operators.activity import deduplicate_attendance
from lastleg.periods import ONE_DAY
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

HORIZON_DAYS = 14
WORKING_DAYS = 7
_LOOKBACK_DAYS = 14


def predict_churn(
    attendance: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``p_churn`` and the ``churned`` label for riders present in the week ending on the cutoff.

    A rider has churned if they are not present on any of the 14 days after a cutoff. Only the
    ``churned`` label uses data after the given cutoff.
    """
    age_days = F.unix_date(day_literal(cutoff)) - F.col("day")
    daily_attendance = deduplicate_attendance(attendance).withColumn(
        "day", F.unix_date("date")
    )
    eligible = daily_attendance.where(
        is_non_placeholder_rider(F.col("rider_id"), rules) & (age_days >= -HORIZON_DAYS)
    )
    examples = materialize(
        _build_cutoff_features(eligible, rules).where(
            (age_days == 0) | (age_days >= HORIZON_DAYS)
        )
    )
    features = [
        F.least("since_marked", F.lit(3)),
        F.col("since_present"),
        F.col("recent_absences"),
        F.col("absences") / (F.col("markings") + WORKING_DAYS),
    ]
    probability = fit_logistic_regression(
        examples.where(age_days > 0), features, "churned"
    )
    return examples.where(age_days == 0).select(
        "rider_id", "churned", probability.alias("p_churn")
    )


def _build_cutoff_features(daily_attendance: DataFrame, rules: Rules) -> DataFrame:
    """Build lookback features and the churn label for each ``day`` with the rider present in the trailing week."""
    day = F.col("day")
    status = F.col("attendance_status")
    rider_window = Window.partitionBy("rider_id").orderBy("day")
    # A day without an attendance record can also be a cutoff, so expand each record to cover the gap
    # before the next one, up to a week in total.
    span_end = F.least(F.lead(day).over(rider_window), day + WORKING_DAYS) - 1
    spans = daily_attendance.select(
        "rider_id", status, day.alias("marked_day"), span_end.alias("reach")
    )
    days = spans.withColumn("day", F.explode(F.sequence("marked_day", "reach")))

    has_record = day == F.col("marked_day")
    present = has_record & is_present(status, rules)
    absent = has_record & is_absent(status, rules)
    week_window, lookback_window = (
        rider_window.rangeBetween(1 - length, 0)
        for length in (WORKING_DAYS, _LOOKBACK_DAYS)
    )
    return days.select(
        "rider_id",
        day,
        (day - F.col("marked_day")).alias("since_marked"),
        (day - F.max(F.when(present, day)).over(week_window)).alias("since_present"),
        F.count_if(absent).over(week_window).alias("recent_absences"),
        F.count_if(absent).over(lookback_window).alias("absences"),
        F.count_if(has_record).over(lookback_window).alias("markings"),
        (
            F.count_if(present).over(rider_window.rangeBetween(1, HORIZON_DAYS)) == 0
        ).alias("churned"),
    ).dropna(subset="since_present")


def predict_rider_churn(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORTING_PERIOD.last - HORIZON_DAYS * ONE_DAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each rider active as of ``day`` churns in the following two weeks."""
    return predict_churn(Tables.from_parquet(spark, data_dir).attendance, day, rules)

"""Day-ahead prediction of rider absences for staffing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.functions.attendance import is_absent, is_off
from lastleg.functions.numbers import is_true
from lastleg.models.logistic import fit_logistic_regression
from lastleg.operators.activity import deduplicate_attendance
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

# Smoothing prior: a rider with no history starts with an absence rate of 1 / _PRIOR_DAYS.
_PRIOR_DAYS = 12


def predict_absences(
    attendance: DataFrame, cutoff_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on attendance records before ``cutoff_date`` and predict ``p_absent`` for those on or after it.

    Features use only the rider's earlier days: their absence rate, whether they were absent on their last
    working day, whether they were absent or off the day before, and whether this weekday tends to be their day off.
    """
    status = F.col("attendance_status")
    flags = {
        "absent": is_true(is_absent(status, rules)),
        "off": is_true(is_off(status, rules)),
    }
    rider_days = deduplicate_attendance(attendance).withColumns(
        {**flags, "day": F.unix_date("date")}
    )
    rider_window = Window.partitionBy("rider_id").orderBy("day")
    history_window = rider_window.rangeBetween(Window.unboundedPreceding, -1)

    def lag_flag(flag: str, days_ago: int) -> Column:
        return F.count_if(flag).over(rider_window.rangeBetween(-days_ago, -days_ago))

    absent_last_workday = F.last(
        F.when(~F.col("off"), F.col("absent")), ignorenulls=True
    ).over(history_window)
    features = {
        "log_absence_rate": F.log(
            (F.count_if("absent").over(history_window) + 1)
            / (F.count("*").over(history_window) + _PRIOR_DAYS)
        ),
        "absent_last_time": is_true(absent_last_workday).cast("int"),
        "absent_yesterday": lag_flag("absent", 1),
        "off_yesterday": lag_flag("off", 1),
        "off_this_weekday": lag_flag("off", 7) + lag_flag("off", 14),
    }
    features_df = materialize(
        rider_days.withColumns(features).select(*RIDER_DAY_KEY, "absent", *features)
    )
    probability = fit_logistic_regression(
        features_df.where(F.col("date") < cutoff_date),
        list(map(F.col, features)),
        "absent",
    )
    return features_df.where(F.col("date") >= cutoff_date).select(
        *RIDER_DAY_KEY, "absent", probability.alias("p_absent")
    )


def predict_absence(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the absence probability and actual outcome for each recorded rider-day on or after ``day``."""
    return predict_absences(Tables.from_parquet(spark, data_dir).attendance, day, rules)

"""Day-to-day smoothing state updates, with one query per branch of the update rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.functions.attendance import is_off, status_or_present
from lastleg.functions.numbers import zero_if_null
from lastleg.functions.scoring import is_warmed_up
from lastleg.operators.ratings import union_with_stored, get_latest_non_null_values
from lastleg.operators.scores import score_days
from lastleg.operators.smoothing import (
    advance_state,
    previous_state,
    with_previous_state,
    with_rating,
)
from lastleg.plans.daily import preview_day, read_prior_state
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.history import from_storage_types
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

_PREVIOUS_STATE_COLUMNS = ["previous_weighted_score", "previous_count"]


def union_with_prior(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union the business date's scored rows with the previous day's stored rows to form the smoothing input."""
    tables = Tables.from_parquet(spark, data_dir)
    return union_with_stored(
        score_days(tables.during(day), rules), read_prior_state(tables, day)
    )


def lag_prior_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored rider-day's state along with the state from the previous calendar day."""
    return _read_history_with_previous_state(spark, data_dir).select(
        *RIDER_DAY_KEY, *_PREVIOUS_STATE_COLUMNS, "weighted_score", "count"
    )


def warmup_mean(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the running mean for stored working days whose previous state is still in warm-up."""
    return _run_smoothing_step(
        spark,
        data_dir,
        ~_is_day_off(rules) & ~is_warmed_up(previous_state(), rules),
        rules,
    )


def ewma_update(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the EWMA for stored working days whose previous state has completed warm-up."""
    return _run_smoothing_step(
        spark,
        data_dir,
        ~_is_day_off(rules) & is_warmed_up(previous_state(), rules),
        rules,
    )


def carry_forward(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stored days off that have a previous state, carrying that state forward unchanged."""
    return _run_smoothing_step(spark, data_dir, _is_day_off(rules), rules)


def scale_rating(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each stored smoothed score to the rating scale without rounding."""
    history_df = from_storage_types(Tables.from_parquet(spark, data_dir).rating_history)
    return with_rating(history_df, rules).select(
        *RIDER_DAY_KEY, "weighted_score", "rating"
    )


def latest_per_rider(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rider's latest non-null value per column across the business date and previous day."""
    return get_latest_non_null_values(
        preview_day(Tables.from_parquet(spark, data_dir), day, rules).drop("is_latest")
    )


def _read_history_with_previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_previous_state(
        from_storage_types(Tables.from_parquet(spark, data_dir).rating_history)
    )


def _is_day_off(rules: Rules) -> Column:
    return is_off(status_or_present(F.col("attendance_status"), rules), rules)


def _run_smoothing_step(
    spark: SparkSession, data_dir: str, condition: Column, rules: Rules
) -> DataFrame:
    filtered_df = (
        _read_history_with_previous_state(spark, data_dir)
        .dropna(subset=_PREVIOUS_STATE_COLUMNS)
        .where(condition)
    )
    days_df = filtered_df.withColumns(
        {"score": zero_if_null(F.col("score")), "is_stored": F.lit(False)}
    )
    return advance_state(days_df, rules).select(
        *RIDER_DAY_KEY,
        "attendance_status",
        "score",
        *_PREVIOUS_STATE_COLUMNS,
        "weighted_score",
        "count",
    )

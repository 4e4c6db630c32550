"""Compute ratings from scores and stored state, for a single business date or a date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.numbers import is_true
from lastleg.operators.smoothing import (
    advance_state,
    with_initial_state,
    rounded,
    stored_score_expr,
    smooth_scores,
    with_previous_state,
    with_rating,
)
from lastleg.periods import Period
from lastleg.rules import Rules
from lastleg.sources.history import from_storage_types
from lastleg.sources.schemas import RATINGS_SCHEMA


def union_with_stored(scores: DataFrame, stored: DataFrame) -> DataFrame:
    """Union newly scored days with stored rows, flagging the latter with ``is_stored``."""
    new_days = with_initial_state(scores).select(*RATINGS_SCHEMA.names, "is_stored")
    return new_days.unionByName(
        from_storage_types(stored).withColumn("is_stored", F.lit(True))
    )


def rate_day(scores: DataFrame, prior_state: DataFrame, rules: Rules) -> DataFrame:
    """Compute one date's ratings from its scores and the previous day's stored rows.

    Returns the rows of both days, rated and rounded. ``is_latest`` flags each rider's most recent row.
    """
    rider_window = Window.partitionBy("rider_id").orderBy("date")
    rider_days = with_previous_state(union_with_stored(scores, prior_state))
    rider_days = rider_days.withColumn(
        "is_latest", F.lead("date").over(rider_window).isNull()
    )
    ratings = with_rating(advance_state(rider_days, rules), rules)
    return rounded(ratings).select(*RATINGS_SCHEMA.names, "is_latest")


def select_current_ratings(two_day_ratings: DataFrame) -> DataFrame:
    """Return each rider's current rating from the result of ``rate_day``."""
    return two_day_ratings.where("is_latest").select(*RATINGS_SCHEMA.names)


def rate_period(
    scores: DataFrame, stored: DataFrame, period: Period, rules: Rules
) -> DataFrame:
    """Compute, in a single pass, the rows that sequential daily runs over the period would upsert.

    ``stored`` holds the history rows from the day before the period through its end. A newly scored day
    replaces the stored row for the same date; any other stored row provides the state for the next day.
    """
    date_window = Window.partitionBy("rider_id").orderBy(F.unix_date("date"))
    has_new_score = F.max(~F.col("is_stored"))
    rider_days = union_with_stored(scores, stored).withColumns(
        {
            "displaced": F.col("is_stored")
            & has_new_score.over(date_window.rangeBetween(0, 0)),
            "continued": is_true(has_new_score.over(date_window.rangeBetween(1, 1))),
        }
    )
    smoothed = smooth_scores(
        rider_days.where(~F.col("displaced")).drop("displaced"),
        period.with_day_before(),
        rules,
    )
    needs_rerating = ~F.col("continued") & (F.col("date") < period.last)
    updates = smoothed.where(~F.col("is_stored") | needs_rerating)
    return compute_final_ratings(updates, needs_rerating, rules).select(
        *RATINGS_SCHEMA.names
    )


def compute_final_ratings(
    smoothed: DataFrame, needs_rerating: Column, rules: Rules
) -> DataFrame:
    """Rate and round smoothed rows to the final values stored in the history.

    When a daily run has no score for a rider, it recomputes the previous day's rating from the
    stored, rounded score. On a rounding tie, this changes the rating by 0.1.
    """
    effective_score = F.when(needs_rerating, stored_score_expr()).otherwise(
        F.col("weighted_score")
    )
    return rounded(
        with_rating(smoothed.withColumn("weighted_score", effective_score), rules)
    )


def get_latest_rows(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row by date for each combination of rider and ``keys``."""
    latest_first_window = Window.partitionBy("rider_id", *keys).orderBy(F.desc("date"))
    return (
        ratings.withColumn("age", F.row_number().over(latest_first_window))
        .where("age = 1")
        .drop("age")
    )


def get_latest_non_null_values(ratings: DataFrame) -> DataFrame:
    """Return the latest non-null value of each column for each rider."""
    value_columns = (name for name in ratings.columns if name != "rider_id")
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("date"))).alias(name)
        for name in value_columns
    )
    return ratings.groupBy("rider_id").agg(*latest_values)

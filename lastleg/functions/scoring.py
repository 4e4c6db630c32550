"""Column expressions that derive the daily score, smoothed score and rating from daily metrics.

Scores are doubles rounded to one decimal place each day, so the order of floating-point operations
affects rounding ties. Preserve that order when editing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.functions.attendance import is_absent, is_off, is_present
from lastleg.functions.numbers import normalize_negative_zero
from lastleg.rules import Rules


class SmoothingState(NamedTuple):
    """State carried between days: the smoothed score and the number of days accumulated in it."""

    weighted_score: Column
    days: Column


def attendance_bonus(status: Column, volume: Column, rules: Rules) -> Column:
    """Return a bonus if the rider was present with positive volume, a penalty if absent, otherwise 0."""
    has_worked = is_present(status, rules) & (volume > 0)
    return (
        F.when(has_worked, rules.present_bonus)
        .when(is_absent(status, rules), rules.absent_bonus)
        .otherwise(0)
    )


def base_points(
    order_per_hour: Column, on_time_share: Column, bonus: Column, rules: Rules
) -> Column:
    """Compute the daily points before the ticket penalty."""
    return (
        rules.productivity_points * order_per_hour
        + rules.punctuality_points * on_time_share
        + bonus
    )


def ticket_penalty_factor(ticket_count: Column, rules: Rules) -> Column:
    """Compute the multiplier applied to the daily points for tickets. It can be negative."""
    return 1 - ticket_count / rules.tickets_to_zero


def daily_score(points: Column, ticket_count: Column, rules: Rules) -> Column:
    """Apply the ticket penalty to the daily points."""
    return normalize_negative_zero(points * ticket_penalty_factor(ticket_count, rules))


def running_mean(prev_state: SmoothingState, score: Column) -> Column:
    """Update the cumulative mean with the current day's score."""
    return F.try_divide(
        score + prev_state.weighted_score * prev_state.days, 1 + prev_state.days
    )


def exponential_moving_average(
    prev_state: SmoothingState, score: Column, smoothing_factor: float
) -> Column:
    """Update the exponential moving average, weighting the current day's score by ``smoothing_factor``."""
    return prev_state.weighted_score * (1 - smoothing_factor) + score * smoothing_factor


def is_warmed_up(prev_state: SmoothingState, rules: Rules) -> Column:
    """Check whether enough days have accumulated to switch from the running mean to the exponential moving average."""
    return prev_state.days >= rules.warmup_days


def next_state(
    prev_state: SmoothingState, score: Column, status: Column, rules: Rules
) -> SmoothingState:
    """Update the previous day's smoothing state with the current day's score.

    The state is reinitialized if either previous field is null. Otherwise, a day off leaves it unchanged.
    """
    is_state_missing = prev_state.weighted_score.isNull() | prev_state.days.isNull()
    is_day_off = is_off(status, rules)
    return SmoothingState(
        F.when(is_state_missing, score)
        .when(is_day_off, prev_state.weighted_score)
        .when(
            is_warmed_up(prev_state, rules),
            exponential_moving_average(prev_state, score, rules.smoothing_factor),
        )
        .otherwise(running_mean(prev_state, score)),
        F.when(is_state_missing, 0)
        .when(is_day_off, prev_state.days)
        .otherwise(prev_state.days + 1),
    )


def scale_rating(weighted_score: Column, rules: Rules) -> Column:
    """Map the smoothed score to the rating scale, with an upper cap but no lower bound. Nulls are preserved."""
    # least() ignores nulls, so it would give a null score the top rating.
    capped_score = F.when(
        weighted_score > rules.top_rating_score, rules.top_rating_score
    ).otherwise(weighted_score)
    score_range = rules.top_rating_score - rules.zero_rating_score
    return rules.top_rating * ((capped_score - rules.zero_rating_score) / score_range)

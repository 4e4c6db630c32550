"""Sequential pure-Python reference implementation of the rating rules, used to verify the Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

RiderDay = tuple[int, date]
# (smoothed score, number of days included in it, rating)
RatingState = tuple[float | None, int | None, float | None]


def round_to_tenth(value: float) -> float:
    return round(value * 10) / 10


def score_to_rating(smoothed: float | None) -> float | None:
    return (
        None
        if smoothed is None
        else round_to_tenth(5 * ((min(smoothed, 180) + 35) / 215))
    )


def simulate_daily_runs(
    scores: Mapping[RiderDay, tuple[int, float]],
    days: Iterable[date],
    history: Mapping[RiderDay, RatingState],
    revisit: bool = True,
) -> list[tuple]:
    """Return the sorted history after one run per day, given each rider-day's status and score."""
    states = dict(history)
    for run_date in days:
        previous_date = run_date - timedelta(1)
        for rider in {rider for rider, _ in (*scores, *states)}:
            smoothed, day_count, _ = states.get(
                (rider, previous_date), (None, None, None)
            )
            if (rider, run_date) in scores:
                smoothed, day_count = _update_smoothed_score(
                    smoothed, day_count, *scores[rider, run_date]
                )
                states[rider, run_date] = (
                    round_to_tenth(smoothed),
                    day_count,
                    score_to_rating(smoothed),
                )
            elif revisit and (rider, previous_date) in states:
                states[rider, previous_date] = (
                    smoothed,
                    day_count,
                    score_to_rating(smoothed),
                )
    return [(*key, *states[key]) for key in sorted(states)]


def _update_smoothed_score(
    smoothed: float | None, day_count: int | None, status: int, score: float
) -> tuple[float, int]:
    if smoothed is None or day_count is None:
        return score, 0
    if status in (1, 3, 5):
        return smoothed, day_count
    if day_count < 3:
        return (score + smoothed * day_count) / (1 + day_count), day_count + 1
    return smoothed * 0.7 + score * 0.3, day_count + 1

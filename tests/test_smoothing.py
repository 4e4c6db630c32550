"""Test smoothing state across days against a pure Python reference implementation."""

from datetime import timedelta
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from lastleg import DEFAULT_RULES as RULES
from lastleg import Period, Rules
from lastleg.analytics.resmoothing import (
    compare_smoothing_factors,
    recompute_smoothed_ratings,
)
from lastleg.operators.ratings import select_current_ratings, rate_day, rate_period
from lastleg.operators.smoothing import (
    reset_state_for_replay,
    rounded,
    smooth_scores,
    with_rating,
)
from lastleg.sources.day_table import collect_distinct_dates
from lastleg.sources.history import from_storage_types
from tests.by_hand import simulate_daily_runs
from tests.fleet import BUSINESS_DATE, Fleet, day, collect_sorted_rows

STATE_COLUMNS = ("rider_id", "date", "weighted_score", "count", "rating")


def make_scored_days_df(spark, scores):
    """Build a DataFrame of scored rider-days from a mapping of (rider, date) to (status, score)."""
    fleet = Fleet(spark)
    for (rider, score_date), (status, score) in scores.items():
        fleet.stored(rider, score_date, attendance_status=status, score=score)
    return from_storage_types(fleet.tables.rating_history)


def test_smooths_single_rider_scores_over_nine_days(fleet):
    cases = [
        # Input: day offset, status, score. Expected: smoothed score, count, rating.
        (1, 0, 100, 100, 0, 3.1),
        (2, 0, 60, 60, 1, 2.2),
        (3, 0, 80, 70, 2, 2.4),
        (4, 1, 0, 70, 2, 2.4),
        (5, 0, 90, 76.7, 3, 2.6),
        (6, 2, -35, 43.2, 4, 1.8),
        (7, None, 50.1, 45.3, 5, 1.9),
        (9, 0, None, 0, 0, 0.8),
    ]
    for offset, status, score, *_ in cases:
        fleet.stored(2, day(offset), attendance_status=status, score=score)
    assert collect_sorted_rows(
        recompute_smoothed_ratings(fleet.tables.rating_history)
    ) == [(2, day(case[0]), *case[3:]) for case in cases]


def test_rider_without_new_score_is_rerated_from_stored_score(spark, fleet):
    fleet.stored(2, weighted_score=61.8, count=5, rating=2.2)
    fleet.stored(3, weighted_score=None, count=5, rating=4)
    fleet.stored(4, weighted_score=100, count=None, rating=3.1)
    fleet.stored(5, weighted_score=-80, count=1, rating=0)
    scores_df = make_scored_days_df(
        spark, {(4, BUSINESS_DATE): (1, 220), (6, BUSINESS_DATE): (0, -52.5)}
    )
    assert collect_sorted_rows(
        select_current_ratings(rate_day(scores_df, fleet.tables.rating_history, RULES)),
        *STATE_COLUMNS
    ) == [
        (2, day(-1), 61.8, 5, 2.3),
        (3, day(-1), None, 5, None),
        (4, BUSINESS_DATE, 220, 0, 5),
        (5, day(-1), -80, 1, -1),
        (6, BUSINESS_DATE, -52.5, 0, -0.4),
    ]


def rider_days(min_offset, max_offset):
    return st.tuples(st.integers(2, 5), st.integers(min_offset, max_offset).map(day))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    scores=st.dictionaries(
        rider_days(0, 7),
        st.tuples(st.integers(0, 6), st.integers(-9000, 25000).map(lambda n: n / 100)),
        min_size=18,
    ),
    stored=st.dictionaries(
        rider_days(-1, 7),
        st.tuples(
            st.none() | st.integers(-900, 2500).map(lambda n: n / 10),
            st.none() | st.integers(0, 5),
            st.just(9),
        ),
        min_size=8,
    ),
)
def test_rate_period_matches_sequential_daily_runs(spark, scores, stored):
    fleet = Fleet(spark)
    period = Period(day(0), day(7))
    for (rider, score_date), (weighted_score, count, rating) in stored.items():
        fleet.stored(
            rider, score_date, weighted_score=weighted_score, count=count, rating=rating
        )
    upsert_rows = collect_sorted_rows(
        rate_period(
            make_scored_days_df(spark, scores),
            fleet.tables.rating_history,
            period,
            RULES,
        ),
        *STATE_COLUMNS
    )
    history = stored | {row[:2]: row[2:] for row in upsert_rows}
    assert [(*key, *history[key]) for key in sorted(history)] == simulate_daily_runs(
        scores, period, stored
    )


@pytest.mark.parametrize("fold_days", [5, 366])
def test_smoothing_is_independent_of_date_batch_size(messy, fold_days):
    replay_df = reset_state_for_replay(messy.tables.rating_history, RULES)
    dates = collect_distinct_dates(replay_df)
    scores = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            replay_df, "rider_id", "date", "attendance_status", "score"
        )
    }
    smoothed_df = rounded(
        with_rating(smooth_scores(replay_df, dates, RULES, fold_days=fold_days), RULES)
    )
    assert collect_sorted_rows(smoothed_df, *STATE_COLUMNS) == simulate_daily_runs(
        scores, dates, {}, revisit=False
    )


def test_factor_comparison_matches_resmoothing_across_arrow_batches(messy, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    history_df = messy.tables.rating_history
    rules = Rules(smoothing_factor=0.6, warmup_days=1)
    post_warmup_rows = (
        recompute_smoothed_ratings(history_df, rules).where("count >= 1").collect()
    )
    previous_state = {
        (row.rider_id, row.date + timedelta(1)): row for row in post_warmup_rows
    }
    evaluation_rows = collect_sorted_rows(
        history_df.dropna(subset="score").where("NOT attendance_status <=> 1"),
        "rider_id",
        "date",
        "score",
    )
    errors = [
        abs(score - previous_state[rider, score_date].weighted_score)
        for rider, score_date, score in evaluation_rows
        if (rider, score_date) in previous_state
    ]
    assert collect_sorted_rows(
        compare_smoothing_factors(history_df, rules, [6]), "rider_days", "mae"
    ) == [(len(errors), approx(fmean(errors)))]


def test_selects_smallest_factor_on_tie(fleet):
    for offset in range(8):
        fleet.stored(2, day(offset), score=50)
    comparison_df = compare_smoothing_factors(
        fleet.tables.rating_history, tenths=[7, 2]
    )
    assert collect_sorted_rows(comparison_df) == [
        (2, 4, 0, 0, True),
        (7, 4, 0, 0, False),
    ]


def test_selects_no_factor_without_evaluation_rows(fleet):
    fleet.stored(score=50)
    assert collect_sorted_rows(
        compare_smoothing_factors(fleet.tables.rating_history, tenths=[3])
    ) == [(3, 0, None, None, False)]

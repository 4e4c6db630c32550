"""Test rule configuration and date range helpers."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg import Period, Rules
from lastleg.periods import group_into_periods
from tests.fleet import day


def test_json_overrides_only_specified_fields():
    rules = Rules.from_json('{"bb_weight": 0.8, "shift_hours": [[0, 5]]}')
    assert rules == Rules(bb_weight=0.8, shift_hours=((0, 5),))


@pytest.mark.parametrize(
    "fields",
    [
        {"bb_weight": 0.12345},
        {"smoothing_factor": 0},
        {"top_rating_score": -35},
        {"calibration_days": 0},
    ],
)
def test_rejects_invalid_rule_values(fields):
    with pytest.raises(ValueError):
        Rules(**fields)


def test_rejects_unknown_rule_name():
    with pytest.raises(TypeError):
        Rules.from_json('{"bb_wieght": 0.8}')


def test_period_bounds_are_inclusive():
    assert list(Period.ending(day(0), 3)) == [day(-2), day(-1), day(0)]
    with pytest.raises(ValueError):
        Period(day(1), day(0))


@settings(database=None)
@given(st.sets(st.dates(date(2023, 1, 1), date(2023, 3, 1))), st.integers(1, 20))
def test_group_into_periods_covers_each_date_once_within_max_length(dates, max_length):
    periods = group_into_periods(dates, max_length)
    assert [
        period_date
        for period in periods
        for period_date in period
        if period_date in dates
    ] == sorted(dates)
    assert all(len(period) <= max_length for period in periods)

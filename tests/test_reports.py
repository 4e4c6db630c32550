"""Test reports against hand-calculated results, covering ties, nulls and boundary values."""

import pytest

from lastleg.queries import discover_named_queries
from tests.fleet import (
    AWAY,
    CHEMIST,
    COMPLAINT,
    BUSINESS_DATE,
    GROCER,
    HOME,
    HUB,
    REQUEST,
    RETURNS,
    TEST_SHOP,
    at,
    day,
    collect_sorted_rows,
)

QUERIES = discover_named_queries()


@pytest.fixture
def report(spark, fleet, tmp_path):
    """Return a function that runs a named query on the current fleet data and collects sorted rows."""
    return lambda name, *columns: collect_sorted_rows(
        QUERIES[name](spark, fleet.write(tmp_path)), *columns
    )


def test_null_score_is_smoothed_as_zero(fleet, report):
    for rider, count in [(2, 1), (3, 3)]:
        fleet.stored(rider, day(-1), weighted_score=60, count=count)
        fleet.stored(rider, BUSINESS_DATE, score=None)
    assert report("warmup_mean", "rider_id", "weighted_score", "count") == [(2, 30, 2)]
    assert report("ewma_update", "rider_id", "weighted_score", "count") == [(3, 42, 4)]


def test_absence_streaks(fleet, report):
    no_record = object()
    statuses_by_rider = {
        2: [1, 2, 3, 4, 2, 5, 0],
        3: [2, 2, no_record, 2, 2, None, 2],
        4: [0, 2, 2, 0, 6, 4, 4, 4],
    }
    for rider, statuses in statuses_by_rider.items():
        for offset, status in enumerate(statuses):
            if status is not no_record:
                fleet.mark(rider, day(offset), status)
    fleet.mark(4, day(3), 2)
    assert report("absence_streaks") == [
        (2, day(1), day(4), 3, 1, True),
        (4, day(1), day(3), 3, 0, False),
        (4, day(5), day(7), 3, 0, False),
    ]


def test_score_outliers(fleet, report):
    # The median is 50 and the absolute deviations are 1, 1, 1, 3, 10 and 10.01, so their median (MAD) is 2.
    for rider, (offset, score) in enumerate(
        zip([-1, 0, 1, 2, 3, 5], [49, 51, 49, 53, 60, 39.99]), start=2
    ):
        fleet.stored(rider, day(offset), attendance_status=0, score=score)
    fleet.stored(20, day(6), attendance_status=0, score=900)
    fleet.stored(21, BUSINESS_DATE, attendance_status=2, score=900)
    fleet.stored(22, BUSINESS_DATE, attendance_status=0, score=None)
    for rider, score in enumerate([7, 7, 7, 7, 900], start=30):
        fleet.stored(
            rider, BUSINESS_DATE, cluster_id=AWAY, attendance_status=0, score=score
        )
    assert report("score_outliers") == [
        (7, day(5), HOME, 39.99, 6, 50, 2, pytest.approx(-5.005))
    ]


def test_rating_state_resets(fleet, report):
    fleet.stored(2, day(0), count=4, weighted_score=61.8, rating=2.3)
    fleet.stored(2, day(2), rating=1.1)
    fleet.stored(2, day(3))
    fleet.stored(2, day(6), rating=5)
    fleet.stored(3, day(1))
    fleet.stored(4, day(4))
    assert report("rating_state_resets") == [
        (2, day(2), day(0), 1, 4, 61.8, -1.2, False),
        (2, day(6), day(3), 2, None, None, None, True),
    ]


def test_rating_band_transitions(fleet, report):
    for rider, (start_rating, end_rating) in enumerate(
        [(-0.5, 5), (0.99, 4), (0, None), (None, 3)], start=2
    ):
        fleet.stored(rider, day(0), rating=start_rating)
        fleet.stored(rider, day(7), rating=end_rating)
    fleet.stored(6, day(0), rating=0.5)
    fleet.stored(6, day(1), rating=3)
    fleet.stored(7, day(0), rating=1, city="velm")
    fleet.stored(7, day(7), rating=1.99)
    assert report("rating_band_transitions") == [
        ("VELM", 0, -1, 2, 0.5),
        ("VELM", 0, 4, 2, 0.5),
        ("velm", 1, 1, 1, 1),
    ]


def test_rider_busy_time(fleet, report):
    for start, minutes in [
        ("10:00", 30),
        ("10:00", 30),
        ("10:30", 10),
        ("10:35", 10),
        ("23:59:59.5", 1),
    ]:
        fleet.order(2, at(start), minutes)
    for excluded_order in (
        {"minutes": 0},
        {"minutes": None},
        {"status": 6},
        {"rider": 1},
    ):
        fleet.order(**excluded_order)
    fleet.order(3, minutes=1 / 120, status=8)
    fleet.mark(2, hours=9)
    fleet.mark(2, hours=99)
    assert report("rider_busy_time") == [
        (2, BUSINESS_DATE, 5, 46 * 60, 2, 99),
        (3, BUSINESS_DATE, 1, 0.5, 1, None),
    ]


def test_rating_at_order_time(fleet, report):
    for offset, rating in [(-400, 1.5), (-1, None), (0, 4), (5, 5)]:
        fleet.stored(2, day(offset), rating=rating)
    for rider, start in [
        (2, at("23:59:59.999999")),
        (2, at("00:00", 1)),
        (3, at("12:00")),
        (None, at("12:00")),
    ]:
        fleet.order(rider, start)
    fleet.order(scheduled_time=None)
    assert report("rating_at_order_time") == [
        (1, 2, BUSINESS_DATE, day(-400), 1.5, 400),
        (2, 2, day(1), BUSINESS_DATE, 4, 1),
        (3, 3, BUSINESS_DATE, None, None, None),
        (4, None, BUSINESS_DATE, None, None, None),
        (5, 2, None, None, None, None),
    ]


def test_chain_sla_compliance(fleet, report):
    for minutes in (-3, 45.99, 46, 50, None):
        fleet.order(minutes=minutes)
    fleet.order(minutes=None, seller_id=CHEMIST)
    fleet.order(
        minutes=61, seller_id=fleet.add("sellers", outlet_name="Independent")["id"]
    )
    fleet.order(minutes=500, seller_id=RETURNS)
    fleet.order(minutes=500, source=None)
    assert report("chain_sla_compliance") == [
        (101, BUSINESS_DATE, 45, 5, 2, 2, 1, 0.4, 45.5, 6),
        (1205, BUSINESS_DATE, 60, 1, 0, 0, 1, 0, None, 0),
        (None, BUSINESS_DATE, 60, 1, 0, 1, 0, 0, 61, 1),
    ]


def test_score_rule_what_if(fleet, report):
    # Riders 2 and 3 deliver 0.5 orders per hour, all on time; rider 4 delivers 2.5, all late.
    for rider, order_count, minutes in [(2, 2, 30), (3, 2, 30), (4, 10, 90)]:
        fleet.mark(rider, hours=4)
        for _ in range(order_count):
            fleet.order(rider, minutes=minutes)
    assert report(
        "score_rule_what_if",
        "scenario",
        "rider_id",
        "weighted_score",
        "fleet_rank",
        "rank_gain",
    ) == [
        ("current", 2, 70, 1, 0),
        ("current", 3, 70, 1, 0),
        ("current", 4, 60, 3, 0),
        ("punctual", 2, 75, 1, 0),
        ("punctual", 3, 75, 1, 0),
        ("punctual", 4, 35, 3, 0),
        ("volume", 2, 65, 2, -1),
        ("volume", 3, 65, 2, -1),
        ("volume", 4, 85, 1, 2),
    ]


def test_sla_limit_what_if(fleet, report):
    for minutes in [-1, *[30.9] * 7, 60, None]:
        fleet.order(minutes=minutes)
    assert report(
        "sla_limit_what_if", "candidate_limit", "within_limit", "gained", "recommended"
    ) == [
        (30, 8, 0, False),
        (45, 8, 0, False),
        (60, 9, 1, True),
        *((limit, 9, 1, False) for limit in (75, 90, 120)),
    ]


def test_resubmitted_orders(fleet, report):
    for recorded_at in (None, at("13:00"), at("14:00")):
        fleet.order(minutes=None, source=None, recorded_at=recorded_at)
    fleet.order(start=at("12:00:00.000001"), minutes=None, source=None)
    fleet.order(None)
    fleet.order(None)
    assert report("resubmitted_orders", "order_id", "original_id", "copy_no") == [
        (2, 1, 2),
        (3, 1, 3),
    ]


def test_order_exclusion_funnel(fleet, report):
    exclusions = [
        {"scheduled_time": None},
        {"status": 6},
        {"rider": 1},
        {"cluster_id": HUB},
        {"seller_id": TEST_SHOP},
    ]
    for start_index in range(len(exclusions) + 1):
        fleet.order(
            **{
                name: value
                for exclusion in exclusions[start_index:]
                for name, value in exclusion.items()
            }
        )
    outcomes = ("cluster", "eligible", "rider", "seller", "status")
    assert report("order_exclusion_funnel") == [
        *((BUSINESS_DATE, name, 1, 0.2) for name in outcomes),
        (None, "no_time", 1, 1),
    ]


def test_unrated_work(fleet, report):
    fleet.rider(20, None)
    for rider, clusters in {
        2: [HOME, AWAY],
        3: [AWAY, HOME],
        4: [AWAY],
        20: [HOME],
    }.items():
        for cluster in clusters:
            fleet.order(rider, cluster_id=cluster)
    fleet.mark(2)
    fleet.mark(3)
    assert report("unrated_work") == [
        (3, BUSINESS_DATE, "other_cluster", AWAY, HOME, 2, 2, 2),
        (4, BUSINESS_DATE, "no_attendance", AWAY, HOME, 1, 1, 1),
        (20, BUSINESS_DATE, "home_not_rated", HOME, None, 1, 1, 1),
    ]


def test_rider_trailing_metrics(fleet, report):
    for offset, durations in {
        -30: [30],
        -29: [90],
        -7: [30, 30, 30],
        -6: [],
        0: [],
    }.items():
        fleet.mark(2, day(offset))
        for minutes in durations:
            fleet.order(2, at("12:00", offset), minutes)
    fleet.ticket(2, at("23:59", -7))
    assert report("rider_trailing_metrics")[-1] == (
        2,
        BUSINESS_DATE,
        2,
        0,
        0,
        None,
        4,
        4,
        1,
        0.75,
    )


def test_rider_weekly_scorecard(fleet, report):
    for offset, status in {-1: None, 0: 4, 2: 5, 5: 6, 6: 0}.items():
        fleet.mark(2, day(offset), status)
    assert report(
        "rider_weekly_scorecard",
        "week_start",
        "pattern",
        "score_tue",
        "score_wed",
        "on_time_share",
    ) == [
        (day(-1), "PA-O--?", -35, None, None),
        (day(6), "P------", None, None, None),
    ]


def test_score_change_attribution_and_ticket_category_impact(fleet, report):
    # The previous day earns 80 points and has five complaints; the business date earns 20 and has one.
    for offset, order_count, minutes, complaint_count in [
        (-1, 4, 30, 5),
        (0, 2, 90, 1),
        (2, 0, 0, 0),
    ]:
        fleet.mark(2, day(offset), hours=4)
        for _ in range(order_count):
            fleet.order(2, at("12:00", offset), minutes)
        for _ in range(complaint_count):
            fleet.ticket(2, at("15:00", offset))
    fleet.ticket(3)
    fleet.ticket(category=REQUEST)
    assert report("score_change_attribution") == [
        (2, BUSINESS_DATE, -22, -5, -25, 0, 8)
    ]
    assert report("ticket_category_impact") == [
        (COMPLAINT, "Late drop", True, 7, 6, 1, 42),
        (REQUEST, "Payout ADDITION", False, 1, 1, 1, 0),
    ]


def test_cluster_leaderboard(fleet, report):
    for rider, score in {2: 10, 3: 90, 4: 10, 5: 90, 6: None}.items():
        fleet.stored(rider, weighted_score=score)
    leaderboard = report("cluster_leaderboard", "side", "place", "rider_id", "riders")
    assert [row[2:] for row in leaderboard] == [
        (2, 4),
        (4, 4),
        (3, 4),
        (3, 4),
        (5, 4),
        (2, 4),
    ]


def test_rider_retention_cohorts(fleet, report):
    for rider, offset in [(2, -1), (2, 13), (3, 5), (4, 6), (1, 30)]:
        fleet.mark(rider, day(offset))
    assert report("rider_retention_cohorts", "cohort_week", "week_no", "retention") == [
        (day(-1), 0, 1),
        (day(-1), 1, 0),
        (day(-1), 2, 0.5),
        (day(6), 0, 1),
        (day(6), 1, 0),
    ]


def test_late_arrival_profile(fleet, report):
    for recorded_at in (None, at("02:59:59.999999", 1), at("03:00", 1), at("03:00", 9)):
        fleet.order(recorded_at=recorded_at)
    assert report("late_arrival_profile", "missed_runs", "arrived_share") == [
        (0, 0.5),
        (1, 0.75),
        (9, 1),
    ]


def test_worst_sellers(fleet, report):
    kiosk_ids = [fleet.add("sellers", outlet_name="Kiosk")["id"] for _ in range(10)]
    for kiosk_id in kiosk_ids:
        fleet.order(minutes=61, seller_id=kiosk_id)
    fleet.order(minutes=60, seller_id=kiosk_ids[0])
    for rider, minutes in [(2, 76), (2, None), (3, 90), (4, 75)]:
        fleet.order(rider, minutes=minutes, seller_id=GROCER)
    fleet.order(minutes=500, seller_id=RETURNS)
    fleet.order(minutes=76, seller_id=GROCER, cluster_id=AWAY)
    fleet.order(cluster_id=AWAY)
    assert report("worst_sellers") == [
        (HOME, 1, GROCER, "Grocer", 4, 3, 0.75, 2),
        *(
            (HOME, rank, kiosk_id, "Kiosk", 1, 1, 1, 1)
            for rank, kiosk_id in enumerate(kiosk_ids[1:], start=2)
        ),
        (AWAY, 1, GROCER, "Grocer", 1, 1, 1, 1),
    ]


def test_city_cluster_rollup(fleet, report):
    # Scores: Tuesday is (20 * 2 / 4 + 50 * 1 / 2 + 10) * 0.9 = 40.5, the absence is -35 and the null-hours day is 0.
    fleet.mark(2, BUSINESS_DATE, hours=4)
    fleet.order(2)
    fleet.order(2, minutes=46)
    fleet.ticket(2)
    fleet.mark(2, day(-2), status=2, hours=4)
    fleet.rider(20, AWAY, city="velm")
    fleet.mark(20, day(-1), hours=None)
    home_metrics = (1, 2, 1, 2, 1, 0.25, 0.5, pytest.approx(2.75))
    away_metrics = (1, 1, 1, 0, 0, None, None, 0)
    assert report("city_cluster_rollup") == [
        ("city", "VELM", None, None, *home_metrics),
        ("city", "velm", None, None, *away_metrics),
        ("cluster", "VELM", HOME, None, *home_metrics),
        ("cluster", "velm", AWAY, None, *away_metrics),
        ("total", None, None, None, 2, 3, 2, 2, 1, 0.25, 0.5, pytest.approx(5.5 / 3)),
        ("week", "VELM", HOME, day(-8), 1, 1, 0, 0, 0, 0, None, -35),
        ("week", "VELM", HOME, day(-1), 1, 1, 1, 2, 1, 0.5, 0.5, pytest.approx(40.5)),
        ("week", "velm", AWAY, day(-1), *away_metrics),
    ]


def test_history_reconciliation(fleet, report):
    for rider, status in [(2, None), (3, 2), (4, 0), (5, None)]:
        fleet.mark(rider, day(-1), status)
    fleet.stored(2, attendance_status=0)
    fleet.stored(3, attendance_status=None)
    fleet.stored(4, cluster_id=AWAY, attendance_status=0)
    for offset in (-31, -30, 0):
        fleet.stored(6, day(offset), attendance_status=1)
    assert report("history_reconciliation") == [
        (3, day(-1), "stale", HOME, HOME, 0, 2),
        (4, day(-1), "stale", AWAY, HOME, 0, 0),
        (5, day(-1), "missing", None, HOME, None, 0),
        (6, day(-30), "surplus", HOME, None, 1, None),
    ]


def test_hours_fallback_audit(fleet, report):
    for offset, hours in enumerate([None, 3.9, 4, 13, 13.1, 2]):
        fleet.mark(2, day(offset), hours=hours)
    fleet.mark(2, day(5), status=2)
    fleet.rider(20, None, shift_type=0)
    fleet.mark(20, hours=0)
    fleet.mark(99)
    assert report("hours_fallback_audit") == [
        (HOME, 9, 5, 1, 1, 1, 0.4, 8.5),
        (None, 4, 1, 0, 1, 0, 1, None),
    ]


def test_cross_cluster_flows(fleet, report):
    fleet.rider(20, None)
    for rider, offset, cluster in [
        (2, 0, AWAY),
        (2, 0, AWAY),
        (2, 1, AWAY),
        (3, 0, AWAY),
        (3, 0, HOME),
        (3, 0, HUB),
    ]:
        fleet.order(rider, at("12:00", offset), cluster_id=cluster)
    fleet.order(20)
    expected = [
        (HOME, HOME, 1, 1, 1, 0.2),
        (HOME, AWAY, 4, 2, 3, 0.8),
        (None, HOME, 1, 1, 1, 1),
    ]
    assert report("cross_cluster_flows") == expected


def test_rolling_bb_weight(fleet, report):
    # Day -30 is in the rolling window for day -1 but not for any later day; 1 / 8 rounds up to 0.13.
    for rider, offset, seller, order_count in [
        (2, -30, GROCER, 8),
        (3, -1, CHEMIST, 1),
        (3, 0, CHEMIST, 2),
    ]:
        fleet.mark(rider, day(offset))
        for _ in range(order_count):
            fleet.order(rider, at("12:00", offset), seller_id=seller)
    expected = [
        (day(-30), 1, 0, 8, None, None),
        (day(-1), 1, 1, 8, 1, 0.13),
        (BUSINESS_DATE, 0, 2, None, 1.5, None),
    ]
    assert report("rolling_bb_weight") == expected

"""Test scoring against hand-calculated results, from individual orders to daily scores."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastleg import DEFAULT_RULES as RULES
from lastleg.functions.numbers import from_weight_units, round_to_tenth, scaled_ratio
from lastleg.functions.text import contains_any, equals_ignore_case
from lastleg.operators.activity import (
    summarise,
    summarise_attendance,
    summarise_days,
    summarise_orders,
)
from lastleg.operators.calibration import calibrate
from lastleg.operators.metrics import compute_attendance_metrics, compute_order_metrics
from lastleg.operators.orders import (
    deliveries_to_orders,
    select_eligible_orders,
    with_credit,
)
from lastleg.operators.scores import score_days
from lastleg.plans.calibration import calibrate_rules
from lastleg.session import create_literal_df
from tests.comparison import assert_same_rows
from tests.fleet import (
    AWAY,
    CHEMIST,
    BUSINESS_DATE,
    GROCER,
    HUB,
    REQUEST,
    RETURNS,
    SHOP,
    TEST_SHOP,
    at,
    day,
    collect_sorted_rows,
)


def collect_order_credits(fleet):
    orders_df = with_credit(select_eligible_orders(fleet.tables, RULES), RULES)
    weight_columns = (
        from_weight_units(F.col(name)) for name in ("weight_units", "credit_units")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            orders_df.select("order_id", "on_time", *weight_columns)
        )
    ]


def test_weight_and_credit_per_order(fleet):
    cases = [
        # Input: seller, source, minutes. Expected: on time, weight, credit.
        (SHOP, 1, 45.99, True, 1, 1),
        (SHOP, 1, 46, False, 1, 0),
        (SHOP, 1, None, False, 1, 0),
        (SHOP, 1, -5, True, 1, 1),
        (SHOP, None, 10, None, 1, 0),
        (SHOP, 9, None, None, 0.5, 0.5),
        (GROCER, 1, 75, True, 0.75, 0.75),
        (GROCER, 1, 76, False, 0.75, 0),
        (GROCER, 9, 10, None, 1.25, 0.5),
        (CHEMIST, 1, 60.99, True, 1, 1),
        (CHEMIST, 1, 61, False, 1, 0),
        (CHEMIST, 9, 10, None, 1.5, 0.5),
        (RETURNS, None, 10, None, 0.5, 0.5),
    ]
    for seller, source, minutes, *_ in cases:
        fleet.order(minutes=minutes, seller_id=seller, source=source)
    assert collect_order_credits(fleet) == [case[3:] for case in cases]


def test_grocery_order_with_null_sla_gets_full_credit(fleet):
    fleet.rows["merchant_sla"] = [{"chain_id": 85, "delivered_sla": None}]
    fleet.order(seller_id=GROCER)
    assert collect_order_credits(fleet) == [(True, 0.75, 1)]


def test_sla_rows_are_deduplicated_to_lowest_limit(fleet):
    fleet.add("merchant_sla", chain_id=101, delivered_sla=20)
    fleet.order(minutes=30)
    assert collect_order_credits(fleet) == [(False, 1, 0)]


def test_filters_out_ineligible_orders(fleet):
    fleet.rider(1)
    fleet.rider(20, status=0)
    eligible_ids = [fleet.order(status=status)["id"] for status in (0, 5, 8)]
    for rider in (1, 20, 99, None):
        fleet.order(rider)
    ineligible_values = {
        "status": (6, 7, 9),
        "cluster_id": (1, HUB, 99),
        "seller_id": (TEST_SHOP, 99),
        "scheduled_time": (),
    }
    for column, values in ineligible_values.items():
        for value in (*values, None):
            fleet.order(**{column: value})
    assert collect_sorted_rows(
        select_eligible_orders(fleet.tables, RULES), "order_id"
    ) == [(order_id,) for order_id in eligible_ids]


def test_weights_sum_without_floating_point_error(fleet):
    for _ in range(10):
        fleet.order(seller_id=GROCER)
    rules = replace(RULES, bb_weight=0.1)
    metrics_df = compute_order_metrics(
        summarise_orders(fleet.tables, rules), fleet.tables, rules
    )
    assert collect_sorted_rows(metrics_df, "n_order_count", "delivery_sla") == [
        (1.0, 1.0)
    ]


def test_out_of_range_hours_fall_back_to_shift_hours(fleet):
    cases = [
        (3.5, 0, 4),
        (0, 2, 11),
        (13.5, 1, 9),
        (14, None, 9),
        (4, 2, 4),
        (13, 0, 13),
        (None, 0, None),
    ]
    for rider, (hours, shift, _) in enumerate(cases, start=20):
        fleet.rider(rider, shift_type=shift)
        fleet.mark(rider, hours=hours)
    metrics_df = compute_attendance_metrics(
        summarise_attendance(fleet.tables, RULES), fleet.tables, RULES
    )
    assert [
        hours for _, hours in collect_sorted_rows(metrics_df, "rider_id", "total_hours")
    ] == [case[2] for case in cases]


def test_keeps_latest_attendance_record_without_duplicating_tickets(fleet):
    fleet.mark(status=None, hours=None, id=9)
    fleet.mark(status=2, id=3)
    fleet.ticket()
    fleet.ticket()
    fleet.ticket(raised=at("00:00", 1))
    for category in (REQUEST, 99, None):
        fleet.ticket(category=category)
    metrics_df = compute_attendance_metrics(
        summarise_attendance(fleet.tables, RULES), fleet.tables, RULES
    )
    assert collect_sorted_rows(
        metrics_df, "attendance_status", "total_hours", "tickets_count", "tickets"
    ) == [(None, None, 2, -20)]


def test_daily_scores(fleet):
    cases = [
        # Input: status, on-time orders, late orders, hours, tickets. Expected: score.
        (0, 12, 4, 8, 0, 87.5),
        (0, 12, 4, 8, 2, 70),
        (0, 12, 4, 8, 10, 0),
        (0, 12, 4, 8, 16, -52.5),
        (0, 0, 0, 9, 0, 0),
        (2, 0, 0, 9, 0, -35),
        (4, 0, 0, 9, 2, -28),
        (4, 0, 0, 9, 10, 0),
        (1, 9, 0, 9, 0, 70),
        (None, 12, 4, 8, 0, 87.5),
        (0, 32, 0, 4, 0, 220),
        (0, 12, 4, None, 0, 47.5),
    ]
    for offset, (
        status,
        on_time_count,
        late_count,
        hours,
        ticket_count,
        _,
    ) in enumerate(cases):
        fleet.mark(2, day(offset), status, hours)
        for minutes in [30] * on_time_count + [90] * late_count:
            fleet.order(2, at("12:00", offset), minutes)
        for _ in range(ticket_count):
            fleet.ticket(2, at("15:00", offset))
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_days(fleet.tables, RULES), "date", "score"
        )
    ]
    assert scores == pytest.approx([case[-1] for case in cases])
    assert "-0.0" not in map(str, scores)


def test_daily_orders_count_only_if_first_order_is_in_home_cluster(fleet):
    for rider, home_order_id, away_order_id in [(2, 10, 11), (3, 21, 20)]:
        fleet.mark(rider)
        fleet.order(rider, id=home_order_id)
        fleet.order(rider, id=away_order_id, cluster_id=AWAY)
    fleet.order(4, id=30)
    assert collect_sorted_rows(
        score_days(fleet.tables, RULES), "rider_id", "n_order_count"
    ) == [(2, 2), (3, 0)]


def test_rider_without_profile_is_scored(fleet):
    fleet.rows["rider_profiles"].clear()
    fleet.mark(hours=1)
    fleet.order()
    assert collect_sorted_rows(
        score_days(fleet.tables, RULES), "city", "total_hours", "n_order_count"
    ) == [("0", 9, 1)]


def test_merged_partial_summaries_match_full_summary(messy):
    tables = messy.tables
    split_condition = F.xxhash64("recorded_at") > 0
    first_summary_df = summarise_days(
        tables.map_events(lambda _, events_df: events_df.where(split_condition)), RULES
    )
    second_summary_df = summarise_days(
        tables.map_events(lambda _, events_df: events_df.where(~split_condition)), RULES
    )
    assert_same_rows(
        summarise(first_summary_df, second_summary_df), summarise_days(tables, RULES)
    )


def test_calibration_derives_weight_from_cohort_ratio(fleet):
    fleet.rider(20, role="prt")
    rider_activity = [
        (2, 0, [GROCER] * 20),
        (20, 0, [GROCER] * 8),
        (3, 2, [GROCER] * 2),
        (4, 0, [SHOP] * 14 + [CHEMIST] * 2),
        (5, 0, [GROCER, SHOP] * 5),
    ]
    for rider, status, sellers in rider_activity:
        fleet.mark(rider, status=status)
        for seller in sellers:
            fleet.order(rider, seller_id=seller)
    fleet.order(6)
    assert collect_sorted_rows(calibrate(fleet.tables, RULES)) == [
        (30, 1.5, 20, 16, 1, 16, 0.8, 0.8)
    ]
    assert calibrate_rules(fleet.tables, day(29)).bb_weight == 0.8
    assert calibrate_rules(fleet.tables, day(30)).bb_weight == 0.75


def test_calibration_without_attended_days_keeps_configured_weight(fleet):
    fleet.mark(status=2)
    fleet.order(seller_id=GROCER)
    assert collect_sorted_rows(
        calibrate(fleet.tables.during(BUSINESS_DATE), RULES)
    ) == [(1, 0, None, None, None, None, None, 0.75)]


def test_order_times_ignore_session_time_zone_dst_transition(fleet, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    start = datetime(2024, 3, 10, 2, 30)
    fleet.order(start=start, minutes=45)
    assert collect_sorted_rows(
        deliveries_to_orders(fleet.tables.deliveries), "date", "minutes"
    ) == [(start.date(), 45)]


def test_case_insensitive_matching_is_ascii_only(spark):
    text_df = create_literal_df(
        spark, [("TeSt",), ("a test\n",), ("teſt",), ("tést",), (None,)], "text string"
    )
    text = F.col("text")
    matches_df = text_df.select(
        contains_any(text, ["test"]),
        equals_ignore_case(text, "test"),
        contains_any(text, []),
    )
    assert list(map(tuple, matches_df.collect())) == [
        (True, True, False),
        (True, False, False),
        (False, False, False),
        (False, False, False),
        (None, None, None),
    ]


def test_round_to_tenth_matches_numpy_on_ties(spark):
    values_df = spark.range(-20_000, 20_000).select((F.col("id") / 100).alias("value"))
    arrow_table = values_df.withColumn(
        "rounded", round_to_tenth(F.col("value"))
    ).toArrow()
    assert np.array_equal(
        arrow_table["rounded"].to_numpy(), np.round(arrow_table["value"].to_numpy(), 1)
    )


def test_scaled_ratio_rounds_half_up_exactly(spark):
    pairs_df = create_literal_df(
        spark,
        [(1, 8), (1, 3), (10**18 - 1, 8 * 10**18), (1, 0), (None, 2)],
        "a bigint, b bigint",
    )
    ratios_df = pairs_df.select(scaled_ratio(F.col("a"), F.col("b"), 100))
    assert [row[0] for row in ratios_df.collect()] == [13, 33, 12, None, None]

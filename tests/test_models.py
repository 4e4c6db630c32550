"""Tests for estimators and predictive models: holdout accuracy, data leakage and brute-force reference checks."""

from datetime import date, timedelta
from random import Random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lastleg import DEFAULT_RULES as RULES
from lastleg import Period
from lastleg.analytics.reach import (
    approx_active_riders,
    estimate_trailing_reach,
    build_daily_cluster_sketches,
)
from lastleg.models import delay_effects
from lastleg.models.absence import predict_absence, predict_absences
from lastleg.models.churn import predict_churn, predict_rider_churn
from lastleg.models.delay_effects import fit_delay_effects
from lastleg.models.demand import forecast_cluster_orders, forecast_orders
from lastleg.models.late_delivery import predict_late_delivery, predict_sla_misses
from lastleg.models.order_weights import (
    bb_weight_interval,
    bootstrap_weight,
    fit_hours_per_order,
    select_working_days,
)
from lastleg.models.peer_groups import assign_peer_groups
from lastleg.models.segments import (
    SHARE_COLUMNS,
    compute_work_mix,
    rider_segments,
    segment_riders,
)
from lastleg.operators import joins
from lastleg.operators.activity import CLASS_COUNT_COLUMNS, ORDER_CLASSES
from lastleg.operators.calibration import label_cohort_days
from lastleg.operators.orders import deliveries_to_orders, select_timed_orders
from lastleg.operators.scores import score_days
from lastleg.session import create_literal_df
from lastleg.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql
from tests.fleet import (
    AWAY,
    BUSINESS_DATE,
    GROCER,
    HOME,
    SHOP,
    at,
    day,
    collect_sorted_rows,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, probabilities):
    num_positives = labels.sum()
    return (probabilities.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("query", "scale", "least_area"),
    [
        (predict_late_delivery, "sf0.01", 0.74),
        (predict_absence, "sf0.01", 0.63),
        (predict_rider_churn, "sf0.1", 0.8),
    ],
)
def test_predictions_beat_constant_baseline_on_holdout(
    spark, data_root, query, scale, least_area
):
    predictions_pdf = to_pandas(query(spark, str(data_root / scale)))
    labels = predictions_pdf.iloc[:, -2]
    probabilities = predictions_pdf.iloc[:, -1]
    assert probabilities.between(0, 1, inclusive="neither").all()
    assert roc_auc(labels, probabilities) >= least_area
    assert log_loss(labels, probabilities) < log_loss(labels, labels.mean())


def test_late_delivery_predictions_have_no_target_leakage(messy):
    def predict():
        return (
            predict_sla_misses(select_timed_orders(messy.tables, RULES), BUSINESS_DATE)
            .drop("missed")
            .toArrow()
        )

    messy.rider(50)
    messy.order(50, seller_id=messy.add("sellers", outlet_name="Newcomer")["id"])
    before = predict()
    for order in messy.rows["deliveries"]:
        if order["scheduled_time"] and order["scheduled_time"] >= at("00:00"):
            order["delivered_time"] = None
    assert_same_rows(predict(), before)
    assert before["p_missed"].null_count == 0 and len(before["p_missed"].unique()) > 10


def test_absence_predictions_ignore_same_day_and_future_attendance(messy):
    def predict():
        return (
            predict_absences(messy.tables.attendance, BUSINESS_DATE)
            .where(F.col("date") <= day(1))
            .drop("absent")
            .toArrow()
        )

    before = predict()
    for record in messy.rows["attendance"]:
        if record["attendancedate"] and record["attendancedate"] >= day(1):
            record["status"] = 2
    assert_same_rows(predict(), before)


def test_churn_predictions_ignore_data_after_cutoff(fleet):
    rng = Random(0)
    for rider_id in range(1, 60):
        for offset in range(-40, rng.randrange(-25, 15)):
            fleet.mark(rider_id, day(min(offset, 0)), rng.choice([0, 0, 0, 2, None]))
    before_df = predict_churn(fleet.tables.attendance, BUSINESS_DATE)
    (retained_rider_id,), (reactivated_rider_id,), *_ = collect_sorted_rows(
        before_df, "rider_id"
    )
    fleet.mark(retained_rider_id, day(14))
    fleet.mark(reactivated_rider_id, day(15))
    after_df = predict_churn(fleet.tables.attendance, BUSINESS_DATE)
    assert_same_rows(after_df.drop("churned"), before_df.drop("churned"))
    assert (
        collect_sorted_rows(after_df.where("NOT churned"), "rider_id")
        == [(retained_rider_id,)]
        != [(1,)]
    )


def test_probabilities_default_to_half_without_training_data(fleet):
    fleet.mark()
    fleet.order()
    tables = fleet.tables
    assert collect_sorted_rows(
        predict_absences(tables.attendance, BUSINESS_DATE), "p_absent"
    ) == [(0.5,)]
    assert collect_sorted_rows(
        predict_churn(tables.attendance, BUSINESS_DATE), "p_churn"
    ) == [(0.5,)]
    assert collect_sorted_rows(
        predict_sla_misses(select_timed_orders(tables, RULES), BUSINESS_DATE),
        "p_missed",
    ) == [(0.5,)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    forecast_pdf = to_pandas(forecast_cluster_orders(spark, str(data_root / "sf0.01")))
    errors = (
        forecast_pdf[["forecast_orders", "last_week_orders"]]
        .sub(forecast_pdf.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders < errors.last_week_orders


def test_forecast_includes_inactive_clusters_and_ignores_future_orders(fleet):
    fleet.order(start=at("12:00", -7))
    fleet.order(start=at("12:00", -60), cluster_id=AWAY)
    horizon = Period(BUSINESS_DATE, day(1))
    before_df = forecast_orders(fleet.tables.deliveries, horizon)
    for cluster_id in (HOME, HOME, 77, None):
        fleet.order(cluster_id=cluster_id)
    after_df = forecast_orders(fleet.tables.deliveries, horizon)
    assert_same_rows(after_df.drop("actual_orders"), before_df.drop("actual_orders"))
    assert collect_sorted_rows(
        after_df.withColumn("forecast_orders", F.signum("forecast_orders"))
    ) == [
        (HOME, BUSINESS_DATE, 2, 1, 1),
        (HOME, day(1), 0, 0, 1),
        (AWAY, BUSINESS_DATE, 0, 0, 1),
        (AWAY, day(1), 0, 0, 1),
    ]


def test_forecast_learns_weekly_seasonality_from_full_history(fleet):
    def forecast():
        return (
            forecast_orders(fleet.tables.deliveries, Period.of(BUSINESS_DATE))
            .first()
            .forecast_orders
        )

    for offset in range(-200, 0):
        fleet.order(start=at("12:00", offset))
    baseline = forecast()
    for offset in [*range(-196, -100, 7)] * 5:
        fleet.order(start=at("12:00", offset))
    assert baseline == pytest.approx(1, abs=0.01) and forecast() > 2


def test_churn_model_trains_on_full_history(fleet):
    def predict():
        return dict(
            collect_sorted_rows(
                predict_churn(fleet.tables.attendance, BUSINESS_DATE),
                "rider_id",
                "p_churn",
            )
        )

    def add_attendance(rider_id, end_offset, trailing_absences):
        for offset in range(end_offset - 29, end_offset + 1):
            fleet.mark(
                rider_id,
                day(offset),
                2 if offset > end_offset - trailing_absences else 0,
            )

    add_attendance(2, 0, trailing_absences=0)
    add_attendance(3, 0, trailing_absences=3)
    before = predict()
    for churned_rider_id, end_offset in enumerate(range(-170, -100, 7), start=10):
        add_attendance(churned_rider_id, end_offset, trailing_absences=3)
    after = predict()
    assert before[2] == before[3] and after[2] < 0.1 and after[3] > 0.9


@pytest.mark.parametrize(("broadcast_bytes", "probes"), [(10**7, 0), (-1, 2)])
def test_delay_effects_match_closed_form_ridge_solution(
    messy, configure, monkeypatch, broadcast_bytes, probes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    monkeypatch.setattr(joins, "_probe", Mock(wraps=joins._probe))
    deliveries_df = messy.tables.deliveries
    orders_pdf = to_pandas(
        deliveries_to_orders(deliveries_df).where(
            "rider_id <> 1 AND seller_id IS NOT NULL AND minutes BETWEEN 0 AND 240"
        )
    )
    design_matrix = pd.get_dummies(
        orders_pdf[["rider_id", "seller_id"]].astype(str),
        prefix=["rider", "seller"],
        dtype=float,
    )
    normal_matrix = design_matrix.T @ design_matrix + 20 * np.eye(
        design_matrix.shape[1]
    )
    rhs = design_matrix.T @ (orders_pdf.minutes - orders_pdf.minutes.mean())

    effects_pdf = to_pandas(fit_delay_effects(deliveries_df))
    effects_pdf = effects_pdf.set_index(
        effects_pdf.kind + "_" + effects_pdf.entity_id.astype(str)
    ).loc[design_matrix.columns]
    assert effects_pdf.orders.tolist() == design_matrix.sum().tolist()
    assert (
        (normal_matrix @ effects_pdf.effect - rhs) / np.diag(normal_matrix)
    ).abs().max() <= 0.05
    assert effects_pdf.effect.tolist() == pytest.approx(
        np.linalg.solve(normal_matrix, rhs), abs=0.15
    )
    assert joins._probe.call_count == probes


def test_large_fit_does_not_broadcast_small_effect_tables(
    messy, configure, monkeypatch, capsys
):
    orders_df = messy.tables.deliveries.limit(200).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(500)))
    )
    id_columns = {
        key: F.pmod(F.xxhash64("id", "copy", F.lit(key)), F.lit(300)) + 2
        for key in ("rider_id", "seller_id")
    }
    configure("spark.sql.autoBroadcastJoinThreshold", 50_000)
    monkeypatch.setattr(
        delay_effects, "materialize", Mock(wraps=delay_effects.materialize)
    )

    assert fit_delay_effects(orders_df.withColumns(id_columns)).count() == 600
    for call in delay_effects.materialize.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_peer_groups_include_transitively_connected_riders(fleet):
    seller_ids = Random(0).sample(range(2, 42), 40)
    for rider_id, seller_pair in enumerate(zip(seller_ids, seller_ids[1:]), start=2):
        for seller_id in seller_pair * 5:
            fleet.order(rider_id, seller_id=seller_id)
    for rider_id, exclusive_order_count in [(100, 45), (101, 46)]:
        for seller_id in [seller_ids[0]] * 5 + [rider_id] * exclusive_order_count:
            fleet.order(rider_id, seller_id=seller_id)
    fleet.order(102, seller_id=seller_ids[0])
    connected_rows = [(rider_id, 2, 40, 41) for rider_id in (*range(2, 41), 100)]
    assert collect_sorted_rows(assign_peer_groups(fleet.tables.deliveries)) == [
        *connected_rows,
        (101, 101, 1, 1),
        (102, 102, 1, 0),
    ]


def test_weight_interval_matches_reference_bootstrap(spark, data_root):
    source_dir = str(data_root / "sf0.01")
    cohort_days_pdf = run_sql(
        load_sql_definition("join_cohort_attendance"), source_dir
    ).to_pandas()
    riders_pdf = cohort_days_pdf.pivot_table(
        ["total_orders", "attendance_weight"], "rider_id", "cohort", "sum", fill_value=0
    )

    def compute_efficiency_ratio(totals):
        efficiency = totals["total_orders"] / totals["attendance_weight"]
        return efficiency["hl"] / efficiency["bb"]

    resample_counts = np.random.default_rng(0).multinomial(
        len(riders_pdf), np.full(len(riders_pdf), 1 / len(riders_pdf)), 20_000
    )
    low, high = compute_efficiency_ratio(
        pd.DataFrame(
            resample_counts @ riders_pdf.to_numpy(), columns=riders_pdf.columns
        )
    ).quantile([0.025, 0.975])
    interval = bb_weight_interval(spark, source_dir).first()
    assert (interval.riders, interval.ratio) == (
        len(riders_pdf),
        pytest.approx(compute_efficiency_ratio(riders_pdf.sum())),
    )
    assert (interval.lower_bound, interval.upper_bound) == pytest.approx(
        (low, high), abs=0.1 * (high - low)
    )
    assert bb_weight_interval(spark, source_dir).first() == interval


def test_weight_interval_resamples_all_riders_in_large_fleet(fleet):
    rng = np.random.default_rng(1)
    order_counts = rng.geometric(0.4, 5000)
    grocery_mask = rng.random(5000) < 0.3
    for rider_id, (count, is_grocery) in enumerate(
        zip(order_counts, grocery_mask, strict=True), start=10
    ):
        fleet.rider(rider_id)
        fleet.mark(rider_id)
        for _ in range(count):
            fleet.order(rider_id, seller_id=GROCER if is_grocery else SHOP)
    resamples = (rng.integers(5000, size=5000) for _ in range(5000))
    ratios = [
        order_counts[indices][~grocery_mask[indices]].mean()
        / order_counts[indices][grocery_mask[indices]].mean()
        for indices in resamples
    ]
    low, high = np.quantile(ratios, [0.025, 0.975])
    interval = bootstrap_weight(label_cohort_days(fleet.tables, RULES)).first()
    assert interval.riders == 5000
    assert (interval.lower_bound, interval.upper_bound) == pytest.approx(
        (low, high), abs=0.05 * (high - low)
    )


def test_weight_interval_is_null_when_a_cohort_is_missing(fleet):
    fleet.mark()
    fleet.order()
    assert collect_sorted_rows(
        bootstrap_weight(label_cohort_days(fleet.tables, RULES))
    ) == [(1, None, None, None)]


def test_hours_per_order_match_least_squares(messy):
    scores_df = score_days(messy.tables, RULES)
    working_days_pdf = to_pandas(
        scores_df.where(
            "attendance_status = 0 AND total_hours > 0 AND n_order_count > 0"
        )
    )
    expected_hours, *_ = np.linalg.lstsq(
        working_days_pdf[list(CLASS_COUNT_COLUMNS)], working_days_pdf.total_hours
    )
    weights_pdf = to_pandas(fit_hours_per_order(select_working_days(messy.tables)))
    weights_pdf = weights_pdf.set_index("order_class").loc[list(ORDER_CLASSES)]
    assert set(weights_pdf.rider_days) == {len(working_days_pdf)}
    assert weights_pdf.hours_per_order.tolist() == pytest.approx(expected_hours)
    assert weights_pdf.learned_weight.tolist() == pytest.approx(
        expected_hours / expected_hours[-1]
    )


def test_collinear_order_classes_get_no_weight(fleet):
    def fit_weights():
        return collect_sorted_rows(
            fit_hours_per_order(select_working_days(fleet.tables)).dropna(
                subset="hours_per_order"
            )
        )

    fleet.mark(2, hours=6)
    fleet.order(2, seller_id=SHOP)
    fleet.order(2, seller_id=GROCER)
    assert fit_weights() == []
    fleet.mark(3, hours=4)
    fleet.order(3, seller_id=SHOP)
    assert fit_weights() == [("bb", 2, 2, 0.5), ("other", 2, 4, 1)]


def test_segments_converge_with_low_inertia(spark, data_root):
    riders_pdf = to_pandas(rider_segments(spark, str(data_root / "sf0.01")))
    points = riders_pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = riders_pdf.groupby("segment")[list(SHARE_COLUMNS)].mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances.argmin(axis=1).tolist() == riders_pdf.segment.tolist()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segments_do_not_depend_on_partitioning(spark, messy):
    work_mix_df = spark.createDataFrame(compute_work_mix(messy.tables).toArrow())
    assert_same_rows(
        segment_riders(work_mix_df.repartition(7)),
        segment_riders(work_mix_df.coalesce(1)),
    )


def test_segmentation_separates_close_points_and_raises_on_non_convergence(spark):
    rows = [
        (rider_id, 0.0, 0.0, rider_id % 5 / 100, 0.99 - rider_id % 5 / 100)
        for rider_id in range(500)
    ]
    work_mix_df = create_literal_df(
        spark,
        rows,
        ", ".join(
            ["rider_id bigint", *(f"{column} double" for column in SHARE_COLUMNS)]
        ),
    )
    assert collect_sorted_rows(
        segment_riders(work_mix_df).groupBy("segment").count()
    ) == [(segment, 100) for segment in range(5)]
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_riders(work_mix_df, segments=2, max_passes=1)


def test_riders_with_identical_work_mix_share_a_segment(fleet):
    for rider_id, seller_id in [(2, SHOP), (3, SHOP), (4, GROCER)]:
        fleet.order(rider_id, seller_id=seller_id)
    first, second, third = (
        row[-1]
        for row in collect_sorted_rows(segment_riders(compute_work_mix(fleet.tables)))
    )
    assert first == second != third


def test_sketches_estimate_trailing_distinct_counts(spark, data_root):
    source_dir = str(data_root / "sf0.01")
    exact_counts_sql = """
        SELECT d.cluster_id, d.date, count(*) AS orders,
               count(DISTINCT rider_id) AS riders, count(DISTINCT seller_id) AS sellers
        FROM (SELECT DISTINCT cluster_id, scheduled_time::DATE AS date FROM deliveries) d
        JOIN deliveries o ON o.cluster_id = d.cluster_id AND scheduled_time::DATE BETWEEN d.date - 29 AND d.date
        GROUP BY ALL"""
    expected_pdf = (
        run_sql(exact_counts_sql, source_dir)
        .to_pandas()
        .set_index(["cluster_id", "date"])
        .sort_index()
    )
    estimates_pdf = (
        to_pandas(approx_active_riders(spark, source_dir))
        .set_index(["cluster_id", "date"])
        .sort_index()
    )
    assert estimates_pdf.orders.equals(expected_pdf.orders)
    assert (
        (estimates_pdf - expected_pdf).abs() <= np.maximum(0.05 * expected_pdf, 1)
    ).all(axis=None)


def test_large_sketches_merge_without_double_counting(spark):
    start_date = date(2024, 1, 1)
    deliveries_df = spark.range(120_000).selectExpr(
        "id",
        "2L AS cluster_id",
        "id % 50000 AS rider_id",
        "CAST(NULL AS BIGINT) AS seller_id",
        f"CAST(date_add(DATE '{start_date}', CAST(id DIV 40000 AS INT) * 15) AS TIMESTAMP_NTZ) AS scheduled_time",
        "scheduled_time AS delivered_time",
    )
    estimates = collect_sorted_rows(
        estimate_trailing_reach(build_daily_cluster_sketches(deliveries_df))
    )
    expected = [(0, 40_000, 40_000), (15, 80_000, 50_000), (30, 80_000, 50_000)]
    assert estimates == [
        (
            2,
            start_date + timedelta(offset),
            order_count,
            pytest.approx(rider_count, rel=0.03),
            0,
        )
        for offset, order_count, rider_count in expected
    ]

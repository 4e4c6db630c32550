"""End-to-end and failure recovery tests for the daily, backfill, catch-up and replay jobs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lastleg import DEFAULT_RULES, Period, Tables
from lastleg.operators.scores import score_days
from lastleg.plans.backfill import run_backfill, run_catch_up
from lastleg.plans.daily import run_daily
from lastleg.plans.late_data import run_replay
from lastleg.plans.steps.outputs import sort_by_weighted_score, sort_rider_date
from lastleg.sources.files import Folder
from lastleg.sources.history import ParquetHistory, create_scratch_history
from lastleg.sources.progress import ProgressLog
from lastleg.sources.report import read_report
from lastleg.sources.schemas import SchemaMismatch
from lastleg.sql_definitions import load_sql_definition
from tests.by_hand import simulate_daily_runs
from tests.comparison import assert_same_rows, run_sql
from tests.faults import Stop, stop_after, stop_in
from tests.fleet import (
    AWAY,
    BUSINESS_DATE,
    GROCER,
    HOME,
    RANDOM_FLEET_PERIOD,
    at,
    day,
    collect_sorted_rows,
)

STATE_COLUMNS = ("rider_id", "date", "weighted_score", "count", "rating")


def compute_expected_history(tables, period, initial_history_df=None):
    scores = collect_sorted_rows(
        score_days(tables, DEFAULT_RULES),
        "rider_id",
        "date",
        "attendance_status",
        "score",
    )
    initial_rows = (
        []
        if initial_history_df is None
        else collect_sorted_rows(initial_history_df, *STATE_COLUMNS)
    )
    return simulate_daily_runs(
        {row[:2]: row[2:] for row in scores},
        period,
        {row[:2]: row[2:] for row in initial_rows},
    )


def test_daily_run_recovers_from_interrupted_write(spark, messy, tmp_path):
    source_dir = messy.write(tmp_path / "tables")
    output_dir = tmp_path / "output"
    tables = Tables.from_parquet(spark, source_dir)
    history = create_scratch_history(spark, tables.rating_history)

    with stop_after(Folder, "move"), pytest.raises(Stop):
        run_daily(tables, history, BUSINESS_DATE, str(output_dir))
    assert spark.read.parquet(history.path).count() < len(messy.rows["rating_history"])
    assert not output_dir.exists()

    for _ in range(2):
        reopened_history = ParquetHistory(spark, history.path)
        ratings_df = run_daily(tables, reopened_history, BUSINESS_DATE, str(output_dir))
        assert_same_rows(
            reopened_history.read(),
            run_sql(load_sql_definition("history_after_daily_run"), source_dir),
        )
    assert_same_rows(
        read_report(spark, f"{output_dir}/report"),
        run_sql(load_sql_definition("rating_report"), source_dir),
    )
    lines_per_file = (
        path.read_text(encoding="utf-8").splitlines()
        for path in output_dir.glob("export/*.csv")
    )
    exported_rows = [
        (int(row["rider_id"]), row["city"])
        for lines in lines_per_file
        for row in csv.DictReader(lines)
    ]
    assert sorted(exported_rows) == collect_sorted_rows(ratings_df, "rider_id", "city")


def test_score_overflow_fails_run_before_any_write(spark, fleet, tmp_path, configure):
    configure("spark.sql.ansi.enabled", False)
    fleet.stored(3, weighted_score=61.8, rating=2.2)
    fleet.mark(hours=4)
    for _ in range(200):
        fleet.order()
    history = create_scratch_history(spark, fleet.tables.rating_history)
    with pytest.raises(Exception, match="score 1060.0 does not fit"):
        run_daily(fleet.tables, history, BUSINESS_DATE, str(tmp_path / "output"))
    assert_same_rows(history.read(), fleet.tables.rating_history)
    assert not Path(tmp_path, "output").exists()


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        (lambda df: df.drop("status"), "status is missing"),
        (lambda df: df.withColumn("status", F.lit("5")), "status is string, not int"),
    ],
)
def test_schema_mismatch_fails_run(spark, fleet, tmp_path, change, problem):
    tables = fleet.tables.replace(deliveries=change(fleet.tables.deliveries))
    with pytest.raises(SchemaMismatch, match=f"deliveries: {problem}"):
        run_daily(tables, create_scratch_history(spark), BUSINESS_DATE, str(tmp_path))


def test_backfill_matches_daily_runs_and_is_idempotent(spark, messy, tmp_path):
    tables = messy.tables
    period = Period(BUSINESS_DATE, day(1))
    daily_history, backfill_history = (
        create_scratch_history(spark, tables.rating_history) for _ in range(2)
    )
    for business_date in period:
        run_daily(tables, daily_history, business_date, str(tmp_path))
    run_backfill(tables, backfill_history, period)
    assert_same_rows(backfill_history.read(), daily_history.read())
    run_backfill(tables, backfill_history, period)
    assert_same_rows(backfill_history.read(), daily_history.read())


def test_backfill_supports_point_in_time_cluster_and_status(spark, fleet):
    fleet.rider(50, status=0)
    for offset in range(5):
        fleet.mark(50, day(offset))
        fleet.order(50, at("12:00", offset))
    fleet.mark(2, day(0))
    fleet.change(2, at("00:00", 1), status=0)
    fleet.change(50, at("09:00", -30))
    fleet.change(50, at("23:59:59.999999", 2), AWAY)
    fleet.change(50, at("00:00", 3))
    fleet.change(50, at("00:00", 3), status=None)
    fleet.change(50, at("00:00", 4))
    history = create_scratch_history(spark)
    run_backfill(
        fleet.tables, history, Period(BUSINESS_DATE, day(4)), past_accounts=True
    )
    assert collect_sorted_rows(
        history.read(), "rider_id", "date", "cluster_id", "other_orders", "count"
    ) == [
        (2, day(0), HOME, 0, 0),
        (50, day(0), HOME, 1, 0),
        (50, day(1), HOME, 1, 1),
        (50, day(2), AWAY, 0, 2),
        (50, day(4), HOME, 1, 0),
    ]


def test_catch_up_resumes_from_last_checkpoint(spark, messy, tmp_path):
    tables = messy.tables
    period = Period(BUSINESS_DATE, day(4))
    history = create_scratch_history(spark, tables.rating_history)
    progress = ProgressLog(spark, str(tmp_path))

    def catch_up(**kwargs):
        return run_catch_up(
            tables, history, progress, period, days_per_step=3, **kwargs
        )

    assert catch_up(max_steps=1) == [Period(BUSINESS_DATE, day(2))]
    with stop_in(ProgressLog, "record"), pytest.raises(Stop):
        catch_up()
    assert catch_up() == [Period(day(3), day(4))]
    assert catch_up() == []
    assert collect_sorted_rows(
        history.read(), *STATE_COLUMNS
    ) == compute_expected_history(tables, period, tables.rating_history)


def test_reprocessing_a_date_invalidates_later_progress(spark, tmp_path):
    progress = ProgressLog(spark, str(tmp_path))
    progress.record(Period(day(3), day(9)))
    assert progress.remaining(Period(day(4), day(9))) is None
    progress.record(Period(day(0), day(4)))
    assert progress.remaining(Period(day(0), day(9))) == Period(day(5), day(9))


def test_replay_matches_full_backfill(spark, messy, no_broadcast):
    tables = messy.tables
    history = create_scratch_history(spark)
    cutoff = at("03:00", 5)
    run_backfill(tables.known_before(cutoff), history, RANDOM_FLEET_PERIOD)
    changes_df = run_replay(tables, history, RANDOM_FLEET_PERIOD, cutoff)
    assert set(collect_sorted_rows(changes_df, "change")) == {("added",), ("changed",)}
    assert collect_sorted_rows(
        history.read(), *STATE_COLUMNS
    ) == compute_expected_history(tables, RANDOM_FLEET_PERIOD)
    assert run_replay(tables, history, RANDOM_FLEET_PERIOD, cutoff).isEmpty()
    assert run_replay(tables, history, RANDOM_FLEET_PERIOD, at("00:00", 99)).isEmpty()


def test_late_attendance_filling_gap_reverts_previous_day_rerating(spark, fleet):
    # One on-time grocery order in these hours scores 61.75. The unrounded score rates 2.2; the rounded score rates 2.3.
    fleet.mark(hours=60 / 7)
    fleet.order(seller_id=GROCER)
    fleet.mark(2, day(1), status=1, recorded_at=at("12:00", 5))
    history = create_scratch_history(spark)
    period = Period(day(-3), day(1))
    cutoff = at("03:00", 2)
    run_backfill(fleet.tables.known_before(cutoff), history, period)
    assert collect_sorted_rows(
        run_replay(fleet.tables, history, period, cutoff),
        "date",
        "change",
        "old_rating",
        "new_rating",
    ) == [
        (BUSINESS_DATE, "changed", 2.3, 2.2),
        (day(1), "added", None, 2.3),
    ]


def test_sort_steps_match_sql_row_order(spark, messy, tmp_path):
    source_dir = messy.write(tmp_path)
    for query in (sort_rider_date, sort_by_weighted_score):
        expected = run_sql(load_sql_definition(query.__name__), source_dir)
        assert query(spark, source_dir).toArrow().to_pylist() == expected.to_pylist()

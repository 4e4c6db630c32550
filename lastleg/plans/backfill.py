"""Backfill ratings for a date range, with the same results as sequential daily runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lastleg.defaults import BUSINESS_DATE, REPORTING_PERIOD
from lastleg.operators.ratings import rate_period
from lastleg.operators.scores import score_days
from lastleg.periods import Period, group_into_periods
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.history import HistoryStore, create_scratch_history
from lastleg.sources.progress import ProgressLog
from lastleg.sources.scratch import create_workspace
from lastleg.sources.tables import Tables

log = logging.getLogger(__name__)

DAYS_PER_STEP = 7


def run_backfill(
    tables: Tables,
    history: HistoryStore,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    past_accounts: bool = False,
) -> None:
    """Compute ratings for every date in the period, starting from the stored history, and upsert them.

    The sources are read once, regardless of the number of dates. Rider status and home cluster use current
    values or, with ``past_accounts``, point-in-time values from ``rider_changes``. Stored rows for days that
    are not rated are never deleted, so build a point-in-time history from scratch.
    """
    scores = score_days(tables.during(period), rules, past_accounts)
    affected_period = period.with_day_before()
    history.upsert(
        rate_period(scores, history.read(affected_period), period, rules),
        affected_period,
    )


def run_catch_up(
    tables: Tables,
    history: HistoryStore,
    progress: ProgressLog,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    days_per_step: int = DAYS_PER_STEP,
    max_steps: int | None = None,
) -> list[Period]:
    """Backfill the period's remaining dates in steps, and return the steps completed.

    Each step is checkpointed after it is written, and writes are idempotent, so the job can be interrupted
    at any point and resumed with the same arguments. ``max_steps`` limits the number of steps per run.
    """
    steps = group_into_periods(progress.remaining(period) or (), days_per_step)[
        :max_steps
    ]
    for step in steps:
        run_backfill(tables, history, step, rules)
        progress.record(step)
        log.info("stored the ratings of %s to %s", step.first, step.last)
    return steps


def rating_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the period into an empty table and return the history that daily runs would have produced."""
    history = create_scratch_history(spark)
    run_backfill(Tables.from_parquet(spark, data_dir), history, period, rules)
    return history.read()


def backfill_with_past_clusters(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the period's rating history using each rider's point-in-time home cluster and account status."""
    history = create_scratch_history(spark)
    run_backfill(
        Tables.from_parquet(spark, data_dir), history, period, rules, past_accounts=True
    )
    return history.read()


def rating_catch_up(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(BUSINESS_DATE, REPORTING_PERIOD.last),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a scratch copy of the history with missed dates backfilled, one week per catch-up run."""
    tables = Tables.from_parquet(spark, data_dir)
    history = create_scratch_history(spark, tables.rating_history)
    progress = ProgressLog(spark, create_workspace(spark, "progress").path)
    while run_catch_up(tables, history, progress, period, rules, max_steps=1):
        log.info("still to rate: %s", progress.remaining(period))
    return history.read()

"""The daily job: rate every rider for one business date, upsert the ratings, and write the export and report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.operators.ratings import select_current_ratings, rate_day
from lastleg.operators.scores import score_days
from lastleg.periods import ONE_DAY, Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import run_concurrently
from lastleg.sources.csv_files import write_csv
from lastleg.sources.history import HistoryStore, create_scratch_history
from lastleg.sources.report import (
    RATINGS_DATASET,
    read_dataset,
    read_report,
    write_report,
)
from lastleg.sources.scratch import materialized, create_workspace
from lastleg.sources.tables import Tables

log = logging.getLogger(__name__)

EXPORT_FOLDER, REPORT_FOLDER = "export", "report"


def run_daily(
    tables: Tables,
    history: HistoryStore,
    day: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    best_first: bool = False,
) -> DataFrame:
    """Run the daily job and return each rider's latest rating.

    The CSV export overwrites ``<output_dir>/export`` and the report overwrites ``<output_dir>/report``. If the
    ratings cannot be stored in the history table, the run fails before writing anything. After any other failure,
    rerun the job. It is idempotent provided stored scores have one decimal place, as this job writes them.
    """
    scores = score_days(tables.during(day), rules)
    prior_state = history.read(Period.of(day - ONE_DAY))
    if prior_state.isEmpty():
        log.warning(
            "nothing is stored for the day before %s, so every rider starts afresh; was a run missed?",
            day,
        )
    with materialized(rate_day(scores, prior_state, rules)) as two_day_ratings:
        ratings = select_current_ratings(two_day_ratings)
        history.upsert(ratings, Period.of(day).with_day_before())
        log.info(
            "stored the ratings of %s; writing the export and the report to %s",
            day,
            output_dir,
        )
        run_concurrently(
            tables.spark,
            lambda: write_csv(ratings, f"{output_dir}/{EXPORT_FOLDER}"),
            lambda: write_report(
                ratings, two_day_ratings, f"{output_dir}/{REPORT_FOLDER}", best_first
            ),
        )
    return read_dataset(tables.spark, f"{output_dir}/{REPORT_FOLDER}", RATINGS_DATASET)


def read_prior_state(tables: Tables, day: date) -> DataFrame:
    """Return the previous day's ``rating_history`` rows, which are the initial state of the run for ``day``."""
    return tables.rating_history.where(F.col("date") == day - ONE_DAY)


def preview_day(tables: Tables, day: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the two days of ratings a run would produce from ``rating_history``, without writing anything."""
    return rate_day(
        score_days(tables.during(day), rules), read_prior_state(tables, day), rules
    )


def daily_rating(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full daily job on a scratch copy of the history and return each rider's latest rating."""
    tables = Tables.from_parquet(spark, data_dir)
    history = create_scratch_history(spark, tables.rating_history)
    return run_daily(tables, history, day, create_workspace(spark, "daily").path, rules)


def rating_report(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
    best_first: bool = False,
) -> DataFrame:
    """Write the daily report and read it back: ratings sorted by score, plus the two days of underlying rows."""
    report_dir = create_workspace(spark, "report").path
    with materialized(
        preview_day(Tables.from_parquet(spark, data_dir), day, rules)
    ) as two_day_ratings:
        write_report(
            select_current_ratings(two_day_ratings),
            two_day_ratings,
            report_dir,
            best_first,
        )
    return read_report(spark, report_dir)

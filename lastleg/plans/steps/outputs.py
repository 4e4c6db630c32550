"""The daily job's outputs as standalone queries. Writes go to a temporary directory and are read back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.operators.ratings import select_current_ratings
from lastleg.periods import Period
from lastleg.plans.daily import preview_day, rating_report
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.csv_files import read_csv, write_csv
from lastleg.sources.history import create_scratch_history
from lastleg.sources.report import score_order
from lastleg.sources.schemas import (
    RATINGS_SCHEMA,
    REPORTED_RATINGS_SCHEMA,
    RIDER_DAY_KEY,
)
from lastleg.sources.scratch import materialized, create_workspace
from lastleg.sources.tables import Tables
from lastleg.sources.uploads import LINE_KEY, parse_lines


def sort_rider_date(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return ratings for the business date and previous day, sorted by rider and date like the report detail."""
    return (
        preview_day(Tables.from_parquet(spark, data_dir), day, rules)
        .drop("is_latest")
        .orderBy(*RIDER_DAY_KEY)
    )


def sort_by_weighted_score(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rider's latest rating, sorted by ascending smoothed score."""
    return select_current_ratings(
        preview_day(Tables.from_parquet(spark, data_dir), day, rules)
    ).orderBy(*score_order())


def export_report(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the daily report with the highest-rated riders first."""
    return rating_report(spark, data_dir, day, rules, best_first=True)


def sink_csv(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export each rider's latest rating to CSV and read it back."""
    export_dir = create_workspace(spark, "export").path
    write_csv(
        select_current_ratings(
            preview_day(Tables.from_parquet(spark, data_dir), day, rules)
        ),
        export_dir,
    )
    return read_csv(spark, export_dir, REPORTED_RATINGS_SCHEMA)


def load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged CSV lines and return the valid ones as typed history rows."""
    parsed_df = parse_lines(Tables.from_parquet(spark, data_dir).rating_uploads)
    return parsed_df.where(F.col("reason").isNull()).select(
        *LINE_KEY, *RATINGS_SCHEMA.names
    )


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the business date's ratings into a temporary copy of the history and return all its rows."""
    tables = Tables.from_parquet(spark, data_dir)
    history = create_scratch_history(spark, tables.rating_history)
    with materialized(
        select_current_ratings(preview_day(tables, day, rules))
    ) as ratings_df:
        history.upsert(ratings_df, Period.of(day).with_day_before())
    return history.read()

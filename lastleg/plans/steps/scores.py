"""Steps that turn rider-day metrics into scores and rating history rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastleg.defaults import BUSINESS_DATE
from lastleg.operators.activity import CLASS_COUNT_COLUMNS, summarise_days
from lastleg.operators.metrics import select_rated_days
from lastleg.operators.ratings import select_current_ratings
from lastleg.operators.scores import with_home_orders, without_gaps
from lastleg.operators.smoothing import with_initial_state, rounded
from lastleg.plans.daily import preview_day
from lastleg.plans.metrics import rider_day_scores
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.history import to_storage_types
from lastleg.sources.schemas import RATINGS_SCHEMA, DOUBLE_COLUMNS, RIDER_DAY_KEY
from lastleg.sources.tables import Tables


def join_attendance_orders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rated rider-days with order metrics, null if there are no orders or they are from another cluster."""
    tables = Tables.from_parquet(spark, data_dir)
    days_df = with_home_orders(
        select_rated_days(summarise_days(tables, rules), tables, rules)
    )
    attendance_columns = (
        "cluster_id",
        "city",
        "attendance_status",
        "total_hours",
        "tickets_count",
    )
    return days_df.select(
        *RIDER_DAY_KEY,
        *attendance_columns,
        *CLASS_COUNT_COLUMNS,
        "n_order_count",
        "delivery_sla",
    )


def fill_missing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's score inputs with nulls replaced by neutral defaults."""
    return without_gaps(join_attendance_orders(spark, data_dir, rules), rules)


def productivity_ratios(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's orders per hour and on-time rate, along with their inputs."""
    metric_columns = (
        "total_hours",
        "n_order_count",
        "delivery_sla",
        "order_per_hour",
        "percent_delivery_sla",
    )
    return rider_day_scores(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, *metric_columns
    )


def attendance_bonus(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's attendance bonus or penalty, along with its inputs."""
    metric_columns = ("attendance_status", "n_order_count", "attendance_bonus")
    return rider_day_scores(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, *metric_columns
    )


def daily_score(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's score and its four components."""
    metric_columns = (
        "order_per_hour",
        "percent_delivery_sla",
        "attendance_bonus",
        "tickets_count",
        "score",
    )
    return rider_day_scores(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, *metric_columns
    )


def project_rating_columns(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Project scored rider-days onto the history columns, before smoothing, rating or rounding."""
    return with_initial_state(rider_day_scores(spark, data_dir, rules=rules)).select(
        *RATINGS_SCHEMA.names
    )


def init_state(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's initial smoothing state, used when the previous day has no stored state."""
    state_columns = ("score", "count", "weighted_score", "rating")
    return project_rating_columns(spark, data_dir, rules).select(
        *RIDER_DAY_KEY, *state_columns
    )


def round_measures(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's metrics and score, rounded to one decimal place for reporting."""
    scores_df = rounded(rider_day_scores(spark, data_dir, rules=rules))
    return scores_df.select(
        *RIDER_DAY_KEY, *(name for name in scores_df.columns if name in DOUBLE_COLUMNS)
    )


def conform_storage_types(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cast the business date's ratings to the history's storage types, with integer hours and order volume."""
    return to_storage_types(
        select_current_ratings(
            preview_day(Tables.from_parquet(spark, data_dir), day, rules)
        )
    )

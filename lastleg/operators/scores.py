"""Compute the unsmoothed score for every rated rider-day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.attendance import status_or_present
from lastleg.functions.numbers import ratio_or_zero, zero_if_null
from lastleg.functions.scoring import attendance_bonus, daily_score, base_points
from lastleg.operators.activity import CLASS_COUNT_COLUMNS, summarise_days
from lastleg.operators.metrics import order_measures, select_rated_days
from lastleg.rules import Rules
from lastleg.sources.schemas import SOURCE_SCHEMAS
from lastleg.sources.tables import Tables

SCORE_COLUMNS = (
    "rider_id",
    "cluster_id",
    "city",
    "date",
    "attendance_status",
    "total_hours",
    "order_per_hour",
    "n_order_count",
    *CLASS_COUNT_COLUMNS,
    "delivery_sla",
    "percent_delivery_sla",
    "tickets_count",
    "attendance_bonus",
    "score",
)


def with_home_orders(days: DataFrame) -> DataFrame:
    """Add the order measures, which are null unless the day's first order was in the rider's home cluster."""
    is_home_cluster = F.col("order_cluster_id") == F.col("cluster_id")
    return days.withColumns(
        {name: F.when(is_home_cluster, expr) for name, expr in order_measures().items()}
    )


def without_gaps(days: DataFrame, rules: Rules) -> DataFrame:
    """Fill null score inputs with neutral defaults."""
    numeric_columns = (
        "total_hours",
        *CLASS_COUNT_COLUMNS,
        "n_order_count",
        "delivery_sla",
    )
    return days.withColumns(
        {
            "city": F.coalesce("city", F.lit(rules.unknown_city)),
            "attendance_status": status_or_present(F.col("attendance_status"), rules),
            **{name: zero_if_null(F.col(name)) for name in numeric_columns},
        }
    )


def with_score_parts(days: DataFrame, rules: Rules) -> DataFrame:
    """Add the score components: orders per hour, on-time rate and attendance bonus."""
    order_volume = F.col("n_order_count")
    return days.withColumns(
        {
            "order_per_hour": ratio_or_zero(order_volume, F.col("total_hours")),
            "percent_delivery_sla": ratio_or_zero(F.col("delivery_sla"), order_volume),
            "attendance_bonus": attendance_bonus(
                F.col("attendance_status"), order_volume, rules
            ),
        }
    )


def daily_points_expr(rules: Rules) -> Column:
    """Return the expression for points before ticket penalties. Requires the ``with_score_parts`` columns."""
    return base_points(
        F.col("order_per_hour"),
        F.col("percent_delivery_sla"),
        F.col("attendance_bonus"),
        rules,
    )


def daily_score_expr(rules: Rules) -> Column:
    """Return the daily score expression. Requires the ``with_score_parts`` columns."""
    return daily_score(daily_points_expr(rules), F.col("tickets_count"), rules)


def score_summary(
    summary: DataFrame, tables: Tables, rules: Rules, past_accounts: bool = False
) -> DataFrame:
    """Score the rated days in a full rider-day summary. Output values are non-null and unrounded."""
    return (
        select_rated_days(summary, tables, rules, past_accounts)
        .transform(with_home_orders)
        .transform(without_gaps, rules)
        .transform(with_score_parts, rules)
        .withColumn("score", daily_score_expr(rules))
        .select(*SCORE_COLUMNS)
    )


def score_days(tables: Tables, rules: Rules, past_accounts: bool = False) -> DataFrame:
    """Score every rated rider-day, using current account data or, with ``past_accounts``, point-in-time data."""
    tables.open(*SOURCE_SCHEMAS)
    return score_summary(summarise_days(tables, rules), tables, rules, past_accounts)

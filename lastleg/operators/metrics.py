"""Metrics derived from rider-day summaries, enriched with rider and cluster dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.attendance import working_hours
from lastleg.functions.eligibility import is_active_rider
from lastleg.functions.numbers import from_weight_units, zero_if_null
from lastleg.operators.accounts import with_account_as_of
from lastleg.operators.activity import CLASS_COUNT_COLUMNS
from lastleg.operators.dimensions import (
    select_active_riders,
    select_riders,
    select_rated_clusters,
    select_rated_riders,
    with_profile,
    join_riders,
)
from lastleg.rules import Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

_DIMENSION_COLUMNS = (
    *RIDER_DAY_KEY,
    "rider_name",
    "cluster_id",
    "cluster_name",
    "city",
    "role",
)


def order_measures() -> dict[str, Column]:
    """Return expressions for order counts by class, weighted volume and on-time credit, keyed by column name."""
    return {
        **{name: F.col(name).cast("int") for name in CLASS_COUNT_COLUMNS},
        "n_order_count": from_weight_units(F.col("weight_units")),
        "delivery_sla": from_weight_units(F.col("credit_units")),
    }


def compute_order_metrics(
    summary: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    """Compute daily order metrics for active riders, attributed to the cluster of each day's first order."""
    riders = with_profile(select_active_riders(tables, rules), tables).drop(
        "cluster_id"
    )
    rider_days = join_riders(summary, riders).withColumnRenamed(
        "order_cluster_id", "cluster_id"
    )
    return rider_days.join(select_rated_clusters(tables, rules), "cluster_id").select(
        *_DIMENSION_COLUMNS,
        F.col("order_completed").cast("int"),
        *(expr.alias(name) for name, expr in order_measures().items()),
    )


def select_rated_days(
    summary: DataFrame, tables: Tables, rules: Rules, past_accounts: bool = False
) -> DataFrame:
    """Return rated riders' days that have an attendance record.

    Each row includes the rider's profile, home cluster, sanitized working hours and ticket count.
    With ``past_accounts``, eligibility uses the rider's status and home cluster as of that day.
    """
    attendance_days = summary.dropna(subset="marking_id")
    if past_accounts:
        current_account_days = join_riders(
            attendance_days, with_profile(select_riders(tables), tables)
        )
        point_in_time_days = with_account_as_of(
            current_account_days, tables.rider_changes
        )
        active_days = point_in_time_days.where(
            is_active_rider(F.col("rider_id"), F.col("rider_status"), rules)
        )
        rated_days = active_days.join(
            select_rated_clusters(tables, rules), "cluster_id"
        )
    else:
        rated_days = join_riders(
            attendance_days, with_profile(select_rated_riders(tables, rules), tables)
        )
    return rated_days.withColumns(
        {
            "tickets_count": zero_if_null(F.col("tickets_count")).cast("int"),
            "total_hours": working_hours(
                F.col("recorded_hours"), F.col("shift_type"), rules
            ),
        }
    )


def compute_attendance_metrics(
    summary: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    """Compute attendance status, tickets and hours per rated rider-day, attributed to the home cluster."""
    penalty = (F.col("tickets_count") * rules.ticket_penalty).alias("tickets")
    rated_days = select_rated_days(summary, tables, rules)
    return rated_days.select(
        *_DIMENSION_COLUMNS,
        "attendance_status",
        "tickets_count",
        penalty,
        "total_hours",
    )

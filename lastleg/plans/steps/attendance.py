"""Steps that derive a rider-day's status, hours and complaints from attendance records and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.operators.activity import deduplicate_attendance, summarise_attendance
from lastleg.operators.dimensions import (
    select_rated_riders,
    ticket_categories,
    with_profile,
    join_riders,
)
from lastleg.operators.metrics import select_rated_days
from lastleg.plans.metrics import attendance_metrics
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables, event_day


def join_attendance_dimensions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each rated rider-day's deduplicated attendance record to the rider's profile and home cluster."""
    tables = Tables.from_parquet(spark, data_dir)
    rider_days_df = join_riders(
        deduplicate_attendance(tables.attendance),
        with_profile(select_rated_riders(tables, rules), tables),
    )
    return rider_days_df.select(
        *RIDER_DAY_KEY,
        "rider_name",
        "cluster_id",
        "cluster_name",
        "city",
        "role",
        "attendance_status",
    )


def join_same_day_tickets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left-join deduplicated attendance to same-day ticket counts per category; days without tickets get nulls."""
    tables = Tables.from_parquet(spark, data_dir)
    ticket_counts_df = (
        tables.tickets.groupBy(
            "rider_id", event_day("tickets").alias("date"), "category_id"
        )
        .agg(F.count("*").alias("tickets"))
        .join(ticket_categories(tables, rules), "category_id", "left")
    )
    rider_days_df = deduplicate_attendance(tables.attendance).join(
        ticket_counts_df, list(RIDER_DAY_KEY), "left"
    )
    return rider_days_df.select(*RIDER_DAY_KEY, "category_id", "category", "tickets")


def agg_tickets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rated rider-day's complaint count and reported ticket penalty."""
    return attendance_metrics(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, "tickets_count", "tickets"
    )


def normalize_hours(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rated rider-day's recorded hours and the normalized hours used for scoring."""
    tables = Tables.from_parquet(spark, data_dir)
    rider_days_df = select_rated_days(
        summarise_attendance(tables, rules), tables, rules
    )
    return rider_days_df.select(*RIDER_DAY_KEY, "recorded_hours", "total_hours")

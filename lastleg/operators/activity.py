"""Aggregate each rider's daily activity into one mergeable summary.

Orders, attendance records and tickets are mapped to summary rows, unioned and aggregated once. This
takes a single shuffle with map-side partial aggregation, whereas joining three aggregates would take
three. Summaries can be re-aggregated, so the streaming jobs use the same code to merge a micro-batch
into their stored state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.operators.dimensions import ticket_categories
from lastleg.operators.orders import select_rateable_orders, with_credit
from lastleg.rules import Rules
from lastleg.sources.schemas import DATE, DOUBLE, INT, LONG, RIDER_DAY_KEY, build_schema
from lastleg.sources.tables import Tables, event_day

ORDER_CLASSES = ("ecom", "bb", "pharmacy", "other")
CLASS_COUNT_COLUMNS = tuple(f"{name}_orders" for name in ORDER_CLASSES)

_KEY_FIELDS = {"rider_id": LONG, "date": DATE}
_ORDER_FIELDS = dict.fromkeys(
    (
        "first_order_id",
        "order_cluster_id",
        "order_completed",
        *CLASS_COUNT_COLUMNS,
        "weight_units",
        "credit_units",
    ),
    LONG,
)
_ATTENDANCE_FIELDS = {
    "marking_id": LONG,
    "attendance_status": INT,
    "recorded_hours": DOUBLE,
    "tickets_count": LONG,
}
ORDER_SUMMARY_SCHEMA = build_schema(**_KEY_FIELDS, **_ORDER_FIELDS)
ATTENDANCE_SUMMARY_SCHEMA = build_schema(**_KEY_FIELDS, **_ATTENDANCE_FIELDS)
FULL_SUMMARY_SCHEMA = build_schema(**_KEY_FIELDS, **_ORDER_FIELDS, **_ATTENDANCE_FIELDS)


def build_order_activity(tables: Tables, rules: Rules) -> DataFrame:
    """Build one summary row per rateable order."""
    return to_order_summary_rows(
        with_credit(select_rateable_orders(tables, rules), rules),
        "weight_units",
        "credit_units",
    )


def to_order_summary_rows(classified_orders: DataFrame, *measures: str) -> DataFrame:
    """Convert each order to a summary row with per-class counts and the given measure columns."""
    return classified_orders.select(
        *RIDER_DAY_KEY,
        F.col("order_id").alias("first_order_id"),
        F.col("cluster_id").alias("order_cluster_id"),
        F.lit(1).alias("order_completed"),
        *(
            F.col(f"is_{name}").cast("int").alias(f"{name}_orders")
            for name in ORDER_CLASSES
        ),
        *measures,
    )


def build_attendance_activity(attendance: DataFrame) -> DataFrame:
    """Build one summary row per attendance record with a non-null rider and date."""
    return attendance.dropna(subset=["rider_id", "attendancedate"]).select(
        "rider_id",
        F.col("attendancedate").alias("date"),
        F.col("id").alias("marking_id"),
        F.col("status").alias("attendance_status"),
        F.col("total_working_hours").alias("recorded_hours"),
    )


def build_ticket_activity(tables: Tables, rules: Rules) -> DataFrame:
    """Build one summary row per complaint ticket with a non-null rider and date."""
    counted_categories = ticket_categories(tables, rules).where("counted")
    return (
        tables.tickets.dropna(subset=["rider_id", "date_raised"])
        .join(counted_categories, "category_id", "left_semi")
        .select(
            "rider_id",
            event_day("tickets").alias("date"),
            F.lit(1).alias("tickets_count"),
        )
    )


def summarise(*activities: DataFrame) -> DataFrame:
    """Aggregate activities to one row per rider and date. Columns for missing activity types are null.

    The cluster comes from the order with the lowest ID. Attendance fields come from the record with
    the highest ID, even if they are null. All other measures are summed.
    """
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        activities,
    )
    aggregations = [
        _aggregate_summary_column(name).alias(name)
        for name in combined.columns
        if name not in RIDER_DAY_KEY
    ]
    return combined.groupBy(*RIDER_DAY_KEY).agg(*aggregations)


def _aggregate_summary_column(column: str) -> Column:
    if column in ("first_order_id", "order_cluster_id"):
        return F.min_by(column, "first_order_id")
    if column in ("marking_id", "attendance_status", "recorded_hours"):
        return F.max_by(column, "marking_id")
    return F.sum(column)


def deduplicate_attendance(attendance: DataFrame) -> DataFrame:
    """Keep the attendance record with the highest ID per rider and date, resolving duplicates and corrections."""
    return summarise(build_attendance_activity(attendance))


def summarise_orders(tables: Tables, rules: Rules) -> DataFrame:
    """Aggregate orders per rider-day."""
    return summarise(build_order_activity(tables, rules))


def summarise_attendance(tables: Tables, rules: Rules) -> DataFrame:
    """Return the latest attendance record and complaint count per rider-day."""
    return summarise(
        build_attendance_activity(tables.attendance),
        build_ticket_activity(tables, rules),
    )


def summarise_days(tables: Tables, rules: Rules) -> DataFrame:
    """Return the order totals, latest attendance record and complaint count per rider-day."""
    attendance_activity = build_attendance_activity(tables.attendance)
    return summarise(
        build_order_activity(tables, rules),
        attendance_activity,
        build_ticket_activity(tables, rules),
    )

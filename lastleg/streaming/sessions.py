"""Sessionize each rider's orders to cross-check recorded shifts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.functions.times import calendar_day, time_slot
from lastleg.periods import expand_by_offsets
from lastleg.rules import Rules
from lastleg.sources.day_table import DatePartitionedTable, materialize_with_dates
from lastleg.sources.schemas import DATE, LONG, TIME, build_schema
from lastleg.sources.scratch import temporary_workspace
from lastleg.sources.tables import Tables
from lastleg.streaming.job import StreamJob

MAX_SESSION_GAP = timedelta(minutes=120)
SESSIONS_SCHEMA = build_schema(
    rider_id=LONG,
    session_start=TIME,
    session_end=TIME,
    orders=LONG,
    delivered_orders=LONG,
    date=DATE,
)


def build_partial_sessions(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Pre-aggregate orders into one partial session per rider and ``MAX_SESSION_GAP``-wide time slot.

    Orders in the same slot always belong to the same session, so map-side aggregation reduces even
    the busiest rider to twelve rows per day before any sort.
    """
    orders = deliveries.dropna(subset="scheduled_time").where(
        is_non_placeholder_rider(F.col("rider_id"), rules)
    )
    single_order_sessions = orders.withColumns(
        {
            "session_start": F.col("scheduled_time"),
            "session_end": F.col("scheduled_time"),
            "orders": F.lit(1),
            "delivered_orders": F.col("delivered_time").isNotNull().cast("int"),
        }
    )
    return _aggregate_sessions(
        single_order_sessions.groupBy(
            "rider_id", time_slot(F.col("scheduled_time"), MAX_SESSION_GAP)
        )
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``MAX_SESSION_GAP`` apart."""
    rider_window = Window.partitionBy("rider_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "opens", F.col("session_start") - max_previous_end > F.lit(MAX_SESSION_GAP)
    )
    numbered_df = flagged_df.withColumn(
        "session", F.count_if("opens").over(rider_window)
    )
    return _aggregate_sessions(numbered_df.groupBy("rider_id", "session"))


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"),
        F.sum("delivered_orders").alias("delivered_orders"),
        calendar_day(F.max("session_end")).alias("date"),
    ).select(*SESSIONS_SCHEMA.names)


class RiderSessionsStream(StreamJob):
    """Maintains merged sessions. A late order may bridge two sessions; the merged session replaces both."""

    streamed = ("deliveries",)

    @property
    def sessions(self) -> DatePartitionedTable:
        """The sessions table, partitioned by session end date."""
        return self.day_table("sessions", SESSIONS_SCHEMA)

    def update(self, batch: Tables, batch_id: int) -> None:
        change_id = f"batch{batch_id}"
        if self.sessions.has_applied(change_id):
            return
        with temporary_workspace(self.tables.spark, "batch") as workspace:
            partial_sessions, order_days = materialize_with_dates(
                build_partial_sessions(batch.deliveries, self.rules), workspace
            )
            affected_days = self._days_in_reach(order_days)
            self.sessions.rewrite(
                merge_sessions(
                    self.sessions.read(affected_days).unionByName(partial_sessions)
                ),
                change_id,
                clear=affected_days,
            )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("date")

    def _days_in_reach(self, order_days: Sequence[date]) -> list[date]:
        """Return the partition dates containing a session within one day of any order date."""
        nearby_days = expand_by_offsets(order_days, -1, 1)
        candidate_days = [
            day
            for day in self.sessions.days()
            if nearby_days and day >= min(nearby_days)
        ]
        if not candidate_days:
            return []
        date_ranges = (
            self.sessions.read(candidate_days)
            .groupBy("date")
            .agg(calendar_day(F.min("session_start")))
            .collect()
        )
        return [
            end_date
            for end_date, start_date in date_ranges
            if any(start_date <= day <= end_date for day in nearby_days)
        ]

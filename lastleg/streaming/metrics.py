"""Rider-day metrics updated incrementally from order, attendance and ticket streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastleg.operators.activity import (
    ATTENDANCE_SUMMARY_SCHEMA,
    ORDER_SUMMARY_SCHEMA,
    summarise,
    summarise_attendance,
    summarise_orders,
)
from lastleg.operators.metrics import compute_attendance_metrics, compute_order_metrics
from lastleg.sources.day_table import DatePartitionedTable
from lastleg.sources.tables import Tables
from lastleg.streaming.job import StreamJob


class OrderMetricsStream(StreamJob):
    """Maintains order counts, volume and on-time credit per rider-day, however late an order arrives."""

    streamed = ("deliveries",)

    @property
    def rider_days(self) -> DatePartitionedTable:
        """The stored rider-day aggregates. Names are joined at read time so they are always current."""
        return self.day_table("rider_days", ORDER_SUMMARY_SCHEMA)

    def update(self, batch: Tables, batch_id: int) -> None:
        self.rider_days.merge(
            summarise_orders(batch, self.rules), summarise, f"batch{batch_id}"
        )

    def result(self) -> DataFrame:
        return compute_order_metrics(self.rider_days.read(), self.tables, self.rules)


class AttendanceMetricsStream(StreamJob):
    """Maintains attendance status, hours and ticket counts per rider-day, regardless of event arrival order."""

    streamed = ("attendance", "tickets")

    @property
    def rider_days(self) -> DatePartitionedTable:
        """The stored attendance records and ticket counts, including days with tickets but no attendance yet."""
        return self.day_table("rider_days", ATTENDANCE_SUMMARY_SCHEMA)

    def update(self, batch: Tables, batch_id: int) -> None:
        self.rider_days.merge(
            summarise_attendance(batch, self.rules), summarise, f"batch{batch_id}"
        )

    def result(self) -> DataFrame:
        return compute_attendance_metrics(
            self.rider_days.read(), self.tables, self.rules
        )

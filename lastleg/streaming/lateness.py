"""Delivery SLA breaches per cluster over sliding one-hour windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lastleg.functions.eligibility import is_worked_order
from lastleg.functions.orders import within_limit
from lastleg.functions.times import calendar_day
from lastleg.operators.dimensions import select_outlets, with_sla_limit
from lastleg.operators.orders import deliveries_to_orders, with_outlet
from lastleg.rules import Rules
from lastleg.sources.day_table import DatePartitionedTable
from lastleg.sources.schemas import DATE, LONG, TIME, build_schema
from lastleg.sources.tables import Tables
from lastleg.streaming.job import StreamJob

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
ALERT_MIN_ORDERS, ALERT_MISSED_PERCENT = 5, 50
CLUSTER_WINDOWS_SCHEMA = build_schema(
    cluster_id=LONG,
    window_start=TIME,
    orders=LONG,
    missed_orders=LONG,
    alert=BooleanType(),
    date=DATE,
)


def count_missed_orders(tables: Tables, rules: Rules) -> DataFrame:
    """Count worked non-ecom orders and their SLA breaches per cluster and window."""
    orders = deliveries_to_orders(
        tables.deliveries.dropna(subset=["cluster_id", "scheduled_time"])
    ).where(
        is_worked_order(F.col("status"), rules) & (F.col("source") != rules.ecom_source)
    )
    orders_with_sla = with_outlet(
        orders, with_sla_limit(select_outlets(tables, rules), tables), "left"
    )
    return (
        orders_with_sla.withColumn(
            "missed", ~within_limit(F.col("minutes"), F.col("sla_limit"), rules)
        )
        .groupBy(
            "cluster_id",
            F.window("scheduled_time", WINDOW_LENGTH, WINDOW_SLIDE).start.alias(
                "window_start"
            ),
        )
        .agg(F.count("*").alias("orders"), F.count_if("missed").alias("missed_orders"))
        .withColumn("date", calendar_day(F.col("window_start")))
    )


def add_windows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Sum the stored and new window counts and recompute each window's alert flag."""
    order_count = F.sum("orders")
    missed_count = F.sum("missed_orders")
    alert = (order_count >= ALERT_MIN_ORDERS) & (
        missed_count * 100 >= order_count * ALERT_MISSED_PERCENT
    )
    grouped = (
        stored.drop("alert")
        .unionByName(new)
        .groupBy("cluster_id", "window_start", "date")
    )
    return grouped.agg(
        order_count.alias("orders"),
        missed_count.alias("missed_orders"),
        alert.alias("alert"),
    )


class ClusterLatenessStream(StreamJob):
    """Flags one-hour windows in which a cluster has a high SLA breach rate, using scheduled time as event time."""

    streamed = ("deliveries",)

    @property
    def windows(self) -> DatePartitionedTable:
        """The stored window aggregates, partitioned by window start date."""
        return self.day_table("windows", CLUSTER_WINDOWS_SCHEMA)

    def update(self, batch: Tables, batch_id: int) -> None:
        self.windows.merge(
            count_missed_orders(batch, self.rules), add_windows, f"batch{batch_id}"
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("date")

"""Order-level transformations: eligibility filtering, classification, weights and SLA credit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_non_placeholder_rider, is_worked_order
from lastleg.functions.orders import (
    OrderClass,
    credit_units,
    is_sla_order,
    order_class,
    within_limit,
    workload_units,
)
from lastleg.functions.times import calendar_day, elapsed_minutes
from lastleg.operators.dimensions import (
    select_active_riders,
    select_outlets,
    select_rated_clusters,
    with_sla_limit,
)
from lastleg.operators.joins import lookup_join
from lastleg.rules import Rules
from lastleg.sources.tables import Tables

_ORDER_TABLES = ("deliveries", "clusters", "sellers", "merchant_sla")


def deliveries_to_orders(deliveries: DataFrame) -> DataFrame:
    """Rename ``id`` to ``order_id`` and add the scheduled ``date`` and elapsed ``minutes``."""
    scheduled_time = F.col("scheduled_time")
    return deliveries.withColumnRenamed("id", "order_id").withColumns(
        {
            "date": calendar_day(scheduled_time),
            "minutes": elapsed_minutes(scheduled_time, F.col("delivered_time")),
        }
    )


def with_outlet(orders: DataFrame, outlets: DataFrame, how: str = "inner") -> DataFrame:
    """Join outlet columns to orders, handling skew from high-volume outlets."""
    return lookup_join(orders, outlets, "seller_id", how, spread_by="order_id")


def select_rateable_orders(
    tables: Tables, rules: Rules, limits: bool = True
) -> DataFrame:
    """Return orders that pass every eligibility rule except the active-rider check, with outlet and SLA limit.

    That check requires a join on the rider. Jobs that group by rider apply it after aggregating, with
    ``filter_to_active_riders``, to shuffle far fewer rows. If ``limits`` is false, ``sla_limit`` is
    omitted and the ``merchant_sla`` table is not required.
    """
    tables.open(*(name for name in _ORDER_TABLES if limits or name != "merchant_sla"))
    worked_orders = deliveries_to_orders(tables.deliveries).where(
        F.col("scheduled_time").isNotNull()
        & is_worked_order(F.col("status"), rules)
        & is_non_placeholder_rider(F.col("rider_id"), rules)
    )
    rated_cluster_orders = worked_orders.join(
        select_rated_clusters(tables, rules), "cluster_id", "left_semi"
    )
    outlets = select_outlets(tables, rules).where("is_real_outlet")
    return with_outlet(
        rated_cluster_orders, with_sla_limit(outlets, tables) if limits else outlets
    )


def filter_to_active_riders(
    df: DataFrame, tables: Tables, rules: Rules, spread_by: str
) -> DataFrame:
    """Filter orders or order aggregates to active riders. ``spread_by`` salts the join and must vary within a rider."""
    active_riders = select_active_riders(tables, rules).select("rider_id")
    return lookup_join(
        df,
        active_riders,
        "rider_id",
        "left_semi",
        spread_by=spread_by,
        sample_from=tables.deliveries,
    )


def select_eligible_orders(tables: Tables, rules: Rules) -> DataFrame:
    """Return the orders that count toward ratings, with outlet and SLA limit."""
    tables.open(*_ORDER_TABLES, "riders")
    return filter_to_active_riders(
        select_rateable_orders(tables, rules), tables, rules, spread_by="order_id"
    )


def with_order_class(orders: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_ecom``, ``is_bb``, ``is_pharmacy`` and ``is_other`` to orders already joined to their outlet."""
    class_flags = order_class(
        F.col("source"), F.col("is_ecom_outlet"), F.col("chain_id"), rules
    )
    return orders.withColumns(class_flags._asdict())


def with_credit(orders: DataFrame, rules: Rules) -> DataFrame:
    """Add the class flags, ``on_time`` (null if no SLA applies), ``weight_units`` and ``credit_units``."""
    class_flags = OrderClass(*map(F.col, OrderClass._fields))
    sla_limit = F.col("sla_limit")
    on_time = F.when(
        is_sla_order(F.col("source"), class_flags),
        within_limit(F.col("minutes"), sla_limit, rules),
    )
    return with_order_class(orders, rules).withColumns(
        {
            "on_time": on_time,
            "weight_units": workload_units(class_flags, rules),
            "credit_units": credit_units(class_flags, on_time, sla_limit, rules),
        }
    )


def select_timed_orders(tables: Tables, rules: Rules) -> DataFrame:
    """Return the eligible orders that are subject to a delivery SLA, with their credit."""
    return with_credit(select_eligible_orders(tables, rules), rules).where(
        F.col("on_time").isNotNull()
    )

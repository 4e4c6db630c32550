"""Steps that aggregate individual orders into a rider-day's volume and credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.functions.orders import OrderClass, applied_limit
from lastleg.operators.activity import CLASS_COUNT_COLUMNS
from lastleg.operators.dimensions import (
    select_active_riders,
    select_outlets,
    select_rated_clusters,
    with_sla_limit,
    with_profile,
)
from lastleg.operators.joins import lookup_join
from lastleg.operators.orders import (
    deliveries_to_orders,
    select_eligible_orders,
    select_rateable_orders,
    with_order_class,
)
from lastleg.plans.metrics import order_credits, order_metrics
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables


def join_order_dimensions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each eligible order to its rider profile, cluster, outlet and the outlet's SLA limit."""
    tables = Tables.from_parquet(spark, data_dir)
    riders_df = with_profile(select_active_riders(tables, rules), tables).select(
        "rider_id", "rider_name", "city", "role"
    )
    rateable_df = select_rateable_orders(tables, rules)
    orders_df = lookup_join(
        rateable_df,
        riders_df,
        "rider_id",
        spread_by="order_id",
        sample_from=tables.deliveries,
    )
    return orders_df.join(select_rated_clusters(tables, rules), "cluster_id").select(
        "order_id",
        *riders_df.columns,
        "cluster_id",
        "cluster_name",
        "chain_id",
        "outlet_name",
        "sla_limit",
    )


def elapsed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole minutes between each order's scheduled and delivered times."""
    orders_df = deliveries_to_orders(Tables.from_parquet(spark, data_dir).deliveries)
    return orders_df.select("order_id", "scheduled_time", "delivered_time", "minutes")


def default_sla(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each outlet's configured SLA limit and the effective limit applied to its orders."""
    tables = Tables.from_parquet(spark, data_dir)
    effective_limit = applied_limit(F.col("sla_limit"), rules).alias("applied_limit")
    return with_sla_limit(select_outlets(tables, rules), tables).select(
        "seller_id", "chain_id", "sla_limit", effective_limit
    )


def classify_orders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible order's class flags and the columns they are derived from."""
    orders_df = with_order_class(
        select_eligible_orders(Tables.from_parquet(spark, data_dir), rules), rules
    )
    return orders_df.select(
        "order_id", "source", "chain_id", "outlet_name", *OrderClass._fields
    )


def order_weight(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible order's class flags and workload weight."""
    return order_credits(spark, data_dir, rules=rules).select(
        "order_id", *OrderClass._fields, "weight"
    )


def sla_credit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible order's on-time flag and credit."""
    return order_credits(spark, data_dir, rules=rules).select(
        "order_id", "on_time", "credit"
    )


def agg_order_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's eligible order counts, in total and by class."""
    return order_metrics(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, "order_completed", *CLASS_COUNT_COLUMNS
    )


def agg_weighted_orders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider-day's weighted order volume and on-time credit."""
    return order_metrics(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, "n_order_count", "delivery_sla"
    )


def agg_representative_cluster(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the single cluster that each rider-day's orders are attributed to."""
    return order_metrics(spark, data_dir, rules=rules).select(
        *RIDER_DAY_KEY, "cluster_id", "cluster_name"
    )

"""Audits for orders that are excluded from scoring or counted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_worked_order
from lastleg.functions.numbers import is_true
from lastleg.functions.times import calendar_day
from lastleg.operators.activity import (
    build_attendance_activity,
    build_order_activity,
    summarise,
)
from lastleg.operators.dimensions import (
    select_active_riders,
    select_outlets,
    select_rated_clusters,
    join_riders,
)
from lastleg.operators.joins import lookup_join
from lastleg.operators.metrics import order_measures
from lastleg.operators.orders import (
    deliveries_to_orders,
    select_rateable_orders,
    with_outlet,
)
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.ordered import with_position
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.scratch import materialize, temporary_workspace
from lastleg.sources.tables import Tables

# Rows are duplicates if they match on all of these columns; the required columns must be non-null.
_REQUIRED_DEDUP_COLUMNS = ["rider_id", "seller_id", "scheduled_time"]
_NULLABLE_DEDUP_COLUMNS = ["cluster_id", "source", "status", "delivered_time"]


def count_eligibility_outcomes(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count orders per scheduled day and outcome: "eligible", or the first eligibility rule they fail."""
    riders = select_active_riders(tables, rules).select("rider_id", "rider_status")
    orders = with_outlet(
        deliveries_to_orders(tables.deliveries), select_outlets(tables, rules), "left"
    )
    orders = lookup_join(
        orders,
        riders,
        "rider_id",
        "left",
        spread_by="order_id",
        sample_from=tables.deliveries,
    )
    orders = orders.join(select_rated_clusters(tables, rules), "cluster_id", "left")
    outcome = (
        F.when(F.col("date").isNull(), "no_time")
        .when(~is_true(is_worked_order(F.col("status"), rules)), "status")
        .when(F.col("rider_status").isNull(), "rider")
        .when(F.col("cluster_name").isNull(), "cluster")
        .when(~is_true(F.col("is_real_outlet")), "seller")
        .otherwise("eligible")
    )
    counts = orders.groupBy("date", outcome.alias("outcome")).agg(
        F.count("*").alias("orders")
    )
    return counts.withColumn(
        "share", F.col("orders") / F.sum("orders").over(Window.partitionBy("date"))
    )


def order_exclusion_funnel(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how many orders count toward ratings each day and how many each rule excludes."""
    return count_eligibility_outcomes(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )


def find_unrated_rider_days(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rider-days whose eligible orders are not scored, with the first reason that applies."""
    rider_days = summarise(
        build_order_activity(tables, rules),
        build_attendance_activity(tables.attendance),
    )
    riders = select_active_riders(tables, rules).join(
        select_rated_clusters(tables, rules), "cluster_id", "left"
    )
    reason = (
        F.when(F.col("cluster_name").isNull(), "home_not_rated")
        .when(F.col("marking_id").isNull(), "no_attendance")
        .when(F.col("order_cluster_id") != F.col("cluster_id"), "other_cluster")
    )
    days_with_orders = join_riders(
        rider_days.dropna(subset="first_order_id"), riders
    ).withColumns(order_measures())
    return days_with_orders.where(reason.isNotNull()).select(
        *RIDER_DAY_KEY,
        reason.alias("reason"),
        "order_cluster_id",
        F.col("cluster_id").alias("home_cluster_id"),
        F.col("order_completed").cast("int"),
        "n_order_count",
        "delivery_sla",
    )


def unrated_work(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report rider-days whose eligible orders are not scored, with the reason and the order volume affected."""
    return find_unrated_rider_days(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )


def count_cluster_flows(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact counts of eligible orders, riders and rider-days per home cluster and order cluster."""
    rider_totals = (
        select_rateable_orders(tables, rules, limits=False)
        .groupBy("rider_id", F.col("cluster_id").alias("order_cluster_id"))
        .agg(F.count("*").alias("orders"), F.count_distinct("date").alias("days"))
    )
    flows = (
        join_riders(rider_totals, select_active_riders(tables, rules))
        .groupBy(F.col("cluster_id").alias("home_cluster_id"), "order_cluster_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("riders"),
            F.sum("days").alias("rider_days"),
        )
    )
    return flows.withColumn(
        "share",
        F.col("orders") / F.sum("orders").over(Window.partitionBy("home_cluster_id")),
    )


def cross_cluster_flows(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how much work riders do outside their home cluster, which can leave a day's orders unscored."""
    return count_cluster_flows(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )


def find_duplicate_orders(deliveries: DataFrame) -> DataFrame:
    """Return duplicate orders with the original (lowest) order id and their copy number in id order.

    Repeated 64-bit hashes first narrow the table to candidates, which are then compared on all
    deduplication columns. Duplicates are numbered with one global sort, so an order with millions of
    duplicates is spread across many tasks.
    """
    dedup_key = F.struct(*_REQUIRED_DEDUP_COLUMNS, *_NULLABLE_DEDUP_COLUMNS)
    orders = deliveries.dropna(subset=_REQUIRED_DEDUP_COLUMNS).select(
        F.col("id").alias("order_id"),
        dedup_key.alias("content"),
        F.xxhash64(dedup_key).alias("fingerprint"),
    )
    duplicate_hashes = (
        orders.groupBy("fingerprint")
        .count()
        .where(F.col("count") > 1)
        .select("fingerprint")
    )
    with temporary_workspace(deliveries.sparkSession, "copies") as workspace:
        candidates = lookup_join(
            orders,
            materialize(duplicate_hashes, workspace),
            "fingerprint",
            spread_by="order_id",
        )
        indexed = with_position(
            materialize(candidates, workspace), ["fingerprint", "content", "order_id"]
        )
    originals = indexed.groupBy("content").agg(
        F.min("order_id").alias("original_id"), F.min("position").alias("first")
    )
    duplicates = lookup_join(indexed, originals, "content", spread_by="order_id").where(
        "order_id <> original_id"
    )
    return duplicates.select(
        "order_id",
        "original_id",
        (F.col("position") - F.col("first") + 1).cast("int").alias("copy_no"),
        "content.rider_id",
        "content.seller_id",
        calendar_day(F.col("content.scheduled_time")).alias("date"),
    )


def resubmitted_orders(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report orders resubmitted under new ids, which inflate a rider's order volume."""
    return find_duplicate_orders(
        Tables.from_parquet(spark, data_dir).during(period).deliveries
    )

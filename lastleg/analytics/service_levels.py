"""Delivery SLA compliance metrics for chains and outlets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_worked_order
from lastleg.functions.orders import applied_limit
from lastleg.operators.dimensions import select_outlets
from lastleg.operators.histograms import (
    middle_values,
    percentile_value,
    with_running_count,
)
from lastleg.operators.orders import (
    deliveries_to_orders,
    filter_to_active_riders,
    select_rateable_orders,
    select_timed_orders,
    with_credit,
    with_outlet,
)
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.tables import Tables


def measure_compliance(
    timed_orders_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute order counts by SLA outcome, exact median delivery time and minutes over SLA per chain and date."""
    group_cols = ["chain_id", "date", "applied_limit"]
    orders_df = timed_orders_df.withColumn(
        "applied_limit", applied_limit(F.col("sla_limit"), rules)
    )
    histogram_df = with_running_count(
        orders_df.groupBy(*group_cols, "minutes").count(), group_cols, "minutes"
    )
    overrun = F.col("minutes") - F.col("applied_limit")

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return histogram_df.groupBy(*group_cols).agg(
        F.sum("count").alias("orders"),
        count_orders_if(overrun <= 0).alias("on_time_orders"),
        count_orders_if(overrun > 0).alias("late_orders"),
        count_orders_if(overrun.isNull()).alias("undelivered_orders"),
        (count_orders_if(overrun <= 0) / F.sum("count")).alias("on_time_share"),
        (sum(middle_values("minutes")) / 2).alias("median_minutes"),
        F.sum(F.when(overrun > 0, overrun * F.col("count")).otherwise(0)).alias(
            "minutes_over"
        ),
    )


def chain_sla_compliance(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return daily SLA compliance per chain. Independent outlets are aggregated as one group."""
    return measure_compliance(
        select_timed_orders(Tables.from_parquet(spark, data_dir).during(period), rules),
        rules,
    )


def rank_outlets_by_sla_breaches(
    tables: Tables, rules: Rules = DEFAULT_RULES, top_n: int = 10
) -> DataFrame:
    """Return the top outlets per cluster by SLA breach count. On a tie, the outlet with fewer orders ranks first."""
    outlet_keys = ["cluster_id", "seller_id"]
    timed_orders_df = with_credit(select_rateable_orders(tables, rules), rules).dropna(
        subset="on_time"
    )
    per_rider_df = timed_orders_df.groupBy(*outlet_keys, "rider_id").agg(
        F.count("*").alias("orders"), F.count_if(~F.col("on_time")).alias("missed")
    )
    outlets_df = (
        filter_to_active_riders(per_rider_df, tables, rules, spread_by="seller_id")
        .groupBy(*outlet_keys)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("missed").alias("missed_orders"),
            (F.sum("missed") / F.sum("orders")).alias("missed_share"),
            F.count_if(F.col("missed") > 0).alias("riders_hit"),
        )
    )
    rank_window = Window.partitionBy("cluster_id").orderBy(
        F.desc("missed_orders"), "orders", "seller_id"
    )
    metric_cols = ("orders", "missed_orders", "missed_share", "riders_hit")
    return (
        outlets_df.where("missed_orders > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(select_outlets(tables, rules), "seller_id")
        .select("cluster_id", "place", "seller_id", "outlet_name", *metric_cols)
    )


def worst_sellers(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ten outlets per cluster with the most SLA breaches, which cost riders on-time credit."""
    return rank_outlets_by_sla_breaches(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )


def compute_delivery_time_percentiles(
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute delivery time percentiles in whole minutes per chain, using worked orders from known outlets.

    Whole minutes have low cardinality, so a histogram is exact and cheaper than a quantile sketch.
    """
    delivered_df = deliveries_to_orders(
        tables.deliveries.dropna(subset=["scheduled_time", "delivered_time"])
    )
    orders_df = with_outlet(
        delivered_df.where(is_worked_order(F.col("status"), rules)),
        select_outlets(tables, rules),
    )
    histogram_df = with_running_count(
        orders_df.groupBy("chain_id", "minutes").count(), ["chain_id"], "minutes"
    )
    percentile_exprs = (
        percentile_value("minutes", percentile).alias(f"p{percentile}")
        for percentile in percentiles
    )
    return histogram_df.groupBy("chain_id").agg(
        F.sum("count").alias("orders"), *percentile_exprs
    )


def approx_delivery_quantiles(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return p50, p90 and p99 delivery times per chain, as a basis for setting SLA limits."""
    return compute_delivery_time_percentiles(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )

"""Forecast daily orders per cluster for rider capacity planning.

A forecast is the cluster's recent level times a day-of-week seasonal factor. The factor averages the
cluster's seasonality with the fleet's, because a few weeks of data from a single cluster are noisy.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.defaults import REPORTING_PERIOD
from lastleg.functions.numbers import zero_if_null
from lastleg.operators.orders import deliveries_to_orders
from lastleg.periods import Period
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

# The level uses exponentially decaying weights with this half-life; seasonality weights all days equally.
_HALF_LIFE_DAYS = 7
_FORECAST_DECIMALS = 4


def forecast_orders(deliveries: DataFrame, horizon: Period) -> DataFrame:
    """Forecast daily orders for each cluster with order history, using only orders before the horizon."""
    daily_orders = materialize(_build_daily_order_series(deliveries, horizon))
    is_past = F.col("date") < horizon.first
    past_orders = F.when(is_past, F.col("orders"))
    cluster_window = Window.partitionBy("cluster_id")

    # Smooth with a prior of one order per day at fleet seasonality, so low-volume clusters also get a factor.
    fleet_factor = _fleet_weekday_seasonality(daily_orders.where(is_past))
    weekday_avg = F.avg(past_orders).over(
        Window.partitionBy("cluster_id", F.weekday("date"))
    )
    daily_orders = daily_orders.withColumn(
        "pattern",
        (
            (weekday_avg + fleet_factor) / (F.avg(past_orders).over(cluster_window) + 1)
            + fleet_factor
        )
        / 2,
    )

    seasonality = F.col("pattern")
    weight = F.when(
        is_past, 0.5 ** (F.datediff(F.lit(horizon.first), "date") / _HALF_LIFE_DAYS)
    )
    level = F.sum(weight * F.col("orders")).over(cluster_window) / F.sum(
        weight * seasonality
    ).over(cluster_window)
    return daily_orders.select(
        "cluster_id",
        "date",
        F.col("orders").alias("actual_orders"),
        "last_week_orders",
        F.round(level * seasonality, _FORECAST_DECIMALS).alias("forecast_orders"),
    ).where(~is_past)


def _fleet_weekday_seasonality(history: DataFrame) -> Column:
    """Return the fleet-wide order volume of a row's weekday relative to an average day. Always positive."""
    weekday_means = dict(
        history.groupBy(F.weekday("date"))
        .agg((F.sum("orders") + 1) / F.count("*"))
        .collect()
    )
    factors = [
        (
            weekday_means[weekday] / fmean(weekday_means.values())
            if weekday in weekday_means
            else 1.0
        )
        for weekday in range(7)
    ]
    return F.get(F.lit(factors), F.weekday("date"))


def _build_daily_order_series(deliveries: DataFrame, horizon: Period) -> DataFrame:
    """Build zero-filled daily order counts per cluster, from its first order to the end of the horizon."""
    orders = deliveries_to_orders(deliveries).where(
        F.col("cluster_id").isNotNull() & (F.col("date") <= horizon.last)
    )
    # The map is bounded at one entry per calendar day.
    clusters = (
        orders.groupBy("cluster_id", "date")
        .count()
        .groupBy("cluster_id")
        .agg(
            F.min("date").alias("opened"),
            F.map_from_entries(F.collect_list(F.struct("date", "count"))).alias(
                "counts"
            ),
        )
    )
    date_spine = F.explode(F.sequence("opened", F.lit(horizon.last)))
    return (
        clusters.where(F.col("opened") < horizon.first)
        .withColumn("date", date_spine)
        .select(
            "cluster_id",
            "date",
            zero_if_null(F.try_element_at("counts", "date")).alias("orders"),
            zero_if_null(F.try_element_at("counts", F.date_sub("date", 7))).alias(
                "last_week_orders"
            ),
        )
    )


def forecast_cluster_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period.ending(REPORTING_PERIOD.last, 7),
) -> DataFrame:
    """Return each cluster's daily order forecast for the period, with actual and previous-week counts."""
    return forecast_orders(Tables.from_parquet(spark, data_dir).deliveries, period)

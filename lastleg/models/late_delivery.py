"""Predict at scheduling time whether an order will miss its delivery SLA.

Delivery times scale with the outlet, the rider and the hour. Each is target-encoded from the training
orders as a "pace" feature: its smoothed deviation from the mean log delivery time. A logistic
regression is then fitted on the pace features and the order's SLA limit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.functions.numbers import zero_if_null
from lastleg.functions.orders import applied_limit
from lastleg.models.logistic import fit_logistic_regression
from lastleg.operators.joins import lookup_join
from lastleg.operators.orders import select_timed_orders
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import create_literal_df
from lastleg.sizes import broadcast_reference_table
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

# Pace features are shrunk toward zero by a prior of this many average orders; unseen IDs get zero.
_PRIOR_ORDERS = 5
# Durations outside this range are mostly recording errors and are clipped to it.
_SHORTEST_MINUTES, _LONGEST_MINUTES = 5, 240


def predict_sla_misses(
    timed_orders: DataFrame, split_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on the timed orders before ``split_date`` and predict ``p_missed`` for those on or after it."""
    is_past = F.col("date") < split_date
    clipped_minutes = F.least(
        F.greatest("minutes", F.lit(_SHORTEST_MINUTES)), F.lit(_LONGEST_MINUTES)
    )
    orders = materialize(
        timed_orders.select(
            "order_id",
            "seller_id",
            "rider_id",
            F.hour("scheduled_time").alias("hour"),
            F.log(F.greatest(applied_limit(F.col("sla_limit"), rules), F.lit(1))).alias(
                "log_limit"
            ),
            is_past.alias("is_past"),
            F.when(
                is_past & F.col("minutes").isNotNull(), F.log(clipped_minutes)
            ).alias("log_minutes"),
            (~F.col("on_time")).alias("missed"),
        )
    )
    encoded = _with_pace_features(orders)
    features = [
        F.col(name)
        for name in ("log_limit", "hour_pace", "seller_id_pace", "rider_id_pace")
    ]
    probability = fit_logistic_regression(encoded.where("is_past"), features, "missed")
    return encoded.where("NOT is_past").select(
        "order_id", "missed", probability.alias("p_missed")
    )


def _with_pace_features(orders: DataFrame) -> DataFrame:
    log_minutes = F.col("log_minutes")

    def aggregate_by(key: str) -> DataFrame:
        return (
            orders.where(log_minutes.isNotNull())
            .groupBy(key)
            .agg(F.sum(log_minutes).alias("total"), F.count("*").alias("seen"))
        )

    hourly_totals = aggregate_by("hour")
    hourly_rows = sorted(hourly_totals.collect())
    global_mean = sum(row.total for row in hourly_rows) / max(
        sum(row.seen for row in hourly_rows), 1
    )
    # Leave-one-out encoding: exclude each training order from its own pace to avoid target leakage.
    other_count = F.col("seen") - log_minutes.isNotNull().cast("int")
    pace = zero_if_null(
        (F.col("total") - zero_if_null(log_minutes) - global_mean * other_count)
        / (other_count + _PRIOR_ORDERS)
    )

    encoded = orders.join(
        broadcast_reference_table(
            create_literal_df(orders.sparkSession, hourly_rows, hourly_totals.schema)
        ),
        "hour",
        "left",
    )
    encoded = encoded.withColumn("hour_pace", pace).drop("total", "seen")
    for key in ("seller_id", "rider_id"):
        totals = materialize(aggregate_by(key))
        encoded = lookup_join(
            encoded, totals, key, "left", spread_by="order_id", sample_from=orders
        )
        encoded = encoded.withColumn(f"{key}_pace", pace).drop("total", "seen")
    return encoded


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the SLA miss probability and actual outcome for each timed order on or after ``day``."""
    return predict_sla_misses(
        select_timed_orders(Tables.from_parquet(spark, data_dir), rules), day, rules
    )

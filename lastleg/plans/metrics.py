"""Intermediate datasets used to compute a rating, from individual orders to scored rider-days.

Each query accepts a business date or a period and defaults to all dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.functions.numbers import from_weight_units
from lastleg.functions.orders import OrderClass
from lastleg.operators.activity import summarise_attendance, summarise_orders
from lastleg.operators.metrics import compute_attendance_metrics, compute_order_metrics
from lastleg.operators.orders import select_eligible_orders, with_credit
from lastleg.operators.scores import score_days
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables


def eligible_orders(
    spark: SparkSession,
    data_dir: str,
    period: date | Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the orders that count toward ratings, with outlet, chain, SLA limit and elapsed minutes."""
    orders_df = select_eligible_orders(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )
    outlet_columns = ("seller_id", "chain_id", "outlet_name")
    return orders_df.select(
        "order_id",
        *RIDER_DAY_KEY,
        "cluster_id",
        *outlet_columns,
        "source",
        "sla_limit",
        "minutes",
    )


def order_credits(
    spark: SparkSession,
    data_dir: str,
    period: date | Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each eligible order's class flags, workload weight and on-time credit."""
    orders_df = select_eligible_orders(
        Tables.from_parquet(spark, data_dir).during(period), rules
    )
    return with_credit(orders_df, rules).select(
        "order_id",
        *RIDER_DAY_KEY,
        *OrderClass._fields,
        from_weight_units(F.col("weight_units")).alias("weight"),
        "on_time",
        from_weight_units(F.col("credit_units")).alias("credit"),
    )


def order_metrics(
    spark: SparkSession,
    data_dir: str,
    period: date | Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rider-day's eligible order counts by class, weighted volume and on-time credit."""
    tables = Tables.from_parquet(spark, data_dir).during(period)
    return compute_order_metrics(summarise_orders(tables, rules), tables, rules)


def attendance_metrics(
    spark: SparkSession,
    data_dir: str,
    period: date | Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rated rider-day's attendance status, normalized working hours and ticket count."""
    tables = Tables.from_parquet(spark, data_dir).during(period)
    return compute_attendance_metrics(
        summarise_attendance(tables, rules), tables, rules
    )


def rider_day_scores(
    spark: SparkSession,
    data_dir: str,
    period: date | Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rated rider-day's metrics and its raw score, before smoothing and rounding."""
    return score_days(Tables.from_parquet(spark, data_dir).during(period), rules)

"""Compare the time riders spent on open orders with their recorded hours.

A sweep-line algorithm over each rider-day's start and end events counts the open orders. Skewed
rider-days are split into one-second slices that are processed in parallel, each counting from zero.
Each slice reports its net change, maximum count, minimum count and time spent at the minimum. This
is enough to merge the slices exactly: the true count is never negative, so it can only be zero at a
slice's minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_non_placeholder_rider, is_worked_order
from lastleg.functions.numbers import zero_if_null
from lastleg.functions.times import micros_since_midnight
from lastleg.operators.activity import deduplicate_attendance
from lastleg.operators.joins import is_skewed_key
from lastleg.operators.orders import deliveries_to_orders
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

# The ``tick`` column holds microseconds since the start of the scheduled day.
_MICROS_PER_SECOND = 1_000_000


def measure_busy_time(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``orders``, ``busy_seconds`` and ``peak_open`` per rider and scheduled day.

    An order is open from its scheduled time (inclusive) to its delivery time (exclusive). A rider is
    busy while at least one order is open.
    """
    orders = deliveries_to_orders(deliveries).where(
        is_non_placeholder_rider(F.col("rider_id"), rules)
        & is_worked_order(F.col("status"), rules)
        & (F.col("delivered_time") > F.col("scheduled_time"))
    )
    endpoints = F.array(
        *(
            micros_since_midnight(F.col("date"), F.col(name))
            for name in ("scheduled_time", "delivered_time")
        )
    )
    events = orders.select(
        *RIDER_DAY_KEY, F.posexplode(endpoints).alias("is_end", "tick")
    )
    events = events.withColumn("change", 1 - 2 * F.col("is_end"))
    is_skewed = is_skewed_key(orders, RIDER_DAY_KEY)
    if is_skewed is None:
        return _aggregate_busy_time_by_day(events)
    return _aggregate_busy_time_by_day(events.where(~is_skewed)).unionByName(
        _merge_slices(_aggregate_busy_time_by_slice(events.where(is_skewed)))
    )


def _aggregate_busy_time_by_day(events: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy(*RIDER_DAY_KEY)
        .orderBy("tick", "change")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A busy interval starts when the open count rises to 1 and ends when it drops to 0.
    is_interval_boundary = F.col("open") + F.col("is_end") == 1
    return (
        events.withColumn("open", F.sum("change").over(running_window))
        .groupBy(*RIDER_DAY_KEY)
        .agg(
            F.sum("is_end").alias("orders"),
            (
                F.sum(F.when(is_interval_boundary, -F.col("change") * F.col("tick")))
                / _MICROS_PER_SECOND
            ).alias("busy_seconds"),
            F.max("open").cast("int").alias("peak_open"),
        )
    )


def _aggregate_busy_time_by_slice(events: DataFrame) -> DataFrame:
    tick_totals = events.groupBy(*RIDER_DAY_KEY, "tick").agg(
        F.sum("is_end").alias("ended"),
        F.sum("change").alias("change"),
        F.expr(f"tick div {_MICROS_PER_SECOND}").alias("slice"),
    )
    slice_window = Window.partitionBy(*RIDER_DAY_KEY, "slice")
    ordered_window = slice_window.orderBy("tick")
    open_counts = tick_totals.withColumns(
        {
            "open": F.sum("change").over(ordered_window),
            "lasts": F.lead("tick").over(ordered_window) - F.col("tick"),
        }
    )
    return (
        open_counts.withColumn("lowest", F.min("open").over(slice_window))
        .groupBy(*RIDER_DAY_KEY, "slice", "lowest")
        .agg(
            F.sum("ended").alias("orders"),
            F.sum("change").alias("change"),
            F.max("open").alias("highest"),
            F.sum(F.when(F.col("open") == F.col("lowest"), F.col("lasts"))).alias(
                "at_lowest"
            ),
            F.min("tick").alias("first"),
            F.max("tick").alias("last"),
        )
    )


def _merge_slices(slices: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy(*RIDER_DAY_KEY).orderBy("first")
    open_at_start = F.sum("change").over(ordered_window) - F.col("change")
    idle_before = F.when(
        open_at_start == 0, F.col("first") - F.lag("last").over(ordered_window)
    )
    idle_inside = F.when(open_at_start + F.col("lowest") == 0, F.col("at_lowest"))
    adjusted_slices = slices.withColumns(
        {
            "idle": zero_if_null(idle_before) + zero_if_null(idle_inside),
            "highest": open_at_start + F.col("highest"),
        }
    )
    return adjusted_slices.groupBy(*RIDER_DAY_KEY).agg(
        F.sum("orders").alias("orders"),
        ((F.max("last") - F.min("first") - F.sum("idle")) / _MICROS_PER_SECOND).alias(
            "busy_seconds"
        ),
        F.max("highest").cast("int").alias("peak_open"),
    )


def rider_busy_time(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report busy time, peak concurrent orders and recorded hours for each rider-day."""
    tables = Tables.from_parquet(spark, data_dir).during(period)
    recorded_hours = deduplicate_attendance(tables.attendance).select(
        *RIDER_DAY_KEY, "recorded_hours"
    )
    return measure_busy_time(tables.deliveries, rules).join(
        recorded_hours, list(RIDER_DAY_KEY), "left"
    )

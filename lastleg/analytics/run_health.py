"""Health checks for the nightly run: overflow risk, late-arriving data and the predictive value of ratings."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.analytics.history import NO_BAND, rating_band, with_prior_rating
from lastleg.defaults import RUN_TIME
from lastleg.functions.times import calendar_day
from lastleg.operators.orders import select_timed_orders
from lastleg.operators.smoothing import rounded
from lastleg.periods import Period
from lastleg.plans.metrics import rider_day_scores
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import (
    EVENT_TIME_COLUMNS,
    MEASURE,
    RATINGS_SCHEMA,
    RIDER_DAY_KEY,
)
from lastleg.sources.tables import Tables, event_day


def measure_headroom(scores: DataFrame) -> DataFrame:
    """Return the largest absolute value, its rider and the overflow count per date and ``MEASURE``-typed column."""
    measure_cols = [
        field.name
        for field in RATINGS_SCHEMA
        if field.dataType == MEASURE and field.name in scores.columns
    ]
    largest = F.min(F.struct((-F.abs("value")).alias("negated"), "rider_id"))
    return (
        rounded(scores)
        .unpivot(RIDER_DAY_KEY, measure_cols, "measure", "value")
        .groupBy("date", "measure")
        .agg(
            F.abs(largest["negated"]).alias("largest"),
            largest["rider_id"].alias("rider_id"),
            F.count_if(F.col("value").try_cast(MEASURE).isNull()).alias("unstorable"),
        )
    )


def storage_headroom(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how close each day's scores are to overflowing the history schema, and which rider would fail the run."""
    return measure_headroom(rider_day_scores(spark, data_dir, period, rules))


def count_missed_runs(tables: Tables, run_hour: int = RUN_TIME.hour) -> DataFrame:
    """Count each event table's rows by the number of nightly runs they missed before being recorded.

    Rows without an event time are excluded. Zero missed runs means the row was available when its day
    was rated; rows with a null ``recorded_at`` also count as zero.
    """

    def select_missed_runs(table_name: str) -> DataFrame:
        last_run_date = calendar_day(
            F.col("recorded_at") - F.lit(timedelta(hours=run_hour))
        )
        missed_runs = F.greatest(
            F.datediff(last_run_date, event_day(table_name)), F.lit(0)
        )
        dated_events = tables[table_name].dropna(subset=EVENT_TIME_COLUMNS[table_name])
        return dated_events.select(
            F.lit(table_name).alias("table_name"), missed_runs.alias("missed_runs")
        )

    events = reduce(DataFrame.unionByName, map(select_missed_runs, EVENT_TIME_COLUMNS))
    counts = events.groupBy("table_name", "missed_runs").agg(
        F.count("*").alias("events")
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("events").over(
        table_window.orderBy("missed_runs")
    ) / F.sum("events").over(table_window)
    return counts.withColumn("arrived_share", cumulative_share)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report the distribution of event arrival delays in nightly runs, to size the replay lookback window."""
    return count_missed_runs(Tables.from_parquet(spark, data_dir).during(period))


def measure_service_by_band(timed_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the on-time share of timed orders by the rider's prior rating band; -1 means no rating yet."""
    rider_days = timed_orders.groupBy(*RIDER_DAY_KEY).agg(
        F.count("*").alias("orders"), F.count_if("on_time").alias("on_time")
    )
    band = F.when(F.col("rating").isNull(), NO_BAND).otherwise(
        rating_band(F.col("rating"))
    )
    return (
        with_prior_rating(rider_days, history)
        .groupBy(band.alias("band"))
        .agg(
            F.count_distinct("rider_id").alias("riders"),
            F.sum("orders").alias("orders"),
            (F.sum("on_time") / F.sum("orders")).alias("on_time_share"),
        )
    )


def service_by_rating_band(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report on-time delivery by prior rating band, to check whether higher ratings predict punctuality."""
    tables = Tables.from_parquet(spark, data_dir)
    return measure_service_by_band(
        select_timed_orders(tables.during(period), rules), tables.rating_history
    )

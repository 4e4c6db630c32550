"""Data quality checks for the rating history: gaps, drift from the source tables and score outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.functions.attendance import is_present, status_or_present
from lastleg.functions.times import week_start
from lastleg.operators.activity import deduplicate_attendance
from lastleg.operators.dimensions import select_rated_riders, join_riders
from lastleg.operators.histograms import middle_values, with_running_count
from lastleg.operators.joins import lookup_join
from lastleg.periods import ONE_DAY, Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables


def find_state_resets(history: DataFrame) -> DataFrame:
    """Return the rows that follow a gap in a rider's dates, with the smoothing state lost in the reset.

    ``missed_run`` is true if one of the missing days has no row for any rider.
    """
    state = F.struct("date", "count", "weighted_score", "rating")
    lagged = history.withColumn(
        "last", F.lag(state).over(Window.partitionBy("rider_id").orderBy("date"))
    )
    missing_days = F.datediff("date", "last.date") - 1
    # Collect the distinct dates into one array; it stays small, with at most one entry per calendar day.
    run_dates = history.agg(F.sort_array(F.collect_set("date"))).scalar()
    runs_between = (
        F.array_position(run_dates, F.col("date"))
        - F.array_position(run_dates, F.col("last.date"))
        - 1
    )
    return lagged.where(missing_days > 0).select(
        *RIDER_DAY_KEY,
        F.col("last.date").alias("last_date"),
        missing_days.alias("missing_days"),
        F.col("last.count").alias("lost_count"),
        F.col("last.weighted_score").alias("lost_weighted_score"),
        (F.col("rating") - F.col("last.rating")).alias("rating_change"),
        (runs_between < missing_days).alias("missed_run"),
    )


def rating_state_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps that reset a rider's smoothing state, distinguishing missed runs from missing attendance."""
    return find_state_resets(Tables.from_parquet(spark, data_dir).rating_history)


def reconcile(
    history: DataFrame, tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rider-days in the period where the history differs from the current source data.

    ``finding`` is "missing" (only in the source), "surplus" (only in the history) or "stale" (the
    cluster or status differs).
    """

    def select_comparison_columns(df: DataFrame, prefix: str) -> DataFrame:
        status = status_or_present(F.col("attendance_status"), rules).alias(
            f"{prefix}_status"
        )
        return df.select(
            *RIDER_DAY_KEY, F.col("cluster_id").alias(f"{prefix}_cluster_id"), status
        )

    stored = select_comparison_columns(
        history.where(period.holds(F.col("date"))), "stored"
    )
    attendance = deduplicate_attendance(tables.during(period).attendance)
    source = select_comparison_columns(
        join_riders(attendance, select_rated_riders(tables, rules)), "source"
    )
    finding = (
        F.when(F.col("stored_status").isNull(), "missing")
        .when(F.col("source_status").isNull(), "surplus")
        .when(
            F.expr(
                "stored_cluster_id <> source_cluster_id OR stored_status <> source_status"
            ),
            "stale",
        )
    )
    comparison_cols = (
        "stored_cluster_id",
        "source_cluster_id",
        "stored_status",
        "source_status",
    )
    joined = stored.join(source, list(RIDER_DAY_KEY), "full")
    return joined.select(
        *RIDER_DAY_KEY, finding.alias("finding"), *comparison_cols
    ).dropna(subset="finding")


def history_reconciliation(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period.ending(BUSINESS_DATE - ONE_DAY, 30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report rider-days that are missing, surplus or stale in the history compared with the current source data."""
    tables = Tables.from_parquet(spark, data_dir)
    return reconcile(tables.rating_history, tables, period, rules)


def find_score_outliers(
    history: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_peers: int = 5,
    max_deviation: int = 5,
) -> DataFrame:
    """Return days marked present whose score is an outlier for its cluster and week.

    An outlier is more than ``max_deviation`` median absolute deviations (MAD) from the median. Both
    the median and the MAD are exact decimals, computed from a histogram of the scores.
    """
    group_cols = ["cluster_id", "week"]

    def median(col_name: str) -> Column:
        lower, upper = (
            middle.over(Window.partitionBy(*group_cols))
            for middle in middle_values(col_name)
        )
        return (lower + upper) / 2

    present = history.where(is_present(F.col("attendance_status"), rules)).dropna(
        subset="score"
    )
    rider_days = present.withColumn("week", week_start(F.col("date")))
    residual = F.col("score") - F.col("median_score")
    mad = F.col("mad")
    outlier_scores = (
        rider_days.groupBy(*group_cols, "score")
        .count()
        .transform(with_running_count, group_cols, "score")
        .withColumn("median_score", median("score"))
        .withColumn("distance", F.abs(residual))
        .transform(with_running_count, group_cols, "distance")
        .withColumn("mad", median("distance"))
        .where(
            (F.col("peers") >= min_peers)
            & (mad > 0)
            & (F.col("distance") > mad * max_deviation)
        )
        .select(
            *group_cols,
            "score",
            "peers",
            F.col("median_score").cast("double"),
            mad.cast("double"),
            (residual.cast("double") / mad).alias("deviation"),
        )
    )
    flagged = lookup_join(
        rider_days, outlier_scores, [*group_cols, "score"], spread_by="rider_id"
    )
    return flagged.select(
        *RIDER_DAY_KEY,
        "cluster_id",
        "score",
        "peers",
        "median_score",
        "mad",
        "deviation",
    )


def score_outliers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report stored daily scores that are outliers within their cluster and week."""
    return find_score_outliers(
        Tables.from_parquet(spark, data_dir).rating_history, rules
    )

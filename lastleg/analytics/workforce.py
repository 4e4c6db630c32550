"""Rider retention, absence streaks and data quality of recorded working hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.attendance import (
    is_absent,
    is_off,
    is_plausible_hours,
    is_present,
    shift_hours,
)
from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.functions.numbers import is_true, zero_if_null
from lastleg.functions.times import week_start
from lastleg.operators.activity import deduplicate_attendance
from lastleg.operators.dimensions import select_riders, with_profile, join_riders
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.tables import Tables


def audit_hours(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count present days with missing or out-of-range hours per home cluster and shift length."""
    present_df = deduplicate_attendance(tables.attendance).where(
        is_present(F.col("attendance_status"), rules)
    )
    rider_days_df = join_riders(present_df, with_profile(select_riders(tables), tables))
    hours = F.col("recorded_hours")
    return rider_days_df.groupBy(
        "cluster_id", shift_hours(F.col("shift_type"), rules).alias("default_hours")
    ).agg(
        F.count("*").alias("present_days"),
        F.count_if(hours.isNull()).alias("missing_days"),
        F.count_if(hours < rules.min_hours).alias("short_days"),
        F.count_if(hours > rules.max_hours).alias("long_days"),
        (F.count_if(~is_plausible_hours(hours, rules)) / F.count("*")).alias(
            "fallback_share"
        ),
        F.avg(F.when(is_plausible_hours(hours, rules), hours)).alias(
            "mean_plausible_hours"
        ),
    )


def hours_fallback_audit(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report missing or implausible working hours, and how often scores fall back to shift defaults."""
    return audit_hours(Tables.from_parquet(spark, data_dir).during(period), rules)


def find_absence_streaks(
    attendance_df: DataFrame, rules: Rules = DEFAULT_RULES, min_absences: int = 3
) -> DataFrame:
    """Find streaks of consecutive absent or off days, trimmed to their first and last absence."""
    rider_window = Window.partitionBy("rider_id")
    status = F.col("attendance_status")
    absence_date = F.when(is_absent(status, rules), F.col("date"))
    streaks_df = (
        deduplicate_attendance(attendance_df)
        .withColumn(
            "last_present",
            F.max(F.when(is_present(status, rules), F.col("date"))).over(rider_window),
        )
        .where(is_absent(status, rules) | is_off(status, rules))
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn(
            "run",
            F.unix_date("date") - F.row_number().over(rider_window.orderBy("date")),
        )
        .groupBy("rider_id", "last_present", "run")
        .agg(
            F.min(absence_date).alias("first_date"),
            F.max(absence_date).alias("last_date"),
            F.count(absence_date).cast("int").alias("absent_days"),
        )
    )
    return streaks_df.where(F.col("absent_days") >= min_absences).select(
        "rider_id",
        "first_date",
        "last_date",
        "absent_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("absent_days")).alias(
            "off_days"
        ),
        is_true(F.col("last_present") > F.col("last_date")).alias("returned"),
    )


def absence_streaks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each rider's streaks of three or more absences. Days off do not break a streak."""
    return find_absence_streaks(Tables.from_parquet(spark, data_dir).attendance, rules)


def compute_cohort_retention(
    attendance_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly retention per starting-week cohort, through the last week in which any rider was present."""
    rider_weeks_df = (
        deduplicate_attendance(attendance_df)
        .where(
            is_non_placeholder_rider(F.col("rider_id"), rules)
            & is_present(F.col("attendance_status"), rules)
        )
        .select("rider_id", week_start(F.col("date")).alias("week"))
    )
    # The collected map stays small: at most one entry per calendar week.
    cohorts_df = (
        rider_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("rider_id"))
        )
        .distinct()
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "present"
            )
        )
    )
    week_sequence = F.sequence(
        "cohort_week",
        rider_weeks_df.agg(F.max("week")).scalar(),
        F.expr("INTERVAL 7 DAYS"),
    )
    cohort_size = F.element_at("present", F.col("cohort_week"))
    present_count = zero_if_null(F.try_element_at("present", "week"))
    return (
        cohorts_df.withColumn("weeks", week_sequence)
        .select(
            "cohort_week", "present", F.posexplode("weeks").alias("week_no", "week")
        )
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_riders"),
            present_count.alias("present_riders"),
            (present_count / cohort_size).alias("retention"),
        )
    )


def rider_retention_cohorts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return weekly rider retention for each starting-week cohort."""
    return compute_cohort_retention(
        Tables.from_parquet(spark, data_dir).attendance, rules
    )

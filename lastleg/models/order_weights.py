"""Order weight estimation: a confidence interval for the grocery weight and a least-squares fit for all four."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.functions.attendance import is_present, status_or_present, working_hours
from lastleg.functions.numbers import BIG_INTEGER, zero_if_null
from lastleg.operators.activity import (
    CLASS_COUNT_COLUMNS,
    ORDER_CLASSES,
    to_order_summary_rows,
    build_attendance_activity,
    summarise,
)
from lastleg.operators.calibration import COHORTS, label_cohort_days, aggregate_cohorts
from lastleg.operators.dimensions import select_rated_riders, with_profile, join_riders
from lastleg.operators.orders import select_rateable_orders, with_order_class
from lastleg.periods import Period
from lastleg.plans.calibration import select_calibration_window
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import create_literal_df, get_shuffle_partitions
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

_HASH_RANGE = 2**32
# Poisson(1) CDF: P(X <= k) for k = 0, 1, 2, ...
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(10))
)
_TOTAL_COLUMNS = ("bb_orders", "bb_units", "hl_orders", "hl_units")


def bootstrap_weight(
    cohort_days: DataFrame, num_resamples: int = 4000, confidence: float = 0.95
) -> DataFrame:
    """Return the unrounded grocery weight and its percentile confidence interval from resampling riders.

    This is a Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012):
    each rider gets a Poisson(1) weight in every resample, so partitions can be resampled independently.
    Draw 0 is the original sample. Sampling is hash-based, so reruns and task retries are deterministic.
    """
    rider_totals = aggregate_cohorts(
        cohort_days.where(F.col("cohort").isin(*COHORTS)), "rider_id"
    )
    is_original = F.col("draw") == 0
    bb_orders, bb_units, hl_orders, hl_units = (
        F.sum(F.col("times") * F.col(name)) for name in _TOTAL_COLUMNS
    )
    ratio = F.try_divide(
        F.try_divide(hl_orders, hl_units), F.try_divide(bb_orders, bb_units)
    )
    ratios = (
        rider_totals.repartition(
            get_shuffle_partitions(rider_totals.sparkSession), "rider_id"
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn(
            "chance",
            F.pmod(F.xxhash64("rider_id", "draw"), F.lit(_HASH_RANGE)) / _HASH_RANGE,
        )
        .withColumn(
            "times",
            F.when(is_original, 1).otherwise(_poisson_inverse_cdf(F.col("chance"))),
        )
        .groupBy("draw")
        .agg(F.count("*").alias("riders"), ratio.alias("ratio"))
    )
    resampled_ratio = F.when(~is_original, F.col("ratio"))
    tail_probability = (1 - confidence) / 2
    return ratios.agg(
        zero_if_null(F.max("riders")).alias("riders"),
        F.max(F.when(is_original, F.col("ratio"))).alias("ratio"),
        F.percentile(resampled_ratio, tail_probability).alias("lower_bound"),
        F.percentile(resampled_ratio, 1 - tail_probability).alias("upper_bound"),
    )


def _poisson_inverse_cdf(probability: Column) -> Column:
    return sum((probability >= bound).cast("int") for bound in _POISSON_CDF)


def bb_weight_interval(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a 95% confidence interval for the calibrated grocery weight, to compare with the configured one."""
    tables = select_calibration_window(Tables.from_parquet(spark, data_dir), day, rules)
    return bootstrap_weight(label_cohort_days(tables, rules))


def select_working_days(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return hours and per-class order counts for days a rated rider was present with hours and eligible orders."""
    orders = to_order_summary_rows(
        with_order_class(select_rateable_orders(tables, rules, limits=False), rules)
    )
    summary = summarise(orders, build_attendance_activity(tables.attendance)).dropna(
        subset="marking_id"
    )
    rider_days = join_riders(
        summary, with_profile(select_rated_riders(tables, rules), tables)
    )
    present = is_present(status_or_present(F.col("attendance_status"), rules), rules)
    hours = working_hours(F.col("recorded_hours"), F.col("shift_type"), rules)
    working_days = rider_days.where(
        present & (hours > 0) & (F.col("order_cluster_id") == F.col("cluster_id"))
    )
    return working_days.select(
        *RIDER_DAY_KEY, hours.alias("total_hours"), *CLASS_COUNT_COLUMNS
    )


def fit_hours_per_order(working_days: DataFrame) -> DataFrame:
    """Regress daily working hours on per-class order counts by least squares, without an intercept.

    Spark aggregates the 4x4 normal equations. They are solved with exact fractions so that a
    singular system is reliably detected, in which case the estimates are null.
    """
    hours = F.col("total_hours")
    counts = [F.col(name).cast("long") for name in CLASS_COUNT_COLUMNS]
    rider_day_count, xtx, xty = working_days.agg(
        F.count("*"),
        F.array(
            *(
                F.array(*(F.sum((left * right).cast(BIG_INTEGER)) for right in counts))
                for left in counts
            )
        ),
        F.array(*(F.sum(count * hours) for count in counts)),
    ).first()

    observed_indices = [index for index in range(len(counts)) if xtx[index][index]]
    equations = [
        [
            *(Fraction(xtx[row][column]) for column in observed_indices),
            Fraction(xty[row]),
        ]
        for row in observed_indices
    ]
    coefficients = {
        ORDER_CLASSES[index]: float(value)
        for index, value in zip(observed_indices, _solve_normal_equations(equations))
    }
    baseline_hours = coefficients.get("other")
    relative_weights = (
        {name: value / baseline_hours for name, value in coefficients.items()}
        if baseline_hours
        else {}
    )
    return create_literal_df(
        working_days.sparkSession,
        [
            (name, rider_day_count, coefficients.get(name), relative_weights.get(name))
            for name in ORDER_CLASSES
        ],
        "order_class string, rider_days bigint, hours_per_order double, learned_weight double",
    )


def _solve_normal_equations(augmented: list[list[Fraction]]) -> list[Fraction]:
    """Solve normal equations, given as an augmented matrix, by Gauss-Jordan elimination.

    Return an empty list if they are singular. The coefficient matrix is positive semidefinite, so a
    zero pivot implies singularity.
    """
    for i in range(len(augmented)):
        if not augmented[i][i]:
            return []
        pivot_row = [value / augmented[i][i] for value in augmented[i]]
        augmented = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in augmented
        ]
        augmented[i] = pivot_row
    return [row[-1] for row in augmented]


def learn_order_weights(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the working hours per order and the implied weight for each order class."""
    return fit_hours_per_order(
        select_working_days(Tables.from_parquet(spark, data_dir).during(period), rules)
    )

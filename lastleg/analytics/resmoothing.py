"""Recompute smoothed scores from stored daily scores, for dates whose raw orders are no longer retained."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.attendance import is_off
from lastleg.functions.numbers import BIG_INTEGER, is_true, zero_if_null
from lastleg.operators.smoothing import (
    reset_state_for_replay,
    rounded,
    smooth_scores,
    with_rating,
)
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import create_literal_df
from lastleg.sources.day_table import collect_distinct_dates
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

Batches = Iterator[pa.RecordBatch]


def recompute_smoothed_ratings(
    history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute each row's smoothing state and rating using only the stored scores and statuses."""
    smoothed = smooth_scores(
        reset_state_for_replay(history, rules), collect_distinct_dates(history), rules
    )
    return rounded(with_rating(smoothed, rules)).select(
        *RIDER_DAY_KEY, "weighted_score", "count", "rating"
    )


def history_resmooth(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute smoothed scores and ratings from the stored daily scores under the current rules."""
    return recompute_smoothed_ratings(
        Tables.from_parquet(spark, data_dir).rating_history, rules
    )


def compare_smoothing_factors(
    history: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tenths: Sequence[int] = range(1, 10),
) -> DataFrame:
    """Compute MAE and RMSE per smoothing factor, using the previous day's smoothed score as the forecast.

    Only scored working days after a rider's warm-up period are evaluated. Errors are summed as integer
    hundredths, so equally accurate factors tie exactly and the smallest of them is marked best.
    """
    prev_date = F.lag("date").over(Window.partitionBy("rider_id").orderBy("date"))
    input_cols = {
        "value": zero_if_null(F.col("score").cast("double")),
        "has_score": F.col("score").isNotNull(),
        "off": is_true(is_off(F.col("attendance_status"), rules)),
        "continues": is_true(F.datediff("date", prev_date) == 1),
    }
    sorted_days = (
        history.withColumns(input_cols)
        .sortWithinPartitions(*RIDER_DAY_KEY)
        .select(*input_cols)
    )
    partial_sums = sorted_days.mapInArrow(
        _make_error_sum_mapper(list(tenths), rules.warmup_days),
        "tenths bigint, days bigint, absolute bigint, squared bigint",
    )
    evaluated_days = F.sum("days")
    error_metrics = (
        partial_sums.where("days > 0")
        .groupBy("tenths")
        .agg(
            evaluated_days,
            F.sum("absolute") / evaluated_days / 100,
            (
                F.sqrt(
                    F.sum(F.col("squared").cast(BIG_INTEGER)).cast("double")
                    / evaluated_days
                )
                / 100
            ).alias("rmse"),
        )
    )

    metrics_by_factor = {row.tenths: row for row in error_metrics.collect()}
    best_factor = min(
        metrics_by_factor,
        key=lambda factor: (metrics_by_factor[factor].rmse, factor),
        default=None,
    )
    return create_literal_df(
        history.sparkSession,
        [
            (
                *metrics_by_factor.get(factor, (factor, 0, None, None)),
                factor == best_factor,
            )
            for factor in tenths
        ],
        "factor_tenths int, rider_days bigint, mae double, rmse double, is_best boolean",
    )


def _make_error_sum_mapper(
    tenths: list[int], warmup_days: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that sums errors per factor over batches sorted by rider and date.

    This is a vectorized reimplementation of ``functions.scoring.next_state``, because folding once per
    factor in the JVM takes ten times as long. The function uses nothing from this package, so executors
    only need NumPy and PyArrow.
    """
    factors = np.array(tenths) / 10

    def sum_errors(batches: Batches) -> Batches:
        smoothed = np.zeros((1, len(factors)))
        day_counts = np.zeros((1, 1))
        for batch in batches:
            scores, has_score, is_day_off, is_consecutive = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            # Index i holds the state before row i, so index 0 carries over the previous batch's final state.
            initial_scores = np.rint(scores[:, None] * 10) / 10
            smoothed = np.vstack(
                [smoothed[-1], initial_scores.repeat(len(factors), axis=1)]
            )
            day_counts = np.vstack([day_counts[-1], np.zeros_like(initial_scores)])

            # Advance all runs of consecutive days in the batch together, one day per iteration.
            consecutive_mask = np.append(is_consecutive, False)
            indices = np.flatnonzero(consecutive_mask & ~np.roll(consecutive_mask, 1))
            while len(indices):
                previous = smoothed[indices]
                count = day_counts[indices]
                score = scores[indices, None]
                skip_update = is_day_off[indices, None]
                mean = (score + previous * count) / (1 + count)
                ewma = previous * (1 - factors) + score * factors
                updated = np.where(
                    skip_update, previous, np.where(count >= warmup_days, ewma, mean)
                )
                smoothed[indices + 1], day_counts[indices + 1] = (
                    np.rint(updated * 10) / 10,
                    count + ~skip_update,
                )
                indices = indices[consecutive_mask[indices + 1]] + 1

            eval_mask = (
                is_consecutive
                & has_score
                & ~is_day_off
                & (day_counts[:-1, 0] >= warmup_days)
            )
            errors = np.abs(
                np.rint((scores[eval_mask, None] - smoothed[:-1][eval_mask]) * 100)
            ).astype(np.int64)
            error_sums = {
                "absolute": errors.sum(axis=0),
                "squared": (errors**2).sum(axis=0),
            }
            yield pa.record_batch(
                {"tenths": tenths, "days": [len(errors)] * len(tenths), **error_sums}
            )

    return sum_errors


def smoothing_factor_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare nine smoothing factors by how well the smoothed score predicts the next day's score."""
    return compare_smoothing_factors(
        Tables.from_parquet(spark, data_dir).rating_history, rules
    )

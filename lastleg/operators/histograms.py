"""Exact medians, quantiles and ranks computed from value counts.

A histogram is a table with one row per group and value, plus a ``count``. It is built with map-side
aggregation, and each group's size is bounded by the value's range rather than by the input row count.
Window partitions over it therefore stay small even when the data is heavily skewed toward one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_count(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add each group's cumulative count (``at_or_below``) and total count (``peers``) of non-null values."""
    group_window = Window.partitionBy(*keys).orderBy(value)
    non_null_count = F.sum(F.when(F.col(value).isNotNull(), F.col("count")))
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "at_or_below": non_null_count.over(group_window),
            "peers": non_null_count.over(full_window),
        }
    )


def percentile_value(value: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` percent of its group at or below it."""
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("peers") * percent, F.col(value))
    )


def middle_values(value: str) -> tuple[Column, Column]:
    """Return lower and upper median aggregates. Their mean is the median; they are equal for an odd row count."""
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("peers"), F.col(value))
    )
    return percentile_value(value, 50), upper_median

"""Segment riders by their order class mix using deterministic k-means.

MLlib's k-means initialises from a sample that depends on partitioning, so its segments can change
between runs on the same data. This implementation samples initial centroids by hashing rider IDs and
sums in fixed-point integers, so the segments depend only on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.operators.activity import ORDER_CLASSES
from lastleg.operators.dimensions import select_active_riders
from lastleg.operators.orders import select_rateable_orders, with_order_class
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

SHARE_COLUMNS = tuple(f"{name}_share" for name in ORDER_CLASSES)
_FIXED_POINT_SCALE = 10**8
_SEEDINGS, _SETTLED = 8, 1e-5


def compute_work_mix(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the fraction of each active rider's eligible orders in each order class."""
    orders = with_order_class(
        select_rateable_orders(tables, rules, limits=False), rules
    )
    shares = (
        (F.count_if(f"is_{name}") / F.count("*")).alias(f"{name}_share")
        for name in ORDER_CLASSES
    )
    return (
        orders.groupBy("rider_id")
        .agg(*shares)
        .join(select_active_riders(tables, rules), "rider_id", "left_semi")
    )


def segment_riders(
    work_mix: DataFrame, segments: int = 5, max_passes: int = 1000
) -> DataFrame:
    """Add each rider's ``segment`` using Lloyd's algorithm on Spark. Raise if the centroids do not converge."""
    riders = materialize(work_mix)
    if riders.isEmpty():
        return riders.withColumn("segment", F.lit(0))

    centroids = _init_centroids(riders, segments)
    for _ in range(max_passes):
        new_centroids = _compute_centroids(riders, _nearest_centroid_index(centroids))
        if (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() < _SETTLED
        ):
            return riders.withColumn("segment", _nearest_centroid_index(centroids))
        centroids = new_centroids
    raise RuntimeError(f"the segments did not settle in {max_passes} passes")


def _fixed_point_sum(value: Column) -> Column:
    return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("long"))


def _compute_centroids(riders: DataFrame, segment: Column) -> np.ndarray:
    means = (
        _fixed_point_sum(F.col(share)) / (F.count("*") * _FIXED_POINT_SCALE)
        for share in SHARE_COLUMNS
    )
    return np.array(
        sorted(riders.groupBy(segment.alias("segment")).agg(*means).collect())
    )[:, 1:]


def _init_centroids(riders: DataFrame, segments: int) -> np.ndarray:
    """Return the lowest-cost of several k-means++ seedings. Each scan samples the next centroid for all of them."""
    seedings: list[list[list[float]]] = [[] for _ in range(_SEEDINGS)]
    for _ in range(segments):
        sampled_points = riders.agg(
            *(
                _sample_next_centroid(seed, centroids)
                for seed, centroids in enumerate(seedings)
            )
        ).first()
        seedings = [
            [*centroids, point] if point else centroids
            for centroids, point in zip(seedings, sampled_points, strict=True)
        ]
    costs = riders.agg(
        *(_fixed_point_sum(_min_squared_distance(centroids)) for centroids in seedings)
    ).first()
    return np.array(sorted(min(zip(costs, seedings, strict=True))[1]))


def _sample_next_centroid(seed: int, centroids: list[list[float]]) -> Column:
    """Sample a rider's point, weighted by squared distance to the nearest centroid; null if all distances are zero."""
    uniform = (
        F.pmod(F.xxhash64("rider_id", F.lit(seed), F.lit(len(centroids))), F.lit(2**52))
        + 1
    ) / 2**52
    sampling_key = F.try_divide(
        -F.log(uniform), _min_squared_distance(centroids) if centroids else F.lit(1.0)
    )
    candidate = F.when(
        sampling_key.isNotNull(),
        F.struct(sampling_key, F.array(*SHARE_COLUMNS).alias("point")),
    )
    return F.min(candidate)["point"]


def _min_squared_distance(centroids: list[list[float]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, point)
        )
        for point in centroids
    )
    return F.array_min(F.array(*map(F.expr, distance_exprs)))


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    """Return the index of the centroid c nearest to a rider's point x, by minimising dot(c, c) - 2 * dot(c, x)."""

    def distance_score(centroid: list[float]) -> Column:
        return sum(
            value * (value - 2 * F.col(share))
            for share, value in zip(SHARE_COLUMNS, centroid)
        )

    scores = F.array(*map(distance_score, centroids.tolist()))
    return (F.array_position(scores, F.array_min(scores)) - 1).cast("int")


def rider_segments(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rider's order class mix and their assignment to one of five k-means segments."""
    return segment_riders(
        compute_work_mix(Tables.from_parquet(spark, data_dir).during(period), rules)
    )

"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance is computed with the polarization identity. Vectors are quantized to an integer grid and centered, and
Spark computes exact sums of squares for every dimension and every pairwise sum of dimensions. Since
``Var(x + y) - Var(x) - Var(y)`` is twice ``Cov(x, y)``, these variances determine the full matrix. The arithmetic is
exact until the matrix is passed to ``eigh``, so it does not depend on row order, partitioning, or the data's
distance from the origin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import let, staging

# The difference between two quantized values must fit in a long.
_GRID_LIMIT = float(1 << 62)
_DECIMAL_PRECISION = 38
# Totals can overflow even this precision, so Spark sums their upper and lower bits separately.
_LOWER_BITS = 64
_BLOCK_VALUES = 1 << 17


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element ``c`` to the integer ``floor(scale * c) + offset``."""

    scale: float = float(1 << 20)
    offset: int = 0

    def point(self, vector: Column) -> Column:
        """Quantize a vector. Return null if it is null or has a null, non-finite or out-of-range element."""
        scaled = F.transform(vector, lambda x: x.cast("double") * self.scale)
        max_magnitude = _GRID_LIMIT - abs(self.offset)

        def quantize(elements: Column) -> Column:
            in_range = F.forall(elements, lambda x: F.abs(x) < max_magnitude)
            return F.when(
                in_range, F.transform(elements, lambda x: F.floor(x) + self.offset)
            )

        return let(scaled, quantize)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``n`` distinct quantized points with per-dimension totals ``sums``.

    ``components`` has one unit eigenvector column for each of ``eigenvalues``, in descending order, and ``explained``
    holds their explained variance ratios. ``identity_error`` is the maximum absolute difference between the
    covariance of the whitened points and the identity matrix.
    """

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized points, one row per point."""
        floor_mean, remainders = _split_mean(self.sums, self.n)
        return (points - floor_mean - remainders / self.n) @ (
            self.components / np.sqrt(self.eigenvalues)
        )

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's exact squared distance from the mean, multiplied by ``n ** 2``."""
        floor_mean, remainders = _split_mean(self.sums, self.n)
        scaled = (
            _widen_if_overflow(points - floor_mean, 4 * self.n**2 * len(floor_mean))
            * self.n
            - remainders
        )
        return (scaled * scaled).sum(axis=1)


def fit_whitening(
    embeddings: DataFrame,
    n_components: int | None = None,
    grid: QuantizationGrid = QuantizationGrid(),
    column: str = "embedding",
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components (all by default) on the valid vectors.

    A vector is valid if ``grid`` can quantize it and it has the most common length (the longest, on ties).
    Vectors are deduplicated after quantization, so duplicates cannot bias the components. Zero-variance directions
    cannot be whitened and are dropped, so fewer than two points give no components. Each component's
    largest-magnitude element is positive; repeated eigenvalues get an arbitrary orthogonal basis. The driver holds
    only the covariance matrix.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    with staging(embeddings.sparkSession, "whitening") as stage:
        distinct_points = stage(
            embeddings.select(grid.point(F.col(column)).alias("point")).distinct()
        )
        length_counts = (
            distinct_points.groupBy(F.size("point").alias("length"))
            .count()
            .where("length > 0")
        )
        n, n_dims = length_counts.agg(F.max(F.struct("count", "length"))).first()[
            0
        ] or (0, 0)
        if not n:
            return WhiteningModel(
                grid, 0, np.zeros(0, object), np.zeros(0), np.zeros(0), np.zeros((0, 0))
            )

        points = distinct_points.where(F.size("point") == n_dims)
        sums = _sum_exact_terms(
            points,
            n_dims,
            lambda block: _widen_if_overflow(block, len(block)).sum(axis=0),
        )
        model = WhiteningModel(
            grid,
            n,
            sums,
            *_compute_principal_components(
                compute_exact_covariance(points, sums, n), n_components
            ),
        )
        return replace(model, identity_error=_compute_identity_error(points, model))


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Keep the rows with a valid vector and add ``whitened`` and ``deviation``, overwriting columns with those names.

    ``whitened`` has one coordinate per component. ``deviation`` is the sum of ``(n * x - sum) ** 2`` over all
    dimensions; it is exact, or null if it exceeds 38 digits. Each row is transformed independently of its other
    columns, and duplicates are kept. No shuffle is required.
    """
    n_dims = len(model.sums)

    @F.arrow_udf(f"whitened array<double>, deviation decimal({_DECIMAL_PRECISION}, 0)")
    def whiten_udf(points: pa.Array) -> pa.Array:
        matrix = _to_matrix(points, n_dims)
        projected = model.project(matrix)
        whitened = pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * projected.shape[1], projected.ravel()
        )
        return pa.StructArray.from_arrays(
            [whitened, _to_decimal_array(model.deviations(matrix))],
            ["whitened", "deviation"],
        )

    # Wrapping the point in explode makes Spark evaluate it once for both the filter and the UDF.
    point = F.explode(F.array(model.grid.point(F.col(column))))
    quantized = embeddings.select(F.struct("*").alias("row"), point.alias("point"))
    transformed = quantized.where(
        (F.size("point") == n_dims) & F.lit(n_dims > 0)
    ).withColumn("found", whiten_udf("point"))
    row = (
        F.col("row")
        .withField("whitened", F.col("found.whitened"))
        .withField("deviation", F.col("found.deviation"))
    )
    return transformed.select(row.alias("row")).select("row.*")


def compute_exact_covariance(points: DataFrame, sums: np.ndarray, n: int) -> np.ndarray:
    """Return the population covariance of the integer ``point`` vectors, with every entry correctly rounded."""
    floor_mean, remainders = _split_mean(sums, n)

    def sum_pairwise_squares(block: np.ndarray) -> np.ndarray:
        """Sum ``(x + y) ** 2`` for each pair of centered dimensions, in row-major upper-triangle order."""
        dimensions = np.ascontiguousarray(
            _widen_if_overflow(block - floor_mean, 4 * len(block)).T
        )
        return np.concatenate(
            [
                np.square(dimension + dimensions[i:]).sum(axis=1)
                for i, dimension in enumerate(dimensions)
            ]
        )

    rows, cols = np.triu_indices(len(sums))
    # Points are centered on the floored mean, so correct exactly for the remainder. Variances are scaled by n ** 2.
    pair_remainders = (remainders[rows] + remainders[cols]).astype(object)
    pair_variances = (
        n * _sum_exact_terms(points, len(sums), sum_pairwise_squares)
        - pair_remainders**2
    )
    # On the diagonal, Var(x + x) = 4 * Var(x).
    variances = pair_variances[rows == cols] // 4
    covariance = np.zeros((len(sums), len(sums)))
    covariance[rows, cols] = (pair_variances - variances[rows] - variances[cols]) / (
        2 * n * n
    )
    return covariance + np.triu(covariance, 1).T


def _split_mean(sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    return (sums // n).astype(np.int64), (sums % n).astype(np.int64)


def _widen_if_overflow(values: np.ndarray, factor: int) -> np.ndarray:
    """Cast to arbitrary-precision Python integers if ``factor`` times the square of any value could overflow int64."""
    return (
        values.astype(object)
        if max(int(np.abs(values).max(initial=0)), 1) ** 2 * factor >> 63
        else values
    )


def _to_matrix(points: pa.Array, n_dims: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), n_dims)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], n_dims: int
) -> Iterator[np.ndarray]:
    rows_per_block = _BLOCK_VALUES // n_dims + 1
    for batch in batches:
        matrix = _to_matrix(batch["point"], n_dims)
        yield from (
            matrix[start : start + rows_per_block]
            for start in range(0, len(matrix), rows_per_block)
        )


def _to_decimal_array(integers: np.ndarray) -> pa.Array:
    decimals = (
        Decimal(value) if abs(value) < 10**_DECIMAL_PRECISION else None
        for value in integers.tolist()
    )
    return pa.array(decimals, pa.decimal128(_DECIMAL_PRECISION))


def _sum_exact_terms(
    points: DataFrame, n_dims: int, terms_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``terms_fn`` to each block of points and sum the integer results exactly, per partition and then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.atleast_1d(
            sum(
                terms_fn(block).astype(object)
                for block in _iter_blocks(batches, n_dims)
            )
        ).astype(object)
        upper = _to_decimal_array(totals >> _LOWER_BITS)
        lower = _to_decimal_array(totals % (1 << _LOWER_BITS))
        yield pa.record_batch(
            {"cell": np.arange(len(totals)), "upper": upper, "lower": lower}
        )

    partial_sums = points.mapInArrow(
        sum_partition,
        f"cell bigint, upper decimal({_DECIMAL_PRECISION}, 0), lower decimal({_DECIMAL_PRECISION}, 0)",
    )
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("upper"), F.sum("lower"))
        .toArrow()
        .sort_by("cell")
    )
    upper, lower = (
        np.array([int(value) for value in column.to_pylist()], object)
        for column in cell_totals.columns[1:]
    )
    return (upper << _LOWER_BITS) + lower


def _compute_principal_components(
    covariance: np.ndarray, max_components: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = eigenvalues[-1] * len(eigenvalues) * np.finfo(float).eps
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:max_components]
    eigenvalues = eigenvalues[top_indices]
    eigenvectors = eigenvectors[:, top_indices]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(top_indices))]
    )
    return eigenvalues, eigenvalues / np.trace(covariance), eigenvectors * signs


def _compute_identity_error(points: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    It is measured on the whitened points themselves, so it validates both the covariance and the projection.
    """
    n_components = len(model.eigenvalues)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_components + 1, n_components))
        for whitened in map(model.project, _iter_blocks(batches, len(model.sums))):
            totals += np.vstack([whitened.sum(axis=0), whitened.T @ whitened])
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    cell_totals = (
        points.mapInArrow(sum_moments, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    moments = (
        cell_totals.toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
        .reshape(n_components + 1, n_components)
        / model.n
    )
    return float(
        np.abs(
            moments[1:] - np.outer(moments[0], moments[0]) - np.eye(n_components)
        ).max(initial=0)
    )

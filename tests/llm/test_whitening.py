import math
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lastleg.llm.queries import whitened_embeddings
from lastleg.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    compute_exact_covariance,
    whiten,
)
from lastleg.session import create_literal_df
from tests.llm.samples import with_clashing_columns


def embeddings(spark, vectors):
    df = create_literal_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return with_clashing_columns(df, "point", "found", "whitened", "deviation")


def test_whitening_matches_svd_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    unique_points = np.unique(points, axis=0)
    n = len(unique_points)
    mean = unique_points.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        unique_points - mean, full_matrices=False
    )
    expected = (points - mean) @ components[:16].T / singular_values[:16] * math.sqrt(n)

    result_df = whitened_embeddings(spark, str(data_root / "sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    result_table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: result_table[name].to_numpy().reshape(len(points), 16)
        for name in result_table.column_names
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"].T
        == ((n * points - unique_points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(actual["whitened"][0] * expected[0]), abs=1e-8
    )
    assert actual["explained"][-1] == pytest.approx(
        singular_values[:16] ** 2 / (singular_values**2).sum(), rel=1e-10
    )
    assert actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    ("origin", "spread"), [(0, 50), (10**18, 3), (-(10**15), 10**18)]
)
def test_covariance_is_exact_for_large_offsets_and_beyond_int64_range(
    spark, origin, spread
):
    rng = Random(spread)
    points = np.array(
        [[origin + rng.randint(-spread, spread) for _ in range(4)] for _ in range(37)],
        object,
    )
    centred = points - points.sum(axis=0) * Fraction(1, 37)
    points_df = create_literal_df(
        spark, zip(points.tolist()), "point array<bigint>"
    ).repartition(40 if spread == 3 else 2)
    assert (
        compute_exact_covariance(points_df, points.sum(axis=0), 37)
        == (centred.T @ centred / 37).astype(float)
    ).all()


def test_drops_invalid_vectors_and_fits_on_deduplicated_points(spark):
    valid_vectors = [
        [3.0, 0.0, 7.0],
        [-3.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([value, 0.0, 0.0] for value in (None, math.nan, math.inf, -math.inf, 1e300)),
    ]
    embeddings_df = embeddings(
        spark, [*valid_vectors, *[[3.5, 0.25, 7.0]] * 500, *invalid_vectors]
    )
    model = fit_whitening(embeddings_df, grid=QuantizationGrid(scale=1, offset=10))
    assert (
        model.n == 4
        and model.eigenvalues.tolist() == [4.5, 0.5]
        and model.explained.tolist() == [0.9, 0.1]
    )

    result_df = whiten(embeddings_df, model)
    rows = result_df.orderBy("vec_id").collect()
    assert result_df.columns == embeddings_df.columns and [
        row.vec_id for row in rows
    ] == list(range(504))
    assert rows[0].whitened == rows[-1].whitened == pytest.approx([math.sqrt(2), 0])
    assert [(row.deviation, row.point) for row in rows[1:3]] == [
        (144, "extra"),
        (16, "extra"),
    ]


def test_equal_eigenvalues_still_give_unit_variance(spark):
    square_df = embeddings(spark, [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]])
    whitened = np.array(
        [row.whitened for row in whiten(square_df, fit_whitening(square_df)).collect()]
    )
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []

import math

import numpy as np
import pytest

from shelfline.llm import whitening
from shelfline.llm.eigenpairs import (
    compute_top_eigenpairs,
    sturm_counts,
    tridiagonalize,
)
from shelfline.llm.queries import whitened_embeddings
from shelfline.llm.whitening import Whitening, fit_whitening, compute_moments, whiten
from tests.comparing import collect_dicts, read_table_rows, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues: list[float]) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal((len(eigenvalues),) * 2)
    )
    return basis * eigenvalues @ basis.T


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two rows": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(7),
    "diagonal": np.diag([1.0, 5.0, 5.0, 0.0, 2.0]),
    "spread": make_matrix_with_eigenvalues(list(np.linspace(-3, 9, 40))),
    "repeated": make_matrix_with_eigenvalues([7.0] * 6 + [2.0] * 5 + [0.0] * 4),
    "clustered": make_matrix_with_eigenvalues(
        [1 + 1e-13 * step for step in range(8)] + [0.5, 1e-9]
    ),
    "nearly equal pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "tiny": make_matrix_with_eigenvalues([3e-200, 2e-200, 1e-200]),
    "huge": make_matrix_with_eigenvalues([3e200, 2e200, 1e200]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = compute_top_eigenpairs(matrix, len(matrix) + 1)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(len(matrix))).max() <= 1e-12


def test_sturm_counts_return_number_of_eigenvalues_below_shift():
    tridiagonal, _ = tridiagonalize(MATRICES["repeated"])
    assert sturm_counts(tridiagonal, np.array([-1.0, 1.0, 6.9, 7.1])).tolist() == [
        0,
        4,
        9,
        15,
    ]


def assert_matches_dense_reference(
    rows: list[dict], vectors: dict[int, list[float]]
) -> None:
    quantized = {
        vec_id: tuple(math.floor(256 * entry) for entry in vector)
        for vec_id, vector in vectors.items()
    }
    distinct = np.array(sorted(set(quantized.values())), object)
    count = len(distinct)
    totals = distinct.sum(axis=0)
    scaled_deviations = {
        vec_id: count * np.array(point, object) - totals
        for vec_id, point in quantized.items()
    }
    centred = (count * distinct - totals).astype(float) / count
    variances, components = np.linalg.eigh(centred.T @ centred / count)

    assert len(rows) == 4 * len(quantized)
    for component in range(1, 5):
        component_rows = {
            row["vec_id"]: row for row in rows if row["component"] == component
        }
        expected = (
            np.array(list(scaled_deviations.values()), float)
            / count
            @ components[:, -component]
            / variances[-component] ** 0.5
        )
        actual = np.array([component_rows[vec_id]["whitened"] for vec_id in quantized])
        assert actual * np.sign(actual @ expected) == pytest.approx(expected, abs=1e-7)
        for vec_id, row in component_rows.items():
            assert (row["n"], row["deviation"]) == (
                count,
                sum(scaled_deviations[vec_id] ** 2),
            )
            assert row["explained"] == pytest.approx(
                variances[-component] / variances.sum(), rel=1e-10
            )
            assert row["identity_error"] < 1e-10


def test_sample_embeddings_match_dense_reference(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    assert_matches_dense_reference(
        collect_dicts(whitened_embeddings(spark, sample_dir)), vectors
    )


def test_counts_duplicates_once_and_drops_invalid_vectors_with_large_mean(
    at_scale, spark, make, out
):
    points = 1e6 + np.random.default_rng(1).standard_normal((60, 6)) * [
        5,
        4,
        3,
        2,
        1,
        0,
    ]
    vectors = dict(enumerate(points.tolist() + points[:1].tolist() * 30))
    invalid_vectors = [
        None,
        *([entry, *points[1, 1:]] for entry in (None, math.nan, math.inf, -math.inf)),
    ]
    embeddings_df = make(
        EMBEDDING_SCHEMA, *vectors.items(), *enumerate(invalid_vectors, 100)
    ).repartition(5)
    embeddings_df.selectExpr(
        "*", "0 as whitened", "0 as pos", "0 as deviation"
    ).write.parquet(f"{out}/embeddings.parquet")
    assert_matches_dense_reference(
        collect_dicts(whitened_embeddings(spark, out)), vectors
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], []),
        ([[0.5, 0.25]] * 3, []),
        ([[0.0, 1.0], [0.0, 3.0]], [(1, 512**2, -1.0), (1, 512**2, 1.0)]),
        ([[0.0], [2.0**40]], [(1, None, -1.0), (1, None, 1.0)]),
    ],
)
def test_drops_zero_variance_components(spark, make, out, vectors, expected):
    make(EMBEDDING_SCHEMA, *enumerate(vectors)).write.parquet(
        f"{out}/embeddings.parquet"
    )
    result_df = whitened_embeddings(spark, out).selectExpr(
        "component", "deviation", "round(whitened, 9)"
    )
    assert collect_sorted_tuples(result_df) == expected


def test_saved_model_whitens_new_rows_and_preserves_columns(spark, make, out):
    train_df = make(
        EMBEDDING_SCHEMA,
        (1, [2.0]),
        (1, [2.0]),
        (None, [-4.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
        (5, None),
    )
    count, mean, covariance = compute_moments(train_df)
    assert (count, mean.tolist(), covariance.tolist()) == (
        5,
        [0, 0],
        [[4.8, 0], [0, 0.4]],
    )

    fit_whitening(train_df, 3).save(spark, out)
    new_df = make(
        EMBEDDING_SCHEMA,
        (1, [4.8**0.5, -(0.4**0.5)]),
        (2, []),
        (3, [1.0] * 3),
        (4, [math.nan]),
        (5, None),
    )
    result_df = whiten(
        new_df.selectExpr("*", "'mine' as vector", "0 as WHITENED"),
        Whitening.load(spark, out),
    )
    assert result_df.columns == ["vec_id", "embedding", "vector", "whitened"]
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == [
        pytest.approx([1, -1]),
        [0, 0],
        None,
        None,
        None,
    ]


def test_rejects_vectors_exceeding_max_dimensions(make, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="over 2 entries"):
        fit_whitening(make(EMBEDDING_SCHEMA, (1, [1.0, 2.0, 3.0])), 1)

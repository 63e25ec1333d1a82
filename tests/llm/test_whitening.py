"""Test the exact characteristic polynomial, its roots and eigenvectors, and the resulting whitening transform."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import lit

from aidloom.llm import spectrum
from aidloom.llm.whitening import (
    Moments,
    Whitening,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
    fit_whitening_from_moments,
)
from tests.support.frames import make_df

MATRIX_ENTRIES = st.one_of(st.integers(-2, 2), st.integers(-(2**40), 2**40))


def make_vectors_df(spark, rows, num_partitions=3):
    df = make_df(
        spark, "vec_id BIGINT, vector ARRAY<BIGINT>", enumerate(rows)
    ).repartition(num_partitions)
    return df.withColumns(
        dict.fromkeys(["whitened", "length", "count", "a.b"], lit("theirs"))
    )


def modular_characteristic_polynomial(matrix):
    primes = spectrum.select_primes(matrix)
    return spectrum.combine_residues(
        primes, [spectrum.polynomial_modulo(matrix, prime) for prime in primes]
    )


def faddeev_leverrier_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence in integer arithmetic."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // step)
    return coefficients


@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=6),
        elements=MATRIX_ENTRIES,
    )
)
def test_polynomial_is_exact_and_eigendecomposition_reconstructs_matrix(factor):
    matrix = factor.T.astype(object) @ factor.astype(object)
    polynomial = modular_characteristic_polynomial(matrix)
    assert polynomial == faddeev_leverrier_polynomial(matrix)
    roots = list(spectrum.find_positive_roots(polynomial))
    eigenvalues = [
        float(root.value) for root in roots for _ in range(root.multiplicity)
    ]
    assert (
        eigenvalues == sorted(eigenvalues, reverse=True)
        and len(eigenvalues) == np.count_nonzero(polynomial) - 1
    )
    basis = np.concatenate(
        [
            np.empty((0, len(matrix))),
            *(spectrum.eigenvectors(matrix, root) for root in roots),
        ]
    )
    assert basis @ basis.T == pytest.approx(np.identity(len(basis)), abs=1e-14)
    assert basis.T * eigenvalues @ basis == pytest.approx(
        matrix.astype(float), abs=1e-14 * matrix.trace()
    )


def test_eigenvalues_closer_than_double_precision_get_distinct_eigenvectors():
    diagonal = 10**24
    matrix = np.array([[diagonal, 1], [1, diagonal]], object)
    first_root, second_root = spectrum.find_positive_roots(
        modular_characteristic_polynomial(matrix)
    )
    assert (round(first_root.value), round(second_root.value)) == (
        diagonal + 1,
        diagonal - 1,
    )
    assert spectrum.eigenvectors(matrix, first_root)[0] == pytest.approx(
        [0.5**0.5] * 2, abs=1e-15
    )


def test_whitening_matches_numpy_with_large_offset_and_any_partitioning(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(9_000, 12)) @ rng.normal(size=(12, 12)) * 100).astype(
        np.int64
    )
    vectors[::3] = vectors[0]
    shifted = (vectors + rng.integers(-(2**60), 2**60, 12)).tolist()
    whitening, repartitioned_fit = (
        fit_whitening(make_vectors_df(spark, shifted, num_partitions), 5)
        for num_partitions in (1, 7)
    )
    assert (whitening.count, whitening.sums) == (9_000, list(map(sum, zip(*shifted))))
    assert (whitening.components == repartitioned_fit.components).all()

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-6:-1
    ]
    result_df = whiten(make_vectors_df(spark, shifted), whitening)
    actual = np.array(
        [
            row.whitened
            for row in sorted(result_df.select("vec_id", "whitened").collect())
        ]
    )
    assert (
        abs(actual * np.sign(actual[0] * expected[0]) - expected).max() < 1e-9
        and identity_error(result_df) < 1e-12
    )
    assert whitening.explained == pytest.approx(eigenvalues[:-6:-1] / eigenvalues.sum())
    assert identity_error(
        result_df.selectExpr("transform(whitened, x -> 2 * x + 7) AS whitened")
    ) == pytest.approx(3)


def test_skips_invalid_vectors_and_handles_equal_or_zero_variance_exactly(spark):
    cube_vertices = [[a, b, c, 7] for a, b, c in product((-1, 1), repeat=3)]
    df = make_vectors_df(
        spark, [*cube_vertices, *cube_vertices, None, [], [1, None, 3, 4], [5] * 3_000]
    )
    whitening = fit_whitening(df)
    assert (whitening.count, whitening.variances) == (16, [1, 1, 1]) and len(
        fit_whitening(df, 2).components
    ) == 2
    result_df = whiten(df, whitening)
    assert [
        row.vec_id for row in sorted(result_df.where("whitened IS NULL").collect())
    ] == [16, 17, 18, 19]
    assert result_df.columns == df.columns and identity_error(result_df) < 1e-14


def test_whitens_ill_conditioned_covariance(spark):
    df = make_vectors_df(
        spark, [[a * 10**9 + b, a * 10**9 - b] for a, b in product((-1, 1), repeat=2)]
    )
    whitening = fit_whitening(df)
    assert (
        whitening.variances == [2e18, 2]
        and identity_error(whiten(df, whitening)) < 1e-6
    )


@pytest.mark.parametrize(
    "rows", [[], [None], [[], []], [[3, 4]] * 2], ids=["none", "null", "empty", "equal"]
)
def test_zero_variance_yields_no_components(spark, rows):
    whitening = fit_whitening(make_vectors_df(spark, rows), 8)
    result_df = whiten(make_vectors_df(spark, rows), whitening)
    assert [row.whitened for row in result_df.collect()] == [row and [] for row in rows]
    assert whitening.variances == [] and identity_error(result_df) == 0


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(make_vectors_df(spark, [[1, 2, 3]]), max_dimensions=2)


def moments_of(rows) -> Moments:
    matrix = np.array([[1, *row] for row in rows], object)
    return Moments(matrix.T @ matrix)


def test_incremental_updates_to_saved_moments_match_full_refit_exactly(spark, tmp_path):
    retained, removed, added = (
        np.random.default_rng(1).integers(-99, 99, (3, 40, 5)) + 2**60
    ).tolist()
    compute_moments(make_vectors_df(spark, [*retained, *removed, None])).save(
        spark, f"{tmp_path}/moments.json"
    )
    empty_moments, added_moments, removed_moments = (
        compute_moments(make_vectors_df(spark, rows)) for rows in ([], added, removed)
    )
    moments = (
        empty_moments
        + Moments.load(spark, f"{tmp_path}/moments.json")
        + added_moments
        - removed_moments
        - empty_moments
    )
    assert moments.products.tolist() == moments_of(retained + added).products.tolist()

    fit_whitening_from_moments(spark, moments, 3).save(
        spark, f"{tmp_path}/whitening.json"
    )
    loaded = Whitening.load(spark, f"{tmp_path}/whitening.json")
    refitted = fit_whitening(make_vectors_df(spark, retained + added), 3)
    assert (
        loaded.apply(np.array(added)).tolist()
        == refitted.apply(np.array(added)).tolist()
    )
    assert (loaded.count, loaded.explained) == (80, refitted.explained)


def test_saves_and_loads_whitening_without_components(spark, tmp_path):
    fit_whitening_from_moments(spark, moments_of([[3, 4]])).save(
        spark, f"{tmp_path}/whitening.json"
    )
    assert Whitening.load(spark, f"{tmp_path}/whitening.json").apply(
        np.array([[1, 2]])
    ).shape == (1, 0)


def test_rejects_incompatible_moments(spark):
    collinear_moments = moments_of([[9, 9], [-9, -9]] * 2)
    with pytest.raises(ValueError, match="2 and 1 dimensions"):
        collinear_moments + moments_of([[1]])
    for unseen_rows in ([[0, 0]] * 5, [[99, 0]], [[1, -1], [-1, 1]]):
        with pytest.raises(ValueError, match="had not been added"):
            fit_whitening_from_moments(
                spark, collinear_moments - moments_of(unseen_rows)
            )

"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

Tasks sum the products of integer components exactly, so the scatter matrix is independent of the partitioning and of
the vectors' distance from the origin. Its characteristic polynomial is then computed modulo many primes, and its
eigenvectors one root at a time; both steps are distributed. Only dimensions-by-dimensions matrices are ever collected.

Because nothing is rounded, saved `Moments` can be updated incrementally as batches are added to or removed from a
corpus, and always give exactly the same whitening as a full recomputation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, col, desc, isnull

from aidloom.llm import spectrum
from aidloom.llm.vectors import complete_vector_mask, as_matrix
from aidloom.operators.grouping import summarise
from aidloom.runtime.files import create_text, read_text
from aidloom.runtime.sizing import ensure_min_parallelism

MAX_DIMENSIONS = 1_024

# A double can sum _MAX_EXACT_ROWS products of _LIMB_BITS-bit values without rounding.
_MAX_EXACT_ROWS = 1 << 12
_LIMB_BITS = 20
# Tasks emit partial sums as digits of this width, so that totals over millions of tasks fit in 63 bits.
_DIGIT_BITS = 40
_INVALID_SUBTRACTION_MESSAGE = (
    "Vectors were subtracted from these moments that had not been added"
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Exact sums of the pairwise component ``products`` of a set of vectors, each with a 1 prepended.

    The first row therefore holds the count and per-dimension sums. Moments of the same dimensionality can be added and
    subtracted.
    """

    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        if not self.products.any() or not other.products.any():
            return self if self.products.any() else other
        if self.products.shape != other.products.shape:
            raise ValueError(
                f"Vectors of {len(self.products) - 1} and {len(other.products) - 1} dimensions don't mix"
            )
        return Moments(self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        return self + Moments(-other.products)

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the moments to a new JSON file."""
        create_text(spark, location, json.dumps(self.products.tolist()))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Moments:
        """Load moments written by `save`."""
        return cls(np.array(json.loads(read_text(spark, location)), object))


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors with the given per-dimension ``sums``.

    Each row of ``components`` is a unit eigenvector of the population covariance, ordered by descending eigenvalue.
    ``variances`` holds those eigenvalues, and ``explained`` their explained variance ratios.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix. The integer part of the mean is subtracted before any rounding occurs."""
        mean_floor = np.array([total // self.count for total in self.sums], np.int64)
        mean_fraction = np.array(
            [total % self.count / self.count for total in self.sums]
        )
        return (vectors - mean_floor - mean_fraction) @ (
            self.components.T / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the transform to a new JSON file so that later jobs can reuse it."""
        create_text(
            spark, location, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Whitening:
        """Load a transform written by `save`. The round trip is lossless."""
        saved = json.loads(read_text(spark, location))
        shape = len(saved["variances"]), len(saved["sums"])
        return cls(**saved | {"components": np.reshape(saved["components"], shape)})


def fit_whitening(
    df: DataFrame, components: int | None = None, max_dimensions: int = MAX_DIMENSIONS
) -> Whitening:
    """Fit the top ``components`` (all by default) on the integer ``vector`` column (see `to_fixed_point`).

    Vectors that are null, contain a null, or differ from the most common length (the shortest, on a tie) are excluded.
    Duplicate rows each count, and other columns are ignored. A zero-variance direction can't be scaled, so the number
    of components is capped at the exact rank, which is zero for empty input, identical rows or empty vectors. Repeated
    eigenvalues get an arbitrary but deterministic orthonormal basis. Exceeding ``max_dimensions`` raises an error,
    because the cost of computing the polynomial grows with the fourth power of the dimensionality.
    """
    return fit_whitening_from_moments(
        df.sparkSession, compute_moments(df, max_dimensions), components
    )


def compute_moments(df: DataFrame, max_dimensions: int = MAX_DIMENSIONS) -> Moments:
    """Compute the sufficient statistics for `fit_whitening`, excluding the same rows it does."""
    vectors_df = df.select(col("vector").cast("array<bigint>"))
    length_counts_df = vectors_df.groupBy(array_size("vector").alias("length")).count()
    most_common = length_counts_df.orderBy(
        isnull("length"), desc("count"), "length"
    ).first()
    dimensions = (most_common and most_common.length) or 0
    if dimensions > max_dimensions:
        raise ValueError(
            f"The vectors have {dimensions} dimensions; raise max_dimensions to allow that"
        )
    return Moments(
        _compute_moment_matrix(ensure_min_parallelism(vectors_df), dimensions)
    )


def fit_whitening_from_moments(
    spark: SparkSession, moments: Moments, components: int | None = None
) -> Whitening:
    """Like `fit_whitening`, from precomputed moments. Raises if a subtraction left a negative count or variance."""
    count = moments.products[0, 0]
    sums = moments.products[0, 1:]
    dimensions = len(moments.products) - 1
    scatter = count * moments.products[1:, 1:] - np.outer(sums, sums)
    if count < 0 or (scatter.diagonal() < 0).any():
        raise ValueError(_INVALID_SUBTRACTION_MESSAGE)
    primes = spectrum.select_primes(scatter)
    polynomial = spectrum.combine_residues(
        primes, _map_in_tasks(spark, spectrum.polynomial_modulo, scatter, primes)
    )
    if any(coefficient * (-1) ** i < 0 for i, coefficient in enumerate(polynomial)):
        raise ValueError(_INVALID_SUBTRACTION_MESSAGE)

    roots = []
    remaining = dimensions if components is None else components
    root_iter = spectrum.find_positive_roots(polynomial)
    while remaining > 0 and (root := next(root_iter, None)):
        roots.append(root._replace(multiplicity=min(remaining, root.multiplicity)))
        remaining -= root.multiplicity
    eigenvectors = np.concatenate(
        [
            np.empty((0, dimensions)),
            *_map_in_tasks(spark, spectrum.eigenvectors, scatter, roots),
        ]
    )
    eigenvalues = [root.value for root in roots for _ in range(root.multiplicity)]
    variances, explained = (
        [float(value / divisor) for value in eigenvalues]
        for divisor in (count**2, scatter.trace())
    )
    return Whitening(count, sums.tolist(), eigenvectors, variances, explained)


def whiten(df: DataFrame, whitening: Whitening) -> DataFrame:
    """Add ``whitened``: the centered ``vector``, projected onto each component and divided by its standard deviation.

    The result is null if the vector is null, contains a null or differs in length from the fitted vectors. Rows are
    transformed independently, and empty input gives empty output. An existing ``whitened`` column is overwritten.
    """
    dimensions = len(whitening.sums)

    def transform(vectors: pa.Array) -> pa.Array:
        is_valid = complete_vector_mask(vectors, dimensions)
        values = whitening.apply(as_matrix(vectors.filter(is_valid), dimensions))
        offsets = pa.array(
            np.concatenate([[0], is_valid.cumsum()]) * values.shape[1], pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn(
        "whitened",
        arrow_udf(transform, "ARRAY<DOUBLE>")(col("vector").cast("array<bigint>")),
    )


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            _prepend_ones_column(as_matrix(batch[0], len(batch[0][0])))
            for batch in batches
            if len(batch)
        )
        totals = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    partial_sums_df = (
        df.select("whitened")
        .dropna()
        .mapInArrow(sum_products, "cell BIGINT, total DOUBLE")
    )
    totals = (
        summarise(partial_sums_df, ["cell"], total="sum(total)")
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if len(totals) <= 1:
        return 0.0
    means = totals.reshape(math.isqrt(len(totals)), -1) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(abs(covariance - np.identity(len(covariance))).max())


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so that the Gram matrix also contains the row count and column sums."""
    return np.hstack([np.ones((len(matrix), 1), matrix.dtype), matrix])


def _compute_moment_matrix(vectors_df: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the exact Gram matrix of the vectors after applying `_prepend_ones_column`."""
    upper_indices = np.triu_indices(dimensions + 1)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(upper_indices[0]), object)
        for batch in batches:
            valid_vectors = batch[0].filter(complete_vector_mask(batch[0], dimensions))
            for start in range(0, len(valid_vectors), _MAX_EXACT_ROWS):
                matrix = _prepend_ones_column(
                    as_matrix(
                        valid_vectors[start : start + _MAX_EXACT_ROWS], dimensions
                    )
                )
                limbs = [
                    (shift, limb.astype(np.float64))
                    for shift, limb in _split_into_limbs(matrix, _LIMB_BITS)
                ]
                for (shift, limb), (other_shift, other) in product(limbs, repeat=2):
                    totals += (limb.T @ other)[upper_indices].astype(np.int64).astype(
                        object
                    ) << shift + other_shift
        for shift, digits in _split_into_limbs(totals, _DIGIT_BITS):
            columns = [
                np.arange(len(digits)),
                np.full(len(digits), shift),
                digits.astype(np.int64),
            ]
            yield pa.record_batch(columns, ["cell", "shift", "digit"])

    partial_sums_df = vectors_df.mapInArrow(
        sum_products, "cell BIGINT, shift BIGINT, digit BIGINT"
    )
    cells, shifts, digits = (
        summarise(partial_sums_df, ["cell", "shift"], digit="sum(digit)")
        .toArrow()
        .columns
    )
    totals = np.zeros(len(upper_indices[0]), object)
    np.add.at(
        totals,
        cells.to_numpy(),
        digits.to_numpy().astype(object) << shifts.to_numpy().astype(object),
    )
    moments = np.zeros((dimensions + 1, dimensions + 1), object)
    moments[upper_indices] = moments.T[upper_indices] = totals
    return moments


def _split_into_limbs(
    values: np.ndarray, bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shift, limb)`` pairs whose shifted sum equals ``values``. Limbs use at most ``bits`` bits and a sign."""
    shift = 0
    while values.max() >> bits > 0 or values.min() >> bits < -1:
        yield shift, values & (1 << bits) - 1
        values, shift = values >> bits, shift + bits
    yield shift, values


def _map_in_tasks(
    spark: SparkSession,
    func: Callable[[np.ndarray, Any], Any],
    matrix: np.ndarray,
    items: Sequence,
) -> list:
    """Run ``func(matrix, item)`` for each item in Spark tasks. Expects at most a few items per dimension."""
    sc = spark.sparkContext
    broadcast_matrix = sc.broadcast(matrix)
    num_tasks = max(1, min(len(items), sc.defaultParallelism))
    results = (
        sc.parallelize(items, num_tasks)
        .map(lambda item: func(broadcast_matrix.value, item))
        .collect()
    )
    broadcast_matrix.unpersist()
    return results

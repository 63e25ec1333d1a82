"""Fixed-point embeddings, whose integer sums and products are exact and therefore independent of evaluation order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = forall(embedding, lambda component: F.abs(component) < float("inf"))
    return when(
        is_finite,
        transform(embedding, lambda component: floor(component.cast("double") * scale)),
    )


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a column of equal-length vectors without nulls to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def is_complete(vector: Column) -> Column:
    """Return whether a vector and all its components are non-null."""
    return coalesce(forall(vector, lambda component: component.isNotNull()), lit(False))


def complete_vector_mask(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a mask of the Arrow vectors that are complete (see `is_complete`) and have length ``dimensions``."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy()
    is_valid = lengths == dimensions
    null_positions = np.flatnonzero(
        vectors.flatten().is_null().to_numpy(zero_copy_only=False)
    )
    is_valid[np.maximum(lengths, 0).cumsum().searchsorted(null_positions, "right")] = (
        False
    )
    return is_valid

"""Embedding vector validation and normalization, plus Arrow/NumPy conversions for use inside tasks."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlake.functions.columns import let


def is_normalizable(vector: Column, dimensions: int) -> Column:
    """Return whether a vector has exactly ``dimensions`` elements, all finite and at least one nonzero."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        (F.size(vector) == dimensions) & is_finite & F.exists(vector, lambda x: x != 0)
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm, returning doubles. The vector must satisfy ``is_normalizable``."""
    norm = F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return let(norm, lambda divisor: F.transform(vector, lambda x: x / divisor))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors with ``to_matrix`` and L2-normalize each nonzero row."""
    matrix = to_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))

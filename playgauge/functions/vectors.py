"""Factor vector operations on Spark array columns and executor-side NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    exists,
    expr,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def dot(left_col: str, right_col: str, size: int) -> Column:
    """Return the dot product of two array columns in double precision, or null if either is null.

    The sum is unrolled because higher-order array functions do not support whole-stage code generation.
    """
    return expr(
        " + ".join(
            f"double({left_col}[{i}]) * double({right_col}[{i}])" for i in range(size)
        )
    )


def length(vector_col: str) -> Column:
    """Return the L2 norm of an array column in double precision."""
    return sqrt(
        aggregate(
            col(vector_col).cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
        )
    )


def normalize_factors(df: DataFrame) -> DataFrame:
    """Scale ``factors`` to unit L2 norm. Rows with zero vectors cannot be normalized and are dropped."""
    return (
        df.where(exists("factors", lambda x: x != 0))
        .withColumn("_length", length("factors"))
        .withColumn(
            "factors",
            zip_with("factors", array_repeat("_length", F.size("factors")), try_divide),
        )
        .drop("_length")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def symmetric_from_upper(upper: np.ndarray) -> np.ndarray:
    """Build symmetric matrices from upper triangles packed in row-major order along the last axis."""
    size = math.isqrt(2 * upper.shape[-1])
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*upper.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = upper
    return matrices

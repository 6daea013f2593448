"""Embedding validation, conversion and sampling helpers for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.batches import unpack_lists

IS_VALID_VECTOR = "coalesce(forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0), false)"


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, zero-padding any shorter than ``dimension``."""
    values, lengths = unpack_lists(vectors)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. Rows must be non-zero."""
    scaled = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bounded_sample(df: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Sample at most ``limit`` of the ``row_count`` rows, selected and ordered by a hash of their ``id``."""
    hashed = df.selectExpr(
        "id", "vector", f"pmod(xxhash64(id, 'sample'), {max(row_count, 1)}) AS draw"
    )
    return hashed.where(f"draw < {limit}").orderBy("draw", "id").limit(limit).toArrow()

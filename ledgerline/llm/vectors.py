"""Vectors as rows of numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable(vector: list | None) -> bool:
    """Whether a vector has a direction: it isn't null or zero, and all its numbers are finite."""
    if not vector or None in vector:
        return False
    numbers = np.array(vector, np.float64)
    return bool(np.isfinite(numbers).all() and numbers.any())


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """Equally long vectors without nulls as rows of numbers of this kind."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)

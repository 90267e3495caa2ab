"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that isn't NULL and holds neither NULL nor non-finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(whole, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_numbers(vectors: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) of every component; beyond ``limit`` sums of squares would not be exact."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() > limit:
        raise ValueError(f"a component times {scale} is beyond {limit}")
    return scaled.astype(np.int64)

"""Vectors of tables as numpy matrices, shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_vector(vector: str) -> Column:
    """True where the array column ``vector`` has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dimension(df: DataFrame, vector: str) -> int:
    """The length that all vectors share, 0 for an empty table; different lengths raise a ValueError."""
    least, most = df.select(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"vectors of {least} and of {most} entries in one table")
    return most or 0


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """One row per vector of an Arrow list column of equally long vectors without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def list_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))

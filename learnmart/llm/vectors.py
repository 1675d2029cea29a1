"""Array columns of numbers as checked vectors and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sound(vector: str) -> Column:
    """True for vectors with components, none of them null or non-finite."""
    x = F.col(vector).cast("array<double>")
    return F.coalesce((F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def whole(vector: str, scale: int, shift: int = 0) -> Column:
    """Each component as ``floor(scale * component) + shift``, computed in doubles."""
    return F.transform(F.col(vector).cast("array<double>"), lambda v: F.floor(v * scale) + F.lit(shift).cast("bigint"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long, one row of the matrix each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    at = np.arange(len(values) + 1, dtype=np.int32) * (values.shape[1] if values.ndim == 2 else 0)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.ascontiguousarray(values).reshape(-1)))

"""Vectors of whole numbers, so that sums over them don't depend on their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Components of this size and more have no place in an embedding; sums of their products wouldn't fit 64 bits.
TOO_LARGE = float(1 << 16)


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """``id, x`` with ``x = floor(scale * component) + shift`` for each component, worked out as doubles.

    Rows without a key or a vector are left out, and so are vectors that hold a null, a NaN, an
    infinity or a component of 65,536 or more. Other columns are dropped, whatever their names.
    """
    plain = rows.select(rows[key].cast("bigint").alias("id"), rows[vector].cast("array<double>").alias("v"))
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < TOO_LARGE))  # NaN exceeds every number
    return plain.filter(F.col("id").isNotNull() & F.col("v").isNotNull() & usable).select(
        "id", F.transform("v", lambda c: F.floor(c * scale).cast("bigint") + shift).alias("x")
    )


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors of one column as rows of ``width``; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out

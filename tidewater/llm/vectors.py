"""Helpers shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """True when the array is there and every entry is a finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def longest(df: DataFrame, vector_column: str) -> int:
    """The largest number of entries among the vectors, 0 without any."""
    return df.agg(F.coalesce(F.max(F.size(vector_column)), F.lit(0))).first()[0]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrow lists of numbers as rows of doubles; entries missing at the end are zero."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows

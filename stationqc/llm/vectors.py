"""Utilities for DataFrames of integer vectors, with a ``vec_id`` column and a ``vector`` array column."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    forall,
    size,
    struct,
    transform,
    when,
)

from stationqc.sources.scratch import materialize_with_metrics


class StoredVectors(NamedTuple):
    """Materialized vectors with one row per id, plus the row count and maximum number of dimensions."""

    rows: DataFrame
    count: int
    dimensions: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` elementwise. Return null if the vector is null or has a null or non-finite element."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def store_vectors(vectors: DataFrame, *int_columns: str) -> StoredVectors:
    """Drop rows with nulls in ``vec_id``, ``vector`` or ``int_columns``, deduplicate by id and materialize.

    The row with the smallest ``(vector, *int_columns)`` is kept for each id. Raises ``OverflowError`` if a
    vector's squared norm overflows a signed 64-bit integer, because its inner products might not be exact.
    """
    long_columns = (col(name).cast("long") for name in ("vec_id", *int_columns))
    typed = vectors.select(*long_columns, col("vector").cast("array<long>"))
    non_null = typed.dropna(subset=["vec_id", *int_columns]).filter(
        "forall(vector, x -> x IS NOT NULL)"
    )
    deduplicated = non_null.groupBy("vec_id").agg(
        F.min(struct("vector", *int_columns)).alias("least")
    )
    norm_overflows = expr(
        "aggregate(least.vector, 0D, (total, x) -> total + pow(x, 2)) >= pow(2, 63)"
    )
    flagged = deduplicated.select("vec_id", "least.*", norm_overflows.alias("too_long"))
    metrics = F.max(size("vector")), F.max("too_long")
    materialized, count, dimensions, has_overflow = materialize_with_metrics(
        flagged, "vectors", *metrics
    )
    if has_overflow:
        raise OverflowError(
            "A vector is so long that its inner products may not fit into 64 bits"
        )
    return StoredVectors(materialized.drop("too_long"), count, dimensions or 0)


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded to ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix

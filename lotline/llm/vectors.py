"""Quantize embeddings to integer vectors, so that sums and products are exact and order-independent."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances and inner products fit in a long as long as squared norms stay below this limit.
_MAX_SQUARED_LENGTH = 2.0**60


def quantize(
    embeddings: DataFrame,
    scale: float,
    *passthrough_cols: Column,
    dimensions: int | None = None,
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    Rows are dropped if the embedding is null, has a null or non-finite component, or does not match
    ``dimensions`` (when given). An embedding large enough for squared distances to overflow a long
    raises an error; use a smaller scale to avoid this.
    """
    df = embeddings.select(
        *passthrough_cols, F.col("embedding").cast("array<double>").alias("vector")
    )
    df = df.filter(
        F.col("vector").isNotNull()
        if dimensions is None
        else F.array_size("vector") == dimensions
    )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            sizes = pc.list_value_length(batch["vector"]).to_numpy()
            row_indices = np.repeat(np.arange(len(sizes)), sizes)
            is_valid = (
                np.bincount(row_indices[~np.isfinite(values)], minlength=len(sizes))
                == 0
            )
            values = np.floor(scale * values[is_valid[row_indices]])
            sizes = sizes[is_valid]
            if np.any(
                np.bincount(row_indices[is_valid[row_indices]], values**2)
                >= _MAX_SQUARED_LENGTH
            ):
                raise ValueError(
                    f"an embedding is too large for exact arithmetic at scale {scale}"
                )
            vectors = pa.ListArray.from_arrays(
                np.append(0, sizes.cumsum()), values.astype(np.int32)
            )
            yield batch.drop_columns("vector").filter(is_valid).append_column(
                "vector", vectors
            )

    return df.mapInArrow(
        quantize_batches,
        df.withColumn("vector", F.col("vector").cast("array<int>")).schema.toNullable(),
    )


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors into an int64 matrix, truncated or zero-padded to ``width`` (default: the longest vector)."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    max_size = int(sizes.max(initial=width or 0))
    if len(values) == len(sizes) * max_size:
        return values.reshape(len(sizes), max_size)[:, :width].astype(np.int64)
    matrix = np.zeros((len(sizes), max_size), np.int64)
    matrix[np.arange(max_size) < sizes[:, None]] = values
    return matrix[:, :width]

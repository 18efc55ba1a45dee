"""Helpers for working with embeddings as Spark columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.llm.arrays import lengths_to_row_indices, concat_ranges


def nullify_invalid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which is null unless the embedding is non-zero with all components finite."""
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"if({is_valid}, embedding, NULL) AS vector"
    )


def sample_rows(df: DataFrame, size: int, seed: int) -> pa.Table:
    """Collect a deterministic, hash-based sample of at most ``size`` rows."""
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns)).limit(size).toArrow()


def to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int | None = None
) -> np.ndarray:
    """Stack vectors into a float64 matrix, truncated or zero-padded to ``n_dims`` (default: the maximum length).

    Each row is scaled by a power of two, which keeps its squares in range and preserves cosine similarity exactly.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = lengths.max(initial=1)
    matrix = np.zeros((len(lengths), max(max_length, n_dims or 0)))
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])[
        :, : n_dims or max_length
    ]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

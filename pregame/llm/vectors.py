"""Shared utilities for embedding search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Check that every component of a vector is finite. Return null for a null vector."""
    return F.forall(
        vector_col, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert null-free lists to matrix rows, zero-padded or truncated to `width` (default: the longest list)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def sample_vectors(
    df: DataFrame, vector_col: str, n_rows: int, max_rows: int
) -> np.ndarray:
    """Deterministically sample up to `max_rows` of the `n_rows` vectors in `vector_col` by hashing `vec_id`."""
    sample_hash = F.xxhash64(F.lit("sample"), "vec_id")
    sampled_df = df.filter(
        F.pmod(sample_hash, F.lit(max(1, n_rows // (2 * max_rows)))) == 0
    )
    return as_matrix(
        sampled_df.orderBy(sample_hash)
        .limit(max_rows)
        .select(vector_col)
        .toArrow()[vector_col]
    ).astype(float)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between `points` and `centres`."""
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + np.square(centres).sum(axis=1)
    )


def fit_kmeans_centres(
    points: np.ndarray, n_centres: int, seed: int = 42, n_iterations: int = 8
) -> np.ndarray:
    """Fit up to `n_centres` centres of non-empty clusters, seeded by k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    centre_indices = [0]
    squared_norms = np.square(points).sum(axis=1)
    min_sq_distances = np.full(len(points), np.inf)
    while len(centre_indices) < n_centres:
        min_sq_distances = np.clip(
            squared_norms
            - 2 * (points @ points[centre_indices[-1]])
            + squared_norms[centre_indices[-1]],
            0,
            min_sq_distances,
        )
        if not min_sq_distances.any():
            break
        centre_indices.append(
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        )
    centres = points[centre_indices]
    for _ in range(n_iterations):
        chunks = np.array_split(points, len(points) // 2048 + 1)
        assignments = np.concatenate(
            [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        np.add.at(sums, assignments, points)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres

"""Partition training rows for boosting so that each block has few row groups and few distinct bin combinations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.models.examples import ROW_HASH, TrainingView
from pregame.models.trees import to_bins
from pregame.session import task_rows

_BINS_COLUMN = "_bins"
# To avoid skew, a key's rows are spread across all partitions if they would fill more than this fraction of one.
_MAX_TASK_SHARE = 0.05
_SAMPLED_ROWS_PER_TASK = 2_000


def _bin_sort_key(edges: dict[str, set[float]]) -> Column:
    """Build a sort key from a row's bins, lowest-cardinality features first, so adjacent rows share most bins."""
    features = sorted(edges, key=lambda name: len(edges[name]))
    sorted_edges = [sorted(edges[name]) for name in features]

    @F.arrow_udf("binary")
    def bins_as_bytes(*columns: pa.Array) -> pa.Array:
        bins = to_bins(
            [column.to_numpy(zero_copy_only=False) for column in columns], sorted_edges
        )
        buffers = [None, pa.py_buffer(bins.T.tobytes())]
        return pa.Array.from_buffers(pa.binary(len(bins)), bins.shape[1], buffers).cast(
            pa.binary()
        )

    return bins_as_bytes(*map(quoted, features))


def alike_together(
    setups: list[tuple[TrainingView, list, np.ndarray]],
    n_rows: int,
    rows: DataFrame,
    n_tasks: int,
) -> DataFrame:
    """Repartition about `n_rows` rows evenly, co-locating rows that are equivalent for every model.

    Each partition is sorted by bins; row order does not affect results. Input that fits in one task is only
    repartitioned round-robin. `setups` holds each model's training view, bin edges and base margin coefficients.
    """
    if n_rows <= task_rows(rows.sparkSession):
        return rows.repartition(n_tasks)
    edges, linear_features = defaultdict(set), set()
    for view, model_edges, base_weights in setups:
        for feature, feature_edges, coefficients in zip(
            view.features, model_edges, base_weights.T
        ):
            edges[feature].update(feature_edges)
            if coefficients.any():
                linear_features.add(feature)
    bins = _bin_sort_key(edges)
    group_hash = F.xxhash64(_BINS_COLUMN, *map(quoted, sorted(linear_features)))

    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK * n_tasks / n_rows)
    counts_df = (
        rows.sample(fraction, 0)
        .withColumn(_BINS_COLUMN, bins)
        .groupBy(group_hash)
        .count()
    )
    hot_keys = [
        key
        for key, _ in counts_df.filter(
            F.col("count") > _MAX_TASK_SHARE * fraction * n_rows / n_tasks
        ).collect()
    ]
    key = F.when(group_hash.isin(hot_keys), F.col(ROW_HASH)).otherwise(group_hash)
    return (
        rows.withColumn(_BINS_COLUMN, bins)
        .repartition(n_tasks, key)
        .sortWithinPartitions(_BINS_COLUMN)
        .drop(_BINS_COLUMN)
    )

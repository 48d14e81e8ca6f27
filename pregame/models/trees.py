"""Fitted gradient-boosted trees and tree traversal.

Features are first discretized into quantile bin indices. Trees are complete and stored in level
order, so node `i` has children `2i + 1` and `2i + 2`. A row goes right when its bin exceeds the node's
split threshold (`cut`). Ensemble arrays are indexed by boosting round, then class, then node or leaf.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.models.base import Model
from pregame.models.examples import log_softmax

# Sentinel threshold for a node with no useful split: no bin exceeds it, so every row goes left.
NO_SPLIT = 255


def to_bins(x: Sequence[np.ndarray], edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin index per feature and row: the number of the feature's `edges` below the value."""
    return np.stack(
        [np.searchsorted(bounds, values) for values, bounds in zip(x, edges)]
    ).astype(np.uint8)


def level_nodes(level: int) -> slice:
    """Return the slice of node indices at the given tree depth."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def traverse_trees(
    bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's node position within the level at `depth`, for every tree of one boosting round."""
    position = np.zeros((len(feature), bins.shape[1]), np.uint8)
    for level in range(depth):
        nodes = level_nodes(level)
        node_mask = position[:, None] == np.arange(2**level, dtype=np.uint8)[:, None]
        position = 2 * position + (
            node_mask & (bins[feature[:, nodes]] > cut[:, nodes, None])
        ).any(axis=1)
    return position


def get_reachable_bins(
    feature: np.ndarray, cut: np.ndarray, depth: int, n_features: int, n_bins: int
) -> np.ndarray:
    """Return a mask of the bins that can reach each node at `depth`, indexed by tree, position, feature and bin."""
    reachable = np.ones((len(feature), 1, n_features, n_bins), bool)
    tree = np.arange(len(feature))[:, None]
    for level in range(depth):
        nodes = level_nodes(level)
        left = 2 * np.arange(2**level)
        reachable = reachable.repeat(2, axis=1)
        goes_right = np.arange(n_bins) > cut[:, nodes, None]
        reachable[tree, left, feature[:, nodes]] &= ~goes_right
        reachable[tree, left + 1, feature[:, nodes]] &= goes_right
    return reachable


def add_rounds(
    margins: np.ndarray,
    bins: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
    value: np.ndarray,
) -> np.ndarray:
    """Return `margins` (one row per class) plus the leaf values of the given completed boosting rounds."""
    margins = margins.copy()
    depth = feature.shape[-1].bit_length()
    for features, cuts, values in zip(feature, cut, value):
        for margin, leaf_values, leaf_indices in zip(
            margins, values, traverse_trees(bins, features, cuts, depth)
        ):
            margin += leaf_values.take(leaf_indices)
    return margins


def compute_base_margins(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute the linear margins before boosting. Each `coefficients` row has feature weights, then an intercept."""
    return coefficients[:, :-1] @ x + coefficients[:, -1:]


@dataclass(eq=False)
class BoostedModel(Model):
    """Softmax over summed tree outputs, with one tree per label and round. `gain` is each split's training gain."""

    edges: list[list[float]]
    start: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    is_costly: ClassVar[bool] = True

    def __post_init__(self) -> None:
        self.start, self.gain, self.value = (
            np.asarray(a, float) for a in (self.start, self.gain, self.value)
        )
        self.feature, self.cut = np.asarray(self.feature, np.int32), np.asarray(
            self.cut, np.uint8
        )

    def first_rounds(self, rounds: int) -> Self:
        """Return the model truncated to `rounds` boosting rounds, as if training had stopped there."""
        truncated = {
            name: getattr(self, name)[:rounds]
            for name in ("feature", "cut", "gain", "value")
        }
        return dataclasses.replace(self, **truncated)

    def with_probabilities(self, df: DataFrame, column: str) -> DataFrame:
        edges = self.edges
        coefficients = self.start
        ensemble = (self.feature, self.cut, self.value)

        @F.arrow_udf("array<double>")
        def boosted_probabilities(*features: pa.Array) -> pa.Array:
            x = np.stack(
                [values.to_numpy(zero_copy_only=False) for values in features]
            ).astype(float)
            proba = np.exp(
                log_softmax(
                    add_rounds(
                        compute_base_margins(coefficients, x),
                        to_bins(x, edges),
                        *ensemble,
                    )
                )
            )
            return pa.ListArray.from_arrays(
                np.arange(0, proba.size + 1, len(proba)), proba.T.ravel()
            )

        return df.withColumn(column, boosted_probabilities(*map(quoted, self.features)))

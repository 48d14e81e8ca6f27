"""Feature bundling: store several binned features as one dictionary-encoded combination ID per row.

Correlated features have few distinct bin combinations. Aggregating rows by combination, then combinations by bin,
builds every feature's histogram with a fraction of the additions. Likewise, assigning rows to tree nodes takes
one lookup per bundle instead of one comparison per split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np

# Features are added to a bundle as long as it averages at least this many rows per combination.
_ROWS_PER_COMBINATION = 48
# Process rows in slices of this size so that intermediate results stay in the CPU cache.
_SLICE_ROWS = 65_536
# The trees of all three labels share a 64-bit mask.
_NODES_PER_MASK = 16


def bundle_features(bins: np.ndarray) -> list[SimpleNamespace]:
    """Group features into bundles, greedily picking the feature that adds the fewest combinations.

    `bins` has one row per feature. Each bundle holds its `features`, their `bins` indexed by (feature, combination),
    and each row's `combination` ID.
    """
    n_features, n_rows = bins.shape
    max_combinations = min(n_rows // _ROWS_PER_COMBINATION, 2**16)
    n_bins = int(bins.max(initial=0)) + 1
    bundles, remaining = [], list(range(n_features))
    while remaining:
        features = []
        bin_table = np.zeros((0, 1), np.uint8)
        combination = np.zeros(n_rows, np.intp)
        while remaining:
            offsets = combination * n_bins
            cardinality, feature = min(
                (np.count_nonzero(np.bincount(offsets + bins[i])), i) for i in remaining
            )
            if features and cardinality > max_combinations:
                break
            keys = offsets + bins[feature]
            observed = np.bincount(keys) > 0
            prev_ids, new_bins = np.divmod(np.flatnonzero(observed), n_bins)
            bin_table = np.vstack([bin_table[:, prev_ids], new_bins])
            combination = (observed.cumsum() - 1).take(keys)
            features.append(feature)
            remaining.remove(feature)
        combination = combination.astype(np.min_scalar_type(bin_table.shape[1]))
        bundles.append(
            SimpleNamespace(
                features=features,
                bins=bin_table.astype(np.uint8),
                combination=combination,
            )
        )
    return bundles


def unbundle_features(
    bundles: list[SimpleNamespace], features: np.ndarray
) -> np.ndarray:
    """Decode bundles into bins indexed by (feature, row). Features not in `features` are left uninitialized."""
    bins = np.empty(
        (sum(len(bundle.features) for bundle in bundles), len(bundles[0].combination)),
        np.uint8,
    )
    for bundle in bundles:
        if selected := [
            (i, lookup)
            for i, lookup in zip(bundle.features, bundle.bins)
            if i in features
        ]:
            combination = bundle.combination.astype(np.intp)
            for feature, lookup in selected:
                bins[feature] = lookup.take(combination)
    return bins


def take_rows(
    bundles: list[SimpleNamespace], indices: np.ndarray
) -> list[SimpleNamespace]:
    """Return the bundles restricted to the rows at `indices`."""
    return [
        SimpleNamespace(
            **vars(bundle) | {"combination": bundle.combination.take(indices)}
        )
        for bundle in bundles
    ]


def iter_slices(
    bundles: list[SimpleNamespace],
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield consecutive row slices with their combination IDs in every bundle."""
    for start in range(0, len(bundles[0].combination), _SLICE_ROWS):
        row_slice = slice(start, start + _SLICE_ROWS)
        yield row_slice, [
            bundle.combination[row_slice].astype(np.intp) for bundle in bundles
        ]


class NodeFinder:
    """Bitmask lookup of the node a row reaches, within a subset of each tree's nodes. Unmatched rows get 0.

    `allowed` is indexed by (tree, node, feature, bin) and `values` by (tree, node). A combination's mask has a bit set
    for every node that its bins allow, so ANDing the masks of a row's combinations leaves only its node's bit.
    """

    def __init__(
        self, bundles: list[SimpleNamespace], allowed: np.ndarray, values: np.ndarray
    ) -> None:
        self._n_nodes = values.shape[1]
        bits = (1 << np.arange(values.size)).astype(
            np.min_scalar_type(-(2**values.size))
        )
        bin_masks = (allowed * bits.reshape(*values.shape, 1, 1)).sum(
            axis=(0, 1), dtype=bits.dtype
        )
        self._masks = [
            reduce(np.bitwise_and, map(np.take, bin_masks[b.features], b.bins))
            for b in bundles
        ]
        self.value_of_bit = np.zeros(
            (len(values), 2 ** (self._n_nodes - 1) + 1), values.dtype
        )
        self.value_of_bit[:, bits[: self._n_nodes]] = values

    def bits(self, combinations: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each row's node bit, one tree at a time."""
        matched = reduce(
            np.bitwise_and,
            (
                masks.take(ids, mode="wrap")
                for masks, ids in zip(self._masks, combinations)
            ),
        )
        for tree in range(len(self.value_of_bit)):
            yield (matched >> tree * self._n_nodes) & (2**self._n_nodes - 1)


def build_node_finders(
    bundles: list[SimpleNamespace], allowed: np.ndarray, values: np.ndarray
) -> list[NodeFinder]:
    """Build one finder for each chunk of up to `_NODES_PER_MASK` nodes."""
    chunks = (
        slice(start, start + _NODES_PER_MASK)
        for start in range(0, values.shape[1], _NODES_PER_MASK)
    )
    return [
        NodeFinder(bundles, allowed[:, chunk], values[:, chunk]) for chunk in chunks
    ]

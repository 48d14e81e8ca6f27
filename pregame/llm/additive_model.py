"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Its log odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables are
learned by cyclic boosting of shallow trees, one term at a time, on a sample that fits in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters: `rounds` passes over all features, then `pair_rounds` over the top `n_pairs` pairs."""

    rounds: int = 100
    pair_rounds: int = 25
    n_pairs: int = 6
    rate: float = 0.1
    bins: int = 64
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup `table` of log odds with one axis per feature in `features` and bin edges in `cuts`."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of `matrix`."""
        bins = [
            edges.searchsorted(matrix[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        logits = np.full(len(matrix), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(matrix))
        return _logistic(logits)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges: half are quantiles, and half are evenly spaced to cover gaps and sparse tails."""
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _empty_term(features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _fit_shallow_tree(
    residual: np.ndarray, weight: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree of up to `depth` levels to residual and weight histograms and return each cell's Newton step."""

    def gain(residual_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (weight_sum + _LEAF_PENALTY)

    total_residual = residual.sum()
    total_weight = weight.sum()
    best_gain = gain(total_residual, total_weight)
    best_split = None
    for axis in range(residual.ndim if depth else 0):
        other_axes = tuple(other for other in range(residual.ndim) if other != axis)
        left_residual = residual.sum(other_axes).cumsum()[:-1]
        left_weight = weight.sum(other_axes).cumsum()[:-1]
        gains = gain(left_residual, left_weight) + gain(
            total_residual - left_residual, total_weight - left_weight
        )
        if len(gains) and gains.max() > best_gain:
            # Empty bins produce equal gains, so split in the middle of the gap for the widest margin.
            ties = np.flatnonzero(gains == gains.max())
            best_gain = gains.max()
            best_split = ([ties[len(ties) // 2] + 1], axis)
    if best_split is None:
        return np.full(residual.shape, total_residual / (total_weight + _LEAF_PENALTY))
    children = zip(np.split(residual, *best_split), np.split(weight, *best_split))
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], best_split[1]
    )


def fit_additive_model(
    matrix: np.ndarray, targets: np.ndarray, params: Boosting = Boosting()
) -> AdditiveModel:
    """Fit the model to a feature matrix and `targets` in [0, 1]. With no training rows, it always predicts 0.5."""
    intercept = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    if not len(targets):
        return AdditiveModel(intercept, [])
    logits = np.full(len(targets), intercept)

    def compute_gradient_stats() -> tuple[np.ndarray, np.ndarray]:
        probabilities = _logistic(logits)
        return targets - probabilities, probabilities * (1 - probabilities)

    def build_histograms(
        term: Term, cells: np.ndarray, stats: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        return [
            np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
            for stat in stats
        ]

    def boost(terms: Sequence[Term], rounds: int) -> None:
        for term, cells in [(term, term.cells(matrix)) for term in terms] * rounds:
            step = params.rate * _fit_shallow_tree(
                *build_histograms(term, cells, compute_gradient_stats())
            )
            term.table[...] += step
            logits[...] += step.take(cells)

    features = range(matrix.shape[1])
    bin_edges = [_compute_bin_edges(column, params.bins) for column in matrix.T]
    main_effects = [_empty_term((feature,), bin_edges) for feature in features]
    boost(main_effects, params.rounds)

    gradient_stats = compute_gradient_stats()

    def score_pair(term: Term) -> float:
        residual, weight = build_histograms(term, term.cells(matrix), gradient_stats)
        return (residual * _fit_shallow_tree(residual, weight)).sum()

    bin_edges = [_compute_bin_edges(column, params.pair_bins) for column in matrix.T]
    pairs = sorted(
        (_empty_term(pair, bin_edges) for pair in combinations(features, 2)),
        key=score_pair,
        reverse=True,
    )
    boost(pairs[: params.n_pairs], params.pair_rounds)
    return AdditiveModel(intercept, main_effects + pairs[: params.n_pairs])

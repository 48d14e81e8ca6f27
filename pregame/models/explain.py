"""Model interpretation: odds ratios and feature importance."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pregame.models.base import FitJob
from pregame.models.blocks import Blocks
from pregame.models.boosting import BoostedTrees, boost
from pregame.models.examples import TrainingView, log_softmax, select_shared_columns
from pregame.models.logistic import LinearModel, Logistic
from pregame.models.training_set import TrainingSet, describe_training
from pregame.models.trees import (
    NO_SPLIT,
    BoostedModel,
    add_rounds,
    traverse_trees,
    level_nodes,
    compute_base_margins,
    to_bins,
)
from pregame.operators.matrix import feature_columns
from pregame.operators.splits import Split
from pregame.sources.tables import create_local_df

# Every tree is traversed for a whole block, so a block should fit in the CPU cache.
_BLOCK_ROWS = 10_000


def get_odds_ratios(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the scaling parameters and odds ratio per standard deviation for each label and feature."""
    rows = [
        (label, feature, mean, scale, math.exp(weight))
        for label, weights in zip(model.labels, model.weights, strict=True)
        for feature, mean, scale, weight in zip(
            model.features, model.mean, model.scale, weights
        )
    ]
    return create_local_df(
        spark,
        rows,
        "label string, feature string, feature_mean double, feature_scale double, odds_factor double",
    )


def boost_from_linear(
    df: DataFrame, split: Split, booster: BoostedTrees
) -> tuple[LinearModel, BoostedModel]:
    """Fit a logistic model, then boost from its margins so that the trees learn only the residual signal."""
    features = feature_columns(df)
    (training,) = describe_training(df, [split.is_train], features)
    (linear_model,) = Logistic.fit_all(df, [FitJob(Logistic(), features, training)])
    weights = np.array(linear_model.weights)
    coefficients = weights[:, :-1] / linear_model.scale
    base_weights = np.column_stack(
        [coefficients, weights[:, -1] - coefficients @ linear_model.mean]
    )
    return (
        linear_model,
        boost(df, [FitJob(booster, features, training)], [base_weights])[0],
    )


def _get_leaf_residuals(
    examples: TrainingView, edges: list, start: np.ndarray, forest: tuple, columns: dict
) -> list:
    """Return row counts and residual sums per tree and leaf.

    Residuals are averaged over the path from the base margins to the final margins by Gauss-Legendre quadrature.
    """
    x, label_codes = examples.take(columns)
    bins = to_bins(x, edges)
    base = compute_base_margins(start, x)
    final = add_rounds(base, bins, *forest)
    points, weights = np.polynomial.legendre.leggauss(5)
    p = sum(
        w / 2 * np.exp(log_softmax(base + (t + 1) / 2 * (final - base)))
        for t, w in zip(points, weights)
    )
    residual = (label_codes == np.arange(len(p))[:, None]) - p
    feature, threshold, leaf_values = forest
    counts = np.zeros_like(leaf_values)
    residual_sums = np.zeros_like(leaf_values)
    for i in range(len(leaf_values)):
        for label, leaf in enumerate(
            traverse_trees(
                bins, feature[i], threshold[i], feature.shape[-1].bit_length()
            )
        ):
            counts[i, label] = np.bincount(leaf, None, leaf_values.shape[-1])
            residual_sums[i, label] = np.bincount(
                leaf, residual[label], leaf_values.shape[-1]
            )
    return [counts, residual_sums]


def _lift_by_node(
    leaf_values: np.ndarray, counts: np.ndarray, residual_sums: np.ndarray
) -> np.ndarray:
    """Compute the reduction in mean log loss that each split achieves by giving its children different values."""

    def roll_up(values: np.ndarray, level: int) -> np.ndarray:
        return values.reshape(*values.shape[:2], 2**level, -1).sum(axis=-1)

    def lift_at(level: int) -> np.ndarray:
        mean_value = roll_up(leaf_values * counts, level) / np.maximum(
            roll_up(counts, level), 1
        )
        return mean_value * roll_up(residual_sums, level)

    depth = leaf_values.shape[-1].bit_length() - 1
    lift = np.zeros((*leaf_values.shape[:2], 2**depth - 1))
    for level in range(depth):
        # Attribute the tree's mean value to its root, so that the lifts sum to the total.
        lift[..., level_nodes(level)] = roll_up(lift_at(level + 1), level) - (
            lift_at(level) if level else 0
        )
    return lift / counts[0, 0].sum()


def _get_split_features(
    model: BoostedModel, round_index: int, label: int, node: int
) -> tuple[str, str | None]:
    """Return a split's feature, paired with that of the nearest ancestor that splits on a different one, if any."""
    feature = model.feature[round_index, label]
    threshold = model.cut[round_index, label]
    split_feature = feature[node]
    while node:
        node = (node - 1) // 2
        if threshold[node] != NO_SPLIT and feature[node] != split_feature:
            return (
                model.features[min(split_feature, feature[node])],
                model.features[max(split_feature, feature[node])],
            )
    return model.features[split_feature], None


def tree_importance(df: DataFrame, split: Split, model: BoostedModel) -> DataFrame:
    """Compute each feature's importance in the trees of `model`, alone or in interaction with `with_feature`.

    `gain_share` is the term's share of the training gain. `holdout_lift` is its reduction in log loss
    on the split's test rows, and is negative where the trees overfit. The lifts sum to the difference
    in log loss between the base margins and the full model.
    """
    holdout = TrainingSet(split.is_test, dict.fromkeys(model.labels, 0), {}, {})
    holdout_df, (view,) = select_shared_columns(
        df, [FitJob(BoostedTrees(), model.features, holdout)]
    )
    forest = (model.feature, model.cut, model.value)
    # Rebalance the rows: a held-out event is concentrated in a few files, whose tasks would do all the work.
    with Blocks(holdout_df, holdout_df.count(), dict, _BLOCK_ROWS) as blocks:
        leaf_stats = blocks.sum(
            partial(_get_leaf_residuals, view, model.edges, model.start, forest)
        )
    lift = _lift_by_node(model.value, *leaf_stats)
    total_gain = model.gain.sum()

    term_stats = defaultdict(lambda: np.zeros(3))
    for node in zip(*np.nonzero(model.cut != NO_SPLIT)):
        term_stats[_get_split_features(model, *node)] += (
            1,
            model.gain[node] / total_gain,
            lift[node],
        )
    ranked_terms = sorted(term_stats, key=lambda term: -term_stats[term][2])
    return create_local_df(
        df.sparkSession,
        [
            (*term, int(term_stats[term][0]), *term_stats[term][1:], rank)
            for rank, term in enumerate(ranked_terms, 1)
        ],
        "feature string, with_feature string, n_splits bigint, gain_share double, holdout_lift double, place bigint",
    )

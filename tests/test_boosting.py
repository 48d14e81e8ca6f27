"""Tests for boosted trees: agreement with a brute-force reference and holdout performance."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from pregame.models import blocks, boosting, explain
from pregame.models.boosting import BoostedTrees
from pregame.models.specs import ModelSpec
from pregame.models.trees import NO_SPLIT
from pregame.operators.splits import temporal_split
from pregame.plans import studies
from pregame.plans.experiments import fit_model, fit_runs, run_experiment
from tests.brute_force import log_loss, get_probabilities

FEATURES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    """XOR-style data no linear model can fit: White mostly wins if `a` and `b` are on the same side of a threshold."""
    random_exprs = [
        f"double(pmod(xxhash64({seed}, id), 20)) AS {name}"
        for seed, name in enumerate([*FEATURES, "luck"])
    ]
    label_expr = "CASE WHEN luck < 2 THEN 'draw' WHEN ((a < 7) = (b < 7)) = (luck > 3) THEN 'win' ELSE 'loss' END"
    df = spark.range(0, 1500, 1, 2).selectExpr(
        "id AS row_id", "string(id DIV 500) AS event", *random_exprs
    )
    return df.withColumn("label", F.expr(label_expr)).drop("luck")


def holdout_log_loss(model, df, split):
    predictions = model.predict(df.where(split.is_test)).toPandas()
    return log_loss(predictions.label, get_probabilities(predictions))


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def best_split_gain(x, gradient, hessian, params):
    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2)

    left_masks = (
        values <= threshold for values in x.T for threshold in np.unique(values)
    )
    return max(
        [0.0]
        + [
            score_node(left) + score_node(~left) - score_node(left | ~left)
            for left in left_masks
            if min(hessian[left].sum(), hessian[~left].sum()) >= params.min_child_weight
        ]
    )


def test_splits_and_leaf_values_match_brute_force(rows, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(blocks, "_UPDATES_PER_CHECKPOINT", 2)
    params = BoostedTrees(
        7, 3, 0.3, row_sample=1, column_sample=1, l2=2, min_child_weight=60
    )
    model = fit_model(rows, ModelSpec("m", params, FEATURES))
    pdf = rows.toPandas()
    x = pdf[FEATURES].to_numpy()
    y_onehot = pdf.label.to_numpy()[:, None] == np.array(model.labels)
    margins = [np.tile(np.log(y_onehot.mean(axis=0)), (len(x), 1))]
    for round_idx in range(params.rounds):
        margins.append(margins[-1].copy())
        for label in range(3):
            rows_by_node = [np.arange(len(x))]
            for node, (feature, cut) in enumerate(
                zip(model.feature[round_idx, label], model.cut[round_idx, label])
            ):
                p = softmax(margins[round_idx])[:, label]
                node_rows = rows_by_node[node]
                gradient = p - y_onehot[:, label]
                hessian = 2 * p * (1 - p)
                gain = best_split_gain(
                    x[node_rows], gradient[node_rows], hessian[node_rows], params
                )
                assert model.gain[round_idx, label, node] == pytest.approx(
                    gain, abs=2e-3
                )
                right_mask = x[node_rows, feature] > (
                    np.inf if cut == NO_SPLIT else model.edges[feature][cut]
                )
                rows_by_node += [node_rows[~right_mask], node_rows[right_mask]]
            for node_rows in rows_by_node[-(2**params.depth) :]:
                newton_step = gradient[node_rows].sum() / (
                    hessian[node_rows].sum() + params.l2
                )
                margins[-1][node_rows, label] -= params.learning_rate * newton_step
    assert 0 < (model.cut == NO_SPLIT).mean() < 0.5
    probabilities = model.predict(rows).toPandas()[
        [f"proba_{label}" for label in model.labels]
    ]
    assert_allclose(probabilities, softmax(margins[-1]), atol=1e-5)


def test_trees_depend_on_seed_but_not_on_partitioning_or_test_rows(rows):
    split = temporal_split(rows)
    specs = [
        ModelSpec(str(seed), BoostedTrees(rounds=6, seed=seed), FEATURES)
        for seed in (1, 2)
    ]
    first_model, second_model = (run.model for run in fit_runs(rows, specs, [split]))
    modified_df = rows.withColumn(
        "a", F.when(split.is_train, F.col("a")).otherwise(99)
    ).repartition(5)
    (refit_run,) = fit_runs(modified_df, specs[:1], [split])
    assert_array_equal(refit_run.model.value, first_model.value)
    assert not np.array_equal(second_model.value, first_model.value)


def test_cache_eviction_does_not_change_trees(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    spec = ModelSpec("m", BoostedTrees(rounds=5, depth=2), FEATURES)
    original_sum = blocks.Blocks.sum
    baseline_model = fit_model(rows, spec)

    def unpersist_and_sum(self, map_fn):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_sum(self, map_fn)

    monkeypatch.setattr(blocks.Blocks, "sum", unpersist_and_sum)
    assert_array_equal(fit_model(rows, spec).value, baseline_model.value)


def test_importance_detects_interaction_and_sums_to_lift(rows):
    split = temporal_split(rows)
    linear_model, tree_model = explain.boost_from_linear(
        rows, split, BoostedTrees(20, 2, 0.3, column_sample=1)
    )
    importance = (
        explain.tree_importance(rows, split, tree_model).orderBy("place").toPandas()
    )
    lift = holdout_log_loss(linear_model, rows, split) - holdout_log_loss(
        tree_model, rows, split
    )
    assert lift > 0.2
    assert (importance.feature[0], importance.with_feature[0]) == ("a", "b")
    assert (
        importance.holdout_lift.sum(),
        importance.gain_share.sum(),
    ) == pytest.approx((lift, 1), rel=1e-4)


def test_grid_search_result_matches_standalone_fit(rows):
    split = temporal_split(rows)
    grid = (
        studies.boosted_tree_search(rows, split, [1, 3], [0.1, 0.4], [4, 12])
        .orderBy("place")
        .toPandas()
    )
    assert len(grid) == 8 and grid.log_loss.is_monotonic_increasing
    assert tuple(grid.loc[0, ["depth", "learning_rate", "rounds"]]) == (3, 0.4, 12)
    expected = run_experiment(
        rows, [ModelSpec("m", BoostedTrees(4, 3, 0.1), FEATURES)], [split]
    ).first()
    assert grid.set_index(["depth", "learning_rate", "rounds"]).log_loss[
        3, 0.1, 4
    ] == pytest.approx(expected.log_loss)


def test_rejects_invalid_hyperparameters():
    with pytest.raises(ValueError):
        BoostedTrees(depth=9)

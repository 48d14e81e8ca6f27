"""Tests for what keeps boosting passes fast: few additions, compact blocks, balanced tasks and small results."""

import pickle

import numpy as np
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from pregame.models import boosting
from pregame.models.blocks import Blocks, choose_partition_count
from pregame.models.boosting import BoostedTrees
from pregame.models.bundles import bundle_features, unbundle_features
from pregame.models.examples import ROW_HASH, TrainingView
from pregame.models.specs import ModelSpec
from pregame.operators.splits import Split
from pregame.plans.experiments import fit_model, fit_runs, predict_runs


def make_correlated_rows(spark, n_rows):
    label = "element_at(array('win', 'draw', 'loss'), int(1 + (a DIV 4 + pmod(xxhash64(id), 2)) % 3)) AS label"
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "id AS row_id", "id % 12 AS a", "id % 4 AS b", "id % 7 AS c", label
    )


def test_correlated_features_are_bundled_losslessly():
    feature_a, feature_b = np.random.default_rng(1).integers(
        256, size=(2, 20_000), dtype=np.uint8
    )
    bins = np.stack([feature_a, feature_b, feature_a // 3, 255 - feature_b])
    bundles = bundle_features(bins)
    assert sorted(sorted(bundle.features) for bundle in bundles) == [[0, 2], [1, 3]]
    assert_array_equal(unbundle_features(bundles, np.arange(4)), bins)


def test_feature_bundling_does_not_change_trees(spark, monkeypatch):
    df = make_correlated_rows(spark, 5000)
    spec = ModelSpec("m", BoostedTrees(rounds=2), ["a", "b", "c"])
    bundled_model = fit_model(df, spec)
    monkeypatch.setattr("pregame.models.bundles._ROWS_PER_COMBINATION", 10**9)
    assert_array_equal(fit_model(df, spec).value, bundled_model.value)


def test_additional_model_on_same_rows_caches_only_its_margins():
    columns = {
        "a": np.arange(5000.0),
        "code": np.arange(5000) % 3,
        ROW_HASH: np.arange(5000),
    }
    setup = (TrainingView(["a"], "code"), [[100.0, 900.0]], np.zeros((3, 2)))
    one_model_size, two_model_size = (
        len(pickle.dumps(boosting._build_binned_block([setup] * n, columns)))
        for n in (1, 2)
    )
    assert two_model_size - one_model_size < 25 * 5000


def test_skewed_input_is_rebalanced_into_one_block_per_task(spark):
    df = spark.range(0, 1_600_000, 1, 8).filter("id < 200000")
    n_tasks = choose_partition_count(spark, 200_000)
    with Blocks(df, 200_000, dict, block_rows=200_000) as blocks:
        (sums,) = blocks.sum(lambda block: [float(len(block["id"])) ** np.arange(3)])
    assert (
        sums[:2].tolist() == [n_tasks, 200_000]
        and sums[2] < 1.01 * 200_000**2 / n_tasks
    )


def test_single_partition_holdout_is_scored_on_all_cores(spark):
    df = make_correlated_rows(spark, 2000)
    split = Split("last", F.expr("row_id < 1000"), F.expr("row_id >= 1000"))
    scored_df = predict_runs(
        df, fit_runs(df, [ModelSpec("m", BoostedTrees(1, 1), ["a"])], [split])
    )
    assert (scored_df.count(), scored_df.rdd.getNumPartitions()) == (
        1000,
        spark.sparkContext.defaultParallelism,
    )

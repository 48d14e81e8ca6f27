"""Tests for queries that fit full-size tree models, evaluated on holdout data."""

from functools import partial
from pathlib import Path

import pytest
from numpy.testing import assert_allclose

from pregame.queries import mining_sql, modeling
from pregame.schemas import ELO_FEATURE
from tests.brute_force import (
    ReferenceLogisticRegression,
    complete,
    hold_out_latest,
    load_complete_rows,
    log_loss,
    get_probabilities,
)
from tests.support import run_sql, run_queries_concurrently

PREDICTION_QUERIES = [modeling.model_boosted_trees, modeling.model_random_forest]
COMPARISON_QUERIES = [
    modeling.responses_to_leaderboard,
    modeling.train_and_track,
    modeling.model_report,
    modeling.boosted_tree_search,
    modeling.boosted_tree_importance,
]
TREES_ON_MANY_ROWS = partial(modeling.model_boosted_trees)


@pytest.fixture(scope="module")
def large_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="module")
def result_of(spark, large_dir, sample_dir, awkward_dir):
    input_dirs = dict.fromkeys(COMPARISON_QUERIES, awkward_dir) | dict.fromkeys(
        PREDICTION_QUERIES, sample_dir
    )
    futures = run_queries_concurrently(
        spark, {TREES_ON_MANY_ROWS: large_dir} | input_dirs
    )
    return (
        lambda query, *sort_keys: futures[query]
        .result()
        .to_pandas()
        .sort_values(list(sort_keys), ignore_index=True)
    )


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_tree_models_outperform_baselines_on_holdout_event(
    result_of, sample_dir, query
):
    train, test = hold_out_latest(load_complete_rows(sample_dir))
    predictions = result_of(query, "row_id")
    assert list(predictions.row_id) == list(test.row_id)
    assert_allclose(get_probabilities(predictions).sum(axis=1), 1)
    assert (predictions.y_pred == predictions.y_true).mean() > (
        test.label == train.label.mode()[0]
    ).mean() + 0.05
    assert log_loss(
        predictions.y_true, get_probabilities(predictions)
    ) < ReferenceLogisticRegression(train, []).loss(test)


def test_boosted_trees_are_comparable_to_logistic_regression_on_large_dataset(
    result_of, large_dir
):
    train, test = hold_out_latest(load_complete_rows(large_dir))
    predictions = result_of(TREES_ON_MANY_ROWS, "row_id")
    assert len(train) >= 30_000
    assert log_loss(
        predictions.y_true, get_probabilities(predictions)
    ) <= 1.03 * ReferenceLogisticRegression(train).loss(test)


def test_importance_ranks_terms_of_non_constant_features(result_of, awkward_dir):
    terms = result_of(modeling.boosted_tree_importance, "place")
    assert (
        terms.holdout_lift.is_monotonic_decreasing
        and terms.gain_share.sum() == pytest.approx(1)
    )
    assert not terms.duplicated(["feature", "with_feature"]).any()
    non_constant_columns = (
        load_complete_rows(awkward_dir).nunique().loc[lambda n: n > 1]
    )
    assert {*terms.feature, *terms.with_feature.dropna()} <= set(
        non_constant_columns.index
    )


def test_grid_search_outperforms_class_prior_baseline(result_of, awkward_dir):
    train, test = hold_out_latest(load_complete_rows(awkward_dir))
    grid = result_of(modeling.boosted_tree_search, "place")
    assert len(grid) == 20 and set(zip(grid.n_train, grid.n_test)) == {
        (len(train), len(test))
    }
    assert grid.log_loss[0] < ReferenceLogisticRegression(train, []).loss(test)


@pytest.mark.parametrize(
    ("query", "rows_per_run"),
    [(modeling.train_and_track, 1), (modeling.model_report, 3)],
)
def test_all_standard_models_are_ranked_on_both_splits(
    result_of, awkward_dir, query, rows_per_run
):
    results = result_of(query, "split", "log_loss")
    runs = results.drop_duplicates(["split", "model"])
    assert (
        len(results) == 12 * rows_per_run and list(runs.place) == [1, 2, 3, 4, 5, 6] * 2
    )
    train, test = hold_out_latest(load_complete_rows(awkward_dir))
    temporal_runs = runs[6:].set_index("model")
    baseline_accuracy = (test.label == train.label.mode()[0]).mean()
    assert (
        temporal_runs.accuracy["majority"]
        == temporal_runs.accuracy["prior"]
        == pytest.approx(baseline_accuracy)
    )
    assert temporal_runs.accuracy["boosted_trees"] > baseline_accuracy
    assert temporal_runs.log_loss["elo"] == pytest.approx(
        ReferenceLogisticRegression(train, [ELO_FEATURE]).loss(test)
    )


def test_responses_to_leaderboard_ranks_all_standard_models(result_of, awkward_dir):
    ranking = result_of(modeling.responses_to_leaderboard, "split", "log_loss")
    train, test = hold_out_latest(
        complete(run_sql(awkward_dir, mining_sql.MINED_DATASET).to_pandas())
    )
    assert list(ranking.place) == [1, 2, 3, 4, 5, 6] * 2
    assert set(ranking.n_train + ranking.n_test) == {len(train) + len(test)}
    losses = ranking.set_index(["split", "model"]).log_loss[
        f"temporal_holdout__test_{test.event.max()}"
    ]
    assert losses["logistic"] == pytest.approx(
        ReferenceLogisticRegression(train).loss(test)
    )
    assert losses["logistic_balanced"] == pytest.approx(
        ReferenceLogisticRegression(train, balanced=True).loss(test)
    )

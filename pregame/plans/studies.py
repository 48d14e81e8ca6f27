"""Experiments that each vary one factor: features, regularization, tree hyperparameters or the training period."""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pregame.models.boosting import BoostedTrees
from pregame.models.logistic import Logistic
from pregame.models.specs import ModelSpec, standard_specs
from pregame.operators.features import FeatureBlock, declared_features
from pregame.operators.matrix import feature_columns, feature_families
from pregame.operators.metrics import evaluate
from pregame.operators.splits import Split, growing_splits, rolling_splits
from pregame.plans.experiments import (
    Run,
    compare_runs,
    fit_runs,
    predict_runs,
    run_experiment,
)
from pregame.sources.tables import create_local_df


def _train_and_test_loss(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    train_metrics = evaluate(predict_runs(df, runs, on_training_rows=True), "run_id")
    return (
        compare_runs(runs, predict_runs(df, runs))
        .withColumnRenamed("log_loss", "test_log_loss")
        .join(
            train_metrics.selectExpr("run_id", "log_loss AS train_log_loss"), "run_id"
        )
    )


def feature_ablation(df: DataFrame, split: Split) -> DataFrame:
    """Evaluate the logistic model on each feature family alone, on all but form, and on all features."""
    features = feature_columns(df)
    feature_sets = feature_families(features)
    feature_sets |= {
        "without_form": [
            name for name in features if name not in feature_sets.get("form", ())
        ],
        "all": features,
    }
    return compare_feature_sets(df, split, feature_sets)


def compare_feature_blocks(
    df: DataFrame, split: Split, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Evaluate the logistic model without the columns of `blocks` (`base`), with each block added, and with all."""
    features = feature_columns(df)
    candidate_features = declared_features(blocks)
    base_features = [name for name in features if name not in candidate_features]
    block_feature_sets = {
        f"with_{block.name}": [*base_features, *block.columns] for block in blocks
    }
    return compare_feature_sets(
        df, split, {"base": base_features, **block_feature_sets, "all": features}
    )


def compare_feature_sets(
    df: DataFrame, split: Split, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the logistic model's test log loss and accuracy for each named feature set."""
    feature_counts = [(name, len(features)) for name, features in feature_sets.items()]
    return (
        run_experiment(
            df,
            [
                ModelSpec(name, Logistic(), features)
                for name, features in feature_sets.items()
            ],
            [split],
        )
        .join(
            create_local_df(
                df.sparkSession, feature_counts, "model string, n_features bigint"
            ),
            "model",
        )
        .selectExpr(
            "model AS feature_set",
            "n_features",
            "n_train",
            "n_test",
            "log_loss",
            "accuracy",
        )
    )


def regularization_search(
    df: DataFrame, split: Split, exponents: Sequence[int] = range(-4, 2)
) -> DataFrame:
    """Return the logistic model's train and test loss for each `c = 10**exponent`, ranked by test loss."""
    specs = [
        ModelSpec(str(exponent), Logistic(c=10.0**exponent), feature_columns(df))
        for exponent in exponents
    ]
    return _train_and_test_loss(df, fit_runs(df, specs, [split])).selectExpr(
        "bigint(model) AS c_exponent",
        "train_log_loss",
        "test_log_loss",
        "bigint(row_number() OVER (PARTITION BY split ORDER BY test_log_loss, bigint(model))) AS place",
    )


def boosted_tree_search(
    df: DataFrame,
    split: Split,
    depths: Sequence[int] = (2, 4),
    learning_rates: Sequence[float] = (0.05, 0.2),
    rounds: Sequence[int] = (25, 50, 100, 200, 400),
) -> DataFrame:
    """Run a grid search over the hyperparameters and return the test metrics, ranked by log loss.

    Each depth and learning rate pair is fitted once, in shared passes. Models with fewer rounds truncate that fit.
    """
    features = feature_columns(df)
    max_round_specs = [
        ModelSpec(
            f"depth {depth}, rate {rate}",
            BoostedTrees(max(rounds), depth, rate),
            features,
        )
        for depth, rate in itertools.product(depths, learning_rates)
    ]
    runs, param_rows = [], []
    for full_run, n_rounds in itertools.product(
        fit_runs(df, max_round_specs, [split]), rounds
    ):
        learner = dataclasses.replace(full_run.spec.learner, rounds=n_rounds)
        spec = ModelSpec(f"{full_run.spec.name}, {n_rounds} rounds", learner, features)
        runs.append(
            Run(spec, split, full_run.n_train, full_run.model.first_rounds(n_rounds))
        )
        param_rows.append((spec.name, learner.depth, learner.learning_rate, n_rounds))
    param_grid = create_local_df(
        df.sparkSession,
        param_rows,
        "model string, depth bigint, learning_rate double, rounds bigint",
    )
    return (
        compare_runs(runs, predict_runs(df, runs))
        .join(param_grid, "model")
        .select(
            "depth",
            "learning_rate",
            "rounds",
            "n_train",
            "n_test",
            "log_loss",
            "accuracy",
            "place",
        )
    )


def rolling_backtest(
    df: DataFrame, specs: Sequence[ModelSpec], n_blocks: int = 5
) -> DataFrame:
    """Return each model's log loss on each block of events after the first, training on all earlier blocks."""
    splits = rolling_splits(df, n_blocks)
    first_test_events = [(split.name, event) for event, split in splits.items()]
    return (
        run_experiment(df, specs, list(splits.values()))
        .join(
            create_local_df(
                df.sparkSession,
                first_test_events,
                "split string, first_test_event string",
            ),
            "split",
        )
        .selectExpr(
            "bigint(split) AS fold",
            "model",
            "first_test_event",
            "n_train",
            "n_test",
            "log_loss",
        )
    )


def learning_curve(
    df: DataFrame, percents: Sequence[int] = (10, 25, 50, 100)
) -> DataFrame:
    """Return the logistic model's losses when trained on increasing percentages of the events before the last."""
    sized_splits = growing_splits(df, percents)
    runs = fit_runs(
        df,
        standard_specs(feature_columns(df), "logistic"),
        [split for _, split in sized_splits],
    )
    event_counts = [(split.name, n_events) for n_events, split in sized_splits]
    return (
        _train_and_test_loss(df, runs)
        .join(
            create_local_df(
                df.sparkSession, event_counts, "split string, n_events bigint"
            ),
            "split",
        )
        .selectExpr(
            "bigint(split) AS percent",
            "n_events",
            "n_train",
            "train_log_loss",
            "test_log_loss",
        )
    )

"""Model training, explanation and tuning queries. Unless stated otherwise, the latest event is the holdout set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.functions.results import score
from pregame.models import explain
from pregame.models.base import Learner
from pregame.models.boosting import BoostedTrees
from pregame.models.calibration import fit_score_curve
from pregame.models.logistic import Logistic
from pregame.models.mllib import Mllib
from pregame.models.persistence import load_model, save_model
from pregame.models.specs import ModelSpec, standard_specs
from pregame.operators.features import (
    DEFAULT_BLOCKS,
    HEAD_TO_HEAD,
    HISTORY,
    FeatureBlock,
)
from pregame.operators.matrix import filter_complete_rows, feature_columns, with_row_ids
from pregame.operators.splits import DEFAULT_SEED, Split, SplitError, temporal_split
from pregame.plans import studies, training
from pregame.plans.dataset import Dataset, build_dataset
from pregame.plans.experiments import fit_model, fit_runs, predict_runs
from pregame.plans.mining import MiningOptions, mine_dataset
from pregame.plans.tracking import Tracker
from pregame.schemas import ELO_FEATURE, LABELS, PREDICTIONS, PROBABILITIES
from pregame.sources.tables import (
    DATASET_TABLE,
    read_dataset,
    read_games,
    read_table,
    table_path,
)
from pregame.storage import allocate_work_folder


def _load_holdout_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Split]:
    df = filter_complete_rows(read_dataset(spark, data_dir))
    return df, temporal_split(df)


def _fit_and_predict(
    df: DataFrame, split: Split, learner: Learner, features: Sequence[str] = ()
) -> DataFrame:
    spec = ModelSpec("model", learner, features or feature_columns(df))
    return predict_runs(df, fit_runs(df, [spec], [split])).drop("run_id")


def _baseline_specs(features: Sequence[str]) -> list[ModelSpec]:
    return standard_specs(features, "majority", "prior")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from the majority-class and class-prior baselines."""
    df, split = _load_holdout_split(spark, data_dir)
    runs = fit_runs(df, _baseline_specs(feature_columns(df)), [split])
    predictions = predict_runs(df, runs).replace(
        {run.run_id: run.spec.name for run in runs}, subset="run_id"
    )
    return predictions.selectExpr("run_id AS model", *PREDICTIONS)


def model_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from logistic regression with the Elo expected score as its only feature."""
    return _fit_and_predict(
        *_load_holdout_split(spark, data_dir), Logistic(), [ELO_FEATURE]
    )


def model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from logistic regression on all features."""
    return _fit_and_predict(*_load_holdout_split(spark, data_dir), Logistic())


def model_logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from logistic regression with balanced class weights, since draws are rare."""
    return _fit_and_predict(
        *_load_holdout_split(spark, data_dir), Logistic(balanced=True)
    )


def model_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from boosted trees trained for 400 rounds."""
    return _fit_and_predict(*_load_holdout_split(spark, data_dir), BoostedTrees())


def model_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from MLlib's random forest, a non-linear model that needs only a few passes."""
    forest = RandomForestClassifier(
        numTrees=50, maxDepth=6, minInstancesPerNode=10, seed=DEFAULT_SEED
    )
    return _fit_and_predict(*_load_holdout_split(spark, data_dir), Mllib(forest))


def model_decisive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from logistic regression trained without draws, so the draw probability is always 0."""
    df, split = _load_holdout_split(spark, data_dir)
    decisive_split = Split(
        split.name, split.is_train & (F.col("label") != "draw"), split.is_test
    )
    return _fit_and_predict(df, decisive_split, Logistic())


def two_stage_draw_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a two-stage classifier: draw vs. decisive, then win vs. loss."""
    return _fit_and_predict(
        *_load_holdout_split(spark, data_dir), Logistic(two_stage=True)
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate White's expected score against actual scores using isotonic regression."""
    df, split = _load_holdout_split(spark, data_dir)
    test_df = df.filter(split.is_test).select(
        "row_id", score("label").alias("score"), ELO_FEATURE
    )
    return fit_score_curve(df.filter(split.is_train)).transform(test_df)


def _build_games_dataset(
    spark: SparkSession, data_dir: str, *extra_blocks: FeatureBlock
) -> Dataset:
    removals = read_table(spark, data_dir, "fair_play_removals")
    return build_dataset(
        read_games(spark, data_dir), removals, [*extra_blocks, *DEFAULT_BLOCKS]
    )


def _score_with_saved_model(
    spark: SparkSession, data_dir: str, games: DataFrame
) -> DataFrame:
    train_df = filter_complete_rows(read_dataset(spark, data_dir))
    model_dir = allocate_work_folder(spark, "model")
    save_model(
        spark,
        fit_model(train_df, *standard_specs(feature_columns(train_df), "logistic")),
        model_dir,
    )
    return load_model(spark, model_dir).predict(
        games.dropna(subset=["white_rating", "black_rating"])
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ingested games with a logistic model trained on the full dataset, then saved and reloaded."""
    predictions = _score_with_saved_model(
        spark, data_dir, _build_games_dataset(spark, data_dir).rows
    )
    return predictions.selectExpr(
        "seq", "event", "label AS y_true", "y_pred", *PROBABILITIES
    )


def upcoming_game_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairings that have no result yet, using the same model as `saved_model_scoring`."""
    predictions = _score_with_saved_model(
        spark, data_dir, _build_games_dataset(spark, data_dir).upcoming
    )
    return predictions.select(
        "seq",
        "event",
        "round_number",
        "white_username",
        "black_username",
        "y_pred",
        *PROBABILITIES,
    )


def history_feature_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether player history and head-to-head features improve the logistic model on the ingested games."""
    blocks = [HISTORY, HEAD_TO_HEAD]
    df = filter_complete_rows(
        with_row_ids(_build_games_dataset(spark, data_dir, *blocks).stored_rows())
    )
    return studies.compare_feature_blocks(df, temporal_split(df), blocks)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio of each outcome per standard deviation of each feature."""
    df, split = _load_holdout_split(spark, data_dir)
    (run,) = fit_runs(df, standard_specs(feature_columns(df), "logistic"), [split])
    if len(run.model.labels) < len(LABELS):
        raise SplitError(
            f"Explaining three outcomes needs all of them in training; found {run.model.labels}."
        )
    return explain.get_odds_ratios(spark, run.model)


def boosted_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature and pairwise interaction importances for trees boosted on top of the logistic model."""
    df, split = _load_holdout_split(spark, data_dir)
    _, trees = explain.boost_from_linear(df, split, BoostedTrees())
    return explain.tree_importance(df, split, trees)


def feature_family_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature family's contribution to the logistic model by ablation."""
    return studies.feature_ablation(*_load_holdout_split(spark, data_dir))


def regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model at six regularization strengths."""
    return studies.regularization_search(*_load_holdout_split(spark, data_dir))


def boosted_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate boosted trees with twenty combinations of depth, learning rate and number of rounds."""
    return studies.boosted_tree_search(*_load_holdout_split(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of three models on four consecutive folds of events, training only on earlier events."""
    df = filter_complete_rows(read_dataset(spark, data_dir))
    return studies.rolling_backtest(
        df, standard_specs(feature_columns(df), "prior", "elo", "logistic")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's learning curve over the number of training events."""
    return studies.learning_curve(filter_complete_rows(read_dataset(spark, data_dir)))


def train_and_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the six standard models on both default splits, log every run and return the leaderboard."""
    return training.train_and_track(
        spark,
        table_path(data_dir, DATASET_TABLE),
        allocate_work_folder(spark, "tracking"),
    )


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric parameters and metrics logged for the two baselines on both default splits."""
    tracking_dir = allocate_work_folder(spark, "tracking")
    training.train_and_track(
        spark,
        table_path(data_dir, DATASET_TABLE),
        tracking_dir,
        make_specs=_baseline_specs,
    )
    numeric_records = (
        Tracker(spark, tracking_dir).records().filter("entry_value IS NOT NULL")
    )
    return numeric_records.select("run_name", "entry", "kind", "entry_value")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for the six standard models on both splits and return its error analysis."""
    report = training.model_report(read_dataset(spark, data_dir))
    report.write(allocate_work_folder(spark, "report"))
    return report.errors


def responses_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset from the stored responses, train the standard models and return the leaderboard."""
    work_dir = allocate_work_folder(spark, "season")
    events = read_table(spark, data_dir, "tournaments")
    responses = read_table(spark, data_dir, "stored_responses")
    mining_result = mine_dataset(
        events,
        responses,
        f"{work_dir}/dataset.parquet",
        MiningOptions(skip_missing_events=True),
    )
    return training.train_and_track(
        spark, mining_result.path, f"{work_dir}/tracking"
    ).drop("run_id")

"""Tests for the training and analysis jobs, experiment tracking, and model persistence."""

import json
from pathlib import Path

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC

from pregame.models.baselines import Majority, Prior
from pregame.models.boosting import BoostedTrees
from pregame.models.logistic import Logistic
from pregame.models.mllib import Mllib
from pregame.models.persistence import load_model, save_model
from pregame.models.specs import ModelSpec, standard_specs
from pregame.operators.matrix import filter_complete_rows
from pregame.operators.metrics import HEADLINE_METRICS, METRICS, evaluate
from pregame.operators.splits import temporal_split
from pregame.plans.experiments import fit_model, run_experiment
from pregame.plans.tracking import Tracker
from pregame.plans.training import model_report, train_and_track
from pregame.schemas import PROBABILITIES
from pregame.sources.tables import DATASET_TABLE, read_dataset, table_path
from tests.brute_force import (
    FEATURES,
    ReferenceLogisticRegression,
    hold_out_latest,
    load_complete_rows,
)
from tests.support import assert_same_rows, make_dataset, collect_sorted_tuples


def two_models(features):
    return standard_specs(features, "prior", "logistic")


def test_tracker_records_complete_runs_and_preserves_previous_runs(
    spark, awkward_dir, tmp_path
):
    path = table_path(awkward_dir, DATASET_TABLE)
    tracker = Tracker(spark, str(tmp_path), "spring/2025 *")
    ranking = train_and_track(
        spark, path, str(tmp_path), tracker.experiment, 0.2, 7, two_models
    )
    metric_columns = ["run_id", *HEADLINE_METRICS]
    assert_same_rows(
        evaluate(tracker.predictions(), "run_id").select(metric_columns),
        ranking.select(metric_columns),
    )

    run = ranking.where("model = 'logistic' AND split = 'pooled_80-20'").first()
    records = tracker.records().where(f"run_id = '{run.run_id}'").collect()
    entries = {row.entry: row.entry_text or row.entry_value for row in records}
    assert {row.run_name for row in records} == {"logistic__pooled_80-20"}
    assert {row.entry for row in records if row.kind == "metric"} == set(METRICS)
    assert json.loads(entries["features"]) == FEATURES
    assert [entries[name] for name in ("dataset", "seed", "hp_c", "n_rows")] == [
        path,
        7,
        1,
        700,
    ]

    saved_df = (
        tracker.predictions()
        .where(f"run_id = '{run.run_id}'")
        .select("row_id", "y_pred", *PROBABILITIES)
    )
    test_df = read_dataset(spark, awkward_dir).join(saved_df, "row_id", "left_semi")
    assert collect_sorted_tuples(
        tracker.model(run.run_id).predict(test_df), *saved_df.columns
    ) == collect_sorted_tuples(saved_df)
    (matrix_path,) = Path(
        tracker.folder, "confusion_matrices", f"run_id={run.run_id}"
    ).glob("*.csv")
    assert matrix_path.read_text().startswith(
        "true_label,pred_win,pred_draw,pred_loss\ntrue_win,"
    )

    previous_records = set(collect_sorted_tuples(tracker.records()))
    train_and_track(
        spark,
        path,
        str(tmp_path),
        tracker.experiment,
        make_specs=lambda f: standard_specs(f, "prior"),
    )
    assert previous_records < set(collect_sorted_tuples(tracker.records()))
    assert tracker.records().select("run_id").distinct().count() == 6


def test_report_includes_dataset_summary_and_per_model_errors(spark, awkward_dir):
    report = model_report(read_dataset(spark, awkward_dir), make_specs=two_models)
    errors = (
        report.errors.toPandas()
        .set_index(["split", "model", "true_label"])
        .sort_index()
    )
    assert len(errors) == 12
    assert list(errors.pred_win + errors.pred_draw + errors.pred_loss) == list(
        errors.support
    )
    train, test = hold_out_latest(load_complete_rows(awkward_dir))
    logistic_errors = errors.loc["temporal", "logistic"]
    assert logistic_errors.support.to_dict() == test.label.value_counts().to_dict()
    assert list(logistic_errors.log_loss) == pytest.approx(
        [ReferenceLogisticRegression(train).loss(test)] * 3
    )
    assert list(logistic_errors.place) == [1] * 3
    text = report.render()
    assert all(
        part in text
        for part in (
            "elo features: elo_expected_white",
            "2024-10",
            "n_train",
            "First rows",
        )
    )


def test_report_does_not_truncate_long_event_list(spark, tmp_path):
    names = [f"event-{number:03}" for number in range(150)]
    dataset = make_dataset(
        spark,
        *(
            {"event": name, "label": label}
            for name in names
            for label in ("win", "loss")
        ),
    )
    report = model_report(
        dataset, make_specs=lambda features: standard_specs(features, "prior")
    )
    report.write(str(tmp_path))
    text = report.render()
    events = spark.read.csv(str(tmp_path / "events.csv"), header=True)
    assert all(name in text for name in names) and collect_sorted_tuples(
        events, "event"
    ) == [(name,) for name in names]
    assert (tmp_path / "report.txt").read_text().startswith("rows: 300\nfeatures: 16\n")


@pytest.mark.parametrize("kind", ["prior", "logistic", "two stages", "trees", "mllib"])
def test_save_load_round_trip_preserves_predictions(spark, awkward_dir, tmp_path, kind):
    learner = {
        "prior": Prior(),
        "logistic": Logistic(),
        "two stages": Logistic(two_stage=True),
        "trees": BoostedTrees(rounds=3),
        "mllib": Mllib(DecisionTreeClassifier(maxDepth=2)),
    }[kind]
    df = filter_complete_rows(read_dataset(spark, awkward_dir))
    model = fit_model(df, ModelSpec("m", learner, FEATURES))
    save_model(spark, model, str(tmp_path))
    reordered_df = df.select(*reversed(df.columns))
    columns = ["row_id", "y_pred", *PROBABILITIES]
    loaded_model = load_model(spark, str(tmp_path))
    assert collect_sorted_tuples(
        loaded_model.predict(reordered_df), *columns
    ) == collect_sorted_tuples(model.predict(df), *columns)
    json.dumps(learner.params)


def test_classifier_without_probabilities_has_null_log_loss_and_ranks_last(
    spark, awkward_dir
):
    df = filter_complete_rows(read_dataset(spark, awkward_dir)).where("label != 'draw'")
    specs = [
        ModelSpec("margin", Mllib(LinearSVC(maxIter=5)), ["rating_diff"]),
        ModelSpec("prior", Prior(), []),
    ]
    prior_run, svc_run = (
        run_experiment(df, specs, [temporal_split(df)]).orderBy("place").collect()
    )
    assert (svc_run.model, svc_run.log_loss) == ("margin", None)
    assert svc_run.accuracy > prior_run.accuracy


@pytest.mark.parametrize("learner", [Majority(), Prior()])
def test_baselines_break_ties_alphabetically(spark, learner):
    df = make_dataset(spark, {"label": "win"}, {"label": "loss"})
    predictions = fit_model(df, ModelSpec("m", learner, [])).predict(df)
    assert (
        collect_sorted_tuples(predictions, "y_pred", "proba_draw")
        == [("loss", 0.0)] * 2
    )

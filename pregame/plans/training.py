"""The training job, which tracks its runs, and the analysis job, which only produces a report."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pregame.models.specs import ModelSpec, standard_specs
from pregame.operators.matrix import (
    filter_complete_rows,
    feature_columns,
    feature_families,
    with_row_ids,
)
from pregame.operators.metrics import (
    HEADLINE_METRICS,
    METRICS,
    explode_class_metrics,
    confusion_matrices,
)
from pregame.operators.profile import (
    event_profile,
    label_distribution,
    preview,
    row_counts,
)
from pregame.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_TEST_SIZE,
    default_splits,
    split_summary,
    stratified_split,
    temporal_split,
)
from pregame.plans.experiments import (
    compare_runs,
    fit_runs,
    predict_runs,
    run_experiment,
)
from pregame.plans.tracking import DEFAULT_EXPERIMENT, RunRecord, Tracker
from pregame.schemas import LABELS
from pregame.sources.datasets import csv_writer, latest_version, load_dataset
from pregame.storage import reliable_checkpoint, write_text

# Builds the model specs to evaluate from a dataset's feature columns.
SpecFactory = Callable[[list[str]], Sequence[ModelSpec]]


def train_and_track(
    spark: SparkSession,
    dataset_path: str,
    tracking_folder: str,
    experiment: str = DEFAULT_EXPERIMENT,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    make_specs: SpecFactory = standard_specs,
) -> DataFrame:
    """Fit every model on the default splits of a dataset file, log the runs and return their ranking.

    `test_size` and `seed` configure the stratified split. Each run is logged to `experiment` with its
    parameters, provenance, metrics, test predictions, confusion matrix and fitted model. Predictions
    reference rows by the IDs that `with_row_ids` assigns.
    """
    tracker = Tracker(spark, tracking_folder, experiment)
    version = latest_version(spark, dataset_path)
    dataset = with_row_ids(load_dataset(spark, dataset_path, version=version))
    complete_df = filter_complete_rows(dataset)
    runs = fit_runs(
        complete_df,
        make_specs(feature_columns(dataset)),
        default_splits(dataset, test_size, seed),
    )
    predictions = reliable_checkpoint(predict_runs(complete_df, runs))
    comparison = reliable_checkpoint(compare_runs(runs, predictions))

    provenance = {
        "dataset": dataset_path,
        "dataset_version": version,
        "seed": seed,
        **row_counts(dataset),
    }
    results = {row.run_id: row for row in comparison.collect()}
    records = []
    for run in runs:
        result = results[run.run_id]
        params = {
            **{name: result[name] for name in ("model", "split", "n_train", "n_test")},
            "description": run.spec.description,
            "features": list(run.spec.features),
            **{f"hp_{name}": value for name, value in run.spec.learner.params.items()},
            **provenance,
        }
        metrics = {name: result[name] for name in METRICS}
        records.append(RunRecord(run.run_id, run.name, run.model, params, metrics))
    tracker.add(records, predictions, confusion_matrices(comparison, "run_id"))
    return comparison.select(
        "split", "model", "run_id", "place", "n_train", "n_test", *HEADLINE_METRICS
    )


@dataclass(frozen=True)
class ModelReport:
    """A dataset profile and an error analysis for each model."""

    n_rows: int
    families: dict[str, list[str]]
    events: DataFrame
    labels: DataFrame
    first_rows: DataFrame
    splits: DataFrame
    errors: DataFrame

    def write(self, folder: str) -> None:
        """Write `report.txt` and a full CSV export of every table to a new `folder`."""
        tables = {**self._summaries(), "Events": self.events.orderBy("event_rank")}
        for title, table in tables.items():
            csv_writer(table).save(f"{folder}/{title.lower().replace(' ', '_')}.csv")
        write_text(
            self.errors.sparkSession,
            f"{folder}/report.txt",
            f"{self._overview()}\n\nEvents: see events.csv\n",
        )

    def render(self) -> str:
        """Render the full report as text, with one line per event. Use `write` for large numbers of events."""
        return f"{self._overview()}\n{_section('Events', self.events.orderBy('event_rank'))}"

    def _summaries(self) -> dict[str, DataFrame]:
        return {
            "Labels": self.labels.orderBy("place"),
            "First rows": self.first_rows,
            "Splits": self.splits,
            "Models": self.errors.orderBy("split", "place", "true_label"),
        }

    def _overview(self) -> str:
        lines = [
            f"rows: {self.n_rows}",
            f"features: {sum(map(len, self.families.values()))}",
        ]
        lines += [
            f"{family} features: {', '.join(names)}"
            for family, names in self.families.items()
        ]
        return "\n".join(
            [
                *lines,
                *(_section(title, table) for title, table in self._summaries().items()),
            ]
        )


def _section(title: str, table: DataFrame) -> str:
    return f"\n{title}\n{table.toPandas().to_string(index=False)}"


def model_report(
    dataset: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    make_specs: SpecFactory = standard_specs,
) -> ModelReport:
    """Profile a dataset and compare the models on a `pooled` and a `temporal` split, by true label."""
    dataset = with_row_ids(dataset)
    complete_df = filter_complete_rows(dataset)
    features = feature_columns(dataset)
    splits = [
        dataclasses.replace(
            stratified_split(complete_df, test_size, seed), name="pooled"
        ),
        dataclasses.replace(temporal_split(complete_df), name="temporal"),
    ]
    class_metrics = explode_class_metrics(
        run_experiment(complete_df, make_specs(features), splits)
    ).select(
        "split",
        "model",
        "true_label",
        "support",
        *(f"pred_{label}" for label in LABELS),
        *(name for name in HEADLINE_METRICS if name != "weighted_f1"),
        "place",
    )
    return ModelReport(
        n_rows=dataset.count(),
        families=feature_families(features),
        events=event_profile(dataset),
        labels=label_distribution(dataset),
        first_rows=preview(dataset),
        splits=split_summary(complete_df, splits),
        errors=reliable_checkpoint(class_metrics),
    )

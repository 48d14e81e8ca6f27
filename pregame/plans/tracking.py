"""Experiment tracking in plain tables, which Spark can query like any other data.

    <folder>/<experiment>/records/                        parameters and metrics, as Parquet
    <folder>/<experiment>/predictions/run_id=<id>/        test predictions, as CSV
    <folder>/<experiment>/confusion_matrices/run_id=<id>/ as CSV
    <folder>/<experiment>/models/<id>/                    the fitted model

Experiments are append-only. Only one job may write to an experiment at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from pregame.models.base import Model
from pregame.models.persistence import load_model, save_model
from pregame.schemas import PREDICTIONS, ddl
from pregame.sources.datasets import csv_writer, read_csv
from pregame.sources.tables import create_local_df

DEFAULT_EXPERIMENT = "game-outcomes"

_RECORD_SCHEMA = (
    "experiment string, run_id string, run_name string, kind string, entry string, "
    "entry_value double, entry_text string"
)


def export_artifacts(
    predictions: DataFrame, confusion_matrices: DataFrame, folder: str
) -> None:
    """Append predictions and confusion matrices to `folder` as CSV, partitioned by `run_id`."""
    for name, df in {
        "predictions": predictions,
        "confusion_matrices": confusion_matrices,
    }.items():
        csv_writer(df.hint("rebalance", "run_id")).save(
            f"{folder}/{name}", mode="append", partitionBy="run_id"
        )


@dataclass(frozen=True)
class RunRecord:
    """The fitted model, parameters and metrics of one run."""

    run_id: str
    name: str
    model: Model
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]


def _serialize_value(value: Any) -> tuple[float | None, str | None]:
    if value is None or isinstance(value, str):
        return None, value
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value), None
    return None, json.dumps(value, default=str)


class Tracker:
    """Tracks the runs of one experiment. The experiment is created when its first run is logged."""

    def __init__(
        self, spark: SparkSession, folder: str, experiment: str = DEFAULT_EXPERIMENT
    ) -> None:
        if not experiment.strip("."):
            raise ValueError(f"{experiment!r} cannot name an experiment.")
        self.spark = spark
        self.experiment = experiment
        self.folder = f"{folder}/{quote(experiment, safe='')}"

    def add(
        self,
        runs: Sequence[RunRecord],
        predictions: DataFrame,
        confusion_matrices: DataFrame,
    ) -> None:
        """Log runs and their artifacts. Records are written last, so every recorded run has all its artifacts."""
        export_artifacts(predictions, confusion_matrices, self.folder)
        for run in runs:
            save_model(self.spark, run.model, f"{self.folder}/models/{run.run_id}")
        entries = [
            (
                self.experiment,
                run.run_id,
                run.name,
                kind,
                entry,
                *_serialize_value(value),
            )
            for run in runs
            for kind, values in (("param", run.params), ("metric", run.metrics))
            for entry, value in values.items()
        ]
        records = create_local_df(self.spark, entries, _RECORD_SCHEMA).coalesce(1)
        records.write.parquet(f"{self.folder}/records", mode="append")

    def records(self) -> DataFrame:
        """Return one row per run and `entry`, of `kind` param or metric, with its `entry_value` or `entry_text`."""
        return self.spark.read.schema(_RECORD_SCHEMA).parquet(f"{self.folder}/records")

    def predictions(self) -> DataFrame:
        """Return the test predictions of all runs. Filtering by `run_id` reads only that run's partition."""
        return read_csv(
            self.spark,
            f"{self.folder}/predictions",
            f"{ddl(PREDICTIONS)}, run_id string",
        )

    def model(self, run_id: str, *custom_model_types: type[Model]) -> Model:
        """Load the fitted model of a run."""
        return load_model(
            self.spark, f"{self.folder}/models/{run_id}", *custom_model_types
        )

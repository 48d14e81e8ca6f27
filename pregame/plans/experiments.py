"""Fit and compare models across train/test splits."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregame.models.base import FitJob, Model
from pregame.models.specs import ModelSpec
from pregame.models.training_set import describe_training
from pregame.operators.metrics import evaluate
from pregame.operators.splits import Split
from pregame.schemas import PREDICTIONS
from pregame.sources.tables import create_local_df


@dataclass(frozen=True)
class Run:
    """One model fitted on the training rows of one split."""

    spec: ModelSpec
    split: Split
    n_train: int
    model: Model
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    @property
    def name(self) -> str:
        """The run name, formatted as `<model>__<split>`."""
        return f"{self.spec.name}__{self.split.name}"


def fit_runs(
    rows: DataFrame, specs: Sequence[ModelSpec], splits: Sequence[Split]
) -> list[Run]:
    """Fit every spec on every split of complete `rows`. Learners of the same type share passes over the data."""
    scaled_features = dict.fromkeys(
        name for spec in specs if spec.learner.standardizes for name in spec.features
    )
    training_sets = dict(
        zip(
            splits,
            describe_training(
                rows, [split.is_train for split in splits], list(scaled_features)
            ),
        )
    )
    pairs = [(spec, split) for split in splits for spec in specs]
    jobs = [
        FitJob(spec.learner, list(spec.features), training_sets[split])
        for spec, split in pairs
    ]
    models = {}
    for learner_cls in dict.fromkeys(type(job.learner) for job in jobs):
        learner_jobs = [job for job in jobs if type(job.learner) is learner_cls]
        models.update(
            zip(learner_jobs, learner_cls.fit_all(rows, learner_jobs), strict=True)
        )
    return [
        Run(spec, split, job.training.size, models[job])
        for (spec, split), job in zip(pairs, jobs)
    ]


def fit_model(rows: DataFrame, spec: ModelSpec) -> Model:
    """Fit one spec on all of the complete `rows`, with no holdout set."""
    return fit_runs(rows, [spec], [Split("all", F.lit(True), F.lit(False))])[0].model


def predict_runs(
    rows: DataFrame, runs: Sequence[Run], on_training_rows: bool = False
) -> DataFrame:
    """Return each run's predictions for its test (or training) rows, using one scan per split."""
    predictions = []
    for split in dict.fromkeys(run.split for run in runs):
        scored = rows.filter(split.is_train if on_training_rows else split.is_test)
        struct_exprs = []
        split_runs = [run for run in runs if run.split is split]
        if any(run.model.is_costly for run in split_runs):
            # A held-out event spans only a few files, so without repartitioning a few tasks would do all the scoring.
            scored = scored.repartition(
                rows.sparkSession.sparkContext.defaultParallelism
            )
        for run in split_runs:
            probability_col = f"_probabilities_{len(struct_exprs)}"
            scored = run.model.with_probabilities(scored, probability_col)
            struct_exprs.append(
                f"struct('{run.run_id}' AS run_id, {', '.join(run.model.aligned(probability_col))})"
            )
        predictions.append(
            scored.selectExpr(
                "row_id", "label AS y_true", f"inline(array({', '.join(struct_exprs)}))"
            )
        )
    return reduce(DataFrame.unionByName, predictions).select("run_id", *PREDICTIONS)


def compare_runs(runs: Sequence[Run], predictions: DataFrame) -> DataFrame:
    """Return each run's `split`, `model`, `n_train`, `n_test`, metrics and log loss rank within its split (`place`)."""
    run_metadata = create_local_df(
        predictions.sparkSession,
        [(run.run_id, run.split.name, run.spec.name, run.n_train) for run in runs],
        "run_id string, split string, model string, n_train bigint",
    )
    rank_window = Window.partitionBy("split").orderBy(
        F.asc_nulls_last("log_loss"), "model"
    )
    return (
        evaluate(predictions, "run_id")
        .withColumnRenamed("n_rows", "n_test")
        .join(run_metadata, "run_id")
        .withColumn("place", F.row_number().over(rank_window).cast("bigint"))
    )


def run_experiment(
    rows: DataFrame, specs: Sequence[ModelSpec], splits: Sequence[Split]
) -> DataFrame:
    """Fit, score and compare models without saving the runs."""
    runs = fit_runs(rows, specs, splits)
    return compare_runs(runs, predict_runs(rows, runs))

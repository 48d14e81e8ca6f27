"""Naive baselines that any real model must beat."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.models.base import FitJob, Learner, Model


@dataclass(eq=False)
class ConstantModel(Model):
    """A model that predicts the same probabilities for every game."""

    probabilities: list[float]

    def with_probabilities(self, df: DataFrame, probability_col: str) -> DataFrame:
        return df.withColumn(probability_col, F.lit(self.probabilities))


@dataclass(frozen=True)
class Prior(Learner):
    """Log loss baseline that predicts the label distribution of the training set."""

    @classmethod
    def fit_all(cls, df: DataFrame, jobs: Sequence[FitJob]) -> list[Model]:
        training_sets = (job.training for job in jobs)
        return [
            ConstantModel(
                training.labels,
                [],
                [count / training.size for count in training.label_counts.values()],
            )
            for training in training_sets
        ]


@dataclass(frozen=True)
class Majority(Learner):
    """Accuracy baseline that predicts the most frequent label with probability 1, breaking ties alphabetically."""

    @classmethod
    def fit_all(cls, df: DataFrame, jobs: Sequence[FitJob]) -> list[Model]:
        label_counts_per_job = (job.training.label_counts for job in jobs)
        return [
            ConstantModel([max(counts, key=counts.get)], [], [1.0])
            for counts in label_counts_per_job
        ]

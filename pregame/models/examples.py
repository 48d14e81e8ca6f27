"""Read the training data for multiple fit jobs in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.models.base import FitJob

ROW_HASH = "_row_hash"


@dataclass(frozen=True)
class TrainingView:
    """Selects one job's training data from a batch of shared columns."""

    features: list[str]
    code_column: str

    def chosen(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        """Return the indices of the job's training rows."""
        return np.flatnonzero(columns[self.code_column] >= 0)

    def take(self, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the job's feature matrix, with one row per feature, and its encoded labels."""
        indices = self.chosen(columns)
        return (
            np.stack([columns[name][indices] for name in self.features]),
            columns[self.code_column][indices],
        )


def select_shared_columns(
    df: DataFrame, jobs: Sequence[FitJob]
) -> tuple[DataFrame, list[TrainingView]]:
    """Return the rows and numeric columns that any of `jobs` trains on, plus a view for each job.

    Each training set gets an encoded label column, which is -1 for rows outside that set.
    """
    code_columns = {job.training: f"_code_{i}" for i, job in enumerate(jobs)}
    label_codes = (
        F.when(
            training.condition,
            F.array_position(F.lit(training.labels), F.col("label")) - 1,
        )
        .otherwise(-1)
        .cast("tinyint")
        .alias(name)
        for training, name in code_columns.items()
    )
    features = map(quoted, dict.fromkeys(name for job in jobs for name in job.features))
    train_df = df.filter(
        F.greatest(F.lit(False), *(training.condition for training in code_columns))
    )
    shared_df = train_df.select(
        *(F.expr(f"double({name}) AS {name}") for name in features),
        *label_codes,
        F.xxhash64("row_id").alias(ROW_HASH),
    )
    return shared_df, [
        TrainingView(job.features, code_columns[job.training]) for job in jobs
    ]


def log_softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins, with one row per class, to log probabilities."""
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))

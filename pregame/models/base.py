"""Classifier base classes: a `Learner` holds the hyperparameters, and fitting it produces a `Model`."""

from __future__ import annotations

import dataclasses
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame

from pregame.models.training_set import TrainingSet
from pregame.schemas import LABELS, PROBABILITIES


@dataclass(eq=False)
class Model(ABC):
    """A fitted classifier. `labels` lists the labels seen in training, in the order of the probability array."""

    labels: list[str]
    features: list[str]

    # Whether scoring a row is much more expensive than shuffling it.
    is_costly: ClassVar[bool] = False

    @abstractmethod
    def with_probabilities(self, df: DataFrame, probability_col: str) -> DataFrame:
        """Add `probability_col`, an array with one probability per label in `labels`."""

    @property
    def gives_probabilities(self) -> bool:
        """False if the model's output array is only a one-hot encoding of the predicted label."""
        return True

    def aligned(self, probability_col: str) -> list[str]:
        """Return SQL expressions that unpack `probability_col` into `y_pred`, `proba_win`, `proba_draw` and `proba_loss`.

        Ties are broken alphabetically, and labels not seen in training get probability 0.
        """
        labels_sql = ", ".join(f"'{label}'" for label in self.labels)
        prediction_expr = f"element_at(array({labels_sql}), int(array_position({probability_col}, array_max({probability_col}))))"
        expr_by_label = {
            label: f"{probability_col}[{index}]"
            for index, label in enumerate(self.labels)
        }
        probability_exprs = (
            (
                expr_by_label.get(label, "0D")
                if self.gives_probabilities
                else "double(NULL)"
            )
            for label in LABELS
        )
        return [
            f"{prediction_expr} AS y_pred",
            *(
                f"{expr} AS {name}"
                for expr, name in zip(probability_exprs, PROBABILITIES)
            ),
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `y_pred` and the three probability columns to a batch or streaming DataFrame with no missing features."""
        probability_col = "_probabilities"
        return self.with_probabilities(df, probability_col).selectExpr(
            f"* EXCEPT ({probability_col})", *self.aligned(probability_col)
        )

    def export(self, model_dir: str) -> dict[str, Any]:
        """Return the fields to save as JSON. Any other artifacts are written to `model_dir`."""
        return {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }

    @classmethod
    def restore(cls, fields: dict[str, Any], model_dir: str) -> Self:
        """Rebuild a model from the output of `export`."""
        return cls(**fields)


@dataclass(frozen=True, eq=False)
class FitJob:
    """The learner, features and training set for one model."""

    learner: Learner
    features: list[str]
    training: TrainingSet


@dataclass(frozen=True)
class Learner(ABC):
    """A training algorithm whose fields are its hyperparameters."""

    # Whether the training set must provide feature means and scales for standardization.
    standardizes: ClassVar[bool] = False

    @property
    def params(self) -> dict[str, Any]:
        """The hyperparameters to log with a run."""
        return dataclasses.asdict(self)

    @classmethod
    @abstractmethod
    def fit_all(cls, df: DataFrame, jobs: Sequence[FitJob]) -> list[Model]:
        """Fit one model per job. Jobs are batched so that they can share passes over `df`."""

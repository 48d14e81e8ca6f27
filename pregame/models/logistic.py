"""Logistic regression on standardized features, fitted by Newton's method.

The features are few and collinear (they include both ratings and their difference), so a first-order
solver needs hundreds of passes over the data. Newton's method converges in about seven, shared by all
models in an experiment. Its Hessian has `(classes * features) ** 2` entries, so for
many hundreds of features use `pregame.models.mllib` instead. Scoring is plain SQL.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.models.base import FitJob, Learner, Model
from pregame.models.blocks import Blocks
from pregame.models.examples import TrainingView, log_softmax, select_shared_columns
from pregame.models.newton import NewtonOptimizer
from pregame.models.training_set import standardized


@dataclass(eq=False)
class LinearModel(Model):
    """Softmax over one margin per label. A row of `weights` has a coefficient per feature, then the intercept."""

    mean: list[float]
    scale: list[float]
    weights: list[list[float]]

    def with_probabilities(self, df: DataFrame, output_col: str) -> DataFrame:
        inputs = [*map(standardized, self.features, self.mean, self.scale), "1"]
        margins = (
            " + ".join(f"{weight!r}D * {z}" for weight, z in zip(row, inputs))
            for row in self.weights
        )
        df = df.withColumn(output_col, F.expr(f"array({', '.join(margins)})"))
        return df.withColumn(output_col, F.expr(self._link(output_col)))

    def _link(self, margins_col: str) -> str:
        # Using margin differences makes extreme margins saturate at 0 or 1 instead of overflowing. The lambda also
        # breaks whole-stage codegen, whose output would be too large to compile when several models are chained.
        denominator = " + ".join(
            f"exp({margins_col}[{i}] - own)" for i in range(len(self.labels))
        )
        return f"transform({margins_col}, own -> 1 / ({denominator}))"


@dataclass(eq=False)
class TwoStageModel(LinearModel):
    """Linear model with two margins: the log-odds of a draw, and the log-odds of a win given no draw."""

    def _link(self, margins_col: str) -> str:
        draw, win = (f"(1 / (1 + exp(-{margins_col}[{stage}])))" for stage in (0, 1))
        return f"array({draw}, (1 - {draw}) * (1 - {win}), (1 - {draw}) * {win})"


@dataclass(frozen=True)
class _Loss:
    """Weighted log loss. `class_of` and `weight_of` are indexed by label code."""

    examples: TrainingView
    mean: np.ndarray
    scale: np.ndarray
    class_of: np.ndarray
    weight_of: np.ndarray

    def derivatives(
        self, columns: dict[str, np.ndarray], weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute one block's contribution to the loss, gradient and Hessian."""
        x, codes = self.examples.take(columns)
        inputs = np.vstack(
            [(x - self.mean[:, None]) / self.scale[:, None], np.ones(len(codes))]
        )
        one_hot = self.class_of[codes] == np.arange(len(weights))[:, None]
        row_weight = self.weight_of[codes]
        log_p = log_softmax(weights @ inputs)
        p = np.exp(log_p)
        hessian = np.empty((*weights.shape, *weights.shape))
        for a, b in itertools.combinations_with_replacement(range(len(weights)), 2):
            hessian[a, :, b] = hessian[b, :, a] = (
                inputs * (row_weight * p[a] * ((a == b) - p[b]))
            ) @ inputs.T
        return [
            -np.sum(row_weight * one_hot * log_p),
            (row_weight * (p - one_hot)) @ inputs.T,
            hessian,
        ]


class _RegressionState:
    """Optimizer state for one regression. `classes` groups the labels; labels in no group are excluded."""

    def __init__(
        self, job: FitJob, view: TrainingView, classes: Sequence[Sequence[str]]
    ) -> None:
        learner, training = job.learner, job.training
        label_to_class = {
            label: i for i, group in enumerate(classes) for label in group
        }
        label_weights = (
            training.balanced_weights
            if learner.balanced
            else dict.fromkeys(training.labels, 1.0)
        )
        self.loss = _Loss(
            view,
            np.array([training.mean[name] for name in job.features]),
            np.array([training.scale[name] for name in job.features]),
            np.array([label_to_class.get(label, 0) for label in training.labels]),
            np.array(
                [
                    learner.c * label_weights[label] * (label in label_to_class)
                    for label in training.labels
                ]
            ),
        )
        initial_weights = np.zeros((len(classes), len(job.features) + 1))
        class_totals = np.bincount(
            self.loss.class_of,
            self.loss.weight_of * list(training.label_counts.values()),
        )
        initial_weights[:, -1] = np.log(class_totals / class_totals[0])
        penalty = np.ones_like(initial_weights)
        penalty[:, -1] = 0

        # Only differences between margins matter, so the first intercept is fixed at 0. With two classes
        # the whole first margin is fixed at 0, which gives ordinary binary logistic regression.
        self._free = np.ones(initial_weights.shape, bool)
        self._free[0] = len(classes) > 2
        self._free[0, -1] = False
        self.newton = NewtonOptimizer(
            initial_weights[self._free], penalty[self._free], learner.max_iter
        )

    @property
    def weights(self) -> np.ndarray:
        weights = np.zeros(self._free.shape)
        weights[self._free] = self.newton.point
        return weights

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        self.newton.advance(
            loss, gradient[self._free], hessian[self._free][:, self._free]
        )


def _compute_derivatives(
    at: list[tuple[_Loss, np.ndarray]], columns: dict[str, np.ndarray]
) -> list[np.ndarray]:
    return [term for loss, weights in at for term in loss.derivatives(columns, weights)]


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimizes `c` times the summed log loss plus half the sum of squared coefficients.

    `balanced` weights the rows so that every label has the same total weight. `two_stage` first models
    whether the game is drawn and then who wins it, instead of all three outcomes at once.
    """

    c: float = 1.0
    balanced: bool = False
    two_stage: bool = False
    max_iter: int = 1000

    standardizes = True

    def _stages(self, labels: list[str]) -> list[list[list[str]]]:
        """Return the classes of each regression to fit, with each class given as a list of labels."""
        # With fewer than three labels, one stage has a constant outcome, so a single regression is enough.
        if self.two_stage and len(labels) == 3:
            return [[["loss", "win"], ["draw"]], [["loss"], ["win"]]]
        return [[[label] for label in labels]]

    @classmethod
    def fit_all(cls, df: DataFrame, jobs: Sequence[FitJob]) -> list[Model]:
        shared_df, views = select_shared_columns(df, jobs)
        job_states = [
            [
                _RegressionState(job, view, classes)
                for classes in job.learner._stages(job.training.labels)
            ]
            for job, view in zip(jobs, views)
        ]
        with Blocks(shared_df, max(job.training.size for job in jobs), dict) as blocks:
            while active := [
                state
                for stages in job_states
                for state in stages
                if not state.newton.done
            ]:
                sums = blocks.sum(
                    partial(
                        _compute_derivatives,
                        [(state.loss, state.weights) for state in active],
                    )
                )
                for i, state in enumerate(active):
                    state.advance(*sums[3 * i : 3 * i + 3])
        return [_build_model(job, stages) for job, stages in zip(jobs, job_states)]


def _build_model(job: FitJob, stages: list[_RegressionState]) -> LinearModel:
    common_args = (
        job.training.labels,
        job.features,
        stages[0].loss.mean.tolist(),
        stages[0].loss.scale.tolist(),
    )
    if len(stages) == 1:
        return LinearModel(*common_args, stages[0].weights.tolist())
    return TwoStageModel(*common_args, [stage.weights[1].tolist() for stage in stages])

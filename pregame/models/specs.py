"""Specifications of the models compared in an experiment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pregame.models.base import Learner
from pregame.models.baselines import Majority, Prior
from pregame.models.boosting import BoostedTrees
from pregame.models.logistic import Logistic
from pregame.schemas import ELO_FEATURE


@dataclass(frozen=True)
class ModelSpec:
    """A named learner and its input features. Define one for each model in an experiment."""

    name: str
    learner: Learner
    features: Sequence[str]
    description: str = ""


def standard_specs(features: Sequence[str], *names: str) -> list[ModelSpec]:
    """Return the six standard model specs for a dataset with `features`, or only those in `names` if given."""
    specs = [
        ModelSpec("majority", Majority(), features, "The floor for accuracy."),
        ModelSpec("prior", Prior(), features, "The floor for log loss."),
        ModelSpec(
            "elo", Logistic(), [ELO_FEATURE], "What the two ratings alone can tell."
        ),
        ModelSpec(
            "logistic", Logistic(), features, "What the other features add linearly."
        ),
        ModelSpec(
            "logistic_balanced",
            Logistic(balanced=True),
            features,
            "The price of finding more draws.",
        ),
        ModelSpec(
            "boosted_trees",
            BoostedTrees(),
            features,
            "What curves and interactions add.",
        ),
    ]
    by_name = {spec.name: spec for spec in specs}
    return [by_name[name] for name in names or by_name]

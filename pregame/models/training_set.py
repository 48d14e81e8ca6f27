"""Training set statistics computed before model fitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.operators.matrix import unpivot_features
from pregame.operators.splits import SplitError, explode_by_condition
from pregame.schemas import LABELS


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Label counts and per-feature mean and population standard deviation for rows matching `condition`.

    `label_counts` holds the observed labels in alphabetical order. A constant feature has scale 1.
    """

    condition: Column
    label_counts: dict[str, int]
    mean: dict[str, float]
    scale: dict[str, float]

    @property
    def size(self) -> int:
        """The number of training rows."""
        return sum(self.label_counts.values())

    @property
    def labels(self) -> list[str]:
        """The observed labels. Each label is encoded as its index in this list."""
        return list(self.label_counts)

    @property
    def balanced_weights(self) -> dict[str, float]:
        """Class weights that give every label equal total weight while preserving the overall total."""
        return {
            label: self.size / (len(self.labels) * count)
            for label, count in self.label_counts.items()
        }

    def standardize(self, df: DataFrame) -> DataFrame:
        """Standardize the features of `df` using the training set statistics."""
        return df.withColumns(
            {
                name: F.expr(standardized(name, self.mean[name], self.scale[name]))
                for name in self.mean
            }
        )


def standardized(feature: str, mean: float, scale: float) -> str:
    """Return the SQL expression that centres and scales a feature."""
    return f"({quoted(feature)} - {float(mean)!r}D) / {float(scale)!r}D"


def describe_training(
    df: DataFrame, conditions: Sequence[Column], features: Sequence[str] = ()
) -> list[TrainingSet]:
    """Compute a `TrainingSet` for each of `conditions` in a single pass. `df` must have no missing values."""
    labels = sorted(LABELS)
    stats = (
        unpivot_features(
            explode_by_condition(df, conditions, "_set"), features, "_set", "label"
        )
        .groupBy("_set", "slot")
        .agg(
            # Rounding error gives a constant column a tiny standard deviation, so detect constants by min = max.
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr("if(min(value) = max(value), 1D, stddev_pop(value)) AS scale"),
            *(F.expr(f"count_if(label = '{label}') AS {label}") for label in labels),
        )
        .collect()
    )
    training_sets = []
    for set_index, condition in enumerate(conditions):
        by_feature = sorted(row for row in stats if row["_set"] == set_index)
        if not by_feature:
            raise SplitError("A split has no rows to train on.")
        counts = {
            label: by_feature[0][label] for label in labels if by_feature[0][label]
        }
        mean, scale = (
            {name: row[stat] for name, row in zip(features, by_feature)}
            for stat in ("mean", "scale")
        )
        training_sets.append(TrainingSet(condition, counts, mean, scale))
    return training_sets

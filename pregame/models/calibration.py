"""Probability calibration: reliability tables, Platt scaling and isotonic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions.predictions import has_valid_labels
from pregame.functions.results import score
from pregame.models.newton import NewtonOptimizer
from pregame.schemas import ELO_FEATURE, LABELS

_CLIP_EPSILON = 1e-6

# Clipped log-odds lie within +-14, so each run and label has at most about 57,000 histogram cells.
_CELLS_PER_UNIT = 1024


def _explode_by_label(predictions: DataFrame) -> DataFrame:
    """Explode to one row per prediction and label, with its probability `p` and outcome flag `came_true`."""
    label_structs = ", ".join(
        f"struct('{label}' AS label, proba_{label} AS p)" for label in LABELS
    )
    return (
        predictions.where(has_valid_labels())
        .selectExpr("run_id", "y_true", f"inline(array({label_structs}))")
        .where("p IS NOT NULL AND NOT isnan(p)")
        .withColumn("came_true", F.expr("y_true = label"))
    )


def calibration_table(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed frequency per run, label and probability bin."""
    return (
        _explode_by_label(predictions)
        .where("p BETWEEN 0 AND 1")
        .groupBy(
            "run_id",
            "label",
            F.expr(f"least(floor({n_bins} * p), {n_bins - 1}) AS bin"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("p").alias("mean_proba"),
            F.expr("avg(int(came_true)) AS observed_share"),
        )
    )


def _fit_sigmoid(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    x = np.concatenate(
        [cells["mean"] - cells["deviation"], cells["mean"] + cells["deviation"]]
    )
    inputs = np.stack([x, np.ones_like(x)])
    target = np.tile(cells["came_true"].to_numpy(float), 2)
    weight = np.tile(cells["n"] / 2, 2)

    def compute_loss(margin: np.ndarray) -> float:
        return weight @ np.logaddexp(0, (1 - 2 * target) * margin)

    optimizer = NewtonOptimizer(np.zeros(2), penalty=np.ones(2))
    while not optimizer.done:
        margin = optimizer.point @ inputs
        p = np.exp(-np.logaddexp(0, -margin))
        hessian = (inputs * weight * p * (1 - p)) @ inputs.T
        optimizer.advance(
            compute_loss(margin), inputs @ (weight * (p - target)), hessian
        )
    n = int(cells["n"].sum())
    return pd.DataFrame(
        [
            (
                *key,
                n,
                *optimizer.point,
                compute_loss(x) / n,
                compute_loss(optimizer.point @ inputs) / n,
            )
        ]
    )


def platt_scaling(predictions: DataFrame) -> DataFrame:
    """Fit the Platt scaling `slope` and `intercept` on the log-odds for each run and label.

    Both have an L2 penalty of 1. To avoid a scan per Newton step, a single pass aggregates the rows
    into a fine histogram of log-odds. Each cell is then represented by two points with the same mean
    and variance, which approximates the smooth loss to about nine digits.
    """
    clipped = f"least(greatest(p, {_CLIP_EPSILON}D), 1 - {_CLIP_EPSILON}D)"
    histogram_df = (
        _explode_by_label(predictions)
        .withColumn("x", F.expr(f"ln({clipped} / (1 - {clipped}))"))
        .groupBy(
            "run_id",
            "label",
            "came_true",
            F.expr(f"floor(x * {_CELLS_PER_UNIT}) AS cell"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean"),
            F.stddev_pop("x").alias("deviation"),
        )
    )
    result_fields = "n_rows bigint, slope double, intercept double, loss_before double, loss_after double"
    run_id_type = dict(predictions.dtypes)["run_id"]
    return histogram_df.groupBy("run_id", "label").applyInPandas(
        _fit_sigmoid, f"run_id {run_id_type}, label string, {result_fields}"
    )


def fit_score_curve(train_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of White's score on the Elo expectation. The model adds `calibrated_score`."""
    scores_df = train_df.groupBy(ELO_FEATURE).agg(
        F.avg(score("label")).alias("score"), F.count("*").alias("n")
    )
    return IsotonicRegression(
        featuresCol=ELO_FEATURE,
        labelCol="score",
        weightCol="n",
        predictionCol="calibrated_score",
    ).fit(scores_df)

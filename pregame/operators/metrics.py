"""Evaluation metrics, derived from each run's 3x3 confusion matrix and mean log loss in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions.predictions import has_valid_labels, row_log_loss
from pregame.schemas import LABELS

CLASS_METRICS = ("precision", "recall", "f1")
METRICS = (
    "accuracy",
    "balanced_accuracy",
    "macro_f1",
    "weighted_f1",
    "log_loss",
    *(f"{metric}_{label}" for label in LABELS for metric in CLASS_METRICS),
)
HEADLINE_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "macro_f1",
    "weighted_f1",
    "recall_draw",
    "log_loss",
)


def _sum_over_labels(template: str) -> str:
    return "(" + " + ".join(template.format(label) for label in LABELS) + ")"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def evaluate(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_rows`, the 14 `METRICS` and their underlying counts, grouped by `keys`. Supports streaming.

    Only rows with valid true and predicted labels count. Per-class metrics with a zero denominator are 0.
    Balanced accuracy averages over the labels present in `y_true`; macro F1 averages over all three.
    """
    confusion_counts = [
        F.expr(
            f"count_if(y_true = '{true_label}' AND y_pred = '{pred_label}') AS {true_label}_as_{pred_label}"
        )
        for true_label in LABELS
        for pred_label in LABELS
    ]
    marginal_totals, per_class_metrics = [], []
    for label in LABELS:
        true_positives = f"{label}_as_{label}"
        support = f"support_{label}"
        predicted = f"predicted_{label}"
        marginal_totals += [
            f"{_sum_over_labels(label + '_as_{}')} AS {support}",
            f"{_sum_over_labels('{}_as_' + label)} AS {predicted}",
        ]
        per_class_metrics += [
            f"{_safe_divide(true_positives, predicted)} AS precision_{label}",
            f"{_safe_divide(true_positives, support)} AS recall_{label}",
            f"{_safe_divide(f'2 * {true_positives}', f'{support} + {predicted}')} AS f1_{label}",
        ]
    overall_metrics = [
        f"try_divide({_sum_over_labels('{0}_as_{0}')}, n_rows) AS accuracy",
        f"try_divide({_sum_over_labels('recall_{}')}, {_sum_over_labels('sign(support_{})')}) AS balanced_accuracy",
        f"{_sum_over_labels('f1_{}')} / {len(LABELS)} AS macro_f1",
        f"try_divide({_sum_over_labels('f1_{0} * support_{0}')}, n_rows) AS weighted_f1",
    ]
    return (
        predictions.filter(has_valid_labels())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(row_log_loss()).alias("log_loss"),
            *confusion_counts,
        )
        .selectExpr("*", *marginal_totals)
        .selectExpr("*", *per_class_metrics)
        .selectExpr("*", *overall_metrics)
    )


def explode_class_metrics(evaluation: DataFrame) -> DataFrame:
    """Explode each `evaluate` row into one per class: `true_label`, `support`, `pred_*` counts and `CLASS_METRICS`."""
    class_structs = []
    for label in LABELS:
        fields = [
            f"'{label}' AS true_label",
            f"support_{label} AS support",
            *(f"{label}_as_{pred_label} AS pred_{pred_label}" for pred_label in LABELS),
            *(f"{metric}_{label} AS {metric}" for metric in CLASS_METRICS),
        ]
        class_structs.append(f"struct({', '.join(fields)})")
    return evaluation.selectExpr("*", f"inline(array({', '.join(class_structs)}))")


def confusion_matrices(evaluation: DataFrame, *keys: str) -> DataFrame:
    """Return a zero-filled confusion matrix for each `evaluate` row, with `true_*` rows and `pred_*` columns."""
    count_cols = (f"pred_{label}" for label in LABELS)
    return explode_class_metrics(evaluation).selectExpr(
        *keys, "'true_' || true_label AS true_label", *count_cols
    )

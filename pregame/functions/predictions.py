"""Column expressions for prediction rows, which hold `y_true`, `y_pred` and one probability per label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregame.schemas import LABELS, PROBABILITIES

# Probabilities are clipped to this minimum to avoid log(0).
PROBABILITY_FLOOR = 1e-15


def has_valid_labels() -> Column:
    """Check that both `y_true` and `y_pred` are valid labels."""
    return F.col("y_true").isin(*LABELS) & F.col("y_pred").isin(*LABELS)


def is_correct() -> Column:
    """Check that the predicted label matches the true label."""
    return F.col("y_true") == F.col("y_pred")


def row_log_loss() -> Column:
    """Compute per-row log loss after clipping and renormalizing; null if any probability is null or NaN."""
    clipped = {
        label: f"least(greatest(proba_{label}, {PROBABILITY_FLOOR}D), 1D)"
        for label in LABELS
    }
    all_valid = " AND ".join(
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in PROBABILITIES
    )
    label_cases = " ".join(
        f"WHEN '{label}' THEN {value}" for label, value in clipped.items()
    )
    total = " + ".join(clipped.values())
    return F.expr(
        f"CASE WHEN {all_valid} THEN -ln(CASE y_true {label_cases} END / ({total})) END"
    )

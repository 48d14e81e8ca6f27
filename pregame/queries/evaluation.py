"""Queries that evaluate recorded model runs from their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregame.models import calibration
from pregame.operators import comparison, metrics
from pregame.operators.skew import lookup_join
from pregame.plans.tracking import export_artifacts
from pregame.schemas import PREDICTIONS
from pregame.sources.datasets import read_csv
from pregame.sources.tables import read_dataset, read_table
from pregame.storage import allocate_work_folder


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _read_runs_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), _read_predictions(spark, data_dir)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 evaluation metrics for each run."""
    return metrics.evaluate(_read_predictions(spark, data_dir), "run_id").select(
        "run_id", "n_rows", *metrics.METRICS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, precision, recall and F1 per run and label."""
    class_metrics = metrics.explode_class_metrics(
        metrics.evaluate(_read_predictions(spark, data_dir), "run_id")
    )
    return class_metrics.selectExpr(
        "run_id", "true_label AS label", "support", *metrics.CLASS_METRICS
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.confusion_matrices(
        metrics.evaluate(_read_predictions(spark, data_dir), "run_id"), "run_id"
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by log loss within each experiment and split."""
    return comparison.leaderboard(*_read_runs_and_predictions(spark, data_dir))


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export predictions and confusion matrices for all known runs to CSV, then read the predictions back."""
    runs, predictions = _read_runs_and_predictions(spark, data_dir)
    run_names = runs.selectExpr("run_id", "model || '__' || split AS run_name")
    id_column, *value_columns = PREDICTIONS
    export_df = lookup_join(predictions, run_names, ["run_id"], "inner").select(
        "run_id", id_column, "run_name", *value_columns
    )
    folder = allocate_work_folder(spark, "artifacts")
    export_artifacts(
        export_df,
        metrics.confusion_matrices(metrics.evaluate(export_df, "run_id"), "run_id"),
        folder,
    )
    return read_csv(spark, f"{folder}/predictions", export_df.schema).select(
        *export_df.columns
    )


def pooled_temporal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's performance gap between the pooled and temporal splits."""
    return comparison.pooled_temporal_gap(*_read_runs_and_predictions(spark, data_dir))


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of runs from the same experiment and split on each shared game."""
    return comparison.paired_comparison(*_read_runs_and_predictions(spark, data_dir))


def metrics_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per run and rating-gap bucket."""
    return comparison.metrics_by_rating_gap(
        _read_predictions(spark, data_dir), read_dataset(spark, data_dir)
    )


def draw_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's trade-off between draw recall and accuracy across thresholds, without retraining."""
    return comparison.draw_tradeoff(_read_predictions(spark, data_dir))


def log_loss_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's log loss."""
    return comparison.log_loss_intervals(_read_predictions(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency per run and label."""
    return calibration.calibration_table(_read_predictions(spark, data_dir))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per run and label, and report the improvement."""
    return calibration.platt_scaling(_read_predictions(spark, data_dir))

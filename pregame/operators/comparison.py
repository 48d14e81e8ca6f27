"""Compare recorded runs `(run_id, experiment, model, split, started_at)` by their predictions."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregame.functions.predictions import has_valid_labels, is_correct, row_log_loss
from pregame.operators.matrix import has_finite_values
from pregame.operators.metrics import HEADLINE_METRICS, evaluate
from pregame.operators.running import running_sum, with_running_aggregates
from pregame.operators.skew import lookup_join, compute_salt_counts, ensure_parallelism
from pregame.schemas import PROBABILITIES
from pregame.storage import reliable_checkpoint

# Losses within this tolerance are treated as equal.
_LOSS_MARGIN = 1e-9


def leaderboard(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return every run with its metrics and its log loss rank (`place`) within its experiment and split."""
    rank_window = Window.partitionBy("experiment", "split").orderBy(
        F.round("log_loss", 6).asc_nulls_last(), "model", "run_id"
    )
    return (
        runs.join(evaluate(predictions, "run_id"), "run_id", "left")
        .fillna({"n_rows": 0})
        .withColumn("place", F.row_number().over(rank_window).cast("bigint"))
        .select(
            "run_id",
            "experiment",
            "split",
            "model",
            "place",
            "n_rows",
            *HEADLINE_METRICS,
        )
    )


def pooled_temporal_gap(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare each model's latest pooled and temporal runs to measure the optimistic bias of pooled splits."""
    split_types = ("pooled", "temporal")
    fields = ("run_id", "accuracy", "log_loss")
    latest_run_aggs = (
        F.max(
            F.when(
                F.col("split").startswith(split_type), F.struct("started_at", *fields)
            )
        ).alias(split_type)
        for split_type in split_types
    )
    return (
        runs.join(evaluate(predictions, "run_id"), "run_id")
        .groupBy("experiment", "model")
        .agg(*latest_run_aggs)
        .dropna(subset=split_types)
        .selectExpr(
            "experiment",
            "model",
            *(
                f"{split_type}.{field} AS {split_type}_{field}"
                for field in fields
                for split_type in split_types
            ),
            f"if(pooled.log_loss >= {_LOSS_MARGIN}, temporal.log_loss / pooled.log_loss, NULL) AS log_loss_ratio",
        )
    )


def metrics_by_rating_gap(
    predictions: DataFrame,
    dataset: DataFrame,
    band_width: int = 100,
    max_band: int = 500,
) -> DataFrame:
    """Compute each run's metrics per band of absolute rating gap. Rows with an unknown gap go in band -1."""
    bands = dataset.filter("abs_rating_diff >= 0").selectExpr(
        "row_id",
        f"least(abs_rating_diff DIV {band_width} * {band_width}, {max_band}) AS gap_band",
    )
    scored = predictions.filter(has_valid_labels()).select(
        "run_id",
        "row_id",
        is_correct().alias("is_right"),
        F.expr("y_true = 'draw' AS is_draw"),
        row_log_loss().alias("loss"),
    )
    return (
        scored.join(bands, "row_id", "left")
        .fillna({"gap_band": -1})
        .groupBy("run_id", "gap_band")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("avg(int(is_right)) AS accuracy"),
            F.expr("avg(int(is_draw)) AS draw_share"),
            F.avg("loss").alias("log_loss"),
        )
    )


def paired_comparison(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """For each pair of runs on the same experiment and split, count the shared games on which each did better.

    Predictions are self-joined by game. A run predicts each game once, so a join key has one row per run of
    the split regardless of the number of games, and the joined rows are partially aggregated before the shuffle.
    """
    scored = predictions.filter(has_valid_labels()).select(
        "run_id", "row_id", is_correct().alias("is_right"), row_log_loss().alias("loss")
    )
    run_scores = lookup_join(
        scored, runs.select("run_id", "experiment", "split"), ["run_id"], "inner"
    )
    return (
        run_scores.alias("a")
        .join(run_scores.alias("b"), ["row_id", "experiment", "split"])
        .filter("a.run_id < b.run_id")
        .groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("count_if(a.is_right AND NOT b.is_right) AS only_a_right"),
            F.expr("count_if(b.is_right AND NOT a.is_right) AS only_b_right"),
            F.expr(f"count_if(b.loss - a.loss > {_LOSS_MARGIN}) AS a_lower_loss"),
            F.expr(f"count_if(a.loss - b.loss > {_LOSS_MARGIN}) AS b_lower_loss"),
        )
    )


def draw_tradeoff(predictions: DataFrame) -> DataFrame:
    """Compute draw precision, draw recall and overall accuracy per run and draw probability `threshold`.

    Rows at or above the threshold are predicted as draws, the rest as wins for the likelier side (Black on ties).
    Only rows with three finite probabilities are included. Each distinct draw probability is a threshold, and
    `threshold_rank` 1 is the highest.
    """
    valid_predictions = predictions.filter(
        has_valid_labels() & has_finite_values(predictions, PROBABILITIES)
    )
    counts = reliable_checkpoint(
        valid_predictions.groupBy("run_id", F.col("proba_draw").alias("threshold")).agg(
            F.expr("1L AS steps"),
            F.expr("count(*) AS calls"),
            F.expr("count_if(y_true = 'draw') AS draws"),
            F.expr(
                "count_if(y_true = if(proba_win > proba_loss, 'win', 'loss')) AS sides"
            ),
        )
    )
    totals = counts.groupBy("run_id").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("calls", "draws", "sides"))
    )
    running_sums = {
        f"n_{name}": running_sum(name) for name in ("steps", "calls", "draws", "sides")
    }
    curve = with_running_aggregates(
        counts, ["run_id"], [F.desc("threshold")], **running_sums
    )
    return lookup_join(
        curve,
        totals,
        ["run_id"],
        salts=compute_salt_counts(counts, ["run_id"]),
        by="threshold",
    ).selectExpr(
        "run_id",
        "n_steps AS threshold_rank",
        "threshold",
        "n_calls AS n_draw_calls",
        "n_draws / n_calls AS precision_draw",
        "n_draws / greatest(all_draws, 1) AS recall_draw",
        "(n_draws + all_sides - n_sides) / all_calls AS accuracy",
    )


def _poisson_from_hash(hash_column: str) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) sample using the inverse CDF."""
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(count) for count in range(15)
    )
    cases = (
        f"WHEN {hash_column} < {int((p - 0.5) * 2**64)} THEN {n}"
        for n, p in enumerate(cdf)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 15 END")


def log_loss_intervals(
    predictions: DataFrame,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each run's log loss with a Poisson bootstrap confidence interval.

    Instead of sampling with replacement, every row gets an independent Poisson weight in every
    resample. Weights do not depend on other rows, so only partial sums per run and resample are shuffled.
    """
    losses = ensure_parallelism(predictions.filter(has_valid_labels())).select(
        "run_id",
        F.xxhash64(F.lit(seed), "run_id", "row_id").alias("row_hash"),
        row_log_loss().alias("loss"),
    )
    resample_means = (
        losses.filter("loss IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .withColumn("ticket", F.xxhash64("row_hash", "resample"))
        # Resample 0 gives every row weight 1, which yields the exact mean.
        .withColumn(
            "times",
            F.when(F.col("resample") == 0, 1).otherwise(_poisson_from_hash("ticket")),
        )
        .groupBy("run_id", "resample")
        .agg(
            F.expr("sum(times) AS size"),
            F.expr("try_divide(sum(times * loss), sum(times)) AS mean"),
        )
    )
    tail_probability = (1 - confidence_level) / 2
    return resample_means.groupBy("run_id").agg(
        F.min_by("size", "resample").alias("n_rows"),
        F.min_by("mean", "resample").alias("log_loss"),
        F.percentile(F.expr("if(resample > 0, mean, NULL)"), tail_probability).alias(
            "lower_bound"
        ),
        F.percentile(
            F.expr("if(resample > 0, mean, NULL)"), 1 - tail_probability
        ).alias("upper_bound"),
    )

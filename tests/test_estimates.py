"""Tests for calibration curves, resampling and sketches against exact results on the edge-case tables."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pregame.operators.metrics import evaluate
from pregame.operators.profile import feature_quantiles
from pregame.operators.reports import player_coverage
from pregame.queries import (
    datasets,
    evaluation,
    evaluation_sql,
    games_sql,
    modeling,
    players,
)
from pregame.schemas import ELO_FEATURE, PREDICTIONS, ddl
from pregame.sources.tables import create_local_df
from tests.brute_force import find_gradient_root, hold_out_latest, load_complete_rows
from tests.support import make_games, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def counted(awkward_dir):
    return run_sql(
        awkward_dir,
        f"WITH {evaluation_sql.build_metric_ctes('run_predictions')} FROM counted",
    ).to_pandas()


def test_absent_label_counts_toward_macro_f1_but_not_balanced_accuracy(spark):
    predictions_df = create_local_df(
        spark,
        [(1, label, label, None, None, None) for label in ("win", "loss")],
        ddl(PREDICTIONS),
    )
    metrics = (
        "balanced_accuracy",
        "macro_f1",
        "weighted_f1",
        "precision_draw",
        "log_loss",
    )
    assert collect_sorted_tuples(evaluate(predictions_df), *metrics) == [
        (1, 2 / 3, 1, 0, None)
    ]


def fit_sigmoid(x, target):
    def gradient(weights):
        residuals = 1 / (1 + np.exp(-weights[0] * x - weights[1])) - target
        return np.array([residuals @ x, residuals.sum()]) + weights

    slope, intercept = find_gradient_root(gradient, 2)
    losses = (
        np.mean(np.logaddexp(0, margin) - target * margin)
        for margin in (x, slope * x + intercept)
    )
    return len(x), slope, intercept, *losses


def test_platt_scaling_matches_reference_fit_on_all_rows(spark, awkward_dir, counted):
    fits = evaluation.platt_calibration(spark, awkward_dir).collect()
    assert len(fits) == 3 * counted.dropna(subset="loss").run_id.nunique()
    for fit in fits:
        run_pdf = counted[counted.run_id == fit.run_id].dropna(
            subset=f"proba_{fit.label}"
        )
        p = run_pdf[f"proba_{fit.label}"].clip(1e-6, 1 - 1e-6).to_numpy()
        expected = fit_sigmoid(
            np.log(p / (1 - p)), (run_pdf.y_true == fit.label).to_numpy()
        )
        assert_allclose(tuple(fit)[2:], expected, atol=1e-8)


def test_isotonic_curve_matches_min_max_formula(spark, awkward_dir):
    train, test = hold_out_latest(load_complete_rows(awkward_dir))
    score_stats = (
        train.label.map({"win": 1, "draw": 0.5, "loss": 0})
        .groupby(train[ELO_FEATURE])
        .agg(["sum", "size"])
    )
    cum_score, cum_count = (
        np.append(0, score_stats[name].cumsum()) for name in score_stats
    )
    curve = [
        max(
            (
                (cum_score[k + 1 :] - cum_score[i])
                / (cum_count[k + 1 :] - cum_count[i])
            ).min()
            for i in range(k + 1)
        )
        for k in range(len(score_stats))
    ]
    actual = (
        modeling.isotonic_calibration(spark, awkward_dir).orderBy("row_id").toPandas()
    )
    assert_allclose(
        actual.calibrated_score,
        np.interp(test[ELO_FEATURE], score_stats.index, curve),
        atol=1e-12,
    )


def test_bootstrap_bounds_approximate_normal_confidence_interval(
    spark, awkward_dir, counted
):
    losses = counted.dropna(subset="loss").groupby("run_id").loss
    actual = (
        evaluation.log_loss_bootstrap(spark, awkward_dir)
        .toPandas()
        .set_index("run_id")
        .sort_index()
    )
    assert list(actual.n_rows) == list(losses.size())
    assert_allclose(actual.log_loss, losses.mean())
    std_error = losses.std(ddof=0) / np.sqrt(losses.size())
    for bound, sign in ((actual.lower_bound, -1), (actual.upper_bound, 1)):
        assert (
            abs(bound - (losses.mean() + sign * 1.96 * std_error))
            <= 0.8 * std_error + 1e-9
        ).all()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    pdf = load_complete_rows(awkward_dir)
    quantiles = datasets.approx_feature_quantiles(spark, awkward_dir).collect()
    assert len(quantiles) == 3 * 16 * 5
    for label, feature, percent, n, value in quantiles:
        values = pdf[feature][pdf.label == label]
        assert n == len(values) and value in set(values)
        assert (values < value).sum() <= n * (percent / 100 + 0.001) + 1
        assert (values <= value).sum() >= n * (percent / 100 - 0.001) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_dir):
    statement = f"""{games_sql.WITH_GAMES}
        SELECT coalesce(strftime(end_time, '%Y-%m'), 'all') AS period, count(*),
               len(list_distinct(list(white_player) || list(black_player))),
               count(DISTINCT list_sort([white_player, black_player])) FILTER (white_player != black_player)
        FROM described WHERE end_time IS NOT NULL GROUP BY ROLLUP (strftime(end_time, '%Y-%m')) ORDER BY 1"""
    expected = run_sql(awkward_dir, statement).to_pandas()
    actual = (
        players.approx_distinct_players(spark, awkward_dir).orderBy("period").toPandas()
    )
    assert (
        actual.iloc[:, :2].to_numpy().tolist()
        == expected.iloc[:, :2].to_numpy().tolist()
    )
    assert_allclose(actual.iloc[:, 2:], expected.iloc[:, 2:], rtol=0.03)
    assert collect_sorted_tuples(player_coverage(make_games(spark, {}))) == [
        ("all", 0, 0, 0)
    ]


def test_quantile_rank_error_is_bounded_after_sketch_compression(spark):
    n_rows = 200_003
    df = spark.range(0, n_rows, 1, 7).selectExpr(
        "'win' AS label", f"double(id * 7919 % {n_rows}) AS rank"
    )
    quantiles = collect_sorted_tuples(
        feature_quantiles(df), "percent", "quantile_value"
    )
    rank_errors = [
        abs(value + 1 - n_rows * percent / 100) for percent, value in quantiles
    ]
    assert 1 < max(rank_errors) <= 0.001 * n_rows + 1

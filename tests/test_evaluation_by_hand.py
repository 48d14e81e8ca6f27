"""Tests for dataset and model run reports against hand-computed expected values."""

import math
from datetime import datetime

import pytest

from pregame.models.calibration import calibration_table
from pregame.operators import comparison, profile
from pregame.operators.splits import temporal_split
from pregame.schemas import INPUT_TABLES
from pregame.sources.tables import create_local_df
from tests.support import make_dataset, collect_sorted_tuples

LN_2 = math.log(2)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def runs(spark):
    rows = [
        (1, "m", "pooled"),
        (2, "m", "pooled"),
        (3, "m", "temporal"),
        (4, "idle", "pooled"),
    ]
    rows = [
        (run_id, "x", model, split, datetime(2025, 1, 9 - run_id))
        for run_id, model, split in rows
    ]
    return create_local_df(spark, rows, INPUT_TABLES["model_runs"])


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [
        (1, 1, "win", "win", 0.5, 0.25, 0.25),
        (1, 2, "draw", "win", 0.5, 0.25, 0.25),
        (1, 3, "Win", "win", 1.0, 0.0, 0.0),
        (2, 1, "win", "win", 1.0, 0.0, 0.0),
        (2, 2, "draw", "draw", 1.5, None, 0.0),
        (3, 9, "loss", "win", 0.75, 0.125, 0.125),
    ]
    return create_local_df(spark, rows, INPUT_TABLES["run_predictions"])


def test_leaderboard_ranks_within_split_and_lists_runs_without_predictions_last(
    runs, predictions
):
    leaderboard_df = comparison.leaderboard(runs, predictions)
    assert collect_sorted_tuples(
        leaderboard_df, "run_id", "place", "n_rows", "accuracy", "macro_f1", "log_loss"
    ) == approx_rows(
        (1, 2, 2, 0.5, 2 / 9, 1.5 * LN_2),
        (2, 1, 2, 1, 2 / 3, 0),
        (3, 1, 1, 0, 0, 3 * LN_2),
        (4, 3, 0, None, None, None),
    )


def test_pooled_temporal_gap_compares_latest_runs(runs, predictions):
    assert collect_sorted_tuples(
        comparison.pooled_temporal_gap(runs, predictions)
    ) == approx_rows(("x", "m", 1, 3, 0.5, 0, 1.5 * LN_2, 3 * LN_2, 2))


def test_paired_comparison_uses_games_common_to_both_runs(runs, predictions):
    assert collect_sorted_tuples(comparison.paired_comparison(runs, predictions)) == [
        (1, 2, 2, 0, 1, 0, 1)
    ]


def test_rating_gap_buckets_are_capped_and_unknown_gaps_get_separate_bucket(
    spark, predictions
):
    dataset_df = make_dataset(spark, {"abs_rating_diff": 199}, {"abs_rating_diff": 950})
    assert collect_sorted_tuples(
        comparison.metrics_by_rating_gap(predictions.filter("run_id > 1"), dataset_df)
    ) == approx_rows(
        (2, 100, 1, 1, 0, 0), (2, 500, 1, 1, 1, None), (3, -1, 1, 0, 0, 3 * LN_2)
    )


def test_calibration_excludes_invalid_probabilities(predictions):
    assert collect_sorted_tuples(
        calibration_table(predictions).filter("label = 'win'")
    ) == [
        (1, "win", 5, 2, 0.5, 0.5),
        (2, "win", 9, 1, 1.0, 1.0),
        (3, "win", 7, 1, 0.75, 0.0),
    ]


def test_tied_draw_probabilities_share_one_threshold(spark):
    cases = [
        ("draw", 0.3, 0.4, 0.3),
        ("win", 0.6, 0.2, 0.2),
        ("draw", 0.2, 0.2, 0.6),
        ("loss", 0.5, 0.0, 0.5),
    ]
    rows = [
        (1, n, y_true, "win", *p)
        for n, (y_true, *p) in enumerate([*cases, ("draw", math.nan, 0.9, 0.1)])
    ]
    predictions_df = create_local_df(
        spark,
        [*rows, (2, 0, "win", "win", 1.0, 7.0, 0.0)],
        INPUT_TABLES["run_predictions"],
    )
    assert collect_sorted_tuples(comparison.draw_tradeoff(predictions_df)) == [
        (1, 1, 0.4, 1, 1.0, 0.5, 0.75),
        (1, 2, 0.2, 3, 2 / 3, 1.0, 0.75),
        (1, 3, 0.0, 4, 0.5, 1.0, 0.5),
        (2, 1, 7.0, 1, 0.0, 0.0, 0.0),
    ]


def test_detects_each_violation_type(spark):
    row_overrides = [
        {"game_url": "u"},
        {"game_url": "u", "event": None},
        {"label": "Win", "rating_diff": 5},
        {"mean_rating": 0.001, "elo_expected_white": 0.6},
        {"in_tourn_points_diff_pre": 1.0, "in_tourn_black_streak": -1},
        {"round_number": 1, "in_tourn_black_games_played": 1},
    ]
    dataset_df = make_dataset(
        spark,
        *({"elo_expected_white": 0.5, **overrides} for overrides in row_overrides)
    )
    assert collect_sorted_tuples(profile.find_violations(dataset_df)) == [
        (2, "no_event"),
        (2, "repeated_url"),
        (3, "incomplete"),
        (4, "elo_math"),
        (4, "rating_math"),
        (5, "form_range"),
        (5, "points_math"),
        (6, "first_round_form"),
    ]


def test_feature_drift_groups_tied_values(spark):
    ratings = [("e1", 1), ("e1", 2), (None, 2), ("e1", 3), ("e2", 2), ("e2", 4)]
    dataset_df = make_dataset(
        spark, *({"event": event, "white_rating": rating} for event, rating in ratings)
    )
    drift = {
        feature: stats
        for feature, *stats in collect_sorted_tuples(
            profile.feature_drift(dataset_df, temporal_split(dataset_df))
        )
    }
    assert (len(drift), drift["white_rating"], drift["black_rating"]) == (
        16,
        [2, 3, 0.5],
        [0, 0, 0],
    )


def test_actual_vs_expected_score_by_rating_gap_and_streak(spark):
    columns = (
        "label",
        "rating_diff",
        "mean_rating",
        "elo_expected_white",
        "in_tourn_white_streak",
    )
    games = [
        ("win", -1, 2599.5, 0.5, 2),
        ("draw", -100, 2400.0, 0.25, 2),
        ("loss", 100, 2600.0, 0.75, 0),
    ]
    dataset_df = make_dataset(spark, *(dict(zip(columns, game)) for game in games))
    assert collect_sorted_tuples(profile.elo_fit_by_gap(dataset_df)) == [
        (-100, 2400, 2, 0.5, 0.75, 0.375),
        (100, 2600, 1, 0, 0, 0.75),
    ]
    assert collect_sorted_tuples(profile.streak_effect(dataset_df)) == [
        (0, 4, 0.375, 0.5625),
        (2, 2, 0.75, 0.375),
    ]

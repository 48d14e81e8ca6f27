"""Test fitted strengths and live ratings against brute-force reference implementations."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from pregame.models.strength import fit_strengths
from pregame.operators.live_ratings import live_ratings
from pregame.queries import games_sql, players
from pregame.session import TASK_ROWS_SETTING, settings
from tests.brute_force import find_gradient_root
from tests.support import DRAW, make_games, run_sql, collect_sorted_tuples
from tests.work_done import generate_games, work_done


@pytest.fixture(scope="module")
def contests(awkward_dir):
    sql = "FROM games WHERE label IS NOT NULL AND white_player != black_player ORDER BY round_number, seq"
    return run_sql(awkward_dir, f"{games_sql.WITH_GAMES} {sql}").to_pandas()


def assert_optimal(actual, games):
    white, black = (
        pd.get_dummies(side, dtype=int)
        for side in (games.white_player, games.black_player)
    )
    indicators = white.sub(black, fill_value=0)
    design = indicators.to_numpy()
    scores = games.white_score.to_numpy()
    strengths = find_gradient_root(
        lambda s: design.T @ (1 / (1 + math.e ** (-design @ s)) - scores) + s,
        len(indicators.columns),
    )
    actual = actual.toPandas().set_index("player")
    assert actual.n_games.to_dict() == indicators.abs().sum().to_dict()
    assert_allclose(
        actual.fitted_rating[indicators.columns],
        2500 + 400 * strengths / math.log(10),
        atol=1e-4,
        rtol=0,
    )


def test_strengths_match_reference(spark, awkward_dir, contests):
    assert_optimal(players.fitted_player_strength(spark, awkward_dir), contests)


def test_strengths_with_player_skew_and_broadcast_joins_disabled(spark, tiny_tasks):
    results = [
        ("a", "b", 1),
        ("a", "b", 1),
        ("b", "a", 0.5),
        ("b", "c", 1),
        ("d", "c", 1),
        ("e", "f", 1),
    ]
    results += [("a", f"guest {i}", 1) for i in range(8)]
    overrides = (
        {"white_username": w, "black_username": b, **(DRAW if score < 1 else {})}
        for w, b, score in results
    )
    games = make_games(spark, *overrides)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        strengths = fit_strengths(games)
    assert_optimal(
        strengths,
        pd.DataFrame(results, columns=["white_player", "black_player", "white_score"]),
    )


@pytest.mark.parametrize(
    "task_rows", [200_000, 200, 5], ids=["all events small", "one large", "all large"]
)
def test_live_ratings_match_sequential_replay(spark, awkward_dir, contests, task_rows):
    current_ratings, expected = {}, []
    for (event, round_number), games in contests.dropna(subset="rating_diff").groupby(
        ["event", "round_number"]
    ):
        deltas_by_player = defaultdict(list)
        for game in games.itertuples():
            white_rating = current_ratings.setdefault(
                (event, game.white_player), game.white_rating
            )
            black_rating = current_ratings.setdefault(
                (event, game.black_player), game.black_rating
            )
            delta = 32 * (
                game.white_score - 1 / (1 + 10 ** ((black_rating - white_rating) / 400))
            )
            deltas_by_player[game.white_player].append(delta)
            deltas_by_player[game.black_player].append(-delta)
        for player, deltas in sorted(deltas_by_player.items()):
            rating_before = current_ratings[event, player]
            current_ratings[event, player] += sum(deltas) / len(deltas)
            ratings = (
                pytest.approx(rating, rel=1e-12)
                for rating in (rating_before, current_ratings[event, player])
            )
            expected.append((event, round_number, player, *ratings))
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        assert collect_sorted_tuples(players.elo_replay(spark, awkward_dir)) == expected


@pytest.mark.parametrize("operator", [fit_strengths, live_ratings])
def test_returns_no_rows_without_eligible_games(spark, operator):
    assert operator(make_games(spark, {"black_username": "ANN"})).isEmpty()


def test_live_ratings_of_large_event_are_not_collected_to_driver(spark):
    username_exprs = {
        "white_username": "md5(string(id))",
        "black_username": "md5(string(-1 - id))",
    }
    games = generate_games(
        spark, 20_000, event="'open'", round_number="1 + id % 2", **username_exprs
    )
    with settings(spark, {TASK_ROWS_SETTING: 1000}), work_done(spark) as metrics:
        assert live_ratings(games).count() == 40_000
    assert 0 < metrics.result_bytes < 32 * 40_000, "less than one copy of the names"


def test_strength_fit_iterations_do_not_shuffle_players(spark):
    username_exprs = {
        f"{side}_username": f"string(pmod(xxhash64(id, '{side}'), 2000))"
        for side in ("white", "black")
    }
    with work_done(spark) as metrics:
        strengths = fit_strengths(generate_games(spark, 2000, **username_exprs))
    assert strengths.agg(F.avg("fitted_rating")).first()[0] == pytest.approx(2500)
    assert 0 < metrics.shuffled_rows < 16 * 2000

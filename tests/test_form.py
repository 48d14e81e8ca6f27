"""Tests that player form features depend only on earlier rounds of the same event."""

import pytest
from pyspark.sql import functions as F

from pregame.operators.dedup import deduplicate_games
from pregame.operators.form import attach_form, pre_round_form
from pregame.schemas import FORM_FEATURES
from pregame.sources.tables import read_games
from tests.support import (
    DRAW,
    LOSS,
    assert_same_rows,
    make_games,
    collect_sorted_tuples,
)

INITIAL_FORM = (0.0, 0, 0, 0.5)
RESULTS = {"W": {}, "D": DRAW, "L": LOSS, "?": {"white_result": "mystery"}}
HISTORIES = {
    "": INITIAL_FORM,
    "?": INITIAL_FORM,
    "W": (1.0, 1, 1, 1.0),
    "L": (0.0, 1, -1, 0.0),
    "WWD": (2.5, 3, 0, 5 / 6),
    "WDLL": (1.5, 4, -2, 1 / 6),
    "W?W": (2.0, 2, 2, 1.0),
    "LW????": (1.0, 2, 1, 0.5),
    "WLWWW?WW": (6.0, 7, 5, 1.0),
}


def collect_form_by_key(games_df, *keys, player="ann", **options):
    rows = (
        pre_round_form(games_df, **options).filter(F.col("player") == player).collect()
    )
    return {tuple(row[key] for key in keys): tuple(row)[3:] for row in rows}


@pytest.mark.parametrize(
    ("round_step", "seq_step"),
    [(2, -1), (0, 1), (0, 30_000), (0, 10**9)],
    ids=[
        "rounds missed and delivered backwards",
        "one round",
        "one round in stretches",
        "one round, far apart",
    ],
)
def test_form_reflects_result_history(spark, round_step, seq_step):
    games = []
    for history in HISTORIES:
        games += [
            {"event": history, "round_number": n * round_step, **RESULTS[r]}
            for n, r in enumerate(history)
        ]
        games.append({"event": history, "round_number": 99})
    games = make_games(
        spark, *({**game, "seq": n * seq_step} for n, game in enumerate(games))
    )
    form = collect_form_by_key(games, "event", "round_number")
    assert {history: form[history, 99] for history in HISTORIES} == HISTORIES


def test_result_affects_only_later_rounds_of_same_event(spark):
    games_df = make_games(
        spark, {}, {}, {"round_number": 2}, {"event": "e2", "round_number": 3}
    )
    assert collect_form_by_key(games_df, "event", "round_number") == {
        ("e1", 1): INITIAL_FORM,
        ("e1", 2): (2, 2, 2, 1),
        ("e2", 3): INITIAL_FORM,
    }


def test_same_player_on_both_sides_counts_white_result_first(spark):
    games_df = make_games(spark, {"black_username": "ANN"}, {"round_number": 2})
    assert collect_form_by_key(games_df, "round_number")[2,] == (1, 2, -1, 0.5)


def test_recent_games_window_is_configurable(spark):
    games_df = make_games(spark, {}, DRAW, LOSS, LOSS, {"round_number": 2})
    assert (
        collect_form_by_key(games_df, "round_number", recent_games=4)[2,][-1] == 1.5 / 4
    )


def test_form_is_joined_by_player_for_each_colour(spark):
    swapped_game = {"round_number": 2, "white_username": "BEN", "black_username": "Ann"}
    games_df = make_games(
        spark, {}, swapped_game, {"round_number": 2, "white_username": ""}
    )
    assert collect_sorted_tuples(attach_form(games_df), "seq", *FORM_FEATURES) == [
        (1, 0, 0, 0, 0, 0, 0, 0, 0.5, 0.5),
        (2, 0, 1, -1, -1, 1, 1, 1, 0, 1),
        (3, 0, 0, 0, 0, -1, 0, 1, 0.5, 0),
    ]


@pytest.mark.parametrize("round_number", [1, 3])
def test_current_and_future_results_do_not_leak_into_features(
    spark, awkward_dir, round_number
):
    games_df = deduplicate_games(read_games(spark, awkward_dir))
    is_prior_round = F.col("round_number") < round_number
    modified_df = games_df.withColumns(
        {
            name: F.when(is_prior_round, F.col(name)).otherwise("timeout")
            for name in ("white_result", "black_result")
        }
    )

    def compute_features(df):
        return (
            attach_form(df)
            .filter(F.col("round_number") <= round_number)
            .select("seq", *FORM_FEATURES)
        )

    assert_same_rows(
        compute_features(modified_df.repartition(5)), compute_features(games_df)
    )

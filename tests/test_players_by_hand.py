"""Test game and player reports on small inputs with hand-computed results."""

from datetime import datetime

import pytest

from pregame.operators import components, history, openings, reports
from pregame.operators.dedup import find_conflicting_duplicates
from pregame.schemas import INPUT_TABLES
from pregame.sources.tables import create_local_df
from tests.support import DRAW, LOSS, make_games, collect_sorted_tuples

SWAPPED_COLOURS = {"white_username": "BEN", "black_username": "Ann"}


def day(number):
    return datetime(2025, 1, number)


def make_game_on_day(number, **overrides):
    """Build a game in the given day's event, ending exactly when the next day's event starts."""
    return {
        "event": f"e{number}",
        "start_time": day(number),
        "end_time": day(number + 1),
        **overrides,
    }


def between(white, black, **overrides):
    return {"white_username": white, "black_username": black, **overrides}


@pytest.fixture(scope="module")
def season(spark):
    """Build three daily events. Ann's day 3 history has her four scored day 1 games; the day 2 game ends too late."""
    return make_games(
        spark,
        make_game_on_day(1, eco="B20"),
        make_game_on_day(1, eco="A00", white_result="timeout", black_result="win"),
        make_game_on_day(1, eco="B20", **DRAW),
        make_game_on_day(1, eco="C50", **SWAPPED_COLOURS, **LOSS),
        make_game_on_day(1, eco="A00", white_result=None, black_result=None),
        make_game_on_day(2, eco="B20"),
        make_game_on_day(3),
        make_game_on_day(3, **SWAPPED_COLOURS),
        make_game_on_day(3, black_username=None),
    )


def test_history_counts_other_events_that_ended_strictly_earlier(season):
    assert collect_sorted_tuples(
        history.player_history(season).filter("player = 'ann'")
    ) == [
        ("e1", "ann", 0, None, None, None, None),
        ("e2", "ann", 0, None, None, None, None),
        ("e3", "ann", 4, 0.625, 0.25, 0.25, 0.5),
    ]


def test_head_to_head_is_relative_to_current_white_player(season):
    rows = collect_sorted_tuples(history.head_to_head(season).filter("seq > 5"))
    assert rows == [(6, 0, 0, 0, 0), (7, 4, 2, 1, 1), (8, 4, 1, 1, 2), (9, 0, 0, 0, 0)]


def test_opening_repertoire_groups_by_colour_and_breaks_ties_alphabetically(season):
    assert collect_sorted_tuples(
        openings.opening_repertoire(season).filter("player = 'ann' AND event > 'e1'")
    ) == [
        ("e2", "ann", "white", 0, 0, None, None),
        ("e3", "ann", "black", 1, 1, "C50", 1.0),
        ("e3", "ann", "white", 4, 2, "A00", 0.5),
    ]


def test_profile_as_of_join_uses_latest_prior_snapshot_including_nulls(spark):
    snapshots = [
        (1, "ANN", day(1), "FM", 0, 2000, 2100),
        (3, "Ann", day(2), None, 0, 2300, None),
        (2, "ann", day(2), "IM", 0, 2200, 2200),
        (4, "ben", day(3), "GM", 0, 2600, 2600),
    ]
    games = make_games(
        spark,
        make_game_on_day(2),
        make_game_on_day(3, **SWAPPED_COLOURS),
        make_game_on_day(4, start_time=None),
    )
    profiles = create_local_df(spark, snapshots, INPUT_TABLES["player_snapshots"])
    assert collect_sorted_tuples(history.profiles_before_games(games, profiles)) == [
        (1, "FM", 2000, 2100, None, None, None),
        (2, None, None, None, None, 2300, None),
        (3, None, None, None, None, None, None),
    ]


def test_standings_break_ties_by_opponent_points(spark):
    games = make_games(
        spark,
        between("a", "b"),
        between("b", "c"),
        between("d", "e", **DRAW),
        between("f", None),
    )
    assert collect_sorted_tuples(reports.event_standings(games).drop("event")) == [
        ("a", 1, 1.0, 1.0, 1),
        ("b", 2, 1.0, 1.0, 1),
        ("c", 1, 0.0, 1.0, 6),
        ("d", 1, 0.5, 0.5, 4),
        ("e", 1, 0.5, 0.5, 4),
        ("f", 1, 1.0, 0.0, 3),
    ]


def test_rating_changes_are_compared_with_previous_round_result(spark):
    rounds = [
        (1, 2500, {}),
        (2, 2508, LOSS),
        (3, 2501, {}),
        (4, 2490, LOSS),
        (6, 2400, {}),
        (7, 2410, {}),
    ]
    games = (
        {"round_number": n, "white_rating": rating, "black_username": None, **result}
        for n, rating, result in rounds
    )
    assert collect_sorted_tuples(reports.rating_timing(make_games(spark, *games))) == [
        ("e1", 2, 1, 2 / 3)
    ]


def test_fair_play_impact_per_removed_account(spark):
    self_play_game = between("ann", "ANN", white_rating=None)
    games = make_games(
        spark, {"white_rating": 2900}, {"rated": False, **DRAW}, self_play_game
    )
    removals = create_local_df(
        spark, [("Ann",), ("ann",), ("idle",), ("",), (None,)], "username string"
    )
    assert collect_sorted_tuples(reports.fair_play_impact(games, removals)) == [
        ("ann", 3, 2, 1.5, pytest.approx(10 / 11 + 0.5)),
        ("idle", 0, 0, 0.0, 0.0),
    ]


def test_clock_readings_alternate_between_sides(spark):
    def make_pgn_field(*readings):
        return {"pgn": " ".join(f"e4 {{[%clk {reading}]}}" for reading in readings)}

    first_game = {"uuid": "g", **make_pgn_field("0:00:09.5", "0:00:10", "0:00:20")}
    games = make_games(spark, first_game, first_game, make_pgn_field("1:00:00"), {})
    assert collect_sorted_tuples(reports.clock_usage(games)) == [
        ("ann", 2, 3, 1810.0, 0.5),
        ("ben", 1, 1, 10.0, 0.0),
    ]


def test_player_pools_are_connected_components(spark):
    games = make_games(
        spark,
        between("d", "C"),
        between("b", "c"),
        between("e", "E"),
        between(None, "a"),
    )
    expected = [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]
    assert collect_sorted_tuples(components.player_pools(games)) == expected


def test_duplicate_clusters_link_by_uuid_or_url_but_never_uuid_to_url(spark):
    identifiers = [("u", "x"), ("u", "y"), ("v", "y"), (None, "x"), ("x", ""), ("", "")]
    games = make_games(
        spark, *({"uuid": uuid, "game_url": url} for uuid, url in identifiers)
    )
    # Unlike clustering, deduplication can match a UUID to a URL, so it treats game 5 as a duplicate of game 4.
    expected = [*((seq, 1, 4, 3) for seq in range(1, 5)), (5, 5, 1, 0), (6, 6, 1, 1)]
    assert collect_sorted_tuples(components.find_duplicate_clusters(games)) == expected


def test_only_duplicates_with_differing_values_are_conflicts(spark):
    duplicates = [
        {},
        {},
        {"group_number": 2, "white_rating": None},
        {"event": "e2", "black_result": "timeout"},
    ]
    games = make_games(
        spark,
        *({"uuid": "g", **overrides} for overrides in duplicates),
        {"game_url": "h"},
        {"game_url": "h"},
        LOSS,
    )
    assert collect_sorted_tuples(find_conflicting_duplicates(games)) == [
        ("g", 1, 4, 2, 1, 1)
    ]

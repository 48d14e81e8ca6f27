"""Reconcile each round's player roster with its games.

A round can be missing games even when all its documents are valid, which silently understates player form in every
later round. The symptom is rostered players who have no game in that round but play in a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregame.functions.identity import player_key
from pregame.functions.urls import TOURNAMENT_URL
from pregame.operators.documents import with_json_fields
from pregame.operators.skew import lookup_join
from pregame.operators.traversal import EventTraversal, join_responses
from pregame.session import run_concurrently
from pregame.storage import staged

_PLAYER_SCHEMA = "struct<username: string>"
_DOCUMENT_FIELDS = {
    "rounds": "array<string>",
    "groups": "array<string>",
    "players": f"array<{_PLAYER_SCHEMA}>",
    "games": f"array<struct<white: {_PLAYER_SCHEMA}, black: {_PLAYER_SCHEMA}>>",
}
_ROUND_KEYS = ["event_pos", "round_pos"]
_PLAYER_COUNTS = {
    "n_roster": "is_listed",
    "n_paired": "is_listed AND plays",
    "n_skipped": "NOT plays AND plays_later",
    "n_withdrawn": "NOT plays AND NOT plays_later",
    "n_unlisted": "NOT is_listed",
}


def _parse_players(responses: DataFrame) -> DataFrame:
    """Extract each document's links, `roster`, game count (`n_games`) and players with a game (`paired`)."""

    def distinct_player_keys(usernames: Column) -> Column:
        return F.array_distinct(F.array_compact(F.transform(usernames, player_key)))

    return with_json_fields(responses, _DOCUMENT_FIELDS).select(
        "url_key",
        "is_valid",
        "rounds",
        "groups",
        distinct_player_keys(F.col("players.username")).alias("roster"),
        F.array_size("games").alias("n_games"),
        distinct_player_keys(
            F.concat("games.white.username", "games.black.username")
        ).alias("paired"),
    )


def _player_counts(rostered: DataFrame, paired: DataFrame) -> DataFrame:
    """Compute `_PLAYER_COUNTS` per round from the `(event_pos, round_pos, player)` rows of rosters and games."""
    appearances = rostered.selectExpr("*", "false AS plays").unionByName(
        paired.selectExpr("*", "true AS plays")
    )
    last_played_round = F.max(F.when(F.col("plays"), F.col("round_pos"))).over(
        Window.partitionBy("event_pos", "player")
    )
    return (
        appearances.groupBy(*_ROUND_KEYS, "player")
        .agg(F.expr("any(plays) AS plays"), F.expr("any(NOT plays) AS is_listed"))
        .withColumn(
            "plays_later", (last_played_round > F.col("round_pos")).eqNullSafe(True)
        )
        .groupBy(*_ROUND_KEYS)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _PLAYER_COUNTS.items()
            )
        )
    )


def reconcile_rosters(
    events: DataFrame, responses: DataFrame, base_url: str = TOURNAMENT_URL
) -> DataFrame:
    """Return one row per listed event and round URL, whether stored or not. Duplicate listings are counted separately.

    `documents_valid` is true if the round and all its groups are stored and valid. `n_games` counts their games,
    including duplicates. The roster is the round's player list, falling back to the tournament's if missing or empty.
    Of its `n_roster` players, `n_paired` have a game in the round, `n_skipped` have none but play in a round listed
    later, and `n_withdrawn` have neither. `n_unlisted` counts players who have a game but are not on the roster.
    """
    documents = staged(_parse_players(responses))
    traversal = EventTraversal(events, documents, base_url)
    rounds, groups = run_concurrently(
        events.sparkSession,
        lambda: staged(
            join_responses(
                traversal.rounds, documents.select("url_key", "is_valid", "roster")
            )
        ),
        lambda: staged(
            join_responses(traversal.groups, documents).select(
                *_ROUND_KEYS, "is_valid", "n_games", "paired"
            )
        ),
    )
    entrants = join_responses(traversal.tournaments, documents).select(
        "event_pos", F.explode("roster").alias("player")
    )
    rounds_without_roster = rounds.filter("coalesce(array_size(roster), 0) = 0").select(
        *_ROUND_KEYS
    )
    rostered = rounds.select(*_ROUND_KEYS, F.explode("roster").alias("player"))
    rostered = rostered.unionByName(
        lookup_join(entrants, rounds_without_roster, ["event_pos"], "inner")
    )
    player_counts = _player_counts(
        rostered, groups.select(*_ROUND_KEYS, F.explode("paired").alias("player"))
    )
    game_counts = groups.groupBy(*_ROUND_KEYS).agg(
        F.expr("every(is_valid IS TRUE) AS whole"), F.sum("n_games").alias("n_games")
    )
    return (
        rounds.join(game_counts, _ROUND_KEYS, "left")
        .join(player_counts, _ROUND_KEYS, "left")
        .selectExpr(
            *_ROUND_KEYS,
            "event",
            "round_number",
            "is_valid IS TRUE AND whole IS NOT FALSE AS documents_valid",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n_games", *_PLAYER_COUNTS)
            ),
        )
    )

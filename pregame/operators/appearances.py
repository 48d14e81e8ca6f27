"""Player-level views of games."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pregame.functions.identity import player_key
from pregame.functions.results import game_label, outcome, score


def with_players(games: DataFrame) -> DataFrame:
    """Add `white_player` and `black_player`: the lowercased usernames, or null if missing."""
    return games.withColumns(
        {
            "white_player": player_key("white_username"),
            "black_player": player_key("black_username"),
        }
    )


def explode_appearances(games: DataFrame) -> DataFrame:
    """Explode each game into one row per side, skipping sides without a username.

    Adds `colour`, `is_black`, `player`, `opponent`, `rating`, `opponent_rating`, `result`, `outcome`
    and `score`. The last two derive from each side's own result code and are null for unknown codes.
    """
    side_structs = [f"""struct(
            '{own}' AS colour, {own == "black"} AS is_black, {own}_player AS player,
            {other}_player AS opponent, {own}_rating AS rating, {other}_rating AS opponent_rating,
            {own}_result AS result
        )""" for own, other in (("white", "black"), ("black", "white"))]
    return (
        with_players(games)
        .selectExpr("*", f"inline(array({', '.join(side_structs)}))")
        .filter("player IS NOT NULL")
        .withColumn("outcome", outcome("result"))
        .withColumn("score", score("outcome"))
    )


def get_scored_games(games: DataFrame) -> DataFrame:
    """Return labelled games between two distinct players, with both player keys and White's `score`."""
    return (
        with_players(games)
        .withColumn("label", game_label())
        .filter("white_player != black_player AND label IS NOT NULL")
        .withColumn("score", score("label"))
    )

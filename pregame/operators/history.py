"""Point-in-time features for an event or game: prior results, head-to-head records and profiles.

An event starts at its earliest `start_time`. An entrant's history consists of their games in *other* events
that ended strictly before that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregame.functions.identity import player_key
from pregame.functions.results import game_label, score
from pregame.operators.appearances import explode_appearances, with_players
from pregame.operators.form import RECENT_GAMES
from pregame.operators.running import (
    RunningAggregate,
    running_last,
    running_sum,
    running_tail,
)
from pregame.operators.skew import lookup_join
from pregame.operators.timeline import (
    IS_EARLY,
    materialize_timed_games,
    build_timeline,
    with_point_in_time_totals,
    with_event_start,
)
from pregame.schemas import COLOURS, SIDE_FIELDS
from pregame.storage import reliable_checkpoint


class _HistoryAggregates:
    """Named sums over games that ended before an event started, excluding the event's own early games."""

    def __init__(self, **amounts: str) -> None:
        self.amounts = amounts

    def of_game(self) -> list[str]:
        return [f"{expr} AS {name}" for name, expr in self.amounts.items()]

    def so_far(self) -> dict[str, RunningAggregate]:
        return {f"all_{name}": running_sum(name) for name in self.amounts}

    def of_early_games(self) -> list[Column]:
        is_scored_early_game = f"{IS_EARLY} AND score IS NOT NULL"
        return [
            F.expr(f"sum(if({is_scored_early_game}, {expr}, 0)) AS early_{name}")
            for name, expr in self.amounts.items()
        ]

    def in_other_events(self) -> dict[str, Column]:
        return {
            name: F.expr(f"coalesce(all_{name}, 0) - coalesce(early_{name}, 0)")
            for name in self.amounts
        }


_RESULT_AGGREGATES = _HistoryAggregates(
    n="1", points="score", draws="int(score = 0.5)", timeouts="int(result = 'timeout')"
)
_HEAD_TO_HEAD_AGGREGATES = _HistoryAggregates(
    n="1", wins="int(score = 1)", losses="int(score = 0)"
)


def player_history(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Return prior scored game count, mean and recent score, and draw and timeout rates per event and entrant."""
    games = materialize_timed_games(games, *SIDE_FIELDS)
    appearances = explode_appearances(with_event_start(games))
    results = appearances.filter("score IS NOT NULL").selectExpr(
        "player",
        "event",
        "end_time",
        "seq",
        "is_black",
        f"{IS_EARLY} AS is_early",
        "array(struct(end_time, seq, is_black, event, score)) AS game",
        *_RESULT_AGGREGATES.of_game(),
    )
    entrants = appearances.groupBy("player", "event", "event_start").agg(
        *_RESULT_AGGREGATES.of_early_games()
    )
    totals = with_point_in_time_totals(
        build_timeline(results, "end_time", entrants, "event_start"),
        keys=["player"],
        tie_break=["seq", "is_black"],
        sized_like=explode_appearances(games),
        latest=running_tail("game", recent_games + 1),
        **_RESULT_AGGREGATES.so_far(),
    )
    return _with_recent_points(
        totals.withColumns(_RESULT_AGGREGATES.in_other_events()), recent_games
    ).selectExpr(
        "event",
        "player",
        "n AS prior_games",
        "try_divide(points, n) AS mean_score",
        "try_divide(draws, n) AS draw_share",
        "try_divide(timeouts, n) AS timeout_share",
        f"try_divide(recent_points, least(n, {recent_games})) AS recent_score",
    )


def _with_recent_points(totals: DataFrame, recent_games: int) -> DataFrame:
    """Return each entrant's totals with `recent_points` from their latest games in other events.

    Only the event's own early games can fall between those games and the event start, so each of them
    appears in `latest` as of either the event start or one of the early games.
    """
    # The null is a placeholder for the entrant's own row, which ranks first and carries the totals.
    candidates = (
        totals.filter("NOT is_fact OR is_early")
        .withColumn(
            "game", F.expr("explode(concat(array(NULL), coalesce(latest, array())))")
        )
        .filter("if(game IS NULL, NOT is_fact, game.event != event)")
    )
    recency_window = Window.partitionBy("player", "event").orderBy(
        F.desc_nulls_first("game")
    )
    ranks = range(2, recent_games + 2)
    points_expr = " + ".join(
        f"max(if(place = {rank}, game.score, 0))" for rank in ranks
    )
    return (
        candidates.withColumn("place", F.dense_rank().over(recency_window))
        .filter(F.col("place") <= ranks[-1])
        .groupBy("event", "player")
        .agg(
            F.expr(f"{points_expr} AS recent_points"),
            *(
                F.min_by(name, "place").alias(name)
                for name in _RESULT_AGGREGATES.amounts
            ),
        )
    )


def head_to_head(games: DataFrame, with_event: bool = False) -> DataFrame:
    """Return each game's head-to-head record over labelled games before the event, from White's perspective.

    Rows are keyed by `seq`, plus `event` if `with_event` is set. A game without an event has no history.
    """
    # Order each pair lexicographically and score its games from the first player's perspective.
    pair_keys = ["first", "second"]
    white_score = score(game_label())
    white_is_first = F.expr("white_player < black_player")
    games = materialize_timed_games(
        with_players(games),
        F.least("white_player", "black_player").alias("first"),
        F.greatest("white_player", "black_player").alias("second"),
        white_is_first.alias("white_is_first"),
        F.when(white_is_first, white_score).otherwise(1 - white_score).alias("score"),
    )
    pairings = with_event_start(games)
    scored_games = pairings.filter("first != second AND score IS NOT NULL")
    timeline = build_timeline(
        scored_games.selectExpr(
            *pair_keys, "seq", "end_time", *_HEAD_TO_HEAD_AGGREGATES.of_game()
        ),
        "end_time",
        pairings.select(*pair_keys, "seq", "event", "event_start", "white_is_first"),
        "event_start",
    )
    as_of_totals = with_point_in_time_totals(
        timeline, pair_keys, sized_like=games, **_HEAD_TO_HEAD_AGGREGATES.so_far()
    ).filter("NOT is_fact")
    early_totals = (
        scored_games.filter(IS_EARLY)
        .groupBy(*pair_keys, "event")
        .agg(*_HEAD_TO_HEAD_AGGREGATES.of_early_games())
    )
    return (
        lookup_join(as_of_totals, early_totals, [*pair_keys, "event"])
        .withColumns(_HEAD_TO_HEAD_AGGREGATES.in_other_events())
        .selectExpr(
            *(("seq", "event") if with_event else ("seq",)),
            "n AS h2h_games",
            "if(white_is_first, wins, losses) AS h2h_wins",
            "n - wins - losses AS h2h_draws",
            "if(white_is_first, losses, wins) AS h2h_losses",
        )
    )


def profiles_before_games(
    games: DataFrame,
    snapshots: DataFrame,
    fields: Sequence[str] = ("title", "rapid_rating", "bullet_rating"),
) -> DataFrame:
    """Return `fields` from both players' latest profiles fetched strictly before each game's `start_time`.

    Timestamp ties are broken by the highest `snapshot_id`. Nulls in that snapshot are not forward-filled.
    """
    profiles = snapshots.select(
        player_key("username").alias("player"),
        "fetched_at",
        "snapshot_id",
        F.struct(*fields).alias("profile"),
    )
    appearances = with_players(games).selectExpr(
        "seq",
        "start_time",
        "posexplode(array(white_player, black_player)) AS (side, player)",
    )
    timeline = reliable_checkpoint(
        build_timeline(
            profiles.filter("player IS NOT NULL"),
            "fetched_at",
            appearances,
            "start_time",
        )
    )
    as_of_profiles = with_point_in_time_totals(
        timeline, ["player"], ["snapshot_id"], known=running_last("profile")
    )
    profile_cols = (
        F.expr(f"max(if(side = {side}, known.{field}, NULL)) AS {colour}_{field}")
        for side, colour in enumerate(COLOURS)
        for field in fields
    )
    return as_of_profiles.filter("NOT is_fact").groupBy("seq").agg(*profile_cols)

"""Player and event reports. They depend on the reported games' results, so using them as features would leak labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregame.functions.clocks import extract_clock_times, clock_seconds
from pregame.functions.identity import player_key
from pregame.functions.ratings import expected_score
from pregame.operators.appearances import explode_appearances, with_players
from pregame.operators.dedup import deduplicate_games
from pregame.operators.filters import BLITZ_CHESS, GameFormat, distinct_accounts
from pregame.operators.skew import lookup_join, window_by
from pregame.schemas import COLOURS
from pregame.storage import reliable_checkpoint


def event_standings(games: DataFrame) -> DataFrame:
    """Return each event's final standings, ranked by points and then by the sum of opponents' points."""
    entrant_keys = ["event", "player"]
    rank_keys = ["event", "points", "opponent_points"]
    pairing_totals = reliable_checkpoint(
        explode_appearances(games)
        .groupBy(*entrant_keys, "opponent")
        .agg(F.count("score").alias("n"), F.expr("coalesce(sum(score), 0D) AS gained"))
    )
    opponent_totals = pairing_totals.groupBy(
        "event", F.col("player").alias("opponent")
    ).agg(F.sum("gained").alias("final"))
    standings = reliable_checkpoint(
        lookup_join(pairing_totals, opponent_totals, ["event", "opponent"])
        .groupBy(*entrant_keys)
        .agg(
            F.sum("n").alias("games_played"),
            F.sum("gained").alias("points"),
            F.expr("sum(if(opponent != player, n * final, 0)) AS opponent_points"),
        )
    )
    # Scores are multiples of 0.5, so even a very large event has few distinct rank keys to sort.
    rank_window = Window.partitionBy("event").orderBy(
        F.desc("points"), F.desc("opponent_points")
    )
    rank_expr = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        standings.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank_expr.alias("place"))
    )
    return lookup_join(standings, ranks, rank_keys).select(*standings.columns, "place")


def rating_timing(games: DataFrame) -> DataFrame:
    """Count rating changes per event that match the previous result (pre-game) or the current one (post-game).

    Only a win and a loss in consecutive rounds distinguish the two cases. This compares a player's last game
    of one round with their first of the next, so each round is reduced to those games before sorting.
    """
    appearance = F.struct("seq", "is_black", "score", "rating")
    rounds = (
        explode_appearances(games)
        .groupBy("player", "event", "round_number")
        .agg(F.min(appearance).alias("first"), F.max(appearance).alias("last"))
    )
    round_window = window_by("event", "player").orderBy("round_number")
    matches_previous_result = F.expr(
        "(first.rating > earlier.rating) = (earlier.score = 1)"
    )
    return (
        rounds.withColumn(
            "earlier",
            F.lag(F.struct("round_number", "last.score", "last.rating")).over(
                round_window
            ),
        )
        .filter("round_number = earlier.round_number + 1")
        .filter(
            "abs(first.score - earlier.score) = 1 AND first.rating != earlier.rating"
        )
        .groupBy("event")
        .agg(
            F.count_if(matches_previous_result).alias("n_pre_game"),
            F.count_if(~matches_previous_result).alias("n_post_game"),
        )
        .withColumn("pre_game_share", F.expr("n_pre_game / (n_pre_game + n_post_game)"))
    )


def fair_play_impact(
    games: DataFrame, removals: DataFrame, game_format: GameFormat = BLITZ_CHESS
) -> DataFrame:
    """Return each removed account's game count, games dropped by its removal, and actual and Elo-expected points."""
    once_per_game = F.expr("NOT (is_black AND opponent <=> player)")
    expected = expected_score("rating", "opponent_rating")
    player_totals = (
        explode_appearances(games)
        .groupBy("player")
        .agg(
            F.count_if(once_per_game).alias("n_games"),
            F.count_if(once_per_game & game_format.mismatch().isNull()).alias(
                "n_dropped"
            ),
            F.sum(F.when(expected.isNotNull(), F.col("score"))).alias("points"),
            F.sum(F.when(F.isnotnull("score"), expected)).alias("expected_points"),
        )
    )
    removed_accounts = (
        distinct_accounts(removals)
        .filter("username != ''")
        .withColumnRenamed("username", "player")
    )
    return removed_accounts.join(player_totals, "player", "left").fillna(0)


def clock_usage(raw_games: DataFrame, time_trouble_seconds: float = 10.0) -> DataFrame:
    """Return each player's mean final clock time and share of games where it fell below `time_trouble_seconds`.

    Expects games before deduplication so that the PGN text is summarized before any shuffle.
    """

    def summarize_clock(side_idx: int, colour: str) -> Column:
        clock_times = F.filter("seconds", lambda _, ply: ply % 2 == side_idx)
        n_moves = F.expr(f"(size(seconds) + 1 - {side_idx}) DIV 2")
        return F.struct(
            player_key(f"{colour}_username").alias("player"),
            n_moves.alias("moves"),
            F.get("seconds", (2 * n_moves - 2 + side_idx).cast("int")).alias("final"),
            F.array_min(clock_times).alias("lowest"),
        )

    games_with_clocks = raw_games.withColumn(
        "seconds", F.transform(extract_clock_times("pgn"), clock_seconds)
    )
    games_with_clocks = games_with_clocks.withColumn(
        "sides", F.array(*(summarize_clock(*side) for side in enumerate(COLOURS)))
    )
    return (
        deduplicate_games(games_with_clocks)
        .select(F.inline("sides"))
        .filter("player IS NOT NULL AND moves > 0")
        .groupBy("player")
        .agg(
            F.count("*").alias("clocked_games"),
            F.sum("moves").alias("n_moves"),
            F.avg("final").alias("mean_final_seconds"),
            F.avg((F.col("lowest") < time_trouble_seconds).cast("int")).alias(
                "time_trouble_share"
            ),
        )
    )


def player_coverage(games: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct players and pairings per month of `end_time`, and overall under the period `all`.

    The overall estimates merge the monthly HyperLogLog sketches. The default sketch size gives about 1% error.
    """
    pair_hash = F.xxhash64(
        F.least("white_player", "black_player"),
        F.greatest("white_player", "black_player"),
    )
    white_sketch, black_sketch = (
        F.hll_sketch_agg(f"{colour}_player", lg_config_k) for colour in COLOURS
    )
    monthly = (
        with_players(games.filter("end_time IS NOT NULL"))
        .groupBy(F.expr("left(string(date(end_time)), 7) AS period"))
        .agg(
            F.count("*").alias("n_records"),
            F.hll_union(white_sketch, black_sketch).alias("players"),
            F.hll_sketch_agg(
                F.when(F.expr("white_player != black_player"), pair_hash), lg_config_k
            ).alias("pairings"),
        )
    )
    overall = monthly.select(
        F.lit("all"),
        F.sum("n_records"),
        F.hll_union_agg("players"),
        F.hll_union_agg("pairings"),
    )
    estimates = (
        F.hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in ("players", "pairings")
    )
    return monthly.union(overall).select("period", "n_records", *estimates).fillna(0)

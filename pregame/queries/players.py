"""Player queries across events: history, strength, playing patterns and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregame.models.strength import fit_strengths
from pregame.operators import components, history, openings, reports
from pregame.operators.dedup import deduplicate_games
from pregame.operators.live_ratings import live_ratings
from pregame.sources.tables import read_games, read_table


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_games(read_games(spark, data_dir))


def player_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's results prior to each event they entered."""
    return history.player_history(_games(spark, data_dir))


def head_to_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two players' pre-event head-to-head record for each game."""
    return history.head_to_head(_games(spark, data_dir))


def opening_repertoire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's openings by colour prior to each event they entered."""
    return openings.opening_repertoire(_games(spark, data_dir))


def profile_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each game to both players' latest earlier snapshots to get their titles and other ratings."""
    return history.profiles_before_games(
        _games(spark, data_dir), read_table(spark, data_dir, "player_snapshots")
    )


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final standings of each event."""
    return reports.event_standings(_games(spark, data_dir))


def rating_timing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the evidence, per event, that recorded ratings are pre-game rather than post-game."""
    return reports.rating_timing(_games(spark, data_dir))


def fair_play_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of dropped games and the actual vs. expected score for each removed account."""
    return reports.fair_play_impact(
        _games(spark, data_dir), read_table(spark, data_dir, "fair_play_removals")
    )


def clock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clock usage statistics for each player."""
    return reports.clock_usage(read_games(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of players and pairings, per month and overall."""
    return reports.player_coverage(read_games(spark, data_dir))


def fitted_player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rating for each player from game results alone."""
    return fit_strengths(_games(spark, data_dir))


def elo_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's live rating before and after each round of an event."""
    return live_ratings(_games(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the player graph, within which ratings are comparable."""
    return components.player_pools(_games(spark, data_dir))


def linked_game_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that refer to the same game, including those that deduplication misses."""
    return components.find_duplicate_clusters(read_games(spark, data_dir))

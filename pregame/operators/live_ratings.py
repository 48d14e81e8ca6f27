"""Elo ratings replayed round by round within each event.

Rounds are sequential but events are independent, so events are normally replayed in parallel, each within
a single task. An event too large for one task is replayed with iterative joins, one round per iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregame.functions.ratings import ELO_SCALE, expected_score
from pregame.operators.appearances import explode_appearances, get_scored_games
from pregame.operators.skew import lookup_join
from pregame.session import task_rows
from pregame.storage import (
    IterationState,
    reliable_checkpoint,
    staged,
    allocate_work_folder,
)

_RESULT_SCHEMA = "event string, round_number bigint, player string, rating_before double, rating_after double"


def live_ratings(games: DataFrame, k_factor: float = 32.0) -> DataFrame:
    """Return each player's live rating before and after every round they play in an event.

    Only labelled games between two distinct, rated players count. A player starts each event with the
    rating from their first game. After each round it changes by the mean Elo update of their games in that round.
    """
    rated_games = get_scored_games(games).dropna(
        subset=["white_rating", "black_rating"]
    )
    appearances = reliable_checkpoint(
        explode_appearances(
            rated_games.withColumnRenamed("score", "white_score")
        ).selectExpr(
            "event",
            "round_number",
            "seq",
            "player",
            "opponent",
            "double(rating) AS rating",
            "if(is_black, 1 - white_score, white_score) AS score",
        )
    )
    large_events = staged(
        appearances.groupBy("event")
        .count()
        .filter(F.col("count") > task_rows(games.sparkSession))
    )
    if large_events.isEmpty():
        return _replay_in_tasks(appearances, k_factor)
    small_event_ratings = _replay_in_tasks(
        lookup_join(appearances, large_events, ["event"], "left_anti"), k_factor
    )
    return small_event_ratings.unionByName(
        _replay_by_joins(
            lookup_join(appearances, large_events, ["event"], "left_semi"), k_factor
        )
    )


def _replay_in_tasks(appearances: DataFrame, k_factor: float) -> DataFrame:
    def replay_event(event: pa.Table) -> pa.Table:
        event = event.sort_by([("round_number", "ascending"), ("seq", "ascending")])
        player_names = event["player"].unique()
        player_idx, opponent_idx = (
            pc.index_in(event[role], player_names).to_numpy()
            for role in ("player", "opponent")
        )
        ratings = event["rating"].to_numpy()[
            np.unique(player_idx, return_index=True)[1]
        ]
        scores = event["score"].to_numpy()
        round_results = []
        round_starts = np.unique(event["round_number"].to_numpy(), return_index=True)[1]
        for row_idx in np.split(np.arange(len(event)), round_starts[1:]):
            scaled_gap = (
                (ratings[opponent_idx[row_idx]] - ratings[player_idx[row_idx]])
                * np.log(10)
                / ELO_SCALE
            )
            residuals = scores[row_idx] - np.exp(-np.logaddexp(0, scaled_gap))
            players, first_idx, inverse_idx = np.unique(
                player_idx[row_idx], return_index=True, return_inverse=True
            )
            ratings_before = ratings[players]
            ratings[players] += (
                k_factor
                * np.bincount(inverse_idx, residuals)
                / np.bincount(inverse_idx)
            )
            round_results.append((row_idx[first_idx], ratings_before, ratings[players]))
        row_idx, ratings_before, ratings_after = map(
            np.concatenate, zip(*round_results)
        )
        keys = {
            name: event[name].take(row_idx)
            for name in ("event", "round_number", "player")
        }
        return pa.table(
            {**keys, "rating_before": ratings_before, "rating_after": ratings_after}
        )

    return appearances.groupBy("event").applyInArrow(replay_event, _RESULT_SCHEMA)


def _replay_by_joins(appearances: DataFrame, k_factor: float) -> DataFrame:
    spark = appearances.sparkSession
    entrant_keys = ["event", "player"]
    round_rank = F.row_number().over(
        Window.partitionBy("event").orderBy("round_number")
    )
    rounds = staged(
        appearances.select("event", "round_number")
        .distinct()
        .withColumn("step", round_rank)
    )
    appearances_by_step = staged(
        lookup_join(appearances, rounds, ["event", "round_number"]), "step"
    )
    state = IterationState(
        appearances.groupBy(*entrant_keys).agg(
            F.min_by("rating", F.struct("round_number", "seq")).alias("live")
        )
    )
    output_dir = allocate_work_folder(spark, "live-ratings")
    for step in range(1, rounds.agg(F.max("step")).first()[0] + 1):
        # Force a sort-merge join: ratings compress so well that Spark would broadcast them, collecting them on the driver every round.
        ratings = state.rows.hint("merge")
        games = lookup_join(
            appearances_by_step.filter(F.col("step") == step), ratings, entrant_keys
        )
        opponent_ratings = ratings.selectExpr(
            "event", "player AS opponent", "live AS other"
        )
        rating_delta = k_factor * F.avg(
            F.col("score") - expected_score("live", "other")
        )
        updates = lookup_join(games, opponent_ratings, ["event", "opponent"]).groupBy(
            "event", "round_number", "player"
        )
        updates = updates.agg(
            F.max("live").alias("rating_before"),
            (F.max("live") + rating_delta).alias("rating_after"),
        )
        updates.write.parquet(f"{output_dir}/{step}")
        updates = spark.read.schema(_RESULT_SCHEMA).parquet(f"{output_dir}/{step}")
        state.advance(
            ratings.join(updates, entrant_keys, "left").selectExpr(
                *entrant_keys, "coalesce(rating_after, live) AS live"
            )
        )
    return spark.read.schema(_RESULT_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )

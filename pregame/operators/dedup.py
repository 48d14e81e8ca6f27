"""Deduplicate games and detect conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions.identity import game_key
from pregame.operators.skew import first_per_key, lookup_join
from pregame.storage import staged

# The columns compared between a duplicate and the first ingested record, by conflict type.
_CONFLICT_COLUMNS = {
    "place": ("event", "round_number", "group_number"),
    "result": ("white_result", "black_result"),
    "rating": ("white_rating", "black_rating"),
}


def _dedup_keys() -> list[Column]:
    # Fall back to `seq` so that games with a null key are neither merged nor skewed into a single task.
    key = game_key()
    return [key, F.when(key.isNull(), F.col("seq"))]


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Keep the first ingested record of each game across all events. Games with neither uuid nor URL are all kept."""
    return first_per_key(games, _dedup_keys(), ["seq"])


def materialize_distinct_games(games: DataFrame, *columns: str) -> DataFrame:
    """Materialize `seq` and `columns` from `deduplicate_games` for steps that read them several times."""
    return staged(deduplicate_games(games).select(*dict.fromkeys(["seq", *columns])))


def count_duplicates(games: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct game: `seq`, `game_key`, the first ingested record's `columns` and `n_copies`."""
    key, fallback_key = _dedup_keys()
    return (
        games.groupBy(key.alias("game_key"), fallback_key)
        .agg(
            F.min(F.struct("seq", *columns)).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select(
            "first.seq", "game_key", *(f"first.{name}" for name in columns), "n_copies"
        )
    )


def find_conflicting_duplicates(games: DataFrame) -> DataFrame:
    """Return games whose duplicates conflict with the first ingested record, with a count per conflict type."""
    records = games.select(
        game_key().alias("game_key"),
        "seq",
        *(
            F.struct(*columns).alias(kind)
            for kind, columns in _CONFLICT_COLUMNS.items()
        ),
    ).filter("game_key IS NOT NULL")
    duplicated_games = (
        records.groupBy("game_key")
        .agg(
            F.min(F.struct("seq", *_CONFLICT_COLUMNS)).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    conflict_conditions = {
        f"n_other_{kind}": F.col(kind) != F.col(f"first.{kind}")
        for kind in _CONFLICT_COLUMNS
    }
    return (
        lookup_join(records, duplicated_games, ["game_key"], "inner")
        .groupBy("game_key", F.col("first.seq").alias("first_seq"), "n_copies")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conflict_conditions.items()
            )
        )
        .filter(F.greatest(*conflict_conditions) > 0)
    )

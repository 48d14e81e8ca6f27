"""Build the training dataset: one labelled row of pre-game features per eligible game."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.operators import filters
from pregame.operators.dedup import materialize_distinct_games
from pregame.operators.features import (
    DEFAULT_BLOCKS,
    FeatureBlock,
    apply_blocks,
    declared_features,
)
from pregame.operators.filters import BLITZ_CHESS, KEPT, GameFormat, with_verdict
from pregame.operators.skew import colocated
from pregame.schemas import DATASET_IDS, NON_FEATURES
from pregame.storage import staged


@dataclass(frozen=True)
class Dataset:
    """A training dataset built from deduplicated `games`. Its DataFrames are computed lazily."""

    games: DataFrame
    removals: DataFrame | None = None
    blocks: Sequence[FeatureBlock] = DEFAULT_BLOCKS
    game_format: GameFormat = BLITZ_CHESS

    @property
    def columns(self) -> list[str]:
        """The identifier, label and declared feature columns, in dataset file order."""
        return list(dict.fromkeys([*DATASET_IDS, *declared_features(self.blocks)]))

    @property
    def features(self) -> list[str]:
        """The columns that may be used as model inputs."""
        return [name for name in self.columns if name not in NON_FEATURES]

    @property
    def rows(self) -> DataFrame:
        """`seq` and `columns` for every game that passes the filters."""
        return self._featured.filter(F.col("verdict") == KEPT).selectExpr(
            "seq", *map(quoted, self.columns)
        )

    def stored_rows(self) -> DataFrame:
        """Materialize `rows`, partitioning games by event once to avoid a shuffle for each feature block join."""
        with colocated(self.games, "event") as games:
            return staged(replace(self, games=games).rows)

    @property
    def upcoming(self) -> DataFrame:
        """The pairings that have no result yet but would pass all other filters, with their features."""
        return self._featured.filter(
            "verdict = 'unlabelable' AND white_result IS NULL AND black_result IS NULL"
        )

    @cached_property
    def _featured(self) -> DataFrame:
        # Compute features before filtering, because a dropped game still counts toward its players' form.
        return apply_blocks(self.judged, self.blocks)

    @cached_property
    def judged(self) -> DataFrame:
        """Every game with its `label` and `verdict`, without features."""
        return with_verdict(self.games, self.removals, self.game_format)

    @property
    def audit(self) -> DataFrame:
        """A single row of game counts: total, dropped by reason, and kept."""
        return filters.audit(self.judged)


def build_dataset(
    games: DataFrame,
    removals: DataFrame | None = None,
    blocks: Sequence[FeatureBlock] = DEFAULT_BLOCKS,
    game_format: GameFormat = BLITZ_CHESS,
    unused_columns: Collection[str] = ("uuid", "eco", "accuracies", "pgn"),
) -> Dataset:
    """Build a dataset from ingested games, keeping only the first occurrence of each.

    The input is read and deduplicated once, eagerly. `unused_columns` are dropped, so no block may depend on them.
    """
    games = materialize_distinct_games(
        games, *(name for name in games.columns if name not in unused_columns)
    )
    return Dataset(games, removals, blocks, game_format)


def write_by_verdict(games: DataFrame, path: str) -> DataFrame:
    """Write games as Parquet to the new directory `path`, partitioned by `verdict`, and read them back."""
    games.write.parquet(path, partitionBy="verdict")
    return games.sparkSession.read.schema(games.schema).parquet(path)

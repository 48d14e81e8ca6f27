"""Feature blocks, the only mechanism for exposing a column as a model input.

Each block declares its columns, so model inputs form an explicit allowlist. Any other column that a block
computes is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.functions.ratings import expected_score, compare_ratings
from pregame.operators.appearances import with_players
from pregame.operators.form import attach_form
from pregame.operators.history import head_to_head, player_history
from pregame.operators.skew import lookup_join
from pregame.schemas import (
    COLOURS,
    ELO_FEATURE,
    FORM_FEATURES,
    NON_FEATURES,
    RATING_FEATURES,
)
from pregame.storage import staged

# Default feature values for players with no prior games.
_HISTORY_DEFAULTS = {
    "prior_games": 0,
    "mean_score": 0.5,
    "draw_share": 0.0,
    "timeout_share": 0.0,
    "recent_score": 0.5,
}


@dataclass(frozen=True)
class FeatureBlock:
    """A named group of features.

    `compute` receives all deduplicated games, before any filtering, and returns the same rows with `columns`
    added. It may be a projection, or aggregate over the games and join the result back.

    `across_events` indicates whether a game's values depend on games from other events. It is only used by the
    leakage audit, which infers it at extra cost if it is None.
    """

    name: str
    columns: tuple[str, ...]
    compute: Callable[[DataFrame], DataFrame]
    across_events: bool | None = None

    def __post_init__(self) -> None:
        reserved = sorted({*NON_FEATURES, "verdict"}.intersection(self.columns))
        if reserved:
            raise ValueError(
                f"Block {self.name!r} cannot declare {', '.join(reserved)} as a feature."
            )


def _with_rating_features(games: DataFrame) -> DataFrame:
    return games.withColumns(compare_ratings())


def _with_elo_feature(games: DataFrame) -> DataFrame:
    return games.withColumn(ELO_FEATURE, expected_score("white_rating", "black_rating"))


def _with_history_features(games: DataFrame) -> DataFrame:
    history = staged(player_history(games))
    joined = with_players(games)
    for colour in COLOURS:
        side_history = history.withColumnsRenamed(
            {name: f"{colour}_{name}" for name in ("player", *_HISTORY_DEFAULTS)}
        )
        defaults = {
            f"{colour}_{name}": value for name, value in _HISTORY_DEFAULTS.items()
        }
        joined = lookup_join(
            joined, side_history, ["event", f"{colour}_player"]
        ).fillna(defaults)
    return joined


def _with_head_to_head_features(games: DataFrame) -> DataFrame:
    h2h_stats = staged(head_to_head(games, with_event=True))
    return games.join(h2h_stats.hint("merge"), ["seq", "event"], "left").fillna(
        0, list(_HEAD_TO_HEAD_FEATURES)
    )


RATINGS = FeatureBlock(
    "ratings", tuple(RATING_FEATURES), _with_rating_features, across_events=False
)
ELO = FeatureBlock("elo", (ELO_FEATURE,), _with_elo_feature, across_events=False)
ROUND = FeatureBlock(
    "round", ("round_number",), lambda games: games, across_events=False
)
FORM = FeatureBlock("form", tuple(FORM_FEATURES), attach_form, across_events=False)

DEFAULT_BLOCKS = (RATINGS, ELO, ROUND, FORM)

# Optional blocks that use earlier events. They require the games' `start_time` and `end_time`.
_HISTORY_FEATURES = tuple(
    f"{colour}_{name}" for name in _HISTORY_DEFAULTS for colour in COLOURS
)
_HEAD_TO_HEAD_FEATURES = ("h2h_games", "h2h_wins", "h2h_draws", "h2h_losses")
HISTORY = FeatureBlock(
    "history", _HISTORY_FEATURES, _with_history_features, across_events=True
)
HEAD_TO_HEAD = FeatureBlock(
    "head_to_head",
    _HEAD_TO_HEAD_FEATURES,
    _with_head_to_head_features,
    across_events=True,
)


def declared_features(blocks: Sequence[FeatureBlock]) -> list[str]:
    """Return the blocks' distinct columns in order of first declaration."""
    return list(dict.fromkeys(name for block in blocks for name in block.columns))


def apply_blocks(games: DataFrame, blocks: Sequence[FeatureBlock]) -> DataFrame:
    """Add each block's declared columns in order. Later blocks overwrite columns with the same name."""
    for block in blocks:
        computed = block.compute(games)
        expected_columns = list(dict.fromkeys([*games.columns, *block.columns]))
        missing = [name for name in expected_columns if name not in computed.columns]
        if missing:
            raise ValueError(
                f"Block {block.name!r} did not return {', '.join(missing)}."
            )
        games = computed.select(*map(quoted, expected_columns))
    return games


def with_field_mean_rating(games: DataFrame) -> DataFrame:
    """Add `field_mean_rating`: the mean of all non-null ratings in the game's event and round."""
    keys = ["event", "round_number"]
    ratings = games.select(
        *keys, F.explode(F.array("white_rating", "black_rating")).alias("rating")
    )
    return lookup_join(
        games,
        ratings.groupBy(*keys).agg(F.avg("rating").alias("field_mean_rating")),
        keys,
    )

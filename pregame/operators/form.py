"""Player form within an event: points, games played, streak and recent score.

One account can play a large share of all games, even within one round, so no step collects a player's
games in a single task. Games are pre-aggregated into *segments* (the `stretch` column): a player's games
in one round with nearby `seq` values. Only the segment summaries go through the per-player window, and
form is joined back to games by segment, which spreads a skewed player over many tasks. Segment boundaries
come from a sample of `seq`. They affect the plan but never the result. Computing them requires another
read of the games, so the input should be materialized or cheap to recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pregame.functions import quoted
from pregame.operators.appearances import explode_appearances, with_players
from pregame.operators.skew import lookup_join
from pregame.schemas import COLOURS
from pregame.session import get_shuffle_partitions, task_rows

RECENT_GAMES = 3

_SEGMENTS_PER_TASK = 4
_SAMPLES_PER_SEGMENT = 16

# Default form for a player with no scored games yet.
FORM_DEFAULTS = {"points": 0.0, "games_played": 0, "streak": 0, "recent_score": 0.5}

# Feature column suffix for each form field, appended to `in_tourn_white_` or `in_tourn_black_`.
_FEATURE_NAMES = {
    "points": "points_pre",
    "games_played": "games_played",
    "streak": "streak",
    "recent_score": "recent_winrate",
}

# The hashes only speed up sorting. As columns, they let successive steps share one shuffle and one sort.
_SEGMENT_KEYS = ["stretch_hash", "event", "player", "round_number", "stretch"]
_ENTRANT_KEYS = ["entrant_hash", "event", "player"]

_REVERSE_WINDOW = f"PARTITION BY {', '.join(_SEGMENT_KEYS)} ORDER BY seq DESC, is_black DESC ROWS UNBOUNDED PRECEDING"
_ROUND_WINDOW = f"PARTITION BY {', '.join(_ENTRANT_KEYS)} ORDER BY round_number"
_SEGMENT_ORDER_WINDOW = f"{_ROUND_WINDOW}, stretch"
_CUMULATIVE_WINDOW = f"{_SEGMENT_ORDER_WINDOW} ROWS UNBOUNDED PRECEDING"
_PRIOR_ROUNDS_WINDOW = (
    f"{_ROUND_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _build_segment_column(games: DataFrame) -> Column:
    """Bucket `seq` into order-preserving segments with roughly equal numbers of games."""
    seq_type = games.schema["seq"].dataType
    if isinstance(seq_type, StructType):
        # List indices are consecutive, so fixed buckets of 256 documents are sufficient.
        *outer_fields, document_field, _ = (f"seq.{name}" for name in seq_type.names)
        return F.expr(
            f"array({', '.join([*outer_fields, f'shiftright({document_field}, 8)'])})"
        )
    spark, n_games = games.sparkSession, games.count()
    target_segments = int(
        _SEGMENTS_PER_TASK
        * min(n_games / max(task_rows(spark), 1), get_shuffle_partitions(spark))
    )
    bounds = []
    if target_segments > 1:
        is_sampled = (
            F.pmod(
                F.xxhash64("seq"),
                F.lit(max(1, n_games // (_SAMPLES_PER_SEGMENT * target_segments))),
            )
            == 0
        )
        bounds = sorted(
            row.seq for row in games.filter(is_sampled).select("seq").collect()
        )[::_SAMPLES_PER_SEGMENT]
    # Binary search for the number of bounds below `seq`.
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length() or 1))
    )
    bound_expr = f"get(array({', '.join(f'bigint({bound})' for bound in [*bounds, 'NULL'])}), below + step - 1)"
    return F.expr(
        f"aggregate(array({steps}), 0, (below, step) -> if(seq > {bound_expr}, below + step, below))"
    )


def _summarize_segments(appearances: DataFrame, recent_games: int) -> DataFrame:
    """Aggregate each segment's scored `games`, points `gained` and trailing results.

    `ending` encodes the last results as a string such as `WDL`. `closing_wins` counts the wins after the
    last non-win and is null if there is no non-win. `closing_losses` is the equivalent for losses.
    """
    result_code_exprs = ", ".join(
        f"substr('LDW', max(CASE WHEN from_end = {position} THEN int(1 + 2 * score) END), 1)"
        for position in range(recent_games, 0, -1)
    )
    return (
        appearances.selectExpr(
            "*", "xxhash64(event, player, round_number, stretch) AS stretch_hash"
        )
        .selectExpr("*", f"count(score) OVER ({_REVERSE_WINDOW}) AS from_end")
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.expr("count(score) AS games"),
            F.expr("sum(score) AS gained"),
            F.expr("min(CASE WHEN score < 1 THEN from_end - 1 END) AS closing_wins"),
            F.expr("min(CASE WHEN score > 0 THEN from_end - 1 END) AS closing_losses"),
            F.expr(f"nullif(concat_ws('', {result_code_exprs}), '') AS ending"),
        )
        .selectExpr("*", "xxhash64(event, player) AS entrant_hash")
    )


def _form_after_segments(appearances: DataFrame, recent_games: int) -> DataFrame:
    """Compute the cumulative `form` struct after each segment. Later structs compare greater than earlier ones."""
    lagged_endings = ", ".join(
        f"lag(ending, {offset}) IGNORE NULLS OVER ({_SEGMENT_ORDER_WINDOW})"
        for offset in range(recent_games, 0, -1)
    )
    totals = _summarize_segments(appearances, recent_games).selectExpr(
        "*",
        f"sum(games) OVER ({_CUMULATIVE_WINDOW}) AS games_played",
        f"sum(gained) OVER ({_CUMULATIVE_WINDOW}) AS points",
        f"right(concat_ws('', {lagged_endings}, ending), {recent_games}) AS recent",
    )
    # Of the last non-loss and the last non-win, one is the latest game and the other immediately
    # precedes the streak. The difference between their game numbers is the signed streak length.
    form_expr = f"""struct(
        games_played,
        points,
        max(coalesce(games_played - closing_losses, 0)) OVER ({_CUMULATIVE_WINDOW})
            - max(coalesce(games_played - closing_wins, 0)) OVER ({_CUMULATIVE_WINDOW}) AS streak,
        try_divide(regexp_count(recent, 'W') + regexp_count(recent, 'D') / 2, length(recent)) AS recent_score
    )"""
    return totals.selectExpr(
        *_ENTRANT_KEYS, "round_number", "stretch", f"{form_expr} AS form"
    )


def _form_before_rounds(games: DataFrame, recent_games: int) -> DataFrame:
    """Return each segment of `games` with the `form` struct as of the start of its round."""
    segment_form = _form_after_segments(explode_appearances(games), recent_games)
    return segment_form.selectExpr(
        "* EXCEPT (form)", f"max(form) OVER ({_PRIOR_ROUNDS_WINDOW}) AS form"
    )


def _part(form_col: str, field: str) -> str:
    return f"coalesce({form_col}.{field}, {FORM_DEFAULTS[field]})"


_FORM_FIELD_EXPRS = [f"{_part('form', field)} AS {field}" for field in FORM_DEFAULTS]


def pre_round_form(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Return one row per event, round and player, with their form from the event's earlier rounds.

    `streak` is n after n straight wins, -n after n straight losses and 0 after a draw. `recent_score`
    is the mean of the last `recent_games` scores. Missed rounds and unscored games do not affect form.
    """
    games = games.withColumn("stretch", _build_segment_column(games))
    per_round = (
        _form_before_rounds(games, recent_games)
        .selectExpr(*_ENTRANT_KEYS, "round_number", *_FORM_FIELD_EXPRS)
        .distinct()
    )
    return per_round.selectExpr("event", "round_number", "player", *FORM_DEFAULTS)


def current_form(appearances: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Return `last_round` and the latest form per event and player, given `explode_appearances` rows."""
    return (
        _form_after_segments(
            appearances.withColumn("stretch", _build_segment_column(appearances)),
            recent_games,
        )
        .groupBy(*_ENTRANT_KEYS)
        .agg(F.max("round_number").alias("last_round"), F.max("form").alias("form"))
        .selectExpr("event", "player", "last_round", *_FORM_FIELD_EXPRS)
    )


def attach_form(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Add both players' pre-round form to every game, as the nine `in_tourn_` columns.

    Form is computed once: both joins shuffle it by the same key, so Spark reuses the exchange.
    """
    segmented = games.withColumn("stretch", _build_segment_column(games))
    prior_form, joined, features = (
        _form_before_rounds(segmented, recent_games),
        with_players(segmented),
        {},
    )
    for colour in COLOURS:
        player_col, form_col = f"{colour}_player", f"{colour}_form"
        side_form = prior_form.selectExpr(
            "event",
            f"player AS {player_col}",
            "round_number",
            "stretch",
            f"form AS {form_col}",
        )
        joined = lookup_join(
            joined, side_form, ["event", player_col, "round_number", "stretch"]
        )
        features |= {
            f"in_tourn_{colour}_{suffix}": _part(form_col, field)
            for field, suffix in _FEATURE_NAMES.items()
        }
    features["in_tourn_points_diff_pre"] = (
        f"{_part('white_form', 'points')} - {_part('black_form', 'points')}"
    )
    passthrough_cols = (quoted(name) for name in games.columns if name not in features)
    return joined.selectExpr(
        *passthrough_cols, *(f"{expr} AS {name}" for name, expr in features.items())
    )

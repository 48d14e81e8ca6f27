"""Column expressions that map result codes to outcomes, scores and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source API result codes, grouped by outcome for the player they are assigned to. Case-sensitive.
WIN_CODES = ("win",)
DRAW_CODES = (
    "agreed",
    "repetition",
    "stalemate",
    "insufficient",
    "50move",
    "timevsinsufficient",
)
LOSS_CODES = (
    "checkmated",
    "timeout",
    "resigned",
    "lose",
    "abandoned",
    "kingofthehill",
    "threecheck",
    "bughousepartnerlose",
)
_CODES = {"win": WIN_CODES, "draw": DRAW_CODES, "loss": LOSS_CODES}
_SCORES = {"win": 1.0, "draw": 0.5, "loss": 0.0}


def _map_lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    entries = ", ".join(f"{name!r}, {value!r}" for name, value in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), key)


def outcome(code: Column | str) -> Column:
    """Map a player's result code to `win`, `draw` or `loss`; null for an unknown code."""
    return _map_lookup(
        code,
        {
            result_code: result
            for result, codes in _CODES.items()
            for result_code in codes
        },
    )


def score(result: Column | str) -> Column:
    """Map an outcome or label to 1, 0.5 or 0 points; null for anything else."""
    return _map_lookup(result, _SCORES).cast("double")


def game_label(
    white_code: Column | str = "white_result", black_code: Column | str = "black_result"
) -> Column:
    """Return White's outcome, or null if Black's outcome is known and the two scores do not sum to 1."""
    white_outcome = outcome(white_code)
    return F.when(
        F.coalesce(score(white_outcome) + score(outcome(black_code)), F.lit(1.0)) == 1,
        white_outcome,
    )

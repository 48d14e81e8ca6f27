"""Column expressions for parsing and comparing player ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregame.functions import as_column

# A lead of this many rating points means ten-to-one odds.
ELO_SCALE = 400.0

_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def parse_rating_lenient(value: Column | str) -> Column:
    """Coerce a JSON value in a variant column to an integer.

    Numbers are truncated toward zero, booleans become 1 or 0, and strings must represent an integer.
    Anything else returns null.
    """
    integer_text = F.regexp_extract(
        F.try_variant_get(value, "$", "string"), _INTEGER_PATTERN, 1
    )
    return F.when(
        F.schema_of_variant(value) == "STRING", integer_text.try_cast("bigint")
    ).otherwise(F.try_variant_get(value, "$", "bigint"))


def expected_score(rating: Column | str, opponent_rating: Column | str) -> Column:
    """Compute the Elo expected score of the player with `rating`. Saturates at 0 or 1 for extreme differences."""
    rating_deficit = as_column(opponent_rating).cast("double") - as_column(rating).cast(
        "double"
    )
    return 1.0 / (1.0 + F.pow(10.0, rating_deficit / ELO_SCALE))


def compare_ratings(
    white: Column | str = "white_rating", black: Column | str = "black_rating"
) -> dict[str, Column]:
    """Return the difference, absolute difference and mean of two ratings; null if either is missing."""
    return {
        "rating_diff": F.try_subtract(white, black),
        "abs_rating_diff": F.greatest(
            F.try_subtract(white, black), F.try_subtract(black, white)
        ),
        "mean_rating": (as_column(white).cast("double") + as_column(black)) / 2.0,
    }

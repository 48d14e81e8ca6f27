"""Determine which games are eligible for training and record why the others are dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions.results import game_label
from pregame.operators.skew import lookup_join
from pregame.schemas import COLOURS

KEPT = "kept"

# In priority order: a dropped game is assigned the first reason that applies.
DROP_REASONS = ("wrong_rules", "not_blitz", "unrated", "fair_play", "unlabelable")


@dataclass(frozen=True)
class GameFormat:
    """The rules and time class of the rated games to model."""

    rules: str = "chess"
    time_class: str = "blitz"

    def mismatch(self) -> Column:
        """Return the drop reason for the first failed format check, or null if all pass. Null values fail."""
        return (
            F.when(~F.col("rules").eqNullSafe(self.rules), "wrong_rules")
            .when(~F.col("time_class").eqNullSafe(self.time_class), "not_blitz")
            .when(F.expr("rated IS NOT TRUE"), "unrated")
        )


BLITZ_CHESS = GameFormat()


def distinct_accounts(removals: DataFrame) -> DataFrame:
    """Return the distinct lowercased, non-null `username` values in `removals`."""
    return removals.selectExpr("lower(username) AS username").dropna().distinct()


def account_of(colour: str) -> Column:
    """Return a side's join key for matching removed accounts: its lowercased username, or empty if null."""
    return F.expr(f"lower(coalesce({colour}_username, ''))")


def with_verdict(
    games: DataFrame,
    removals: DataFrame | None = None,
    game_format: GameFormat = BLITZ_CHESS,
) -> DataFrame:
    """Add each game's `label` and its `verdict`, which is `kept` or one of `DROP_REASONS`.

    Games played by an account in the `username` column of `removals` are excluded across all events. Without
    `removals`, the fair play filter is skipped.
    """
    flagged = games.withColumn("_removed", F.lit(False))
    if removals is not None:
        removed_accounts = distinct_accounts(removals).selectExpr(
            "username AS _account", "true AS _listed"
        )
        for colour in COLOURS:
            flagged = (
                lookup_join(
                    flagged.withColumn("_account", account_of(colour)),
                    removed_accounts,
                    ["_account"],
                )
                .withColumn("_removed", F.expr("_removed OR _listed IS NOT NULL"))
                .drop("_account", "_listed")
            )
    fallback_verdict = (
        F.when(F.col("_removed"), "fair_play")
        .when(F.isnull("label"), "unlabelable")
        .otherwise(KEPT)
    )
    return (
        flagged.withColumn("label", game_label())
        .withColumn("verdict", F.coalesce(game_format.mismatch(), fallback_verdict))
        .drop("_removed")
    )


def audit_conditions() -> dict[str, Column]:
    """Map each of the seven audit counts to the condition a game must meet to be counted."""
    verdict = F.col("verdict")
    drop_conditions = {
        f"dropped_{reason}": verdict == reason for reason in DROP_REASONS
    }
    return {"total": F.lit(True), **drop_conditions, KEPT: verdict == KEPT}


def audit(games_with_verdict: DataFrame, *keys: str) -> DataFrame:
    """Count total, dropped (by reason) and kept games, either overall or grouped by `keys`."""
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in audit_conditions().items()
    ]
    return games_with_verdict.groupBy(*keys).agg(*counts)

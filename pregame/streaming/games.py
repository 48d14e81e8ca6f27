"""Tables maintained incrementally from a stream of games. Pass the stream to their `follow` method."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.functions.clocks import start_of_hour
from pregame.functions.results import game_label
from pregame.operators.appearances import explode_appearances
from pregame.operators.filters import (
    BLITZ_CHESS,
    GameFormat,
    audit_conditions,
    with_verdict,
)
from pregame.operators.form import current_form
from pregame.operators.skew import lookup_join
from pregame.plans.incremental import EventView, GameLedger, GameView
from pregame.schemas import LABELS, SIDE_FIELDS, ddl
from pregame.sources.changelog import (
    SIGN_COLUMN,
    ChangeLog,
    as_inserts,
    as_replacements,
)


class RunningCounts(GameView):
    """Running counts of distinct games per `key`. New games are added and superseded duplicates are retracted.

    `conditions` maps each count column to its predicate. A key is deleted when all of its counts drop to 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        fields: Sequence[str],
        key: Mapping[str, str],
        conditions: Mapping[str, Column],
    ) -> None:
        table = ChangeLog(
            spark,
            f"{base_dir}/table",
            ddl({**key, **dict.fromkeys(conditions, "bigint")}),
            list(key),
        )
        super().__init__(GameLedger(spark, f"{base_dir}/games", fields), table)
        self.conditions = conditions

    @abstractmethod
    def prepare(self, games: DataFrame) -> DataFrame:
        """Add the columns required by the key and the conditions."""

    def changes_since(self, version: int) -> DataFrame:
        deltas = (
            F.when(condition, F.col(SIGN_COLUMN)).otherwise(0).alias(name)
            for name, condition in self.conditions.items()
        )
        changes = self.prepare(self.ledger.changes(version))
        old_counts = self.table.matching(changes.select(*self.table.key).distinct())
        counts_and_deltas = old_counts.unionByName(
            changes.select(*self.table.key, *deltas)
        )
        new_counts = counts_and_deltas.groupBy(*self.table.key).agg(
            *(F.sum(name).alias(name) for name in self.conditions)
        )
        return as_replacements(
            old_counts, new_counts.filter(F.greatest(*self.conditions) > 0)
        )


class EventAudit(RunningCounts):
    """Per-event counts of total games, dropped games by reason, and retained games. `removals` must not change."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        removals: DataFrame | None,
        game_format: GameFormat = BLITZ_CHESS,
    ) -> None:
        fields = ["rules", "time_class", "rated", *SIDE_FIELDS]
        super().__init__(
            spark, base_dir, fields, {"event": "string"}, audit_conditions()
        )
        self.removals = removals
        self.game_format = game_format

    def prepare(self, games: DataFrame) -> DataFrame:
        return with_verdict(games, self.removals, self.game_format)


class HourlyOutcomes(RunningCounts):
    """Hourly counts, by end time, of total games, games per label, and upsets (wins by the lower-rated player)."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        is_upset = "label = 'win' AND white_rating < black_rating OR label = 'loss' AND black_rating < white_rating"
        conditions = {
            "n_games": F.lit(True),
            **{f"n_{label}": F.col("label") == label for label in LABELS},
            "n_upsets": F.expr(is_upset),
        }
        super().__init__(
            spark,
            base_dir,
            ["end_time", *SIDE_FIELDS],
            {"hour_start": "timestamp_ntz"},
            conditions,
        )

    def prepare(self, games: DataFrame) -> DataFrame:
        finished_games = games.filter("end_time IS NOT NULL")
        return finished_games.withColumns(
            {"hour_start": start_of_hour("end_time"), "label": game_label()}
        )


class PlayerForm(EventView):
    """Current form per event and player. Only players with a changed game are recomputed."""

    SCHEMA = (
        "event string, player string, last_round bigint, points double, games_played bigint, "
        "streak bigint, recent_score double"
    )

    def __init__(
        self, spark: SparkSession, base_dir: str, **layout_options: int
    ) -> None:
        super().__init__(
            spark,
            base_dir,
            SIDE_FIELDS,
            self.SCHEMA,
            ["event", "player"],
            **layout_options,
        )

    def changes_since(self, version: int) -> DataFrame:
        if not version:
            return as_inserts(current_form(explode_appearances(self.ledger.read())))
        changes = self.ledger.changes(version)
        key = self.table.key
        affected_players = explode_appearances(changes).select(*key).distinct()
        old_form, appearances = (
            lookup_join(df, affected_players, key, "left_semi")
            for df in (
                self.table.sharing(changes),
                explode_appearances(self.games_by_event.sharing(changes)),
            )
        )
        return as_replacements(old_form, current_form(appearances))

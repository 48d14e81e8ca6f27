"""Tables that are updated incrementally from batches of games.

Each batch is first merged into a ledger of deduplicated games, and a table then applies the ledger's
changes since its own last version. The merge is idempotent, so after an interruption at any point
the batch can simply be reapplied. Batches may arrive in any order.

Every stored table is bucketed by its lookup column: the ledger by game identity, its copy and the
derived tables by event, and the account entries by username. A batch reads only the buckets of its own
games and events.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pregame.functions.identity import game_key
from pregame.operators.appearances import explode_appearances
from pregame.operators.documents import GAME_FIELDS
from pregame.operators.filters import (
    BLITZ_CHESS,
    GameFormat,
    account_of,
    distinct_accounts,
)
from pregame.operators.skew import colocated, lookup_join
from pregame.plans.dataset import Dataset
from pregame.schemas import COLOURS, DATASET, ddl
from pregame.session import run_concurrently
from pregame.sources.changelog import (
    SIGN_COLUMN,
    ChangeLog,
    as_inserts,
    net_changes,
    as_replacements,
)
from pregame.storage import scratch_scope, staged
from pregame.streaming.firsts import stream_keep_first

_POSITION_FIELDS = {
    "seq": "bigint",
    "event": "string",
    "round_number": "bigint",
    "group_number": "bigint",
}
_OPTIONAL_FIELDS = {**GAME_FIELDS, "game_key": "string", "end_time": "timestamp_ntz"}
# Each entry records that an account has games in an event, as of one ledger version.
_ACCOUNT_ENTRY_FIELDS = {"username": "string", "event": "string", "version": "int"}
_GAME_KEYS = ["seq", "event"]
# The uuid is only needed for deduplication, and the ledger already stores it in `identity`.
_DATASET_FIELDS = tuple(name for name in GAME_FIELDS if name != "uuid")


def _with_dedup_keys(games: DataFrame) -> DataFrame:
    key = game_key()
    identity = F.coalesce(F.concat(F.lit("="), key), F.col("seq").cast("string"))
    return games.withColumns({"identity": identity, "game_key": key})


def _explode_accounts(games: DataFrame) -> DataFrame:
    return games.select(
        F.explode(F.array(*map(account_of, COLOURS))).alias("username"), "event", "seq"
    )


class GameLedger(ChangeLog):
    """Deduplicated games: the position columns and selected `fields` of each game's lowest-`seq` record so far."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[str] = tuple(_OPTIONAL_FIELDS),
        **layout: int,
    ) -> None:
        columns = {
            "identity": "string",
            **_POSITION_FIELDS,
            **{name: _OPTIONAL_FIELDS[name] for name in fields},
        }
        super().__init__(
            spark, path, ddl(columns), key=["identity"], bucket_by="identity", **layout
        )

    def admit(self, games: DataFrame, version: int | None = None) -> None:
        """Upsert games. A late-arriving record replaces the stored one if it has a lower `seq`."""
        self.keep_first(_with_dedup_keys(games), ["seq"], version)

    def follow(
        self, games: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Upsert a stream of games. The ledger is read only for records that replace a stored one."""
        return stream_keep_first(
            _with_dedup_keys(games), self, ["seq"], checkpoint, interval
        )


class GameView(ABC):
    """A materialized view: a `table` derived from the deduplicated games in a `ledger`."""

    def __init__(self, ledger: GameLedger, table: ChangeLog) -> None:
        self.ledger, self.table = ledger, table

    @property
    def input_version(self) -> int:
        """The version that the table has when it is up to date."""
        return self.ledger.version

    def apply(self, games: DataFrame) -> None:
        """Ingest one batch of games and refresh the table."""
        self.ledger.admit(games, self.input_version + 1)
        with scratch_scope():
            self._catch_up()

    def follow(
        self, games: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of games, deduplicating them with Spark's state store."""
        keyed_games = _with_dedup_keys(games)
        next_version = lambda: self.input_version + 1
        return stream_keep_first(
            keyed_games,
            self.ledger,
            ["seq"],
            checkpoint,
            interval,
            next_version,
            self._catch_up,
        )

    def _catch_up(self) -> None:
        self.table.commit(self.changes_since(self.table.version), self.input_version)

    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""
        return self.table.read()

    @abstractmethod
    def changes_since(self, version: int) -> DataFrame:
        """Return the change set that brings the table up to date from `version`."""


class EventView(GameView):
    """A view whose rows each depend on the games of one event. All of its state is stored under one folder.

    `layout` may set the `n_buckets` and `snapshot_every` of its change logs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[str],
        schema: str,
        key: Sequence[str],
        **layout: int,
    ) -> None:
        ledger = GameLedger(spark, f"{folder}/games", fields, **layout)
        super().__init__(
            ledger, ChangeLog(spark, f"{folder}/table", schema, key, "event", **layout)
        )
        self.games_by_event = ChangeLog(
            spark,
            f"{folder}/games_by_event",
            ledger.schema,
            ledger.key,
            "event",
            **layout,
        )

    def _catch_up(self) -> None:
        self._copy_games()
        super()._catch_up()

    def _copy_games(self) -> None:
        self.games_by_event.commit(
            self.ledger.as_one_change_set(self.games_by_event.version),
            self.ledger.version,
        )


class IncrementalDataset(EventView):
    """The training dataset. Only changed games, and their players' later rounds in that event, are recomputed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        game_format: GameFormat = BLITZ_CHESS,
        **layout: int,
    ) -> None:
        super().__init__(
            spark,
            folder,
            _DATASET_FIELDS,
            f"seq bigint, {ddl(DATASET)}",
            ["seq"],
            **layout,
        )
        self.entries = ChangeLog(
            spark,
            f"{folder}/entries",
            ddl(_ACCOUNT_ENTRY_FIELDS),
            list(_ACCOUNT_ENTRY_FIELDS),
            "username",
            **layout,
        )
        self.accounts = ChangeLog(
            spark, f"{folder}/removed_accounts", "username string", ["username"]
        )
        self.game_format = game_format

    @property
    def input_version(self) -> int:
        return max(self.ledger.version, self.accounts.version)

    def remove_accounts(self, removals: DataFrame) -> None:
        """Record removed accounts. The next batch deletes their games, across all events, from the dataset."""
        new_removals = distinct_accounts(removals).join(
            self.accounts.read(), "username", "left_anti"
        )
        self.accounts.commit(as_inserts(new_removals), self.input_version + 1)

    def _copy_games(self) -> None:
        entries = (
            _explode_accounts(self.ledger.changes(self.entries.version))
            .drop("seq")
            .distinct()
        )
        version = self.ledger.version
        commit_entries = partial(
            self.entries.commit,
            as_inserts(entries.withColumn("version", F.lit(version))),
            version,
        )
        run_concurrently(self.table.spark, commit_entries, super()._copy_games)

    def changes_since(self, version: int) -> DataFrame:
        if not version:
            return as_inserts(
                self._dataset(self.ledger.read().drop("identity")).stored_rows()
            )
        changes = self.ledger.changes(version)
        affected_keys = changes.select("event", "seq")
        if self.accounts.version > version:
            removed_accounts = self.accounts.changes(version)
            candidate_games = self.games_by_event.sharing(
                self.entries.sharing(removed_accounts)
            )
            removed_games = lookup_join(
                _explode_accounts(candidate_games),
                removed_accounts,
                ["username"],
                "left_semi",
            )
            affected_keys = staged(
                affected_keys.union(removed_games.select("event", "seq"))
            )
        with colocated(
            self.games_by_event.sharing(affected_keys).drop("identity"), "event"
        ) as games:
            return staged(self._corrections(games, changes, affected_keys))

    def _corrections(
        self, games: DataFrame, changes: DataFrame, affected_keys: DataFrame
    ) -> DataFrame:
        """Compute the change set for `affected_keys` and the rounds after `changes`, given their events' `games`."""
        player_keys = ["event", "player"]
        appearances = explode_appearances(games).select(
            *player_keys, "round_number", "seq"
        )
        first_changed_rounds = (
            explode_appearances(changes)
            .groupBy(*player_keys)
            .agg(F.min("round_number").alias("changed_round"))
        )
        later_rounds = lookup_join(
            appearances, first_changed_rounds, player_keys, "inner"
        ).filter("round_number > changed_round")
        # Game keys compress so well that Spark would otherwise broadcast millions of them for each join.
        stale_keys = staged(
            affected_keys.select(*_GAME_KEYS)
            .union(later_rounds.select(*_GAME_KEYS))
            .distinct()
        )
        hinted_stale_keys = stale_keys.hint("merge")
        # Recomputing a stale row's form features requires both players' other games.
        players = (
            appearances.join(hinted_stale_keys, _GAME_KEYS, "left_semi")
            .select(*player_keys)
            .distinct()
        )
        required_keys = staged(
            stale_keys.union(
                lookup_join(appearances, players, player_keys, "left_semi")
                .select(*_GAME_KEYS)
                .distinct()
            )
        )
        new_rows = self._rows_of(
            games.join(required_keys.hint("merge"), _GAME_KEYS, "left_semi")
        )
        return net_changes(
            as_replacements(self.table.sharing(affected_keys), new_rows).join(
                hinted_stale_keys, _GAME_KEYS, "left_semi"
            )
        )

    def _rows_of(self, games: DataFrame) -> DataFrame:
        return self._dataset(games).rows

    def _dataset(self, games: DataFrame) -> Dataset:
        return Dataset(games, self.accounts.read(), game_format=self.game_format)

    def row_changes(self, since: int) -> DataFrame:
        """Return the current rows and those deleted after table version `since`, with a `row_change` column.

        `row_change` is `inserted`, `updated`, `deleted` or `unchanged`. Deleted rows keep their last values.
        """
        changes = net_changes(self.table.changes(since))
        current_rows = self.read()
        # An update is one insert and one delete, so its signs sum to zero.
        net_signs = changes.groupBy("seq").agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        deleted_rows = changes.join(
            net_signs.filter(f"{SIGN_COLUMN} = -1"), "seq", "left_semi"
        )
        change_type = f"CASE {SIGN_COLUMN} WHEN 1 THEN 'inserted' WHEN 0 THEN 'updated' WHEN -1 THEN 'deleted' END"
        all_rows = current_rows.join(net_signs, "seq", "left").unionByName(deleted_rows)
        return all_rows.selectExpr(
            "seq", f"coalesce({change_type}, 'unchanged') AS row_change", *DATASET
        )

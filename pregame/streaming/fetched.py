"""Maintain the response store and the games table directly from a stream of fetched responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pregame.functions.urls import (
    TOURNAMENT_URL,
    trailing_number,
    strip_trailing_slashes,
)
from pregame.operators.documents import GAME_FIELDS, explode_games, parse_documents
from pregame.schemas import ddl
from pregame.sources.changelog import SIGN_COLUMN, ChangeLog, net_changes
from pregame.sources.responses import (
    FETCH_ORDER,
    ResponseStore,
    as_responses,
    fetched_candidates,
    stored_candidates,
    successful_attempts,
)
from pregame.streaming.firsts import stream_keep_first


def follow_responses(
    store: ResponseStore,
    files: DataFrame,
    attempts: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update `store` from streams of downloaded `files` and request `attempts`. Files always take precedence.

    The files are also streamed so that Spark's state store tracks every key and a batch need not scan `store`.
    """
    candidates = stored_candidates(as_responses(files.sparkSession, files)).unionByName(
        fetched_candidates(attempts)
    )
    return stream_keep_first(candidates, store.table, FETCH_ORDER, checkpoint, interval)


class FetchedGames:
    """A table of the games in each group's earliest valid response.

    A group's URL identifies its tournament, round and group, so there is no need to wait for its parent documents.
    If an earlier response arrives late, it replaces all games from the previously selected response.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base_url: str = TOURNAMENT_URL
    ) -> None:
        fields = ddl(GAME_FIELDS)
        response_ddl = f"group_url string, fetched_at timestamp_ntz, attempt_id bigint, games array<struct<{fields}>>"
        game_ddl = f"group_url string, game_pos bigint, slug string, round_number bigint, group_number bigint, {fields}"
        self.answers = ChangeLog(
            spark, f"{folder}/answers", response_ddl, ["group_url"]
        )
        self.table = ChangeLog(
            spark, f"{folder}/table", game_ddl, ["group_url", "game_pos"]
        )
        self.base_url = base_url

    def apply(self, attempts: DataFrame) -> None:
        """Ingest a batch of request log rows."""
        self.answers.keep_first(self._valid_groups(attempts), FETCH_ORDER)
        self._catch_up()

    def follow(
        self, attempts: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a request log stream, using Spark's state store to identify each group's earliest response."""
        groups = self._valid_groups(attempts)
        return stream_keep_first(
            groups, self.answers, FETCH_ORDER, checkpoint, interval, then=self._catch_up
        )

    def _path(self) -> Column:
        return strip_trailing_slashes(
            F.substr("group_url", F.lit(len(self.base_url) + 1))
        )

    def _valid_groups(self, attempts: DataFrame) -> DataFrame:
        is_group = F.col("group_url").startswith(self.base_url) & self._path().rlike(
            r"\A[^/]+/[^/]+/[^/]+\z"
        )
        groups = (
            successful_attempts(attempts)
            .withColumnRenamed("url", "group_url")
            .filter(is_group)
        )
        return parse_documents(groups).filter("is_valid")

    def _catch_up(self) -> None:
        path = self._path()
        path_columns = {
            "slug": F.substring_index(path, "/", 1),
            "round_number": trailing_number(F.substring_index(path, "/", 2)),
            "group_number": trailing_number(path),
        }
        changes = net_changes(
            explode_games(
                self.answers.changes(self.table.version), "group_url", SIGN_COLUMN
            )
        )
        self.table.commit(changes.withColumns(path_columns), self.answers.version)

    def read(self) -> DataFrame:
        """Return the games, one row per `group_url` and `game_pos`."""
        return self.table.read()

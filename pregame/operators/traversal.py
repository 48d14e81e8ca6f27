"""Traverse the document hierarchy from listed events through tournaments, rounds and groups to games."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions.urls import TOURNAMENT_URL, trailing_number, url_key
from pregame.operators.documents import explode_games
from pregame.operators.skew import lookup_join

POSITION_COLUMNS = ("event_pos", "round_pos", "group_pos", "game_pos")
_ROUND_COLUMNS = ("event_pos", "round_pos", "event", "round_number")
_GROUP_COLUMNS = (
    "event_pos",
    "round_pos",
    "group_pos",
    "event",
    "round_number",
    "group_number",
)


def join_responses(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each row's `url` to its stored response. Response columns are null for unmatched rows."""
    return lookup_join(
        urls.withColumn("url_key", url_key("url")), responses, ["url_key"]
    )


class EventTraversal:
    """Traverse every document level below a list of events `(event_pos, event, slug)`, for all events at once.

    `documents` come from `parse_documents`, or from the cheaper `parse_lists` if `games` is not needed.
    Every level reads them, so they should be materialized. A missing or corrupt document ends its branch, and
    duplicate listings are each traversed.
    """

    def __init__(
        self, events: DataFrame, documents: DataFrame, base_url: str = TOURNAMENT_URL
    ) -> None:
        self._documents = documents
        self.tournaments = events.select(
            "event_pos", "event", F.concat(F.lit(base_url), "slug").alias("url")
        )

    def _below(self, parents: DataFrame, level: str) -> DataFrame:
        parent_columns = [name for name in parents.columns if name != "url"]
        return (
            join_responses(parents, self._documents.filter(F.isnotnull(f"{level}s")))
            .select(*parent_columns, F.posexplode(f"{level}s").alias("position", "url"))
            .withColumns(
                {
                    f"{level}_pos": F.expr("bigint(position)"),
                    f"{level}_number": trailing_number("url"),
                }
            )
        )

    @cached_property
    def rounds(self) -> DataFrame:
        """One row per listed round `url`, with its list position and round number."""
        return self._below(self.tournaments, "round").select(*_ROUND_COLUMNS, "url")

    @cached_property
    def groups(self) -> DataFrame:
        """One row per listed group `url`, with its list positions, round number and group number."""
        return self._below(self.rounds, "group").select(*_GROUP_COLUMNS, "url")

    @cached_property
    def games(self) -> DataFrame:
        """One flattened row per listed game, including duplicates. `seq` is a struct of its four position columns."""
        games = explode_games(
            join_responses(self.groups, self._documents), *_GROUP_COLUMNS
        )
        return games.withColumn("seq", F.struct(*POSITION_COLUMNS))

    @cached_property
    def removals(self) -> DataFrame:
        """One `(event, username)` row per fair-play removal entry, including duplicates."""
        username = F.explode("fair_play_removals").alias("username")
        return join_responses(self.groups, self._documents).select("event", username)

    @cached_property
    def reached(self) -> DataFrame:
        """One `(event_pos, event, url, doc_level)` row per document lookup in the traversal, including duplicates."""
        levels = {
            "tournament": self.tournaments,
            "round": self.rounds,
            "group": self.groups,
        }
        urls = [
            rows.selectExpr("event_pos", "event", "url", f"'{name}' AS doc_level")
            for name, rows in levels.items()
        ]
        return reduce(DataFrame.unionByName, urls)

    @cached_property
    def needed(self) -> DataFrame:
        """The distinct `(url, doc_level)` pairs in `reached`, with a `store_state` of valid, corrupt or absent."""
        return join_responses(
            self.reached.select("url", "doc_level").distinct(), self._documents
        ).selectExpr(
            "url",
            "doc_level",
            "CASE is_valid WHEN true THEN 'valid' WHEN false THEN 'corrupt' ELSE 'absent' END AS store_state",
        )

    @cached_property
    def missing(self) -> DataFrame:
        """The rows of `needed` without a valid document."""
        return self.needed.filter("store_state != 'valid'")


def removed_accounts(removals: DataFrame) -> DataFrame:
    """Return each removed account's lowercased username, the number of events listing it, and the first such event."""
    distinct_removals = removals.selectExpr(
        "lower(username) AS username", "event"
    ).distinct()
    return distinct_removals.groupBy("username").agg(
        F.count("*").alias("n_events"), F.min("event").alias("first_event")
    )

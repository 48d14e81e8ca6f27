"""Validate the response store's assumption that a document never changes once it is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions import null_if_empty
from pregame.functions.urls import url_key
from pregame.operators.documents import parse_documents
from pregame.operators.skew import first_per_key
from pregame.sources.responses import (
    FETCH_ORDER,
    response_file_name,
    successful_attempts,
)


def _entries() -> Column:
    """Return a parsed document's entries as an array of `(entry_kind, entry, game)` structs."""

    def make_entries(kind: str, names: Column | str) -> Column:
        return F.transform(names, lambda name: make_entry(kind, name, F.lit(None)))

    def make_entry(kind: str, name: Column, game: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("entry_kind"), name.alias("entry"), game.alias("game")
        )

    def get_game_id(game: Column) -> Column:
        return F.coalesce(null_if_empty(game["uuid"]), null_if_empty(game["game_url"]))

    entry_arrays = (
        F.transform("games", lambda game: make_entry("game", get_game_id(game), game)),
        make_entries("round", "rounds"),
        make_entries("group", "groups"),
        make_entries(
            "removal", F.transform("fair_play_removals", lambda name: F.lower(name))
        ),
    )
    return F.concat(*(F.coalesce(entries, F.array()) for entries in entry_arrays))


def find_changed_entries(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare stored `files` `(file_name, modified_at, body)` with the latest valid responses fetched after them.

    Returns one row per `url` and listed round, group, removal or game. `entry_change` is `added`, `dropped`,
    `unchanged` or, for a game whose fields differ, `altered`. Duplicate entries use the first occurrence, and games
    with neither a UUID nor a URL are excluded. Bodies are parsed in the scan stage and never shuffled.
    """
    stored = (
        parse_documents(files)
        .filter("is_valid")
        .select("file_name", "modified_at", _entries().alias("stored"))
    )
    responses = parse_documents(successful_attempts(attempts)).filter("is_valid")
    responses = responses.select("url", *FETCH_ORDER, _entries().alias("newer"))
    latest_responses = first_per_key(
        responses, ["url"], [F.desc(name) for name in FETCH_ORDER]
    )
    change_type_sql = """
        CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'dropped'
             WHEN before = after THEN 'unchanged' ELSE 'altered' END
    """
    return (
        latest_responses.withColumn("file_name", response_file_name(url_key("url")))
        .join(stored, "file_name")
        .filter("fetched_at > modified_at")
        .selectExpr(
            "url",
            "size(stored) AS n_stored",
            "posexplode(concat(stored, newer)) AS (place, listed)",
        )
        .filter("listed.entry IS NOT NULL")
        .groupBy("url", "listed.entry_kind", "listed.entry")
        .agg(
            F.expr(
                "min_by(struct(listed.game), place) FILTER (WHERE place < n_stored) AS before"
            ),
            F.expr(
                "min_by(struct(listed.game), place) FILTER (WHERE place >= n_stored) AS after"
            ),
        )
        .selectExpr("url", "entry_kind", "entry", f"{change_type_sql} AS entry_change")
    )

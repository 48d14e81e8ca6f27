"""Parse response bodies into typed rows.

Bodies are mostly move text, so each is parsed once in the task that reads it, and only the few fields
that the jobs use are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions.json_values import (
    STRICT_JSON,
    is_valid_body,
    json_type,
    last_members,
    make_sentinel,
    blank_string_values,
)
from pregame.functions.ratings import parse_rating_lenient
from pregame.schemas import COLOURS, ddl
from pregame.storage import reliable_checkpoint

GAME_FIELDS = {
    "uuid": "string",
    "game_url": "string",
    "rules": "string",
    "time_class": "string",
    "rated": "boolean",
    "white_username": "string",
    "black_username": "string",
    "white_rating": "bigint",
    "black_rating": "bigint",
    "white_result": "string",
    "black_result": "string",
}

_SIDE_SCHEMA = "struct<username: string, rating: variant, result: string>"
_RAW_GAME_FIELDS = {
    **dict.fromkeys(("uuid", "url", "rules", "time_class"), "string"),
    "rated": "boolean",
    **dict.fromkeys(COLOURS, _SIDE_SCHEMA),
}

# Tournaments list round URLs, rounds list group URLs, and groups list removed accounts.
_LIST_FIELDS = dict.fromkeys(
    ("rounds", "groups", "fair_play_removals"), "array<string>"
)


def with_json_fields(responses: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add `is_valid` and extract the top-level `fields` of each `body` as columns of the given types.

    Fields are null if they are absent or the body is corrupt. A single parse with a trailing sentinel (see
    `pregame.functions.json_values`) both reads and validates a well-formed document. Only the remaining
    bodies are parsed again, since they may be valid JSON with a different schema.
    """
    fields_ddl = ddl(fields)
    wrapped_body = F.concat(
        F.lit('{"items":['),
        "body",
        F.lit(',{"_seal":'),
        make_sentinel("body"),
        F.lit("}]}"),
    )
    parsed = F.from_json(
        wrapped_body,
        f"items array<struct<{fields_ddl}, _seal: string>>, fault string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "fault"},
    )
    is_well_formed = F.expr(
        "_parsed.fault IS NULL AND size(_parsed.items) <=> 2 AND get(_parsed.items, 0) IS NOT NULL"
    ) & F.expr("get(_parsed.items, 1)._seal").eqNullSafe(make_sentinel("body"))
    document = F.when(
        F.col("_well_formed"), F.expr("get(_parsed.items, 0)").dropFields("_seal")
    ).when(F.col("is_valid"), F.from_json("body", f"struct<{fields_ddl}>", STRICT_JSON))
    return (
        # Exploding a single-element array stops the optimizer from repeating the parse in every downstream filter.
        responses.withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumn("_well_formed", is_well_formed)
        .withColumn("is_valid", F.col("_well_formed") | is_valid_body("body"))
        .withColumn("_document", document)
        .select(*responses.columns, "is_valid", "_document.*")
    )


def _flatten_game(game: Column, extra_fields: Iterable[str]) -> Column:
    values = {
        name: game[name]
        for name in ("uuid", "rules", "time_class", "rated", *extra_fields)
    }
    values["game_url"] = game["url"]
    for colour in COLOURS:
        values[f"{colour}_username"] = game[colour]["username"]
        values[f"{colour}_rating"] = parse_rating_lenient(game[colour]["rating"])
        values[f"{colour}_result"] = game[colour]["result"]
    return F.struct(
        *(values[name].alias(name) for name in (*GAME_FIELDS, *extra_fields))
    )


def parse_lists(responses: DataFrame) -> DataFrame:
    """Replace each `body` with `is_valid` and the arrays `rounds`, `groups` and `fair_play_removals`."""
    return with_json_fields(responses, _LIST_FIELDS).drop("body")


def parse_documents(
    responses: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the same fields as `parse_lists`, plus the flattened `games`.

    `extra_fields` maps additional game fields to their types, e.g. `{"time_control": "string"}`.
    """
    extra = extra_fields or {}
    games_type = f"array<struct<{ddl({**_RAW_GAME_FIELDS, **extra})}>>"
    documents = with_json_fields(responses, {**_LIST_FIELDS, "games": games_type}).drop(
        "body"
    )
    return documents.withColumn(
        "games", F.transform("games", lambda game: _flatten_game(game, extra))
    )


def explode_games(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode parsed documents into one row per game: `columns`, zero-based `game_pos` and the game's fields."""
    return documents.select(
        *columns, F.posexplode("games").alias("game_pos", "game")
    ).selectExpr(*columns, "bigint(game_pos) AS game_pos", "game.*")


def classify_documents(responses: DataFrame) -> DataFrame:
    """Return each valid document's `kind`, inferred from the array field it contains, and that array's length."""
    kind_fields = {"group": "games", "round": "groups", "tournament": "rounds"}
    kind = F.coalesce(
        *(F.when(F.isnotnull(field), name) for name, field in kind_fields.items()),
        F.lit("other"),
    )
    length = F.coalesce(*map(F.array_size, kind_fields.values())).cast("bigint")
    return (
        with_json_fields(
            responses, {**_LIST_FIELDS, "games": "array<struct<uuid: string>>"}
        )
        .filter("is_valid")
        .select("url_key", kind.alias("kind"), length.alias("n_entries"))
    )


def game_field_profile(responses: DataFrame) -> DataFrame:
    """Count the raw games containing each field, such as `eco` or `white.rating`, by JSON type.

    A duplicate key within an object is counted once, using its last value.
    """

    def describe_field(name: Column, value: Column) -> Column:
        return F.struct(name.alias("field"), json_type(value).alias("json_type"))

    def expand_nested_fields(field: Column) -> Column:
        name, value = field["key"], field["value"]
        field_map = F.when(
            value.startswith("{"), F.from_json(value, "map<string, string>")
        )
        nested = F.transform(
            F.array(field_map), last_members
        )  # Wrap the map in an array so it is parsed only once.
        fields = F.transform(
            nested[0],
            lambda kv: describe_field(F.concat_ws(".", name, kv["key"]), kv["value"]),
        )
        return F.concat(
            F.array(describe_field(name, value)), F.coalesce(fields, F.array())
        )

    # Read fields as strings, because a variant cannot hold an object with duplicate keys.
    document = F.from_json(
        blank_string_values("body"), "games array<map<string, string>>"
    )
    games = responses.filter(is_valid_body("body")).select(
        F.explode(document["games"]).alias("game")
    )
    fields = F.array_distinct(
        F.flatten(F.transform(last_members(F.col("game")), expand_nested_fields))
    )
    # Prepend a null marker for each game, so that a single pass counts both games and fields.
    fields = games.select(F.inline(F.concat(F.array(F.lit(None)), fields)))
    counts = reliable_checkpoint(
        fields.groupBy("field", "json_type").agg(F.count("*").alias("n_games"))
    )
    total_games = counts.filter("field IS NULL").select(F.sum("n_games")).scalar()
    return counts.filter("field IS NOT NULL").withColumn(
        "share", F.col("n_games") / total_games
    )

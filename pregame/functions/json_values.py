"""Strict validation of JSON strings.

Spark's JSON functions stop after the first value, so they accept `{}{}` and `{} junk`. To require
exactly one value, the text is parsed as the first element of an array, followed by its own hash as a
sentinel. The sentinel is the second element only if the text has no trailing content.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregame.functions import as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def make_sentinel(text: Column | str) -> Column:
    """Return a hash-based sentinel that will not occur in the text by accident."""
    return F.xxhash64(text).cast("string")


def is_valid_body(body: Column | str) -> Column:
    """Check that the body is exactly one complete JSON value other than `null`. Never returns null."""
    wrapped = F.concat(F.lit("["), body, F.lit(","), make_sentinel(body), F.lit("]"))
    trailing_items = F.slice(F.from_json(wrapped, "array<string>", STRICT_JSON), 2, 2)
    return trailing_items.eqNullSafe(F.array(make_sentinel(body))) & ~as_column(
        body
    ).rlike(r"^\s*null\s*$")


def blank_string_values(text: Column | str) -> Column:
    """Replace every string value in valid JSON with an empty string, preserving object keys."""
    content_pattern = r'(?:[^"\\]++|\\.)*+'
    return F.regexp_replace(
        text, rf'"(?:({content_pattern})"(?=\s*+:)|{content_pattern}")', '"$1"'
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a field extracted as a string from the output of `blank_string_values`."""
    first_char = F.left(value, F.lit(1))
    types_by_prefix = {
        "": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
    }
    cases = (
        F.when(first_char == prefix, type_name)
        for prefix, type_name in types_by_prefix.items()
    )
    return F.coalesce(*cases, F.when(first_char.isNull(), "null").otherwise("number"))


def last_members(members: Column) -> Column:
    """Return the `(key, value)` entries of a JSON object parsed as a map, keeping the last entry for each key."""
    keys = F.map_keys(members)
    return F.filter(
        F.map_entries(members),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )

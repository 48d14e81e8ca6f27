"""Keys that identify players and games for joins and deduplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregame.functions import null_if_empty


def player_key(username: Column | str) -> Column:
    """Return the lowercased, untrimmed username, or null if it is null or empty."""
    return F.lower(null_if_empty(username))


def game_key(uuid: Column | str = "uuid", url: Column | str = "game_url") -> Column:
    """Return the game's UUID, falling back to its URL; null if both are null or empty."""
    return F.coalesce(null_if_empty(uuid), null_if_empty(url))

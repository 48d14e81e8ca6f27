"""Column expressions for source API URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base URL of the tournament endpoint; append a slug to get a tournament's URL.
TOURNAMENT_URL = "https://api.example.test/pub/tournament/"

_KEY_DIGITS = 24


def url_key(url: Column | str) -> Column:
    """Return the storage key for a URL's response: the leading hex digits of the URL's SHA-256."""
    return F.substring(F.sha2(url, 256), 1, _KEY_DIGITS)


def strip_trailing_slashes(url: Column | str) -> Column:
    """Remove all trailing slashes from a URL."""
    return F.rtrim(url, F.lit("/"))


def trailing_number(url: Column | str, default: int = 0) -> Column:
    """Parse the last path segment as an integer, falling back to `default`."""
    segment = F.substring_index(strip_trailing_slashes(url), "/", -1)
    return F.coalesce(segment.try_cast("bigint"), F.lit(default))

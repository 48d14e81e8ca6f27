"""Column expressions for parsing time controls and PGN clock annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pregame.functions import as_column

_TIME_CONTROL_PATTERN = r"\A([0-9]{1,9})(?:\+([0-9]{1,9}))?\z"
_CLOCK_PATTERN = r"\[%clk ([0-9]+:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)\]"


def base_seconds(time_control: Column | str) -> Column:
    """Extract the base time from a time control such as `300` or `180+2`; null for other formats."""
    return F.regexp_extract(time_control, _TIME_CONTROL_PATTERN, 1).try_cast("bigint")


def increment_seconds(time_control: Column | str) -> Column:
    """Extract the per-move increment from a time control such as `180+2`; null for other formats."""
    return F.regexp_extract(time_control, _TIME_CONTROL_PATTERN, 2).try_cast("bigint")


def extract_clock_times(pgn: Column | str) -> Column:
    """Extract all `H:MM:SS` clock annotations from PGN movetext, in order."""
    return F.regexp_extract_all(pgn, F.lit(_CLOCK_PATTERN), 1)


def clock_seconds(reading: Column | str) -> Column:
    """Convert an `H:MM:SS` clock time, with an optional fractional part, to seconds."""
    hours = F.substring_index(reading, ":", 1).cast("double")
    minutes = F.right(F.substring_index(reading, ":", 2), F.lit(2)).cast("int")
    return (
        hours * 3600 + minutes * 60 + F.substring_index(reading, ":", -1).cast("double")
    )


def start_of_hour(time: Column | str) -> Column:
    """Truncate a `timestamp_ntz` to the hour, independently of the session time zone."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(time))

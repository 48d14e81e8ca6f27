"""Point-in-time aggregates that avoid joining each query row to all earlier facts.

Such a join is quadratic for a player who enters many events. Instead, facts and queries are unioned into
one timeline, and each query takes the running aggregates as of its timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.operators.running import RunningAggregate, with_running_aggregates
from pregame.operators.skew import lookup_join
from pregame.storage import reliable_checkpoint, staged

# A game with bad timestamps can end before its own event starts. It counts as history for other events only.
IS_EARLY = "end_time < event_start"


def materialize_timed_games(games: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `seq`, `event`, `start_time`, `end_time` and `columns`, and checkpoint them to avoid recomputation."""
    return reliable_checkpoint(
        games.select("seq", "event", "start_time", "end_time", *columns)
    )


def with_event_start(games: DataFrame) -> DataFrame:
    """Add each event's earliest start time as `event_start` to the output of `materialize_timed_games`."""
    event_starts = staged(
        games.groupBy("event").agg(F.min("start_time").alias("event_start"))
    )
    return lookup_join(games, event_starts, ["event"])


def build_timeline(
    facts: DataFrame, fact_time_col: str, queries: DataFrame, query_time_col: str
) -> DataFrame:
    """Union facts and queries with an `is_fact` flag and a `moment` timestamp. Facts with a null time are dropped."""
    facts = facts.withColumnRenamed(fact_time_col, "moment").filter(
        "moment IS NOT NULL"
    )
    queries = queries.withColumnRenamed(query_time_col, "moment").withColumn(
        "is_fact", F.lit(False)
    )
    return facts.withColumn("is_fact", F.lit(True)).unionByName(
        queries, allowMissingColumns=True
    )


def with_point_in_time_totals(
    timeline: DataFrame,
    keys: Sequence[str],
    tie_break: Sequence[str] = ("seq",),
    sized_like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` to a timeline, partitioned by `keys`.

    A query row includes only facts strictly before its `moment`, and none if its `moment` is null.
    """
    return with_running_aggregates(
        timeline,
        keys,
        [F.asc_nulls_first("moment"), "is_fact", *tie_break],
        sized_like,
        **aggregates,
    )

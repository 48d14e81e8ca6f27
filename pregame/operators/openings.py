"""Opening repertoire features, based on each entrant's games in other events before the event start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.operators.appearances import explode_appearances
from pregame.operators.running import running_min, running_sum
from pregame.operators.skew import lookup_join
from pregame.operators.timeline import (
    IS_EARLY,
    materialize_timed_games,
    build_timeline,
    with_point_in_time_totals,
    with_event_start,
)
from pregame.schemas import SIDE_FIELDS
from pregame.storage import reliable_checkpoint, staged

_SIDE_KEYS = ["player", "colour"]
_ENTRANT_KEYS = ["event", *_SIDE_KEYS]

# The minimum of this struct is the most played opening, with ties broken by ascending ECO code.
_RANKED_OPENING = "struct(-times AS minus_times, eco)"


def opening_repertoire(games: DataFrame) -> DataFrame:
    """Return counts of prior ECO-coded games and distinct openings, and the top opening, per event, entrant and colour.

    Running totals cover most entrants. An event's own early games cannot be subtracted from a running
    top opening, so the few entrants with such games use a separate point-in-time lookup for each opening.
    """
    appearances = explode_appearances(
        with_event_start(materialize_timed_games(games, *SIDE_FIELDS, "eco"))
    )
    eco_appearances = appearances.filter("eco != ''")
    early_counts = staged(
        eco_appearances.filter(IS_EARLY)
        .groupBy(*_ENTRANT_KEYS, "event_start", "eco")
        .agg(F.count("*").alias("n_early"))
    )
    early_game_entrants = early_counts.select(*_ENTRANT_KEYS, "event_start").distinct()
    other_entrants = lookup_join(
        appearances.select(*_ENTRANT_KEYS, "event_start").distinct(),
        early_game_entrants,
        _ENTRANT_KEYS,
        "left_anti",
    )

    opening_lookups = lookup_join(
        early_game_entrants,
        eco_appearances.select(*_SIDE_KEYS, "eco").distinct(),
        _SIDE_KEYS,
        "inner",
    )
    facts = eco_appearances.selectExpr(*_SIDE_KEYS, "eco", "seq", "end_time", "1 AS n")
    timeline = build_timeline(facts, "end_time", opening_lookups, "event_start")
    running_counts = reliable_checkpoint(
        with_point_in_time_totals(
            timeline, [*_SIDE_KEYS, "eco"], times=running_sum("n")
        )
    )
    return (
        _repertoire_from_running_totals(
            running_counts.filter("is_fact"), other_entrants
        )
        .unionByName(
            _repertoire_from_opening_counts(
                running_counts.filter("NOT is_fact"), early_counts
            )
        )
        .fillna({"prior_games": 0, "n_openings": 0})
        .selectExpr(
            "* EXCEPT (top)",
            "top.eco AS top_eco",
            "-top.minus_times / prior_games AS top_share",
        )
    )


def _repertoire_from_running_totals(
    running_counts: DataFrame, entrants: DataFrame
) -> DataFrame:
    # Counts only increase, so the top opening at any time is the one with the highest running count so far.
    facts = running_counts.selectExpr(
        *_SIDE_KEYS,
        "moment",
        "seq",
        "n",
        "int(times = 1) AS is_new",
        f"{_RANKED_OPENING} AS opening",
    )
    aggregates = {
        "prior_games": running_sum("n"),
        "n_openings": running_sum("is_new"),
        "top": running_min("opening"),
    }
    as_of_totals = with_point_in_time_totals(
        build_timeline(facts, "moment", entrants, "event_start"),
        _SIDE_KEYS,
        **aggregates,
    )
    return as_of_totals.filter("NOT is_fact").select(*_ENTRANT_KEYS, *aggregates)


def _repertoire_from_opening_counts(
    as_of_counts: DataFrame, early_counts: DataFrame
) -> DataFrame:
    return (
        lookup_join(as_of_counts, early_counts, [*_ENTRANT_KEYS, "eco"])
        .withColumn("times", F.expr("times - coalesce(n_early, 0)"))
        .groupBy(*_ENTRANT_KEYS)
        .agg(
            F.expr("sum(times) AS prior_games"),
            F.expr("count_if(times > 0) AS n_openings"),
            F.expr(f"min(if(times > 0, {_RANKED_OPENING}, NULL)) AS top"),
        )
    )

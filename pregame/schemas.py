"""Schemas of the input and output tables."""

from __future__ import annotations

from collections.abc import Mapping

LABELS = ("win", "draw", "loss")
COLOURS = ("white", "black")
SIDE_FIELDS = tuple(
    f"{colour}_{field}"
    for field in ("username", "rating", "result")
    for colour in COLOURS
)
PROBABILITIES = tuple(f"proba_{label}" for label in LABELS)

# Leading columns of a dataset. `round_number` is both an identifier and a feature.
DATASET_IDS = {
    "event": "string",
    "round_number": "bigint",
    "group_number": "bigint",
    "game_url": "string",
    "label": "string",
}
RATING_FEATURES = {
    "white_rating": "bigint",
    "black_rating": "bigint",
    "rating_diff": "bigint",
    "abs_rating_diff": "bigint",
    "mean_rating": "double",
}
ELO_FEATURE = "elo_expected_white"
FORM_FEATURES = {
    "in_tourn_white_points_pre": "double",
    "in_tourn_black_points_pre": "double",
    "in_tourn_points_diff_pre": "double",
    "in_tourn_white_streak": "bigint",
    "in_tourn_black_streak": "bigint",
    "in_tourn_white_games_played": "bigint",
    "in_tourn_black_games_played": "bigint",
    "in_tourn_white_recent_winrate": "double",
    "in_tourn_black_recent_winrate": "double",
}
DATASET = {**DATASET_IDS, **RATING_FEATURES, ELO_FEATURE: "double", **FORM_FEATURES}

# All dataset columns not listed here are model features.
NON_FEATURES = frozenset(
    {"row_id", "seq", "event", "group_number", "game_url", "label"}
)

PREDICTIONS = {
    "row_id": "bigint",
    "y_true": "string",
    "y_pred": "string",
    **dict.fromkeys(PROBABILITIES, "double"),
}


def ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_SIDE = "struct<username: string, rating: bigint, result: string>"

INPUT_TABLES = {
    "tournaments": "event_pos bigint, event string, slug string",
    "stored_responses": "file_name string, modified_at timestamp_ntz, body string",
    "fetch_attempts": (
        "attempt_id bigint, url string, fetched_at timestamp_ntz, attempt bigint, http_status bigint, "
        "retry_after string, body string"
    ),
    "game_records": (
        "seq bigint, event string, round_number bigint, group_number bigint, uuid string, url string, "
        f"rules string, time_class string, time_control string, rated boolean, white {_SIDE}, black {_SIDE}, "
        "start_time timestamp_ntz, end_time timestamp_ntz, eco string, "
        "accuracies struct<white: double, black: double>, pgn string"
    ),
    "fair_play_removals": "event string, round_number bigint, group_number bigint, username string",
    "player_snapshots": (
        "snapshot_id bigint, username string, fetched_at timestamp_ntz, title string, "
        "blitz_rating bigint, rapid_rating bigint, bullet_rating bigint"
    ),
    "model_runs": "run_id bigint, experiment string, model string, split string, started_at timestamp_ntz",
    "run_predictions": f"run_id bigint, {ddl(PREDICTIONS)}",
}

"""Test the column functions against known values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pregame.functions import clocks, predictions, results, urls
from pregame.functions.identity import game_key, player_key
from pregame.functions.json_values import is_valid_body, json_type, blank_string_values
from pregame.functions.ratings import expected_score, compare_ratings
from pregame.operators.documents import parse_documents
from pregame.schemas import PREDICTIONS, ddl
from pregame.session import settings
from pregame.sources.tables import create_local_df
from tests.support import make_games, evaluate_column_function

# Synthetic response bodies. All but VALID_BODIES are intentionally invalid.
VALID_BODIES = [
    "{}",
    ' {"a": 1}\n',
    '{"a": 1, "a": 2}',
    '{"games": 5}',
    '[{"games": []}]',
    "0",
    "false",
    '"null"',
]
CORRUPT_BODIES = [
    None,
    "",
    " ",
    "null",
    "\tnull\n",
    "<html>",
    '{"a": ',
    "\ufeff{}",
    '{"games": [{"rated": tru}]}',
]
NONSTANDARD_JSON = ["{'a': 1}", '{"a": NaN}', '{"a": 1,}']
JSON_WITH_TRAILING_DATA = [
    "{}{}",
    "{} junk",
    "{}, {}",
    "1] junk",
    '{}],"x":[{}',
    '{},{"_seal":1}]}',
]


def test_result_codes_are_matched_exactly(spark):
    codes = [
        *results.WIN_CODES,
        *results.DRAW_CODES,
        *results.LOSS_CODES,
        "Win",
        "win ",
        "",
        "draw",
        None,
    ]
    assert (
        evaluate_column_function(spark, results.outcome, codes)
        == ["win"] + ["draw"] * 6 + ["loss"] * 8 + [None] * 5
    )
    assert evaluate_column_function(
        spark, results.score, ["win", "draw", "loss", "void"]
    ) == [1.0, 0.5, 0.0, None]


def test_label_is_null_when_white_result_is_missing_or_conflicts_with_black(spark):
    expected_labels = {
        ("win", "checkmated"): "win",
        ("resigned", "win"): "loss",
        ("agreed", "50move"): "draw",
        ("win", None): "win",
        ("win", "mystery"): "win",
        ("win", "win"): None,
        ("win", "agreed"): None,
        ("timeout", "abandoned"): None,
        (None, "win"): None,
    }
    games = make_games(
        spark,
        *(
            {"white_result": white, "black_result": black}
            for white, black in expected_labels
        ),
    )
    assert [row[0] for row in games.select(results.game_label()).collect()] == list(
        expected_labels.values()
    )


def test_rating_features(spark):
    expected = {
        (2500, 2500): (0, 0, 2500, 0.5),
        (2800, 2400): (400, 400, 2600, 10 / 11),
        (2400, 2800): (-400, 400, 2600, 1 / 11),
        (0, 10**9): (-(10**9), 10**9, 5e8, 0),
        (2**62, -(2**62) - 1): (None, None, 0, 1),
        (None, 2500): (None, None, None, None),
    }
    games = make_games(
        spark,
        *({"white_rating": white, "black_rating": black} for white, black in expected),
    )
    rows = games.select(
        *compare_ratings().values(), expected_score("white_rating", "black_rating")
    ).collect()
    assert [tuple(row) for row in rows] == [
        pytest.approx(values, abs=1e-12) for values in expected.values()
    ]


def parse_games(spark, *game_jsons):
    """Parse each game's JSON in its own document, checking that a valid game after it is unaffected."""
    bodies = [
        (f'{{"games": [{game}, {{"url": "next"}}], "fair_play_removals": ["x"]}}',)
        for game in game_jsons
    ]
    documents = parse_documents(create_local_df(spark, bodies, "body string")).collect()
    assert [(row.games[1].game_url, row.fair_play_removals) for row in documents] == [
        ("next", ["x"])
    ] * len(game_jsons)
    return [row.games[0] for row in documents]


def test_rating_of_any_json_type_does_not_affect_other_fields(spark):
    ratings = {
        "2500.9": 2500,
        "-3.7": -3,
        "-0.5": 0,
        "2.5e3": 2500,
        '" +12\\n"': 12,
        "true": 1,
        "false": 0,
    }
    ratings |= dict.fromkeys(
        ['"2500.9"', '"1_0"', '"true"', '""', "null", "1e40", "1e400", "9" * 50]
    )
    ratings |= dict.fromkeys(["[]", "[[1]]", "{}", '{"a": 1, "a": 2}'])
    games = parse_games(
        spark,
        *(f'{{"white": {{"rating": {text}, "result": "win"}}}}' for text in ratings),
    )
    assert [(game.white_rating, game.white_result) for game in games] == [
        (value, "win") for value in ratings.values()
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    games = parse_games(
        spark, '{"rated": "yes", "url": "a"}', '{"white": [1], "url": "a"}'
    )
    assert [(game.rated, game.white_username, game.game_url) for game in games] == [
        (None, None, "a")
    ] * 2


def test_json_types(spark):
    types = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "true": "boolean",
        "[]": "array",
        "null": "null",
    }
    types |= {
        '"{\\": "': "string",
        '{"a": "b"}': "object",
        "-1e400": "number",
        "false": "boolean",
    }

    def get_field_type(document):
        return json_type(
            F.from_json(blank_string_values(document), "map<string, string>")["a"]
        )

    assert evaluate_column_function(
        spark, get_field_type, [f'{{"a" : {text}}}' for text in types]
    ) == list(types.values())


def test_valid_body_is_exactly_one_json_value(spark):
    bodies = VALID_BODIES + CORRUPT_BODIES + NONSTANDARD_JSON + JSON_WITH_TRAILING_DATA
    expected = [body in VALID_BODIES for body in bodies]
    assert evaluate_column_function(spark, is_valid_body, bodies) == expected
    parsed = parse_documents(
        create_local_df(spark, [(body,) for body in bodies], "body string")
    ).collect()
    assert [row.is_valid for row in parsed] == expected
    assert all(row.games is None for row in parsed)


def test_player_key_is_lowercased_but_not_trimmed(spark):
    names = ["Ann ", "ÉMILE", "İPEK", "ΟΔΥΣΣΕΥΣ", "", None]
    assert evaluate_column_function(spark, player_key, names) == [
        name.lower() if name else None for name in names
    ]


def test_game_key_prefers_uuid(spark):
    games = make_games(
        spark,
        {"uuid": "a", "game_url": "b"},
        {"uuid": "", "game_url": "b"},
        {"game_url": ""},
    )
    assert [row[0] for row in games.select(game_key()).collect()] == ["a", "b", None]


def test_urls(spark):
    assert evaluate_column_function(
        spark, urls.trailing_number, ["t/1/2", "t/3//", "t/x", "t/1.5", "7", ""]
    ) == [2, 3, 0, 0, 7, 0]
    assert evaluate_column_function(spark, urls.url_key, ["abc"]) == [
        "ba7816bf8f01cfea414140de"
    ]


def test_time_controls_and_clocks(spark):
    time_controls = ["300", "180+2", "1/86400", "180+", "300\n"]
    assert evaluate_column_function(spark, clocks.base_seconds, time_controls) == [
        300,
        180,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, clocks.increment_seconds, time_controls) == [
        None,
        2,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(
        spark, clocks.clock_seconds, ["0:04:58.1", "24:00:01"]
    ) == [298.1, 86401]


def test_start_of_hour_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate_column_function(
            spark, clocks.start_of_hour, [dst_gap_timestamp], "timestamp_ntz"
        )
    assert hours == [datetime(2025, 3, 9, 2)]


def test_row_log_loss_clips_and_normalizes_probabilities(spark):
    probabilities = [
        (0.0, 1.0, 0.0),
        (0.2, 0.1, 0.1),
        (7.0, -1.0, 1.0),
        (0.5, None, 0.5),
        (0.5, 0.5, math.nan),
    ]
    predictions_df = create_local_df(
        spark, [(0, "win", "win", *row) for row in probabilities], ddl(PREDICTIONS)
    )
    losses = [
        row[0] for row in predictions_df.select(predictions.row_log_loss()).collect()
    ]
    assert losses == pytest.approx([34.538776, math.log(2), math.log(2), None, None])

"""Tests for deduplication, filters, feature blocks and dataset assembly."""

import pytest
from pyspark.sql import functions as F

from pregame.operators.dedup import count_duplicates, deduplicate_games
from pregame.operators.features import DEFAULT_BLOCKS, FeatureBlock, apply_blocks
from pregame.operators.filters import GameFormat
from pregame.plans.dataset import build_dataset, write_by_verdict
from pregame.schemas import DATASET
from tests.brute_force import FEATURES
from tests.support import DRAW, accounts, make_games, collect_sorted_tuples


def test_deduplication_keeps_first_occurrence_and_all_keyless_games(spark):
    games_df = make_games(
        spark,
        {"seq": 9, "uuid": "a", "event": "e2"},
        {"uuid": "a", "game_url": "u"},
        {"game_url": "u"},
        {},
        {"uuid": "", "game_url": ""},
    )
    assert collect_sorted_tuples(deduplicate_games(games_df), "seq") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_tuples(count_duplicates(games_df)) == [
        (2, "a", 2),
        (3, "u", 1),
        (4, None, 1),
        (5, None, 1),
    ]


def test_verdict_is_first_failed_rule(spark, tmp_path):
    violations = [
        {"rules": "chess960"},
        {"time_class": None},
        {"rated": None},
        {"black_username": "CHEAT"},
    ]
    violations.append({"black_result": "win"})
    games_df = make_games(
        spark,
        *(
            {k: v for fields in violations[n:] for k, v in fields.items()}
            for n in range(6)
        ),
        DRAW
    )
    dataset = build_dataset(games_df, accounts(spark, "Cheat", "cheat", None))
    verdicts = [
        "wrong_rules",
        "not_blitz",
        "unrated",
        "fair_play",
        "unlabelable",
        "kept",
        "kept",
    ]
    written_df = write_by_verdict(dataset.judged, str(tmp_path / "games"))
    assert collect_sorted_tuples(written_df, "seq", "verdict") == list(
        enumerate(verdicts, 1)
    )
    assert spark.read.parquet(str(tmp_path / "games" / "verdict=kept")).count() == 2
    assert collect_sorted_tuples(dataset.audit) == [(7, 1, 1, 1, 1, 1, 2)]
    assert collect_sorted_tuples(dataset.rows, "seq", "label") == [
        (6, "win"),
        (7, "draw"),
    ]


def test_fair_play_filter_matches_null_username_only_to_empty_string(spark):
    games_df = make_games(spark, {"white_username": None})
    assert build_dataset(games_df, accounts(spark, None)).audit.first().kept == 1
    assert (
        build_dataset(games_df, accounts(spark, "")).audit.first().dropped_fair_play
        == 1
    )


def test_game_format_is_configurable(spark):
    games_df = make_games(spark, {}, {"time_class": "rapid", "white_rating": None})
    rapid_df = build_dataset(games_df, game_format=GameFormat(time_class="rapid")).rows
    assert collect_sorted_tuples(rapid_df, "seq", "black_rating", "rating_diff") == [
        (2, 2500, None)
    ]


def test_dropped_games_count_toward_form(spark):
    games_df = make_games(
        spark, {"rated": False}, {"black_username": "cheat"}, {"round_number": 2}
    )
    assert collect_sorted_tuples(
        build_dataset(games_df, accounts(spark, "cheat")).rows, "in_tourn_white_streak"
    ) == [(2,)]


def test_empty_input_preserves_schema_and_has_zero_audit_counts(spark):
    dataset = build_dataset(make_games(spark), accounts(spark))
    assert dataset.rows.dtypes == [("seq", "bigint"), *DATASET.items()]
    assert dataset.rows.isEmpty()
    assert collect_sorted_tuples(dataset.audit) == [(0,) * 7]
    assert dataset.features == FEATURES and len(FEATURES) == 16


def test_only_declared_columns_become_features_and_later_block_takes_precedence(spark):
    first_block = FeatureBlock(
        "first",
        ("x",),
        lambda df: df.withColumns({"x": F.lit(1), "leak": F.col("label")}),
    )
    second_block = FeatureBlock(
        "second", ("x",), lambda df: df.withColumn("x", F.lit(2))
    )
    dataset = build_dataset(
        make_games(spark, {}), blocks=[*DEFAULT_BLOCKS, first_block, second_block]
    )
    assert dataset.features == [*FEATURES, "x"]
    assert dataset.rows.columns == ["seq", *DATASET, "x"]
    assert dataset.rows.first().x == 2


def test_rejects_invalid_feature_blocks(spark):
    with pytest.raises(ValueError, match="cannot declare label"):
        FeatureBlock("leak", ("label",), lambda df: df)
    with pytest.raises(ValueError, match="did not return x"):
        apply_blocks(
            make_games(spark, {}), [FeatureBlock("idle", ("x",), lambda df: df)]
        )

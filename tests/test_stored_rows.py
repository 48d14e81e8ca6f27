"""Tests that a dataset's feature blocks share a single shuffle of the games."""

from pregame.operators.features import DEFAULT_BLOCKS, HEAD_TO_HEAD, apply_blocks
from pregame.plans.dataset import Dataset
from pregame.session import settings
from tests.support import assert_same_rows, make_games, collect_sorted_tuples
from tests.work_done import generate_games, work_done


def test_materialized_rows_match_lazy_rows_with_single_shuffle(spark):
    dataset = Dataset(generate_games(spark, 4000), blocks=DEFAULT_BLOCKS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), work_done(
        spark
    ) as metrics:
        materialized_df = dataset.stored_rows()
    assert 0 < metrics.shuffled_rows < 1.1 * 4000
    assert_same_rows(materialized_df, dataset.rows)


def test_game_with_null_event_is_kept_with_zero_head_to_head_features(spark):
    games = apply_blocks(make_games(spark, {}, {"event": None}), [HEAD_TO_HEAD])
    assert collect_sorted_tuples(games, "seq", *HEAD_TO_HEAD.columns) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]

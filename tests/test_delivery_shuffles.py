"""Tests that an incremental batch shuffles each game only a few times."""

from pregame.plans.dataset import build_dataset
from pregame.plans.incremental import IncrementalDataset
from tests.support import assert_same_rows
from tests.work_done import generate_games, work_done


def test_initial_batch_is_shuffled_once_per_stored_table_and_step(spark, tmp_path):
    games_df = generate_games(spark, 4000)
    dataset = IncrementalDataset(spark, str(tmp_path), n_buckets=2)
    with work_done(spark) as metrics:
        dataset.apply(games_df)
    # One shuffle each for deduplication, the ledger, its copy keyed by event, the features and the dataset.
    assert 0 < metrics.shuffled_rows < 5.5 * 4000
    assert_same_rows(dataset.read(), build_dataset(games_df).rows)

"""Tests that train/test splits have exact sizes, are disjoint, and do not depend on partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pregame.models.training_set import describe_training
from pregame.operators import splits
from pregame.operators.matrix import feature_families, feature_matrix, with_row_ids
from pregame.operators.splits import (
    SplitError,
    default_splits,
    label_quotas,
    stratified_split,
    temporal_split,
)
from pregame.queries import datasets
from tests.brute_force import FEATURES, load_complete_rows
from tests.support import make_dataset, collect_sorted_tuples


@pytest.fixture
def many_rows(spark):
    label_expr = "CASE WHEN id % 11 = 0 THEN 'draw' WHEN id % 2 = 0 THEN 'win' ELSE 'loss' END AS label"
    return spark.range(60_001).selectExpr("id AS row_id", label_expr)


def get_test_row_ids(df, **options):
    return set(
        df.where(stratified_split(df, **options).is_test)
        .toArrow()["row_id"]
        .to_pylist()
    )


def test_label_quotas_use_largest_remainder_method():
    assert label_quotas({"win": 100, "draw": 100, "loss": 100}, 0.25) == {
        "win": 25,
        "draw": 25,
        "loss": 25,
    }
    assert label_quotas({"win": 2, "draw": 2, "loss": 2}, 0.25) == {
        "win": 0,
        "draw": 1,
        "loss": 1,
    }
    assert label_quotas({"win": 97, "draw": 3}, 0.07) == {"win": 7, "draw": 0}
    assert label_quotas({}, 0.25) == {}


@pytest.mark.parametrize(
    ("counts", "size"), [({"win": 9, "draw": 1}, 0.25), ({"win": 9}, 1.0)]
)
def test_impossible_stratification_raises_split_error(counts, size):
    with pytest.raises(SplitError):
        label_quotas(counts, size)


@pytest.mark.parametrize("bits_per_pass", [12, 3])
def test_stratified_sample_matches_full_sort_by_hash(
    many_rows, monkeypatch, bits_per_pass
):
    monkeypatch.setattr(splits, "_BITS_PER_PASS", bits_per_pass)
    hash_window = Window.partitionBy("label").orderBy(F.expr("xxhash64(42L, row_id)"))
    ranked_df = (
        many_rows.withColumn("place", F.row_number().over(hash_window))
        .toArrow()
        .to_pandas()
    )
    quotas = label_quotas(ranked_df.label.value_counts().to_dict(), 0.25)
    assert sum(quotas.values()) == 15_001
    assert get_test_row_ids(many_rows) == set(
        ranked_df.row_id[ranked_df.place <= ranked_df.label.map(quotas)]
    )


def test_stratified_sample_depends_only_on_seed_and_is_uniform(many_rows):
    test_ids = get_test_row_ids(many_rows)
    assert get_test_row_ids(many_rows.repartition(3)) == test_ids
    assert len(test_ids & get_test_row_ids(many_rows, seed=43)) / len(
        test_ids
    ) == pytest.approx(0.25, abs=0.02)
    assert sum(row_id < 6000 for row_id in test_ids) / 6000 == pytest.approx(
        0.25, abs=0.02
    )


def test_split_name_uses_rounded_percentages(many_rows):
    assert stratified_split(many_rows, test_size=0.29).name == "pooled_71-29"


def test_every_complete_row_is_assigned_to_either_train_or_test(spark, awkward_dir):
    complete_df = load_complete_rows(awkward_dir)
    split_df = datasets.stratified_split(spark, awkward_dir).toPandas()
    assert sorted(split_df.row_id) == list(complete_df.row_id)
    assert set(split_df.split_part) == {"train", "test"}
    test_label_counts = (
        split_df.label[split_df.split_part == "test"].value_counts().to_dict()
    )
    assert test_label_counts == label_quotas(
        complete_df.label.value_counts().to_dict(), 0.25
    )


@pytest.mark.parametrize(
    ("n_test_events", "held"),
    [(0, ["c"]), (1, ["c"]), (2, ["b", "c"]), (9, ["b", "c"])],
)
def test_temporal_split_holds_out_latest_events(spark, n_test_events, held):
    df = make_dataset(spark, *({"event": event} for event in ["c", "a", None, "b"]))
    split = temporal_split(df, n_test_events)
    assert split.name == "temporal_holdout__test_" + ",".join(held)
    assignments = dict(collect_sorted_tuples(split.mark(df), "event", "split_part"))
    assert assignments == {
        event: "test" if event in held else "train" for event in ["a", "b", "c", None]
    }


def test_temporal_split_is_skipped_for_single_event_but_raises_if_filtering_leaves_one(
    spark,
):
    assert [
        split.name
        for split in default_splits(make_dataset(spark, {}, {}, {"event": None}))
    ] == ["pooled_75-25"]
    with pytest.raises(SplitError, match="two events"):
        default_splits(
            make_dataset(spark, {}, {}, {"event": "e2", "white_rating": None})
        )


def test_backtest_and_learning_curve_splits_raise_with_too_few_events(spark):
    for make_splits in (
        splits.rolling_splits,
        lambda df: splits.growing_splits(df, [50]),
    ):
        with pytest.raises(SplitError):
            make_splits(make_dataset(spark, {}))


def test_training_statistics_exclude_test_rows_and_do_not_scale_constant_features(
    spark,
):
    train_rows = [
        {"white_rating": rating, "mean_rating": 0.1} for rating in (1, 5) * 50
    ]
    df = make_dataset(
        spark, *train_rows, {"event": "e2", "label": "draw", "white_rating": 999}
    )
    (stats,) = describe_training(
        df, [temporal_split(df).is_train], ["white_rating", "mean_rating"]
    )
    assert stats.label_counts == {"win": 100}
    assert stats.mean == {"white_rating": pytest.approx(3), "mean_rating": 0.1}
    assert stats.scale == {"white_rating": pytest.approx(2), "mean_rating": 1}


def test_missing_row_ids_are_assigned_in_content_order(spark, tiny_tasks):
    df = make_dataset(spark, *({"white_rating": n % 7} for n in range(40))).drop(
        "row_id"
    )
    numbered_rows = collect_sorted_tuples(with_row_ids(df), "row_id", "white_rating")
    assert numbered_rows == list(enumerate(sorted(n % 7 for n in range(40)), 1))


def test_feature_families(spark):
    sizes = {
        family: len(names)
        for family, names in feature_families([*FEATURES, "novel"]).items()
    }
    assert sizes == {"ratings": 5, "elo": 1, "round": 1, "form": 9, "other": 1}
    matrix = feature_matrix(
        make_dataset(spark, {"round_number": 7}, {"label": "loss"}), "round"
    )
    assert collect_sorted_tuples(matrix) == [(1, "win", 1, 7), (2, "loss", 0, 0)]

"""Queries that inspect, convert, split and preprocess the `labeled_games` dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregame.models.training_set import describe_training
from pregame.operators import matrix, profile, splits
from pregame.operators.matrix import filter_complete_rows, feature_columns
from pregame.sources.datasets import load_dataset, write_dataset
from pregame.sources.tables import read_dataset, create_local_df
from pregame.storage import allocate_work_folder


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(read_dataset(spark, data_dir))


def dataset_file_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the dataset through Parquet and then CSV."""
    dataset = read_dataset(spark, data_dir)
    folder = allocate_work_folder(spark, "convert")
    for path in (f"{folder}/dataset.parquet", f"{folder}/dataset.csv"):
        write_dataset(dataset, path)
        dataset = load_dataset(spark, path)
    return dataset


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows as model input, with encoded labels."""
    return matrix.feature_matrix(read_dataset(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution."""
    return profile.label_distribution(read_dataset(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events chronologically and count the rows in each that are usable for training."""
    return profile.event_profile(read_dataset(spark, data_dir))


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows."""
    return profile.preview(read_dataset(spark, data_dir))


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values, inconsistencies, signs of data leakage and duplicate games."""
    return profile.find_violations(read_dataset(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each feature per label."""
    return profile.feature_quantiles(_read_complete_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the earlier events and the latest one."""
    df = _read_complete_rows(spark, data_dir)
    return profile.feature_drift(df, splits.temporal_split(df))


def elo_fit_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual scores with Elo expected scores, by rating gap and level."""
    return profile.elo_fit_by_gap(_read_complete_rows(spark, data_dir))


def streak_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual scores with Elo expected scores, by streak."""
    return profile.streak_effect(_read_complete_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete row to train or test in a random 75/25 split stratified by label."""
    df = _read_complete_rows(spark, data_dir)
    return (
        splits.stratified_split(df)
        .mark(df)
        .select("row_id", "label", "split", "split_part")
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete row to train or test, holding out the latest event."""
    df = _read_complete_rows(spark, data_dir)
    return (
        splits.temporal_split(df)
        .mark(df)
        .select("row_id", "event", "split", "split_part")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and test class counts of the default splits."""
    dataset = read_dataset(spark, data_dir)
    return splits.split_summary(
        filter_complete_rows(dataset), splits.default_splits(dataset)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all complete rows, using statistics from the events before the latest."""
    df = _read_complete_rows(spark, data_dir)
    split = splits.temporal_split(df)
    features = feature_columns(df)
    (train_stats,) = describe_training(df, [split.is_train], features)
    return train_stats.standardize(split.mark(df)).select(
        "row_id", "split_part", *features
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training label's index, row count and balanced class weight."""
    df = _read_complete_rows(spark, data_dir)
    (train_stats,) = describe_training(df, [splits.temporal_split(df).is_train])
    weights = [
        (
            label,
            label_index,
            train_stats.label_counts[label],
            train_stats.balanced_weights[label],
        )
        for label_index, label in enumerate(train_stats.labels)
    ]
    return create_local_df(
        spark, weights, "label string, label_index bigint, n_rows bigint, weight double"
    )

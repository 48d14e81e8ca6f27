"""Tests that rows with identical feature bins are colocated in one partition, unless that would cause skew."""

import numpy as np
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from pregame.models.boosting import BoostedTrees
from pregame.models.dealing import alike_together
from pregame.models.examples import ROW_HASH, TrainingView
from pregame.models.specs import ModelSpec
from pregame.plans.experiments import fit_model
from pregame.session import TASK_ROWS_SETTING, settings


def test_colocates_identical_rows_and_spreads_hot_keys(spark, tiny_tasks):
    df = spark.range(0, 20_000, 1, 3).selectExpr(
        "double(if(id < 10000, 0, id % 101)) AS fine",
        "double(if(id < 10000, 0, id % 7)) AS coarse",
        f"xxhash64(id) AS {ROW_HASH}",
    )
    setup = (
        TrainingView(["fine", "coarse"], "code"),
        [list(range(100)), list(range(6))],
        np.zeros((3, 3)),
    )
    pdf = (
        alike_together([setup], 20_000, df, 4)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    partitions_per_key = pdf.groupby(["fine", "coarse"]).task.nunique()
    assert partitions_per_key.iloc[0] == 4 and set(partitions_per_key.iloc[1:]) == {1}
    assert (
        len(pdf) == pdf[ROW_HASH].nunique() == 20_000
        and pdf.task.value_counts().max() < 5500
    )
    assert all(
        group.set_index(["coarse", "fine"]).index.is_monotonic_increasing
        for _, group in pdf.groupby("task")
    )


def test_partitioning_by_bins_does_not_change_trees(spark):
    label_expr = "element_at(array('win', 'draw', 'loss'), int(1 + (a DIV 9 + pmod(xxhash64(id), 2)) % 3)) AS label"
    df = spark.range(0, 25_000, 1, 2).selectExpr(
        "id AS row_id", "id % 31 AS a", "id % 17 AS b", label_expr
    )
    spec = ModelSpec("m", BoostedTrees(rounds=2), ["a", "b"])
    baseline_model = fit_model(df, spec)
    with settings(spark, {TASK_ROWS_SETTING: 5}):
        assert_array_equal(fit_model(df, spec).value, baseline_model.value)

"""Test that tree feature importance balances holdout rows across tasks regardless of input partitioning."""

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from pregame.models.blocks import Blocks, choose_partition_count
from pregame.models.explain import tree_importance
from pregame.models.trees import BoostedModel
from pregame.operators.splits import Split


def test_holdout_rows_from_one_partition_are_balanced_across_tasks(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = 10_000 * n_cores
    df = spark.range(0, n_cores * n_rows, 1, n_cores).selectExpr(
        "id AS row_id", "id % 2 AS a", "'win' AS label"
    )
    split = Split("first", F.col("row_id") >= n_rows, F.col("row_id") < n_rows)
    root = np.zeros((1, 2, 1))
    model = BoostedModel(
        ["loss", "win"],
        ["a"],
        [[0.0]],
        np.zeros((2, 2)),
        root,
        root,
        root + 1,
        [np.eye(2)],
    )
    original_sum, task_sizes = Blocks.sum, []

    def count_rows_by_task(block):
        return [len(block["a"]) * np.eye(n_cores)[TaskContext.get().partitionId()]]

    def sum_spy(self, measure):
        task_sizes.extend(*original_sum(self, count_rows_by_task))
        return original_sum(self, measure)

    monkeypatch.setattr(Blocks, "sum", sum_spy)
    assert tree_importance(df, split, model).first().n_splits == 2
    assert sum(task_sizes) == n_rows and max(
        task_sizes
    ) < 1.01 * n_rows / choose_partition_count(spark, n_rows)

"""Tests that grouping identical rows, packing gradients and masking nodes cut boosting cost without changing sums."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from pregame.models import boosting
from pregame.models.blocks import Blocks
from pregame.models.boosting import BoostedTrees
from pregame.models.examples import log_softmax
from pregame.models.specs import ModelSpec
from pregame.models.trees import NO_SPLIT, add_rounds, traverse_trees
from pregame.plans.experiments import fit_model


def test_bytes_per_pass_and_margin_updates_are_bounded(spark, monkeypatch):
    feature_exprs = [
        f"double(xxhash64({seed}, id)) AS {name}" for seed, name in enumerate("abcd")
    ]
    label_expr = "element_at(array('win', 'draw', 'loss'), int(1 + id % 3)) AS label"
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS row_id", *feature_exprs, label_expr
    )
    original_sum = Blocks.sum
    original_update = Blocks.update
    bytes_read = []
    updates = []

    def sum_and_record_bytes(self, map_fn):
        *sums, n_bytes = original_sum(
            self, lambda block: [*map_fn(block), len(pickle.dumps(block))]
        )
        bytes_read.append(n_bytes)
        return sums

    monkeypatch.setattr(Blocks, "sum", sum_and_record_bytes)
    monkeypatch.setattr(
        Blocks,
        "update",
        lambda self, update_fn: updates.append(original_update(self, update_fn)),
    )
    fit_model(df, ModelSpec("m", BoostedTrees(rounds=8), list("abcd")))
    assert len(bytes_read) == 32 and max(bytes_read) < 16 * 5000
    assert len(updates) == 1


@pytest.mark.parametrize(
    ("n_classes", "depth", "n_rows"),
    [(3, 4, 9000), (3, 8, 9000), (2, 1, 9000), (1, 2, 9), (3, 2, 0)],
)
def test_grouped_histograms_match_per_row_sums(monkeypatch, n_classes, depth, n_rows):
    monkeypatch.setattr("pregame.models.bundles._SLICE_ROWS", 100)
    rng, grid = np.random.default_rng(depth), (3, 6)
    bins = rng.integers(6, size=(3, n_rows), dtype=np.uint8)
    bins[:, : n_rows // 3] = 2
    base_margins = rng.normal(size=(n_classes, 1)) * rng.choice([0, 1, 900], n_rows)
    labels = rng.integers(n_classes, size=n_rows)
    hashes = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    feature = rng.integers(3, size=(3, n_classes, 2**depth - 1))
    cut = rng.choice([0, 1, 2, 3, 4, NO_SPLIT], feature.shape).astype(np.uint8)
    prior_rounds = (feature[:2], cut[:2], rng.normal(size=(2, n_classes, 2**depth)))
    salt = np.uint64(12345)
    sample_request = SimpleNamespace(
        newer_rounds=prior_rounds, depth=depth, row_salt=salt, row_sample=0.9, grid=grid
    )
    groups = boosting._group_equivalent_rows(bins, base_margins, labels, hashes)
    sample = boosting._sample_gradients(groups, sample_request)
    assert groups["margins"].shape[1] < 700

    p = np.exp(log_softmax(add_rounds(base_margins, bins, *prior_rounds)))
    grad_hess = np.rint(
        2**20
        * np.stack([p - (labels == np.arange(n_classes)[:, None]), 2 * p * (1 - p)])
    )
    grad_hess *= hashes * salt <= 0.9 * 2.0**64
    columns = np.tile(np.arange(3), (n_classes, 1))
    for level in range(depth):
        nodes = np.arange(0, 2**level, 2) + rng.integers(
            min(2, 2**level), size=(n_classes, 1)
        )
        request = SimpleNamespace(
            level=level,
            wanted=nodes,
            feature=feature[2],
            cut=cut[2],
            columns=columns,
            grid=grid,
        )
        node_mask = (
            traverse_trees(bins, feature[2], cut[2], level)[:, None] == nodes[..., None]
        )
        expected = np.einsum(
            "mcr,cnr,fbr->mcfnb",
            grad_hess,
            node_mask,
            bins[:, None] == np.arange(6)[:, None],
        )
        assert_array_equal(boosting._build_histogram(sample, request), expected)

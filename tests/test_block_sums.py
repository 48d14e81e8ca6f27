"""Tests that sums over cached blocks are exact and keep task results small."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from pregame.models import blocks
from tests.work_done import work_done


@pytest.mark.parametrize("fan_in", [16, 2])
def test_integer_results_are_packed_and_sum_exactly(spark, monkeypatch, fan_in):
    monkeypatch.setattr(blocks, "_FAN_IN", fan_in)
    counts = np.random.default_rng(1).integers(-100, 100, (4, 10_000))
    counts[0], counts[1, :2] = 0, (2**55, -(2**55))
    partial_sums = [counts, np.zeros(3, np.int64), np.ones(1)]
    with blocks.Blocks(
        spark.range(0, 8, 1, 8), 80_000, dict
    ) as cached_blocks, work_done(spark) as metrics:
        totals = cached_blocks.sum(lambda _: partial_sums)
    for total, partial_sum in zip(totals, partial_sums, strict=True):
        assert_array_equal(total, 8 * partial_sum, strict=True)
    assert 0 < metrics.result_bytes < 8 * counts.nbytes / 4

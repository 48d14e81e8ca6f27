"""Test hard negative mining against a pure-Python reference that scores every pair."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pregame.llm import hard_negatives
from pregame.llm.hard_negatives import (
    AngleBlock,
    Mining,
    find_top_positives,
    build_angle_index,
    mine_hard_negatives,
    negatives_in,
    positives_in,
)
from pregame.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, label int, embedding array<double>"
    )


def reference_triplets(rows, anchor_stride, mining=Mining(), scale=256):
    rows = [
        (vec_id, label, [math.floor(scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        candidates = [
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        ]
        ranked = [
            (vec_id, -negated_score, label == anchor_label)
            for negated_score, vec_id, label in sorted(candidates)
        ]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][
            : mining.positives
        ]:
            low, high = (
                mining.low_percent * positive_score,
                mining.high_percent * positive_score,
            )
            negatives = [
                (vec_id, score)
                for vec_id, score, same_label in ranked
                if not same_label and low <= 100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: mining.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def make_ring_vectors(n_rows, noise=0.01):
    """Generate near-unit vectors around a circle, labeled by which of twelve arcs they fall in."""
    rng = np.random.default_rng(1)
    turns = rng.random(n_rows)
    basis = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
    vectors = np.c_[np.cos(2 * np.pi * turns), np.sin(2 * np.pi * turns)] @ basis
    vectors += noise * rng.standard_normal(vectors.shape)
    return list(zip(range(n_rows), (12 * turns).astype(int).tolist(), vectors.tolist()))


def make_skewed_vectors(n_rows):
    """Generate vectors with widely varying norms. A third share one label, and a third are identical."""
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((n_rows, 16)) * rng.lognormal(size=(n_rows, 1))
    vectors[::3] = vectors[0]
    return list(
        zip(
            range(n_rows),
            np.maximum(rng.integers(-10, 20, n_rows), 0).tolist(),
            vectors.tolist(),
        )
    )


def make_small_integer_vectors(n_rows):
    """Generate parallel, opposite and zero vectors, with tied scores and scores on window boundaries."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (n_rows, 2)) / 256
    return list(
        zip(range(-40, n_rows), rng.integers(0, 70, n_rows).tolist(), vectors.tolist())
    )


@pytest.mark.parametrize(
    ("rows", "mining", "block_rows"),
    [
        (make_ring_vectors(900), Mining(), 20),
        (make_skewed_vectors(900), Mining(2, 4, 10, 100), 16_384),
        (make_skewed_vectors(600), Mining(), 50),
        (make_small_integer_vectors(400), Mining(), 12),
    ],
    ids=["clustered", "one block", "hot label and vector", "ties"],
)
def test_triplets_match_reference(spark, rows, mining, block_rows):
    index = build_angle_index(make_embeddings(spark, rows))
    actual = mine_hard_negatives(index, F.expr("vec_id % 5 = 0"), mining, block_rows)
    expected = sorted(reference_triplets(rows, 5, mining))
    assert len(expected) > 200 and collect_sorted_tuples(actual) == expected


@pytest.mark.parametrize("scale", [256, 2**24])
def test_score_bounds_hold_for_every_pair(spark, scale):
    vectors = [
        row[2]
        for row in make_ring_vectors(150, noise=1e-7)
        + make_small_integer_vectors(100)
        + make_skewed_vectors(50)
    ]
    rows = [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors)]
    block = AngleBlock(
        build_angle_index(
            make_embeddings(spark, rows), scale, n_directions=300
        ).toArrow()
    )
    (low, high), scores = (
        block.score_bounds(block, slice(None)),
        block.vectors.astype(np.int64) @ block.vectors.T,
    )
    assert (low <= scores).all() and (scores <= high).all()


@pytest.mark.parametrize(
    ("width", "scale", "sample_rows"), [(1, 256, 50), (200, 2**24, 300), (40, 7000, 2)]
)
def test_triplets_are_exact_across_dimensions_scales_and_sample_sizes(
    spark, width, scale, sample_rows
):
    rng = np.random.default_rng(4)
    rows = list(
        zip(
            range(300),
            rng.integers(0, 60, 300).tolist(),
            rng.standard_normal((300, width)).tolist(),
        )
    )
    index = build_angle_index(
        make_embeddings(spark, rows), scale, sample_rows=sample_rows
    )
    expected = sorted(reference_triplets(rows, 5, scale=scale))
    assert (
        len(expected) > 200
        and collect_sorted_tuples(mine_hard_negatives(index, F.expr("vec_id % 5 = 0")))
        == expected
    )


def test_prunes_most_rows_for_unclustered_vectors(spark):
    vectors = np.random.default_rng(5).standard_normal((4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_angle_index(
        make_embeddings(
            spark, [(i, i % 10, vector) for i, vector in enumerate(vectors.tolist())]
        )
    )
    anchors = index.filter("vec_id < 50").toArrow()
    block = AngleBlock(index.toArrow())
    window = {"positive_id": 0, "positive_score": 30_000, "low": 15_000, "high": 28_500}
    assert (
        len(
            negatives_in(
                AngleBlock(anchors.append_column("windows", [[[window]] * 50])),
                block,
                3,
            )
        )
        == 150
    )
    assert block.n_scored < 0.2 * 50 * 4000


def test_prunes_rows_and_blocks_for_vectors_separated_by_angle(spark):
    index = build_angle_index(make_embeddings(spark, make_ring_vectors(3000)))
    anchors = index.filter("vec_id < 20").toArrow()
    block = AngleBlock(index.toArrow())
    window = {"positive_id": 0, "positive_score": 65_536, "low": 50_000, "high": 60_000}
    assert (
        len(
            list(
                negatives_in(
                    AngleBlock(anchors.append_column("windows", [[[window]] * 20])),
                    block,
                    3,
                )
            )
        )
        == 60
    )
    assert block.n_scored < 0.15 * 20 * 3000

    single_label_table = (
        index.toArrow().drop_columns("label").append_column("label", pa.repeat(0, 3000))
    )
    block = AngleBlock(single_label_table)
    assert len(list(positives_in(AngleBlock(single_label_table[:20]), block, 5))) == 100
    assert block.n_scored < 0.2 * 20 * 3000

    with mock.patch.object(
        hard_negatives, "staged", wraps=hard_negatives.staged
    ) as staged_spy:
        mine_hard_negatives(index, F.lit(True), block_rows=100)
    n_label_tiles, n_angle_tiles = (
        call.args[0].count()
        for call in staged_spy.call_args_list
        if "tile" in call.args[0].columns
    )
    assert n_label_tiles < 0.2 * 30 * 30 and n_angle_tiles < 0.7 * 30 * 30


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 1, [1.0, 0.5]),
        (1, 1, [1.0]),
        (2, 2, [0.75, 0.0, 9.0]),
        (3, 1, []),
        (4, 2, [0.0, 0.0]),
    ]
    valid_rows += [(5, 1, [-1.0, 0.0]), (6, 2, [-0.75, 0.0]), (50, 3, [0.1, 0.1])]
    invalid_rows = [
        (None, 1, [1.0]),
        (7, None, [0.8]),
        (8, 2, None),
        (9, 2, [0.8, None]),
        (10, 2, [0.8, math.nan]),
    ]
    duplicate_or_inf_rows = [valid_rows[2], (1, 2, [0.9]), (100, 1, [math.inf])]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, valid_rows + invalid_rows + duplicate_or_inf_rows),
        "vector",
        "norm",
        "block",
        "zone",
        "windows",
    )
    index = build_angle_index(embeddings)
    is_anchor = F.expr("vec_id % 50 = 0")
    expected = [(0, 1, 1, 2, 65_536, 49_152), (0, 3, 1, 4, 0, 0)]
    assert (
        collect_sorted_tuples(mine_hard_negatives(index, is_anchor))
        == sorted(reference_triplets(valid_rows, 50))
        == expected
    )
    assert collect_sorted_tuples(find_top_positives(index, is_anchor)) == [
        (0, 1, 65_536, 1),
        (0, 3, 0, 2),
        (0, 5, -65_536, 3),
    ]
    assert mine_hard_negatives(
        build_angle_index(embeddings.limit(0)), is_anchor
    ).isEmpty()


def test_rejects_invalid_score_window_and_overflowing_vectors(spark):
    with pytest.raises(ValueError):
        Mining(low_percent=96)
    with pytest.raises(Exception, match="smaller scale"):
        build_angle_index(make_embeddings(spark, [(0, 0, [1e30])]))

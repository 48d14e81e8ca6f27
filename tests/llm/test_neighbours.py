"""Tests for collision-counting LSH against brute-force nearest-neighbour search."""

import math
from unittest import mock

import numpy as np
import pytest

from pregame.llm.neighbours import (
    CollisionIndex,
    LshConfig,
    NeighbourIndex,
    find_nearest_neighbours,
)
from pregame.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def vectors(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


@pytest.mark.parametrize("block_rows", [16_384, 400])
def test_recall_on_random_vectors(spark, block_rows):
    points = (
        np.random.default_rng(1)
        .standard_normal((2000, 48))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = vectors(spark, enumerate(points.tolist()))
    results = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), block_rows=block_rows
    ).toPandas()
    hits = 0
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            distances[neighbours.vec_id], rel=1e-12
        )
        hits += len(set(neighbours.vec_id) & set(distances.argsort()[1:11]))
    assert hits >= 0.95 * 400


def test_only_candidates_in_query_cluster_are_verified():
    rng = np.random.default_rng(2)
    points = np.repeat(
        rng.standard_normal((100, 32)), 40, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    ids, _ = CollisionIndex(np.arange(4000), points, LshConfig()).verified(
        0, points[0], 10
    )
    assert 10 <= len(ids) and set(ids) <= set(range(1, 40))


def test_batched_collision_counting_matches_per_query_counting():
    points = np.random.default_rng(3).standard_normal((255, 8))
    config = LshConfig()
    projected = (
        points
        @ np.random.default_rng(config.seed).standard_normal((config.projections, 8)).T
    )
    radii = np.linspace(0, 6, len(points))
    candidates = CollisionIndex(np.arange(255), points, config).frequent(points, radii)
    for projected_query, radius, (ids, _) in zip(
        projected, radii, candidates, strict=True
    ):
        collisions = (
            np.abs(projected - projected_query) <= config.half_width * radius
        ).sum(axis=1)
        assert ids.tolist() == np.flatnonzero(collisions >= config.threshold).tolist()


def test_candidates_per_query_grow_sublinearly_on_clustered_vectors(spark):
    def count_candidates_per_query(n_clusters):
        rng = np.random.default_rng(n_clusters)
        points = np.repeat(rng.standard_normal((n_clusters, 32)), 100, axis=0)
        vectors_df = vectors(
            spark,
            enumerate((points + 0.1 * rng.standard_normal(points.shape)).tolist()),
        )
        index = NeighbourIndex(vectors_df)
        with mock.patch.object(index, "_searched", wraps=index._searched) as search_spy:
            neighbours_df = index.search(vectors_df.where("vec_id % 100 = 0"))
        assert (
            neighbours_df.where("query_id DIV 100 = vec_id DIV 100").count()
            == 10 * n_clusters
        )
        return (
            sum(
                index.cell_sizes.get(row.cell, 0)
                for row in search_spy.call_args.args[0].collect()
            )
            / n_clusters
        )

    assert (
        count_candidates_per_query(16 * 25) < 8 * count_candidates_per_query(25) < 2500
    )


def test_handles_invalid_vectors_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, [*rows, (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]),
        "rank",
        "score",
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, 5.0),
    ]
    assert (
        find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
        and find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = vectors(spark, [(vec_id, [0.3, -2.0, 1e6]) for vec_id in range(300)])
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), k=3, block_rows=100
    )
    assert collect_sorted_tuples(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]

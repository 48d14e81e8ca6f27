"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Every vector is indexed. Vectors are partitioned into Voronoi cells whose centroids are fitted to a bounded sample.
Large cells are hash-partitioned by id into blocks, so duplicate vectors do not cause skew. A search has two phases:

1. Each query expands its windows in one block of its own cell until it has `k` neighbours within the search radius.
2. It then probes the remaining blocks of all cells within that radius. The windows are now fixed, so collisions
   are counted for batches of queries, and only vectors within the radius are returned.

On clustered data a query therefore probes few blocks. On data without any structure it probes all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import group_round_robin
from pregame.llm.vectors import (
    as_matrix,
    fit_kmeans_centres,
    is_finite,
    sample_vectors,
    squared_distances,
)
from pregame.operators.skew import first_per_key
from pregame.session import get_shuffle_partitions
from pregame.sources.tables import create_local_df
from pregame.storage import staged

_LEAST_GROWTH, _MOST_GROWTH = 1.2, 16.0
_ROUNDING_TOLERANCE = 1e-12
# Fallback radius for a query whose own block has too few vectors.
_UNBOUNDED_RADIUS = 1e150
_SAMPLES_PER_CELL = 32
# Block size is capped at this multiple of the average cell size, with a floor on the cap for small cells.
_CELLS_PER_BLOCK, _LEAST_BLOCK = 3, 256
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: `projections` random projections, each with a window of `half_width` radii on either side of a query.

    The collision threshold is set so that a true neighbour is missed with a probability of at most `miss_rate`.
    """

    projections: int = 128
    half_width: float = 1.4
    miss_rate: float = 0.02
    seed: int = 42

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        n_projections = self.projections
        p_collision = math.erf(self.half_width / math.sqrt(2))
        p_miss = 0.0
        for count in range(n_projections):
            p_miss += (
                math.comb(n_projections, count)
                * p_collision**count
                * (1 - p_collision) ** (n_projections - count)
            )
            if p_miss > self.miss_rate:
                return count
        return n_projections


class CollisionIndex:
    """In-memory LSH index over one block of vectors, sorted along each projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, lsh_config: LshConfig
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._half_width = lsh_config.half_width
        self._threshold = lsh_config.threshold
        self._lines = np.random.default_rng(lsh_config.seed).standard_normal(
            (lsh_config.projections, vectors.shape[1])
        )
        self._line_numbers = np.arange(lsh_config.projections)
        projected = self._lines @ vectors.T
        self._rows = (
            projected.argsort(axis=1).ravel().astype(np.min_scalar_type(len(ids)))
        )
        self._ranks = (
            self._rows.reshape(projected.shape).argsort(axis=1).astype(self._rows.dtype)
        )
        self._gained = np.empty(len(self._rows), np.intp)
        # Complex numbers sort by real part first, so one binary search covers all the sorted projections.
        self._entries = (
            self._line_numbers[:, None] + 1j * np.sort(projected, axis=1)
        ).ravel()

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        return self._entries.searchsorted(self._line_numbers + 1j * values, side)

    def _distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))

    def _first_radius(self, centre: np.ndarray, positions: np.ndarray, k: int) -> float:
        """Estimate the radius at which a typical window holds `k` vectors, with a floor to absorb rounding error."""
        offsets = self._line_numbers * len(self._ids)
        size = len(self._ids)
        gaps = np.abs(
            self._entries[np.clip(positions + k, offsets, offsets + size - 1)].imag
            - centre
        )
        return max(
            np.median(gaps) / self._half_width,
            _ROUNDING_TOLERANCE * np.abs(centre).max(),
            np.finfo(float).tiny,
        )

    def verified(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the candidates verified in a search for the `k` nearest neighbours.

        The windows expand iteratively (virtual rehashing), and only newly covered entries are counted.
        The search stops when `k` verified candidates lie within the radius, or when no vectors remain.
        """
        centre = self._lines @ query
        low = high = self._places(centre, "left")
        radius = self._first_radius(centre, low, k)
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        verified_rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while unverified.any():
            half_window = self._half_width * radius
            new_low = self._places(centre - half_window, "left")
            new_high = self._places(centre + half_window, "right")
            new_spans = map(
                slice,
                new_low.tolist() + high.tolist(),
                low.tolist() + new_high.tolist(),
            )
            new_rows = self._gained[: (low - new_low + new_high - high).sum()]
            np.concatenate([self._rows[span] for span in new_spans], out=new_rows)
            collisions += np.bincount(new_rows, minlength=len(unverified))
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            verified_rows = np.concatenate([verified_rows, candidates])
            distances = np.concatenate([distances, self._distances(candidates, query)])
            kth_distance = (
                np.partition(distances, k - 1)[k - 1]
                if len(verified_rows) >= k
                else np.inf
            )
            if kth_distance <= radius:
                break
            # Collisions grow at most linearly with the radius, so this growth factor limits overshoot.
            top_n = min(k + 1, len(collisions))
            nth_highest_count = max(np.partition(collisions, -top_n)[-top_n], 1)
            growth = min(
                max(self._threshold / nth_highest_count, _LEAST_GROWTH), _MOST_GROWTH
            )
            radius = min(growth * radius, kth_distance)
        return self._ids[verified_rows], distances

    def frequent(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the ids and exact distances of vectors meeting the collision threshold at its radius."""
        size = len(self._ids)
        batch_size = _PAIRS_PER_BATCH // len(self._ids) + 1
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            offsets = self._line_numbers * size
            centres = batch @ self._lines.T
            half_window = (
                self._half_width * radii[start : start + batch_size, None]
                + _ROUNDING_TOLERANCE * np.abs(centres).max()
            )
            low = self._places(centres - half_window, "left") - offsets
            high = self._places(centres + half_window, "right") - offsets
            collisions = np.zeros((len(batch), size), np.min_scalar_type(len(offsets)))
            for ranks, lows, lengths in zip(
                self._ranks, *np.array([low.T, (high - low).T], self._ranks.dtype)
            ):
                # Unsigned subtraction wraps around, so ranks below the window also fail this comparison.
                collisions += ranks - lows[:, None] < lengths[:, None]
            for query, rows in zip(
                batch, map(np.flatnonzero, collisions >= self._threshold)
            ):
                yield self._ids[rows], self._distances(rows, query)


class VoronoiCells:
    """Voronoi partitioning by k-means centroids. Vectors are truncated or padded to the centroids' dimension."""

    def __init__(self, sample: np.ndarray, n_cells: int) -> None:
        self._origin = sample.mean(axis=0)
        self._centres = fit_kmeans_centres(sample - self._origin, n_cells)

    def within_reach(self, embeddings: pa.Array, radii: np.ndarray | None) -> pa.Array:
        """Return the cells that may hold a neighbour within each vector's radius, or only its own cell without `radii`."""
        sq_dists = squared_distances(
            as_matrix(embeddings, len(self._origin)) - self._origin, self._centres
        )
        nearest_cell = sq_dists.argmin(axis=1)
        probe_mask = nearest_cell[:, None] == np.arange(len(self._centres))
        if radii is not None:
            # Any other cell lies entirely beyond the bisecting hyperplane between its centroid and the nearest one.
            centroid_dists = np.sqrt(
                squared_distances(self._centres[nearest_cell], self._centres).clip(0)
            )
            probe_mask |= (1 - _ROUNDING_TOLERANCE) * sq_dists - sq_dists.min(
                axis=1, keepdims=True
            ) <= 2 * centroid_dists * radii[:, None]
        return batches.to_list_array(
            np.nonzero(probe_mask)[1].astype(np.int32), probe_mask.sum(axis=1)
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").dropna()
    valid_df = valid_df.filter(
        is_finite("embedding") & F.exists("embedding", lambda value: value != 0)
    )
    return staged(
        first_per_key(valid_df, ["vec_id"], ["embedding"]).withColumn(
            "dimensions", F.size("embedding")
        )
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"]).astype(float)


def _search_expanding_radius(
    index: CollisionIndex, asked: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        index.verified(query_id, query, k)
        for query_id, query in zip(*_to_ids_and_matrix(asked))
    )


def _search_fixed_radius(
    index: CollisionIndex, asked: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    (query_ids, queries), radii = _to_ids_and_matrix(asked), asked["radius"].to_numpy()
    for query_id, radius, (ids, distances) in zip(
        query_ids, radii, index.frequent(queries, radii)
    ):
        is_match = (distances <= radius) & (ids != query_id)
        yield ids[is_match], distances[is_match]


class NeighbourIndex:
    """Reusable index of `(vec_id, embedding)` rows, materialized with their cell assignments.

    The cell count grows with the square root of the row count, up to `max_cells`, and cells are fitted to 32 sampled
    vectors each. Other columns are ignored. Rows are dropped if the id is null, or if the vector is null, empty or
    zero or contains a null or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first.
    """

    def __init__(
        self,
        vectors: DataFrame,
        lsh_config: LshConfig = LshConfig(),
        block_rows: int = 16_384,
        max_cells: int = 1024,
    ) -> None:
        vectors = _prepare_vectors(vectors)
        self._hashing = lsh_config
        self._block_rows = block_rows
        n_rows = vectors.count()
        n_cells = min(max_cells, math.isqrt(n_rows) + 1)
        sample = sample_vectors(
            vectors, "embedding", n_rows, _SAMPLES_PER_CELL * n_cells
        )
        self._cells = VoronoiCells(sample if len(sample) else np.zeros((1, 1)), n_cells)
        self._vectors = staged(self._in_cells(vectors))
        self.cell_sizes = dict(self._vectors.groupBy("cell").count().collect())
        block_rows = min(
            block_rows, max(_CELLS_PER_BLOCK * n_rows // n_cells, _LEAST_BLOCK)
        )
        self._n_blocks = {
            cell: math.ceil(size / block_rows) for cell, size in self.cell_sizes.items()
        }

    def _in_cells(self, df: DataFrame) -> DataFrame:
        """Assign each row its nearest `cell`. If `df` has a `radius` column, emit one row per cell to probe."""
        cells = self._cells

        def assign_cells(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, 1024)
                for batch in record_batches
                for start in range(0, len(batch), 1024)
            ):
                radii = (
                    chunk["radius"].to_numpy()
                    if "radius" in chunk.column_names
                    else None
                )
                yield chunk.append_column(
                    "cell", cells.within_reach(chunk["embedding"], radii)
                )

        schema = df.withColumn("cell", F.lit(None).cast("array<int>")).schema
        return df.mapInArrow(assign_cells, schema).withColumn("cell", F.explode("cell"))

    def _searched(
        self, probes: DataFrame, block: Column, search_fn: Callable, k: int
    ) -> DataFrame:
        """Return the top `k` matches in each `block` for every query-cell pair in `probes`."""
        spark = probes.sparkSession
        lsh_config = self._hashing
        query_counts = dict(probes.groupBy("cell").count().collect())
        cells = sorted(query_counts.keys() & self.cell_sizes.keys())
        shapes = [
            (self._n_blocks[cell], math.ceil(query_counts[cell] / self._block_rows))
            for cell in cells
        ]
        *tile_offsets, n_tiles = accumulate(map(math.prod, shapes), initial=0)
        layout = [
            (cell, *shape, offset)
            for cell, shape, offset in zip(cells, shapes, tile_offsets)
        ]
        layout = F.broadcast(
            create_local_df(
                spark,
                layout,
                "cell int, blocks bigint, query_blocks bigint, first bigint",
            )
        )

        def group_by_tile(
            df: DataFrame, block: Column, query_block: Column
        ) -> GroupedData:
            df = df.join(layout, "cell").withColumns(
                {"block": block, "query_block": query_block}
            )
            df = df.withColumn(
                "tile", F.expr("first + block * query_blocks + query_block")
            )
            return group_round_robin(
                df,
                "tile",
                min(n_tiles + 1, get_shuffle_partitions(spark)),
                "dimensions",
            )

        def search_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(vectors) and len(queries):
                candidates = search_fn(
                    CollisionIndex(*_to_ids_and_matrix(vectors), lsh_config), queries, k
                )
                for query_id, (ids, distances) in zip(
                    queries["vec_id"].to_numpy(), candidates
                ):
                    nearest = np.lexsort((ids, distances))[:k]
                    results.append(
                        (
                            np.full(len(nearest), query_id),
                            ids[nearest],
                            distances[nearest],
                        )
                    )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        vector_tiles = group_by_tile(
            self._vectors,
            _hash_block_id("blocks"),
            F.explode(_all_block_ids("query_blocks")),
        )
        tiles = vector_tiles.cogroup(
            group_by_tile(probes, block, _hash_block_id("query_blocks"))
        )
        return tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query as `(query_id, rank, vec_id, score)`.

        Queries are filtered and deduplicated like the indexed vectors. `score` is the exact Euclidean distance, ties go
        to the smaller id, and a query never matches its own id. If there are fewer than `k` candidates, all are returned.
        Only vectors of the same dimension are compared. If there are no vectors or no queries, the result is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        queries = staged(self._in_cells(_prepare_vectors(queries)))
        initial_matches = staged(
            self._searched(
                queries, _hash_block_id("blocks"), _search_expanding_radius, k
            )
        )
        radii = (
            initial_matches.groupBy("query_id")
            .agg(F.when(F.count("*") == k, F.max("score")))
            .toDF("vec_id", "radius")
        )
        queries = queries.withColumnRenamed("cell", "home").join(
            radii, "vec_id", "left"
        )
        other_blocks = F.explode(
            F.array_remove(
                _all_block_ids("blocks"),
                F.when(F.expr("cell = home"), _hash_block_id("blocks")).otherwise(-1),
            )
        )
        probes = staged(self._in_cells(queries.fillna({"radius": _UNBOUNDED_RADIUS})))
        matches = initial_matches.union(
            self._searched(probes, other_blocks, _search_fixed_radius, k)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _hash_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(n_blocks_col), "vec_id"), F.col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.expr(f"sequence(0L, {n_blocks_col} - 1)")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    lsh_config: LshConfig = LshConfig(),
    block_rows: int = 16_384,
) -> DataFrame:
    """Index `vectors` and run one search. See `NeighbourIndex` and its `search` method for edge case handling."""
    return NeighbourIndex(vectors, lsh_config, block_rows).search(queries, k)

"""Exact hard negative mining for contrastive training, pruned with the angular triangle inequality.

Vectors are quantized to integers, so scores and ties are exact. Each is stored with its norm and its angles to a few
reference directions. The angle between two vectors is at least the difference of their angles to any direction and at
most their sum. This bounds their cosine and, multiplied by their norms, their score. The inner product with an anchor
is computed only for candidates whose bounds overlap a target score window.

Pruning happens at two levels. Rows are partitioned into blocks with similar angles to the cluster directions, and an
anchor block is joined to a candidate block only if their bounds allow a match. Within each such block pair, or *tile*,
individual pairs are pruned. A single direction gives loose bounds in high dimensions, so this level uses a *frame* of
orthonormal directions whose contributions add up. Angles a and b to one direction put the cosine within sin a sin b of
cos a cos b. For a frame, the midpoint is the sum of those cosine products, and the sines are those of the angles to
the subspace it spans. The most promising candidates are scored first, and their scores narrow the windows for the rest.

Block size is bounded regardless of how many rows share a label or vector, and each tile emits only its top-k rows.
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
from pregame.llm.vectors import as_matrix, fit_kmeans_centres, is_finite, sample_vectors
from pregame.operators.skew import first_per_key
from pregame.session import get_shuffle_partitions
from pregame.sources.tables import create_local_df
from pregame.storage import staged

# Near 0 and pi, arccos amplifies a rounding error to its square root. These margins are well above both that error
# and the error in a product of norms, for vectors of up to a million dimensions.
_ANGLE_MARGIN, _SCORE_MARGIN = 1e-4, 1e-9
# Frame cosines are summed in single precision, with an error below 1e-5 at the maximum frame size.
_COSINE_MARGIN, _LARGEST_FRAME = 1e-4, 96
_PROBES_PER_FIND = 16
_PAIRS_PER_BATCH = _COMPONENTS_AT_ONCE = 1 << 17
_MAX_NORM = 2.0**31
_BANDS = 32
_LABEL_ZONES = 65_536
_MIN_BLOCK_ROWS = 1024

_INDEX_SCHEMA = "vec_id bigint, label bigint, vector array<bigint>, norm double, angles array<double>, frame_angles array<float>"
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


@dataclass(frozen=True)
class Mining:
    """Mining configuration: up to `positives` per anchor and up to `negatives` per positive.

    A negative must score between `low_percent` and `high_percent` of the positive's score. Lower-scoring candidates
    are too easy to learn from, and higher-scoring ones are often mislabelled positives.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and a window from 0 to at most 100 percent."
            )


def _compute_norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angles to the unit vectors in `directions`."""
    vectors, n_dims = vectors.astype(float), min(vectors.shape[1], directions.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[:, :n_dims] @ directions[:, :n_dims].T / np.maximum(norms, 1)[:, None]
    )
    return norms, np.arccos(cosines.clip(-1, 1))


def fit_reference_directions(sample: np.ndarray, n_directions: int) -> np.ndarray:
    """Fit between one and `n_directions` unit vectors to the clusters of `sample`, where bounds are tightest.

    Directions are returned in greedy nearest-neighbour order, so a block spanning two of them keeps tight bounds.
    """

    def normalize(vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1)
        return vectors[norms > _SCORE_MARGIN] / norms[norms > _SCORE_MARGIN, None]

    directions = normalize(sample)
    if len(directions):
        directions = normalize(fit_kmeans_centres(directions, n_directions))
    for i in range(1, len(directions)):
        directions[i:] = directions[i:][np.argsort(-directions[i:] @ directions[i - 1])]
    return directions if len(directions) else np.ones((1, 1))


def fit_reference_frame(sample: np.ndarray) -> np.ndarray:
    """Fit an orthonormal frame to `sample`: the top 75% of its principal directions, capped at `_LARGEST_FRAME`."""
    if not sample.size:
        return np.ones((1, 1))
    normalized = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1)
    return np.linalg.svd(normalized, full_matrices=False)[2][
        : min(math.ceil(0.75 * sample.shape[1]), _LARGEST_FRAME)
    ]


def _compute_frame_angles(vectors: np.ndarray, frame: np.ndarray) -> np.ndarray:
    """Return each vector's angles to the directions in `frame`, followed by its angle to the subspace they span."""
    _, angles = _compute_norms_and_angles(vectors, frame)
    subspace_angles = np.arccos(np.minimum(np.linalg.norm(np.cos(angles), axis=1), 1))
    return np.column_stack([angles, subspace_angles]).astype(np.float32)


def build_angle_index(
    embeddings: DataFrame,
    scale: float = 256,
    n_directions: int = 16,
    sample_rows: int = 4096,
) -> DataFrame:
    """Build a staged index `(vec_id, label, vector, norm, angles, frame_angles)` from `(vec_id, label, embedding)`.

    Each component x is quantized to floor(`scale` * x). Reference directions are fitted on at most `sample_rows`
    vectors; they affect how much is pruned but never the search results.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Zero and empty vectors
    are kept, and short vectors are treated as zero-padded. Rows are deduplicated by id, keeping the smallest label and
    vector. Other columns are ignored, and empty input produces empty output. A vector whose scores could overflow
    64 bits raises an error.
    """
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding"
    ).dropna()
    df = df.filter(is_finite("embedding")).select(
        "vec_id", "label", quantized.alias("vector")
    )
    df = staged(first_per_key(df, ["vec_id"], ["label", "vector"]))
    sample = sample_vectors(df, "vector", df.count(), sample_rows)
    directions = fit_reference_directions(sample, n_directions)
    frame = fit_reference_frame(sample)

    def add_norms_and_angles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            vectors = as_matrix(batch["vector"])
            norms, angles = _compute_norms_and_angles(vectors, directions)
            if (norms >= _MAX_NORM).any():
                raise OverflowError(
                    "The scores of these vectors do not fit 64 bits. Choose a smaller scale."
                )
            batch = batch.append_column("norm", norms)
            for name, arr in {
                "angles": angles,
                "frame_angles": _compute_frame_angles(vectors, frame),
            }.items():
                batch = batch.append_column(
                    name,
                    batches.to_list_array(
                        arr.ravel(), np.full(len(batch), arr.shape[1])
                    ),
                )
            yield batch

    return staged(df.mapInArrow(add_norms_and_angles, _INDEX_SCHEMA))


class AngleBlock:
    """A task-local block of angle index rows, sorted by id. `n_scored` counts the scores computed."""

    def __init__(self, rows: pa.Table, n_dims: int | None = None) -> None:
        self.rows = rows = rows.sort_by("vec_id")
        self.ids, self.labels, self.norms = (
            rows[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        # No partial sum of an inner product exceeds the product of the norms.
        dtype = np.int32 if self.norms.max(initial=0) < 2**15 else np.int64
        self.vectors = as_matrix(rows["vector"], n_dims).astype(dtype)
        angles = as_matrix(rows["frame_angles"])
        self._cosines = np.cos(angles[:, :-1])
        self._sines = np.sin(angles[:, -1])
        self.n_scored = 0

    def score_bounds(
        self, anchors: AngleBlock, anchor_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper score bounds for each anchor in `anchor_slice` against each row."""
        midpoint = anchors._cosines[anchor_slice] @ self._cosines.T
        radius = np.outer(anchors._sines[anchor_slice], self._sines) + _COSINE_MARGIN
        norm_products = np.outer(
            anchors.norms[anchor_slice].astype(np.float32),
            self.norms.astype(np.float32),
        )
        return np.floor((midpoint - radius) * norm_products), np.ceil(
            (midpoint + radius) * norm_products
        )

    def scored(self, vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return `(vector index, row index, integer inner product)` for each pair in the vector-by-row `mask`."""
        vec_idx, row_idx = np.divmod(np.flatnonzero(mask), len(self.ids))
        scores = np.empty(len(row_idx), np.int64)
        step = _COMPONENTS_AT_ONCE // (vectors.shape[1] + 1) + 1
        for chunk in (
            slice(start, start + step) for start in range(0, len(row_idx), step)
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i",
                vectors.take(vec_idx[chunk], 0),
                self.vectors.take(row_idx[chunk], 0),
            )
        self.n_scored += len(row_idx)
        return np.column_stack([vec_idx, row_idx, scores])


class _ScoreWindows:
    """Inclusive target score ranges from `lows` to `highs`, indexed by anchor and slot. A window may be empty."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray) -> None:
        self.lows, self.highs = lows.copy(), highs

    def overlap(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a mask of the (anchor, row) pairs whose score bounds overlap any of the anchor's windows."""
        # Casting to the bounds' dtype preserves ordering, so rounding cannot move an endpoint past a bound.
        starts = np.where(self.lows <= self.highs, self.lows, np.inf).astype(low.dtype)
        overlaps = np.zeros(low.shape, bool)
        for start, end in zip(starts.T, self.highs.T.astype(low.dtype)):
            overlaps |= (high >= start[:, None]) & (low <= end[:, None])
        return overlaps

    def narrow_to_best(self, scored_pairs: np.ndarray, k: int) -> np.ndarray:
        """Return `(anchor, slot, row, score)` for the top `k` matches in each window.

        A window with at least `k` matches has its lower bound raised in place to the k-th best score.
        """
        anchor_idx = scored_pairs[:, 0]
        scores = scored_pairs[:, 2:]
        pairs, slots = np.nonzero(
            (scores >= self.lows.take(anchor_idx, 0))
            & (scores <= self.highs.take(anchor_idx, 0))
        )
        anchor_idx, row_idx, scores = scored_pairs[pairs].T
        hits = np.column_stack([anchor_idx, slots, row_idx, scores])[
            np.lexsort((row_idx, -scores, slots, anchor_idx))
        ]
        window_idx = hits[:, 0] * self.lows.shape[1] + hits[:, 1]
        ranks = np.arange(1, len(hits) + 1) - window_idx.searchsorted(window_idx)
        np.put(self.lows, window_idx[ranks == k], hits[ranks == k, 3])
        return hits[ranks <= k]


def _top_k_in_windows(
    anchors: AngleBlock, block: AngleBlock, wanted: _ScoreWindows, k: int, peers: bool
) -> np.ndarray:
    """Return `(anchor, slot, row, score)` for the top `k` candidates in each window.

    If `peers` is true, candidates are the other rows with the anchor's label; otherwise, rows with a different label.
    """
    results = []
    step = _PAIRS_PER_BATCH // len(block.ids) + 1
    n_probes = min(_PROBES_PER_FIND * k, len(block.ids))
    for chunk in (
        slice(start, start + step) for start in range(0, len(anchors.ids), step)
    ):
        windows = _ScoreWindows(wanted.lows[chunk], wanted.highs[chunk])
        vectors = anchors.vectors[chunk]
        low, high = block.score_bounds(anchors, chunk)
        same_label = anchors.labels[chunk, None] == block.labels
        is_candidate = (
            same_label & (anchors.ids[chunk, None] != block.ids)
            if peers
            else ~same_label
        )
        is_candidate &= windows.overlap(low, high)

        # Scores just below the smallest upper bound narrow all of an anchor's windows at once.
        target = np.where(windows.lows <= windows.highs, windows.highs, np.inf).min(
            axis=1
        )
        target = np.minimum(target, high.max(axis=1)).astype(low.dtype)
        distances = np.where(
            is_candidate, np.abs(low + high - 2 * target[:, None]), np.inf
        )
        is_probe = is_candidate & (
            distances <= np.partition(distances, n_probes - 1)[:, [n_probes - 1]]
        )
        probe_pairs = block.scored(vectors, is_probe)
        windows.narrow_to_best(probe_pairs, k)

        other_pairs = block.scored(
            vectors, is_candidate & ~is_probe & windows.overlap(low, high)
        )
        results.append(
            windows.narrow_to_best(np.concatenate([probe_pairs, other_pairs]), k)
            + [chunk.start, 0, 0, 0]
        )
    return np.concatenate(results)


def positives_in(anchors: AngleBlock, block: AngleBlock, k: int) -> np.ndarray:
    """Return each anchor's top `k` same-label rows, excluding itself, as rows of `_POSITIVE_COLUMNS`."""
    highs = np.full((len(anchors.ids), 1), np.iinfo(np.int64).max)
    anchor_idx, _, row_idx, scores = _top_k_in_windows(
        anchors, block, _ScoreWindows(-highs, highs), k, peers=True
    ).T
    return np.column_stack([anchors.ids[anchor_idx], block.ids[row_idx], scores])


def negatives_in(anchors: AngleBlock, block: AngleBlock, k: int) -> np.ndarray:
    """Return the top `k` different-label rows in each of an anchor's `windows`, as rows of `_NEGATIVE_COLUMNS`."""
    windows = anchors.rows["windows"].combine_chunks()
    lengths = windows.value_lengths().to_numpy()
    has_window = np.arange(lengths.max()) < lengths[:, None]

    def to_padded_matrix(field: str, padding: int = 0) -> np.ndarray:
        values = np.full(has_window.shape, padding, np.int64)
        values[has_window] = windows.flatten().field(field)
        return values

    score_windows = _ScoreWindows(
        to_padded_matrix("low", padding=1), to_padded_matrix("high")
    )
    anchor_idx, slots, row_idx, scores = _top_k_in_windows(
        anchors, block, score_windows, k, peers=False
    ).T
    positives = (
        to_padded_matrix(field)[anchor_idx, slots]
        for field in ("positive_id", "positive_score")
    )
    return np.column_stack(
        [anchors.ids[anchor_idx], *positives, block.ids[row_idx], scores]
    )


def _assign_blocks(
    df: DataFrame, zone: Column, block_rows: int
) -> tuple[DataFrame, int]:
    """Return `df` with `zone` and `block` columns, and the number of blocks. `zone` must have bounded cardinality.

    Zones are concatenated and split every `block_rows` rows. A row's offset within its zone is a hash of its id.
    """
    df = df.withColumn("zone", zone.cast("int"))
    zone_sizes = dict(sorted(df.groupBy("zone").count().collect()))
    zone_offsets = zip(
        zone_sizes, zone_sizes.values(), accumulate(zone_sizes.values(), initial=0)
    )
    layout = create_local_df(
        df.sparkSession, zone_offsets, "zone int, zone_rows bigint, zone_start bigint"
    )
    block = F.expr(
        f"int((zone_start + pmod(xxhash64(vec_id), zone_rows)) DIV {block_rows})"
    )
    blocked_df = df.join(F.broadcast(layout), "zone").select(
        *df.columns, block.alias("block")
    )
    return blocked_df, math.ceil(sum(zone_sizes.values()) / block_rows)


def _compute_block_extents(
    df: DataFrame, n_angles: int, **extra: tuple[Column, Column]
) -> DataFrame:
    """Return each `block`'s `extent`: the `min` and `max` of its zones, norms, each angle and any `extra` ranges."""

    def min_max(low: Column | str, high: Column | str | None = None) -> Column:
        return F.struct(
            F.min(low).alias("min"), F.max(low if high is None else high).alias("max")
        )

    spans = {
        "zone": min_max("zone"),
        "norm": min_max("norm"),
        **{name: min_max(*cols) for name, cols in extra.items()},
    }
    spans["angles"] = F.array(*(min_max(F.col("angles")[i]) for i in range(n_angles)))
    return df.groupBy("block").agg(
        F.struct(*(value.alias(name) for name, value in spans.items())).alias("extent")
    )


def _zones_overlap(asking: Column, asked: Column) -> Column:
    return (asking["zone"]["min"] <= asked["zone"]["max"]) & (
        asked["zone"]["min"] <= asking["zone"]["max"]
    )


def _may_overlap_window(asking: Column, asked: Column) -> Column:
    """Return whether the score bounds of two blocks overlap the range of the anchors' windows.

    This is the block-level analogue of `AngleBlock.score_bounds`. `asking` is the anchor block's extent and `asked`
    is the candidate block's.
    """

    def zip_angles(bound: Callable[[Column, Column], Column]) -> Column:
        return F.zip_with(asking["angles"], asked["angles"], bound)

    min_angle = F.array_max(
        zip_angles(lambda a, b: F.greatest(a["min"] - b["max"], b["min"] - a["max"]))
    )
    max_angle = F.array_min(
        zip_angles(
            lambda a, b: F.least(a["max"] + b["max"], 2 * math.pi - a["min"] - b["min"])
        )
    )
    high = F.cos(F.greatest(min_angle - _ANGLE_MARGIN, F.lit(0.0))) + _SCORE_MARGIN
    low = F.cos(F.least(max_angle + _ANGLE_MARGIN, F.lit(math.pi))) - _SCORE_MARGIN
    min_norm_product, max_norm_product = (
        asking["norm"][stat] * asked["norm"][stat] for stat in ("min", "max")
    )
    windows = asking["windows"]
    return (
        F.greatest(min_norm_product * high, max_norm_product * high) >= windows["min"]
    ) & (F.least(min_norm_product * low, max_norm_product * low) <= windows["max"])


@dataclass(frozen=True)
class _BlockSearch:
    """A blockwise top-k search of anchors against an index.

    `zone` is the blocking key for both sides, `may_meet` prunes block pairs, and `finds` searches a single tile.
    """

    zone: Column
    may_meet: Callable[[Column, Column], Column]
    finds: Callable[[AngleBlock, AngleBlock, int], np.ndarray]
    columns: tuple[str, ...]

    def best(
        self,
        anchors: DataFrame,
        index: DataFrame,
        k: int,
        block_rows: int,
        **spans: tuple,
    ) -> DataFrame:
        """Return the top `k` matches per key with their `rank`. `columns` lists the keys, then an id and a score."""
        partitions = get_shuffle_partitions(index.sparkSession)
        search_fn = self.finds
        columns = self.columns
        n_rows, n_angles = index.agg(F.count("*"), F.first(F.size("angles"))).first()
        anchors, n_anchor_blocks = _assign_blocks(anchors, self.zone, block_rows)
        index, n_blocks = _assign_blocks(
            index,
            self.zone,
            min(block_rows, max(n_rows // partitions + 1, _MIN_BLOCK_ROWS)),
        )

        anchor_extents = _compute_block_extents(anchors, n_angles or 1, **spans).toDF(
            "anchor_block", "asking"
        )
        anchor_extents = anchor_extents.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0))))
        )
        tiles = anchor_extents.join(
            _compute_block_extents(index, n_angles or 1), "block"
        )
        tiles = tiles.filter(self.may_meet(F.col("asking"), F.col("extent")))
        tiles = staged(
            tiles.selectExpr(
                "anchor_block",
                "block",
                f"bigint(anchor_block) * {n_blocks} + block AS tile",
            )
        )
        n_tasks = min(max(n_anchor_blocks * n_blocks, 1), partitions)

        def group_by_tile(df: DataFrame, block: str) -> GroupedData:
            replicated = df.join(
                tiles.select(F.col(block).alias("block"), "tile"), "block"
            )
            return group_round_robin(
                replicated.drop("block", "zone", "angles"), "tile", n_tasks
            )

        def search_tile(anchor_rows: pa.Table, candidates: pa.Table) -> pa.Table:
            queries = AngleBlock(anchor_rows)
            return pa.table(
                list(
                    search_fn(
                        queries, AngleBlock(candidates, queries.vectors.shape[1]), k
                    ).T
                ),
                columns,
            )

        cogrouped = group_by_tile(anchors, "anchor_block").cogroup(
            group_by_tile(index, "block")
        )
        *keys, id_col, score_col = columns
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(score_col), id_col)
        )
        matches = cogrouped.applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in columns)
        )
        return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def find_top_positives(
    index: DataFrame, is_anchor: Column, k: int = 5, block_rows: int = 16_384
) -> DataFrame:
    """Return `(anchor_id, positive_id, positive_score, rank)` for each anchor's top `k` other rows with the same label.

    `index` comes from `build_angle_index`, and `is_anchor` selects the anchors from it. Positives are ranked by
    descending score, with ties broken by smaller id; if there are fewer than `k`, all are returned. Blocks are zoned by
    label, so an anchor is only joined to blocks that may contain its label.
    """
    label_zone = F.pmod(F.xxhash64("label"), F.lit(_LABEL_ZONES))
    search = _BlockSearch(label_zone, _zones_overlap, positives_in, _POSITIVE_COLUMNS)
    return search.best(index.filter(is_anchor), index, k, block_rows)


def mine_hard_negatives(
    index: DataFrame,
    is_anchor: Column,
    config: Mining = Mining(),
    block_rows: int = 16_384,
) -> DataFrame:
    """Return training triplets `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`.

    For each positive from `find_top_positives`, select the top different-label rows whose scores fall in the inclusive
    window set by `config`. Ties are broken by smaller id. No rows are produced for an anchor without positives, a
    positive with an empty window (such as one with a score below zero), or an empty index. `block_rows` does not affect
    the result.
    """

    def scale_score(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(19, 0)") * percent / 100

    low = F.ceil(scale_score(config.low_percent)).cast("bigint")
    high = F.floor(scale_score(config.high_percent)).cast("bigint")
    window = F.struct(
        "positive_id", "positive_score", low.alias("low"), high.alias("high")
    )
    positives = find_top_positives(
        index, is_anchor, config.positives, block_rows
    ).filter(low <= high)
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window).alias("windows")
    )
    anchors = staged(index.filter(is_anchor).join(windows, "vec_id"))

    min_angle = F.array_min("angles")
    angle_zone = _BANDS * F.array_position("angles", min_angle) + F.floor(
        min_angle * ((_BANDS - 1) / math.pi)
    )
    search = _BlockSearch(
        angle_zone, _may_overlap_window, negatives_in, _NEGATIVE_COLUMNS
    )
    window_bounds = F.array_min("windows.low"), F.array_max("windows.high")
    triplets = search.best(
        anchors, index, config.negatives, block_rows, windows=window_bounds
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )

"""Jointly estimate player strengths from all results using an L2-regularized Bradley-Terry model.

There is one parameter per player, so the parameters must stay distributed. The optimizer is vector-free L-BFGS
(Chen, Wang and Zhou, 2014). Each player partition holds its slice of the recent steps and gradients, the next step
is a linear combination of those vectors, and only their inner products are returned to the driver.

Player partitions and evenly sized blocks of pairings (tiles) are cached on the executors as NumPy arrays. A pass
shuffles just two values per player and tile: the strength sent to the tile and the gradient sent back.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions.ratings import ELO_SCALE
from pregame.models.blocks import choose_partition_count
from pregame.operators.appearances import get_scored_games
from pregame.operators.running import with_row_number
from pregame.operators.skew import lookup_join, compute_salt_counts
from pregame.schemas import COLOURS
from pregame.storage import staged

MEAN_RATING = 2500.0

_MAX_PASSES = 2000
# Number of L-BFGS history entries per player: steps, each followed by the resulting gradient, oldest first.
_HISTORY_SIZE = 24
_PASSES_PER_CHECKPOINT = 10
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Applies a step given as weights on the history vectors and evicts the oldest step and gradient. Returns the
# objective and the inner products of the new step and the new gradient with the entire updated history.
_StepFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_strengths(games: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return `n_games` and `fitted_rating` for each player with a labelled game against another player.

    The fit stops when the gradient norm has shrunk by the factor `tolerance`.
    """
    pairings = staged(
        get_scored_games(games)
        .groupBy(
            F.col("white_player").alias("white"), F.col("black_player").alias("black")
        )
        .agg(F.count("*").alias("n"), F.sum("score").alias("points"))
    )
    sides = pairings.select(F.explode(F.array(*COLOURS)).alias("player"), "n")
    players = staged(
        with_row_number(
            staged(sides.groupBy("player").agg(F.sum("n").alias("n_games"))), ["player"]
        )
    )
    indexed_df = pairings
    n_parts = choose_partition_count(games.sparkSession, pairings.count())
    for colour in COLOURS:
        ids_df = players.selectExpr(
            f"player AS {colour}", f"place AS {colour}_place"
        ).hint("merge")
        indexed_df = lookup_join(
            indexed_df, ids_df, [colour], salts=compute_salt_counts(pairings, [colour])
        ).drop(colour)
    tiles = _partition_into_blocks(
        indexed_df,
        F.xxhash64("white_place", "black_place"),
        n_parts,
        partial(_build_tile, n_parts),
    )
    fit = _DistributedFit(
        tiles,
        _partition_into_blocks(players.drop("player"), F.col("place"), n_parts, _part),
    )
    try:
        _minimize(fit.move, tolerance)
        strengths_rdd = fit.parts.values().flatMap(
            lambda part: zip(part["place"].tolist(), part["strength"].tolist())
        )
        strengths = staged(
            games.sparkSession.createDataFrame(
                strengths_rdd, "place bigint, strength double"
            )
        )
    finally:
        fit.release()
    rating = MEAN_RATING + F.col("strength") * (ELO_SCALE / math.log(10))
    return players.join(strengths.hint("merge"), "place").select(
        "player", "n_games", rating.alias("fitted_rating")
    )


def _partition_into_blocks(
    df: DataFrame, partition_key: Column, n_parts: int, convert: Callable[[dict], dict]
) -> RDD:
    """Partition `df` by `partition_key` modulo `n_parts` into `(block_id, block)` pairs, at most one per partition.

    `convert` builds each block from the partition's columns.
    """

    def serialize_block(key: tuple, table: pa.Table) -> pa.Table:
        block = convert({name: table[name].to_numpy() for name in table.column_names})
        return pa.table({"number": [key[0].as_py()], "block": [pickle.dumps(block)]})

    partitioned_df = df.withColumn(
        "number", F.pmod(partition_key, F.lit(n_parts))
    ).repartition(n_parts, "number")
    blocks_df = partitioned_df.groupBy("number").applyInArrow(
        serialize_block, "number bigint, block binary"
    )
    return blocks_df.rdd.map(
        lambda row: (row.number, pickle.loads(row.block))
    ).partitionBy(n_parts)


def _build_tile(n_parts: int, pairings: dict) -> dict:
    """Build a tile of pairings with tile-local player indices.

    `places` holds the player IDs, `sides` indexes into it, and `spans` maps each player partition to its slice of it.
    """
    ids, sides = np.unique(
        np.concatenate([pairings[f"{colour}_place"] for colour in COLOURS]),
        return_inverse=True,
    )
    order = np.argsort(ids % n_parts, kind="stable")
    part_ids, starts, sizes = np.unique(
        ids[order] % n_parts, return_index=True, return_counts=True
    )
    spans = {
        int(part_id): slice(start, start + size)
        for part_id, start, size in zip(part_ids, starts, sizes)
    }
    sides = order.argsort().astype(np.int32)[sides].reshape(2, -1)
    return {
        "places": ids[order],
        "spans": spans,
        "sides": sides,
        "n": pairings["n"],
        "points": pairings["points"],
    }


def _part(players: dict) -> dict:
    order = players["place"].argsort()
    # Precondition with an estimate of the Hessian diagonal to put frequent and one-time players on the same scale.
    preconditioner = (1 + players["n_games"][order] / 5) ** -0.5
    return {"place": players["place"][order], "unit": preconditioner}


def _emit_index_requests(numbered: tuple[int, dict]) -> Iterator[tuple]:
    tile_id, tile = numbered
    return (
        (part_id, (tile_id, tile["places"][span]))
        for part_id, span in tile["spans"].items()
    )


def _at_start(met: tuple[dict, dict]) -> dict:
    """Initialize a player partition, including `routes`, the routing table of the players each tile needs."""
    part, requests = met
    routes = {
        tile_id: part["place"].searchsorted(ids).astype(np.int32)
        for tile_id, ids in requests.items()
    }
    n_players = len(part["place"])
    return {
        **part,
        "routes": routes,
        "strength": np.zeros(n_players),
        "history": np.zeros((_HISTORY_SIZE, n_players)),
    }


def _compute_step(weights: np.ndarray, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's step and its updated strengths."""
    step = np.einsum("h,hp->p", weights, part["history"])
    return step, part["strength"] + step * part["unit"]


def _emit_strengths(weights: np.ndarray, numbered: tuple[int, dict]) -> Iterator[tuple]:
    part_id, part = numbered
    _, strength = _compute_step(weights, part)
    return (
        (tile_id, (part_id, strength[indices]))
        for tile_id, indices in part["routes"].items()
    )


def _emit_gradients(numbered: tuple[int, tuple]) -> Iterator[tuple]:
    """Emit a tile's gradient to each player partition. Only the first receives the loss, so it is counted once."""
    tile_id, (tile, strengths) = numbered
    strength, (white, black) = np.concatenate(list(strengths.values())), tile["sides"]
    margin = strength[white] - strength[black]
    softplus = np.logaddexp(0, margin)
    residual = tile["n"] * np.exp(margin - softplus) - tile["points"]
    loss = (tile["n"] * softplus - tile["points"] * margin).sum()
    gradient = np.bincount(white, residual, len(strength)) - np.bincount(
        black, residual, len(strength)
    )
    for i, (part_id, span) in enumerate(tile["spans"].items()):
        yield part_id, (tile_id, (gradient[span], 0.0 if i else loss))


def _update_partition(weights: np.ndarray, met: tuple[dict, dict]) -> dict:
    part, messages = met
    step, strength = _compute_step(weights, part)
    gradient = strength.copy()
    objective = np.square(strength).sum() / 2
    for tile_id, (tile_gradient, loss) in messages.items():
        gradient[part["routes"][tile_id]] += tile_gradient
        objective += loss
    history = np.vstack([part["history"][2:], step, gradient * part["unit"]])
    return {**part, "strength": strength, "history": history, "objective": objective}


def _compute_partition_totals(part: dict) -> np.ndarray:
    return np.append(
        part["objective"], np.einsum("np,hp->nh", part["history"][-2:], part["history"])
    )


def _join_messages(blocks: RDD, messages: RDD) -> RDD:
    """Join each block to its `(sender, payload)` messages by block ID, sorted by sender. Only messages are shuffled."""

    def unpack_group(cogrouped: tuple[Iterable, Iterable]) -> tuple[dict, dict]:
        (block,), received = cogrouped
        return block, dict(sorted(received))

    n_parts = blocks.getNumPartitions()
    return blocks.cogroup(messages.partitionBy(n_parts), n_parts).mapValues(
        unpack_group
    )


class _DistributedFit:
    """Distributed optimizer state: the cached pairing tiles and the player partitions (`parts`) after the last step."""

    def __init__(self, tiles: RDD, parts: RDD) -> None:
        self._tiles = tiles.persist(_STORAGE_LEVEL)
        self._passes = 0
        self.parts = (
            _join_messages(parts, tiles.flatMap(_emit_index_requests))
            .mapValues(_at_start)
            .persist(_STORAGE_LEVEL)
        )

    def move(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Run one optimization pass. See `_StepFunction` for the contract."""
        prev_parts, self._passes = self.parts, self._passes + 1
        gradients = _join_messages(
            self._tiles, prev_parts.flatMap(partial(_emit_strengths, weights))
        ).flatMap(_emit_gradients)
        self.parts = (
            _join_messages(prev_parts, gradients)
            .mapValues(partial(_update_partition, weights))
            .persist(_STORAGE_LEVEL)
        )
        if self._passes % _PASSES_PER_CHECKPOINT == 0:
            self.parts.checkpoint()
        try:
            totals = (
                self.parts.values()
                .map(_compute_partition_totals)
                .fold(np.zeros(1 + 2 * _HISTORY_SIZE), np.add)
            )
        finally:
            prev_parts.unpersist()
        return totals[0], totals[1:].reshape(2, _HISTORY_SIZE)

    def release(self) -> None:
        """Unpersist the cached RDDs."""
        self._tiles.unpersist()
        self.parts.unpersist()


def _minimize(step_fn: _StepFunction, tolerance: float) -> None:
    basis, gram = np.eye(_HISTORY_SIZE), np.zeros((_HISTORY_SIZE, _HISTORY_SIZE))
    steps, gradients = basis[::2], basis[1::2]
    weights = np.zeros(_HISTORY_SIZE)
    best_loss = np.inf
    backtracking = False
    for iteration in range(_MAX_PASSES):
        loss, inner_products = step_fn(weights)
        gram = np.roll(gram, -2, axis=(0, 1))
        gram[-2:], gram[:, -2:] = inner_products, inner_products.T
        if not iteration:
            threshold = tolerance**2 * max(gram[-1, -1], 1.0)
        if gram[-1, -1] <= threshold:
            return
        if loss > best_loss * (1 + 1e-12):
            # Backtrack halfway to the best point. If the last step also backtracked, continue by half of that step.
            weights = steps[-1] * (0.5 if backtracking else -0.5)
            backtracking = True
        else:
            pairs = zip(steps[1:], np.diff(gradients, axis=0))
            history = [
                (step, grad_diff)
                for step, grad_diff in pairs
                if step @ gram @ grad_diff > 0
            ]
            weights = -_apply_inverse_hessian(gradients[-1], history, gram)
            best_loss = loss
            backtracking = False
    raise RuntimeError(f"The strengths did not converge in {_MAX_PASSES} passes.")


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple], gram: np.ndarray
) -> np.ndarray:
    def dot(a: np.ndarray, b: np.ndarray) -> float:
        return a @ gram @ b

    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, vector) / dot(step, grad_diff))
        vector = vector - alphas[-1] * grad_diff
    for step, grad_diff in history:
        vector = (
            vector
            + (alphas.pop() - dot(grad_diff, vector) / dot(step, grad_diff)) * step
        )
    return vector

"""Cache rows on the executors as NumPy blocks for iterative training.

In each pass, every task reduces its blocks to fixed-size arrays, such as a gradient or a histogram,
and Spark sums the results. The cache is an RDD because the blocks are opaque, so planning a
query for each of hundreds of passes would only double their latency. A lost block is recomputed from
its lineage.
"""

from __future__ import annotations

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pregame.operators.skew import ensure_parallelism
from pregame.storage import get_shared_folder

# Maximum number of partial results merged by a single process.
_FAN_IN = 16
# Smaller partitions are not worth the overhead of a separate task.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 4_000_000
_UPDATES_PER_CHECKPOINT = 8
# Blocks are already bytes. A serialized storage level would compress them and decompress them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def _add_arrays(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    return [a + b for a, b in zip(left, right, strict=True)]


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the cache's partition count: up to one per core, or a multiple of the cores to cap rows per task."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(n_rows / _MIN_TASK_ROWS),
            n_cores * math.ceil(n_rows / (n_cores * _MAX_TASK_ROWS)),
        ),
    )


def _pack_sums(sums: list[np.ndarray]) -> list:
    """Sparse-encode and compress the int64 arrays in `sums` to reduce the size of task results."""

    def pack(values: np.ndarray) -> tuple:
        flat = values.ravel()
        nonzero = flat[flat != 0]
        # Zigzag encoding zeroes the high bytes of small values, and byte shuffling groups them for compression.
        byte_planes = (
            ((nonzero << 1) ^ (nonzero >> 63))
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
        return (
            values.shape,
            np.packbits(flat != 0),
            zlib.compress(byte_planes.tobytes(), 1),
        )

    return [
        (
            pack(values)
            if isinstance(values, np.ndarray) and values.dtype == np.int64
            else values
        )
        for values in sums
    ]


def _unpack_sums(sums: list) -> list[np.ndarray]:
    def unpack(
        shape: tuple, nonzero_mask: np.ndarray, byte_planes: bytes
    ) -> np.ndarray:
        encoded = (
            np.frombuffer(zlib.decompress(byte_planes), np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view("<u8")
        )
        values = np.zeros(math.prod(shape), np.uint64)
        values[np.unpackbits(nonzero_mask, count=len(values)).view(bool)] = (
            encoded >> 1
        ) ^ -(encoded & 1)
        return values.view(np.int64).reshape(shape)

    return [unpack(*values) if isinstance(values, tuple) else values for values in sums]


def _add_packed(left: list, right: list) -> list[np.ndarray]:
    return _add_arrays(_unpack_sums(left), _unpack_sums(right))


def _aggregate_partition(
    measure: Callable[[Any], list[np.ndarray]], blocks: Iterator
) -> Iterator[list]:
    # Workers run garbage collection after every task, and scanning imported libraries takes longer than a short pass.
    if not gc.get_freeze_count():
        gc.freeze()
    sums = map(measure, blocks)
    if (first := next(sums, None)) is not None:
        yield _pack_sums(reduce(_add_arrays, sums, first))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Merge consecutive batches into `{column: array}` chunks of at least `n_rows` rows. The last may be smaller."""
    for first in (batches := iter(batches)):
        buffer, n_buffered_rows = [first], len(first)
        while n_buffered_rows < n_rows and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_buffered_rows += len(batch)
        yield {
            name: np.concatenate(
                [batch[name].to_numpy(zero_copy_only=False) for batch in buffer]
            )
            for name in first.schema.names
        }


class Blocks:
    """A cache of about `n_rows` rows, stored as blocks that `build_block` creates from `{column: array}` batches.

    If `block_rows` is set, `repartition(df, n_partitions)` distributes the rows evenly, and they are coalesced into
    batches of about that size. This costs a shuffle, but pays off when many passes would each wait for stragglers.

    Use as a context manager to unpersist the cache on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        build_block: Callable[[dict[str, np.ndarray]], Any],
        block_rows: int = 0,
        repartition: Callable[[DataFrame, int], DataFrame] = DataFrame.repartition,
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in _coalesce_batches(batches, block_rows):
                yield pa.record_batch({"block": [pickle.dumps(build_block(columns))]})

        if block_rows:
            df = repartition(df, choose_partition_count(df.sparkSession, n_rows))
        else:
            df = ensure_parallelism(df, math.ceil(n_rows / _MIN_TASK_ROWS))
        serialized_df = df.mapInArrow(serialize_blocks, "block binary")
        self._spark = df.sparkSession
        self._blocks = serialized_df.rdd.map(
            lambda row: pickle.loads(row.block)
        ).persist(_STORAGE_LEVEL)
        self._n_partitions = self._blocks.getNumPartitions()
        self._derived = None
        self._superseded = []
        self._updates = 0

    def sum(self, measure: Callable[[Any], list[np.ndarray]]) -> list[np.ndarray]:
        """Apply `measure` to every block and sum the resulting arrays element-wise."""
        blocks = self._derived or self._blocks
        partial_sums = blocks.mapPartitions(partial(_aggregate_partition, measure))
        n_partitions = self._n_partitions
        if n_partitions <= _FAN_IN:
            totals = partial_sums.reduce(_add_packed)
        else:
            depth = math.ceil(math.log(n_partitions, _FAN_IN))
            totals = partial_sums.treeReduce(
                lambda left, right: _pack_sums(_add_packed(left, right)), depth
            )
        while self._superseded:
            self._superseded.pop().unpersist()
        return _unpack_sums(totals)

    def derive(self, transform: Callable[[Any], Any]) -> None:
        """Make later passes read `transform(block)` instead, cached until the next `derive` or `update`."""
        self._drop_derived()
        self._derived = self._blocks.map(transform).persist(_STORAGE_LEVEL)

    def _drop_derived(self) -> None:
        if self._derived:
            self._superseded.append(self._derived)
        self._derived = None

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Replace every block with `transform(block)`, evaluated lazily during the next pass."""
        self._drop_derived()
        self._superseded.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(_STORAGE_LEVEL)
        # Truncate the lineage, which is shipped with every task and initially includes the whole source query.
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            get_shared_folder(self._spark)
            self._blocks.checkpoint()
        self._updates += 1

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._drop_derived()
        for blocks in (*self._superseded, self._blocks):
            blocks.unpersist()

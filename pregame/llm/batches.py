"""Arrow and NumPy steps that the operators share inside their tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SLICE_BYTES = 2 << 20
_ROW_BYTES = 64


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length of each text in bytes; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as one list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of consecutive runs of `values` as one binary value each."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of texts or binary values without nulls, one value after another."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[len(values)]
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of about `SLICE_BYTES`, which bounds the memory for working on them."""
    for batch in batches:
        ends = np.cumsum(byte_lengths(batch[column]) + _ROW_BYTES)
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Give freed pages back to the system. Arrow and NumPy each keep their own, also from one task to the next."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library can be asked for this.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def bundles(items: Iterable, size: Callable, limit: int) -> Iterator[list]:
    """Gather consecutive items into lists that end as soon as their sizes add up to `limit`.

    Working on a list is a task's peak of memory, so what was freed in making it is released first.
    """
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += size(item)
        if total >= limit:
            release_memory()
            yield bundle
            bundle, total = [], 0
    if bundle:
        release_memory()
        yield bundle
    release_memory()


def to_stage_unique_id(local: int | np.ndarray) -> int | np.ndarray:
    """Turn a number that is unique within the running task into one that is unique within its stage."""
    return (TaskContext.get().partitionId() << 33) + local


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of `texts`, which ASCII white space separates, and how many each text has; null has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """A batch as one compact value, for rows that only travel through a shuffle."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompressed(value: pa.BinaryScalar) -> pa.RecordBatch:
    """The batch that `compressed` was given."""
    return pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()

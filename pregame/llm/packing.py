"""Pack examples into training sequences under multiple capacity constraints (vector bin packing).

Each task tokenizes its own partition and packs it in windows of a bounded number of tokens. Token ids are
never shuffled, so hot keys and duplicate rows cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from pregame.storage import staged

_PIECES_SCHEMA = (
    "doc_id bigint, example_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "ids binary, sequence_id bigint, offset bigint"
)
# Dot products within this relative tolerance are treated as tied.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, attention segments, and tokens that contribute to the loss."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each item (a column of `demands`) and its offset along that bin's first dimension.

    Bins are filled one at a time. Each step picks, from the items that still fit, the one whose demand has the
    largest weighted dot product with the remaining capacity; scarce dimensions get higher weights
    (Panigrahy et al., 2011). Ties go to the earlier item. Every item must fit in an empty bin.

    Items with identical demands share a queue, and only the queue heads are compared. The time per item therefore
    scales with the number of distinct demands rather than the number of items.
    """
    n_items = demands.shape[1]
    bins = np.empty(n_items, np.int64)
    offsets = np.empty(n_items, np.int64)
    unique_demands, queue_ids, n_remaining = np.unique(
        demands, axis=1, return_inverse=True, return_counts=True
    )
    queues = queue_ids.ravel().argsort(kind="stable")
    queue_ends = n_remaining.cumsum()
    weights = demands.mean(axis=1) / capacity
    weighted_demands = unique_demands * (weights / capacity.astype(float) ** 2)[:, None]
    current_bin = 0
    while len(candidates := np.flatnonzero(n_remaining)):
        free_capacity = capacity.copy()
        while len(candidates):
            dot_products = free_capacity @ weighted_demands.take(candidates, axis=1)
            best_queues = candidates[
                dot_products >= dot_products.max() * (1 - _ROUNDING_TOLERANCE)
            ]
            heads = queues[queue_ends[best_queues] - n_remaining[best_queues]]
            item, queue_id = heads[earliest := heads.argmin()], best_queues[earliest]
            bins[item], offsets[item] = current_bin, capacity[0] - free_capacity[0]
            free_capacity -= unique_demands[:, queue_id]
            n_remaining[queue_id] -= 1
            candidates = candidates[
                (unique_demands.take(candidates, axis=1) <= free_capacity[:, None]).all(
                    axis=0
                )
                & (n_remaining[candidates] > 0)
            ]
        current_bin += 1
    return bins, offsets


def _split_example(
    n_tokens: int, n_prompt: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Split an example into the fewest pieces that each fit `limits`, yielding `(start, length, loss_tokens)`."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt)
        stop = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop - start, max(0, stop - loss_start)
        start = stop


def _tokenize_into_pieces(
    examples: pa.RecordBatch,
    first_id: int,
    encoder: Encoder,
    limits: SequenceLimits,
    eos_id: int,
) -> pa.RecordBatch:
    prompts = encoder.encode(examples["prompt"])
    texts = encoder.encode(examples["text"])
    ids = pc.binary_join_element_wise(
        prompts, texts, np.array(eos_id, TOKEN_ID_DTYPE).tobytes(), b""
    )
    n_tokens = batches.byte_lengths(ids) // TOKEN_ID_DTYPE.itemsize
    n_prompt = batches.byte_lengths(prompts) // TOKEN_ID_DTYPE.itemsize
    sizes = enumerate(zip(n_tokens.tolist(), n_prompt.tolist()))
    row, start, length, loss_tokens = np.array(
        [
            (row, *piece)
            for row, size in sizes
            for piece in _split_example(*size, limits)
        ]
    ).T
    return pa.record_batch(
        {
            "doc_id": examples["doc_id"].take(row),
            "example_id": first_id + row,
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "doc_tokens": n_tokens[row],
            "ids": batches.to_binary_array(
                batches.concat_bytes(ids), length * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    window_tokens: int = 5_000_000,
) -> DataFrame:
    """Tokenize `examples` and pack them into sequences within `limits`, returning one row per piece.

    An example consists of the token ids of the optional `prompt` column, which are masked from the loss, followed
    by those of `text` and then `eos_id`. It is split only if it is too long for a sequence. A piece holds `length`
    of the example's `doc_tokens` tokens, beginning at `start`, as little-endian 32-bit `ids`. Its last `loss_tokens`
    tokens contribute to the loss, and it is placed at `offset` in sequence `sequence_id`. Pieces of the same row
    share an `example_id`, which distinguishes copies of a document. Both ids are unique but not consecutive, and
    depend on how the input is partitioned.

    Null texts and prompts are treated as empty, so an example with neither is just `eos_id`. Every row is packed,
    including duplicates and rows with a null `doc_id`. Ties between pieces go to the smaller `doc_id`.
    Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def tokenize_batches() -> Iterator[pa.RecordBatch]:
            encoder, n_examples = None, 0
            for batch in batches.slice_batches(record_batches):
                encoder = encoder or Encoder(tokenizer_broadcast.value)
                yield _tokenize_into_pieces(
                    batch,
                    batches.to_stage_unique_id(n_examples),
                    encoder,
                    limits,
                    eos_id,
                )
                n_examples += len(batch)

        n_sequences = 0
        for window in batches.bundles(
            tokenize_batches(),
            lambda batch: batch.nbytes // TOKEN_ID_DTYPE.itemsize,
            window_tokens,
        ):
            pieces = pa.Table.from_batches(window).sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            demands = np.array(
                [
                    pieces["length"],
                    np.ones(len(pieces), np.int64),
                    pieces["loss_tokens"],
                ]
            )
            bins, offsets = pack_by_dot_product(demands, np.array(astuple(limits)))
            pieces = pieces.append_column(
                "sequence_id", [batches.to_stage_unique_id(n_sequences + bins)]
            )
            yield from pieces.append_column("offset", [offsets]).to_batches(500)
            n_sequences += bins.max() + 1

    text_cols = F.concat_ws("", "text").alias("text"), F.concat_ws(
        "", prompt or F.lit("")
    ).alias("prompt")
    return examples.select(F.col("doc_id").cast("bigint"), *text_cols).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to full length and the `length` and `loss_tokens` of its `segments`.

    The pieces are materialized first, because a recomputed task might assign different sequence ids.
    They must come from `pack_examples`, which guarantees no nulls outside `doc_id`, no ties in `offset` and no piece
    longer than a sequence. Other columns are ignored, and empty input produces an empty result.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        staged(pieces)
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(
                ids,
                limits.tokens * TOKEN_ID_DTYPE.itemsize,
                F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            ).alias("ids"),
            F.transform("parts", lambda piece: piece.dropFields("offset", "ids")).alias(
                "segments"
            ),
        )
    )

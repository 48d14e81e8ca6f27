"""Prepare shingle sets for a similarity join by keeping only shingles that recur in the corpus, rarest first.

Every shingle of every document is counted. Exploding to one row per shingle would produce several times the
size of the corpus, so shingles are shuffled as arrays:

1. Each block of documents hash-partitions its distinct shingles into shards. A shard receives a shingle at most
   once per block, regardless of frequency. The block's `roster` (document metadata and posting lists) is passed through.
2. Each shard sums the counts, assigns IDs to the shingles that occur more than once, and returns only those.
3. Each block maps the returned shingle IDs back to its documents.

Shingles are identified by a 64-bit hash within a document, and by shard and 48-bit fingerprint across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import select_texts
from pregame.session import get_shuffle_partitions
from pregame.storage import staged

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_SHINGLE = 6
_HASH_PARTS_DTYPE = np.dtype([("fingerprint", "V6"), ("rest", "V2")])

# Bit layout of a recurring shingle's ID, from high to low: frequency level, shard, index within the shard.
_SHARD_BITS, _PLACE_BITS = 24, 30
_LEVELS_PER_DOUBLING = 4

_REQUESTS_SCHEMA = "block bigint, shard int, fingerprints binary, holders binary, counts binary, roster binary"
_RESPONSES_SCHEMA = "block bigint, shingles binary, holders binary, roster binary"
_DOCUMENTS_SCHEMA = "row bigint, doc_id bigint, text_hash bigint, size bigint, digest binary, recurring array<bigint>"


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-dependent hash of two unsigned 64-bit values."""
    mixed = left * _GOLDEN_RATIO
    return (mixed ^ mixed >> np.uint64(32)) * _GOLDEN_RATIO + right


def approx_document_frequency(shingle_ids: np.ndarray) -> np.ndarray:
    """Estimate each shingle's document frequency from the frequency level encoded in its ID."""
    return np.exp2((shingle_ids >> (_SHARD_BITS + _PLACE_BITS)) / _LEVELS_PER_DOUBLING)


def _hash_shingle_sets(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Replace `text` with the sorted `hashes` of its distinct shingles, plus the set's `size` and `digest`."""
    words, n_words = batches.split_words(pc.ascii_lower(docs["text"]))
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices]
    # Zero-pad each text so that shingles never span documents and a short text still yields one full shingle.
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(n_words), width), 0)
    window_hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        window_hashes = combine_hashes(
            window_hashes, word_hashes[offset : offset + len(window_hashes)]
        )

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingle_sets = []
    for start, length in zip(
        batches.lengths_to_offsets(n_words + width).tolist(), n_windows.tolist()
    ):
        doc_hashes = np.sort(window_hashes[start : start + length])
        shingle_sets.append(
            np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )
        )
    sizes = np.array([len(doc_hashes) for doc_hashes in shingle_sets])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(np.arange(len(docs))),
            "text_hash": docs["text_hash"].take(np.arange(len(docs))),
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(doc_hashes) for doc_hashes in shingle_sets
            ],
            "hashes": batches.to_list_array(np.concatenate(shingle_sets), sizes),
        }
    )


def _build_shard_requests(
    block_id: int, docs: pa.RecordBatch, n_shards: int
) -> pa.RecordBatch:
    """Partition a block's distinct shingles by shard. `holders` indexes each shingle's posting list in `roster`."""
    hashes = docs["hashes"].flatten().to_numpy()
    doc_indices = batches.lengths_to_parent_indices(docs["size"].to_numpy()).astype(
        np.int32
    )
    order = hashes.argsort()
    starts, counts = batches.runs(hashes[order])
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    posting_lists = batches.to_list_array(
        np.concatenate(
            [np.arange(len(docs), dtype=np.int32), doc_indices[duplicate_indices]]
        ),
        np.concatenate([np.ones(len(docs), np.int64), counts]),
    )
    doc_metadata = docs.drop_columns("hashes").to_struct_array()
    block_metadata = {
        "docs": batches.to_list_array(doc_metadata, [len(doc_metadata)]),
        "holders": batches.to_list_array(posting_lists, [len(posting_lists)]),
    }

    posting_list_ids = np.concatenate(
        [
            np.delete(doc_indices, duplicate_indices),
            np.arange(len(docs), len(posting_lists), dtype=np.int32),
        ]
    )
    counts = np.concatenate(
        [
            np.ones(len(posting_list_ids) - len(counts), np.int32),
            counts.astype(np.int32),
        ]
    )
    hashes = np.concatenate(
        [np.delete(hashes, duplicate_indices), hashes[order[starts]]]
    )
    shard_ids = ((hashes >> (64 - _SHARD_BITS)) * n_shards >> _SHARD_BITS).astype(
        np.min_scalar_type(n_shards)
    )
    order = shard_ids.argsort(kind="stable")
    starts, lengths = batches.runs(shard_ids[order])
    lengths = np.append(lengths, 0)
    return pa.record_batch(
        {
            "block": np.full(len(lengths), block_id),
            "shard": np.append(
                shard_ids[order[starts]],
                xxhash.xxh32_intdigest(str(block_id)) % n_shards,
            ).astype(np.int32),
            "fingerprints": batches.to_binary_array(
                hashes[order].view(_HASH_PARTS_DTYPE)["fingerprint"], lengths
            ),
            "holders": batches.to_binary_array(posting_list_ids[order], lengths),
            "counts": batches.to_binary_array(counts[order], lengths),
            "roster": [None] * len(starts)
            + [batches.serialize_batch(pa.record_batch(block_metadata))],
        }
    )


def _decode_binary_column(
    table: pa.Table, column: str, dtype: np.dtype | type
) -> np.ndarray:
    return batches.concat_bytes(table[column].combine_chunks()).view(dtype)


def _process_shard_requests(questions: pa.Table) -> pa.Table:
    """Assign IDs to one shard's recurring shingles and return them per block with their posting list IDs."""
    posting_list_ids = _decode_binary_column(questions, "holders", np.int32)
    counts = _decode_binary_column(questions, "counts", np.int32)
    hashes = np.zeros(len(posting_list_ids), np.uint64)
    hashes.view(_HASH_PARTS_DTYPE)["fingerprint"] = _decode_binary_column(
        questions, "fingerprints", _HASH_PARTS_DTYPE["fingerprint"]
    )
    order = hashes.argsort()
    starts, lengths = batches.runs(hashes[order])
    doc_frequencies = np.add.reduceat(counts[order], starts, dtype=np.int64)
    is_recurring = doc_frequencies > 1

    frequency_levels = (
        _LEVELS_PER_DOUBLING * np.log2(doc_frequencies[is_recurring])
    ).astype(np.int64)
    recurring_ids = (
        frequency_levels << _SHARD_BITS | questions["shard"][0].as_py()
    ) << _PLACE_BITS | np.arange(len(frequency_levels))
    shingle_ids = np.zeros(len(hashes), np.int64)
    shingle_ids[order[np.repeat(is_recurring, lengths)]] = np.repeat(
        recurring_ids, lengths[is_recurring]
    )
    recurring_indices = np.flatnonzero(shingle_ids)
    request_lengths = (
        batches.byte_lengths(questions["holders"]) // posting_list_ids.itemsize
    )
    lengths = np.diff(
        recurring_indices.searchsorted(batches.lengths_to_offsets(request_lengths))
    )
    responses = {
        "block": questions["block"],
        "shingles": batches.to_binary_array(shingle_ids[recurring_indices], lengths),
        "holders": batches.to_binary_array(
            posting_list_ids[recurring_indices], lengths
        ),
        "roster": questions["roster"],
    }
    return pa.table(responses).filter(
        pc.or_(pa.array(lengths > 0), questions["roster"].is_valid())
    )


def _assign_shingles_to_documents(responses: pa.Table, threshold_pct: int) -> pa.Table:
    """Return one block's documents with their recurring shingle IDs."""
    block_metadata = batches.decompressed(responses["roster"].drop_null()[0])
    docs = pa.RecordBatch.from_struct_array(block_metadata["docs"].flatten())
    posting_lists = (
        block_metadata["holders"]
        .flatten()
        .take(_decode_binary_column(responses, "holders", np.int32))
    )
    doc_indices = posting_lists.flatten().to_numpy()
    shingle_ids = np.repeat(
        _decode_binary_column(responses, "shingles", np.int64),
        posting_lists.value_lengths(),
    )

    n_recurring = np.bincount(doc_indices, minlength=len(docs))
    sizes = docs["size"].to_numpy()
    is_candidate = (sizes > 0) & (100 * n_recurring >= threshold_pct * sizes)
    is_representative = is_candidate & (
        pc.index_in(docs["digest"], docs["digest"]).to_numpy() == np.arange(len(docs))
    )
    doc_indices, shingle_ids = (
        doc_indices[is_representative[doc_indices]],
        shingle_ids[is_representative[doc_indices]],
    )
    return pa.table(
        {
            "row": responses["block"][0].as_py() + np.arange(len(docs)),
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "size": sizes,
            "digest": pc.if_else(is_candidate, docs["digest"], None),
            "recurring": batches.to_list_array(
                shingle_ids[np.lexsort((shingle_ids, doc_indices))],
                n_recurring * is_representative,
            ),
        }
    )


def find_recurring_shingles(
    docs_df: DataFrame, width: int, threshold_pct: int, task_shingles: int = 1_200_000
) -> DataFrame:
    """Materialize one row per document with a unique `row` ID, `doc_id`, `text_hash` and its shingle set `size`.

    A document can reach a similarity of `threshold_pct` only if that percentage of its shingles occurs elsewhere.
    These candidates get a `digest` of their set, and at least one per digest lists its `recurring` shingle IDs in
    ascending order, which puts rare shingles first. Non-candidates have a null digest and an empty list.
    """
    n_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs_df.sparkSession),
        n_bytes // (_BYTES_PER_SHINGLE * task_shingles),
    )
    n_shards = min(n_shards, 1 << _SHARD_BITS)

    def generate_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashed_batches = (
            _hash_shingle_sets(batch, width)
            for batch in batches.slice_batches(record_batches)
        )
        n_rows = 0
        for block_batches in batches.bundles(
            hashed_batches, lambda batch: batch.nbytes // 8, task_shingles
        ):
            block = pa.concat_batches(block_batches)
            yield _build_shard_requests(
                batches.to_stage_unique_id(n_rows), block, n_shards
            )
            n_rows += len(block)

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts_df = select_texts(
        docs_df, F.xxhash64("text").alias("text_hash")
    ).sortWithinPartitions("text_hash", "doc_id")
    requests_df = texts_df.mapInArrow(generate_requests, _REQUESTS_SCHEMA)
    responses_df = (
        requests_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_process_shard_requests, _RESPONSES_SCHEMA)
    )
    return staged(
        responses_df.groupBy("block").applyInArrow(
            lambda responses: _assign_shingles_to_documents(responses, threshold_pct),
            _DOCUMENTS_SCHEMA,
        )
    )

"""Exact deduplication using a merge tree over sorted runs of digests.

Texts are read once and never shuffled. Each task sorts the digests of its partition into runs, which are then
shuffled in rounds, as in a binomial tree with `fan_in` children per node. Each node merges its children's runs
and emits one entry per distinct text, with the id to keep and the number of copies. This avoids skew: even a text
that makes up a third of the corpus takes only one entry in any run.

A single tree would collect all digests at its root. To avoid this, each round also splits the digest range into as
many subranges as the runs it merges. Each range thus has its own tree and root, and run size is stable across levels.

Runs are sorted by the first eight bytes of the SHA-256. Two entries are merged only if they match on the full
SHA-256, the text length and a second, independent hash of the text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import BROADCAST_ROWS, keep_first_per_group, select_texts
from pregame.operators.skew import salted_lookup_join
from pregame.session import get_shuffle_partitions
from pregame.storage import staged

_SHA_BYTES = 32
_DIGEST_DTYPE = np.dtype(f"V{_SHA_BYTES + 16}")
# Among rows with the same digest, the one with the smallest (no_id, rank, row) is kept.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", _DIGEST_DTYPE),
        ("no_id", "?"),
        ("rank", "<i8"),
        ("row", "<i8"),
        ("copies", "<i8"),
    ]
)

_DIGESTS_SCHEMA = "doc_id bigint, text_hash bigint, digest binary, row bigint"
_RUNS_SCHEMA = "node int, run binary"
_GROUPS_SCHEMA = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"


def _compute_digest(text: bytes) -> bytes:
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8)
        + xxhash.xxh3_64_digest(text)
    )


def _sort_keys(entries: np.ndarray) -> np.ndarray:
    return entries.getfield(">u8").astype(np.uint64)


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs of `ENTRY_DTYPE` into a single sorted run with one entry per distinct text."""
    # NumPy's stable sort detects and merges presorted runs, so this is effectively a k-way merge.
    entries = entries[_sort_keys(entries).argsort(kind="stable")]
    starts, lengths = batches.runs(entries["digest"])
    if len(starts) > len(batches.runs(_sort_keys(entries))[0]):
        # Sort key collision: entries for different texts may be interleaved, so sort by the full digest.
        entries = entries[entries["digest"].argsort(kind="stable")]
        starts, lengths = batches.runs(entries["digest"])
    merged, has_dupes = entries[starts], lengths > 1
    dupes = entries[np.repeat(has_dupes, lengths)]
    group_starts = batches.lengths_to_offsets(lengths[has_dupes])[:-1]
    order = np.lexsort(
        (
            dupes["row"],
            dupes["rank"],
            dupes["no_id"],
            batches.lengths_to_parent_indices(lengths[has_dupes]),
        )
    )
    merged[has_dupes] = dupes[order[group_starts]]
    merged["copies"] = np.add.reduceat(entries["copies"], starts)
    return merged


@dataclass(frozen=True)
class MergeLevel:
    """One level of the merge tree, which outputs `runs` runs for each of `ranges` digest ranges."""

    runs: int
    ranges: int

    def send(self, run: np.ndarray, run_index: int) -> pa.RecordBatch:
        """Range-partition a run across this level's nodes. `run_index` is the run's index within its digest range."""
        range_ids = (_sort_keys(run) >> 32) * self.ranges >> 32
        starts, lengths = batches.runs(range_ids)
        node_ids = range_ids[starts] * self.runs + run_index % self.runs
        return pa.record_batch(
            {
                "node": node_ids.astype(np.int32),
                "run": batches.to_binary_array(run, lengths),
            }
        )


def plan_merge_levels(n_runs: int, fan_in: int) -> list[MergeLevel]:
    """Plan the merge levels that reduce `n_runs` runs to one run per digest range."""
    levels, n_ranges = [], 1
    while n_runs > 1 or not levels:
        n_output_runs = math.ceil(n_runs / fan_in)
        n_runs, n_ranges = n_output_runs, n_ranges * math.ceil(n_runs / n_output_runs)
        levels.append(MergeLevel(n_runs, n_ranges))
    return levels


def _materialize_digests(docs: DataFrame, ignore_case: bool) -> DataFrame:
    """Materialize `doc_id`, `text_hash`, the `digest` of the normalized text and a unique `row` id."""

    def hash_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        for batch in batches.slice_batches(record_batches):
            texts = (
                pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]
            ).cast(pa.binary())
            digests = pa.array(
                map(_compute_digest, texts.to_numpy(zero_copy_only=False)), pa.binary()
            )
            row_ids = batches.to_stage_unique_id(n_rows + np.arange(len(batch)))
            yield batch.drop_columns("text").append_column(
                "digest", digests
            ).append_column("row", row_ids)
            n_rows += len(batch)

    return staged(
        select_texts(docs, F.xxhash64("text").alias("text_hash")).mapInArrow(
            hash_partition, _DIGESTS_SCHEMA
        )
    )


def _run_merge_level(
    runs: DataFrame, level: MergeLevel, next_level: MergeLevel | None, rank_mask: int
) -> DataFrame:
    """Merge `runs` at each node of `level` and partition them for `next_level`. Root nodes emit duplicate groups."""

    def merge_node(node_runs: pa.Table) -> pa.Table:
        run = merge_runs(
            batches.concat_bytes(node_runs["run"].combine_chunks()).view(ENTRY_DTYPE)
        )
        if next_level:
            return pa.table(
                next_level.send(run, node_runs["node"][0].as_py() % level.runs)
            )
        run = run[run["copies"] > 1]
        return pa.table(
            {
                "digest": batches.to_binary_array(
                    run["digest"], np.ones(len(run), np.int64)
                ),
                "keep_id": pa.array(run["rank"] ^ rank_mask, mask=run["no_id"]),
                "keep_row": run["row"].copy(),
                "group_size": run["copies"].copy(),
            }
        )

    runs_by_node = runs.repartitionById(level.runs * level.ranges, "node").groupBy(
        "node"
    )
    return runs_by_node.applyInArrow(
        merge_node, _RUNS_SCHEMA if next_level else _GROUPS_SCHEMA
    )


def _find_duplicate_digests(
    digests: DataFrame, keep_largest: bool, fan_in: int, run_rows: int
) -> DataFrame:
    """Return one row per `digest` that occurs more than once, with `keep_id`, `keep_row` and `group_size`."""
    n_rows = digests.count()
    n_tasks = max(digests.rdd.getNumPartitions(), 1)
    runs_per_task = math.ceil(
        max(n_rows / run_rows, get_shuffle_partitions(digests.sparkSession)) / n_tasks
    )
    run_rows, levels = n_rows // (n_tasks * runs_per_task) + 1, plan_merge_levels(
        n_tasks * runs_per_task, fan_in
    )
    # XOR with -1 flips all bits, which reverses the order of the ids without risk of overflow.
    rank_mask = -1 if keep_largest else 0

    def to_entries(batch: pa.RecordBatch) -> np.ndarray:
        entries = np.ones(len(batch), ENTRY_DTYPE)
        entries["digest"], entries["row"] = (
            batches.concat_bytes(batch["digest"]).view(_DIGEST_DTYPE),
            batch["row"],
        )
        entries["no_id"], entries["rank"] = (
            batch["doc_id"].is_null(),
            batch["doc_id"].fill_null(0).to_numpy() ^ rank_mask,
        )
        return entries

    def build_sorted_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            to_entries(batch.slice(start, run_rows))
            for batch in record_batches
            for start in range(0, len(batch), run_rows)
        )
        first_run_index = TaskContext.get().partitionId() * runs_per_task
        for run_index, chunk in enumerate(
            batches.bundles(slices, len, run_rows), first_run_index
        ):
            yield levels[0].send(merge_runs(np.concatenate(chunk)), run_index)

    runs = digests.select("doc_id", "digest", "row").mapInArrow(
        build_sorted_runs, _RUNS_SCHEMA
    )
    for level, next_level in zip(levels, [*levels[1:], None]):
        runs = _run_merge_level(runs, level, next_level, rank_mask)
    return runs


def find_exact_duplicate_groups(
    docs: DataFrame,
    ignore_case: bool = True,
    keep_largest: bool = False,
    fan_in: int = 8,
    run_rows: int = 400_000,
) -> DataFrame:
    """Group documents with identical text, lowercasing ASCII letters first if `ignore_case` is set.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id, or its largest with `keep_largest`),
    `group_size`, `kept`, `text_sha256` of the normalized UTF-8 text, and `text_hash`, which `drop_exact_duplicates`
    uses to match the row.

    Null text is treated as empty, and long texts are hashed in full. Duplicate rows are counted separately, and exactly
    one row per group is `kept`, even if its id is not unique. A null id is kept only if the group has no non-null id.
    Other columns are ignored, and empty input gives empty output. Neither `fan_in` (2 for a plain binomial tree) nor
    `run_rows` (which bounds memory per task) affects the result.
    """
    if fan_in < 2 or run_rows < 1:
        raise ValueError("A node must merge at least two runs of at least one row.")
    digests = _materialize_digests(docs, ignore_case)
    groups = staged(_find_duplicate_digests(digests, keep_largest, fan_in, run_rows))
    return salted_lookup_join(digests, groups, ["digest"], by="row").selectExpr(
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(row = keep_row, true) AS kept",
        f"lower(hex(substring(digest, 1, {_SHA_BYTES}))) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, groups: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate `docs` using the `groups` from `find_exact_duplicate_groups`, preserving all columns.

    Null and empty texts form one group, which keeps one row. Texts are not shuffled as long as at most
    `broadcast_rows` rows are dropped.
    """
    return keep_first_per_group(
        docs, groups.withColumnRenamed("kept", "is_first"), broadcast_rows
    )

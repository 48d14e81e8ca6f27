"""Near-duplicate document grouping with an exact size-aware Jaccard join (based on Deng, Tao and Li, 2018).

Two similar sets must share some of their rarest shingles (prefix filtering). Small sets use the two-element
subsets of that prefix as signatures, which rarely match by chance. Large sets would produce too many subsets,
so they scan the inverted lists of single shingles. The size boundary between the two is chosen by estimated cost.

Candidate pairs are never shuffled. Each inverted list of sets with a common signature is assigned a pivot, and
lists with the same pivot form a neighbourhood. Neighbourhoods are partitioned into tiles of bounded size, and a
tile emits only the edges that merge components. A neighbourhood too large for a tile is split into overlapping
parts, which connects a group of near-duplicates in linear time. Sets left outside its main component are then
compared with all its other sets, so no edge that could change a group is missed. That comparison uses bitmaps,
in tiles of thousands, and only the few sets that pass the bitmap filter are shuffled again with their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import BROADCAST_ROWS, group_round_robin, keep_first_per_group
from pregame.llm.shingles import (
    combine_hashes,
    approx_document_frequency,
    find_recurring_shingles,
)
from pregame.llm.sketches import SHINGLES_PER_WORD, Sketches, build_bitmaps
from pregame.operators.components import connected_components, with_component
from pregame.operators.skew import first_per_key, lookup_join, salted_lookup_join
from pregame.session import get_shuffle_partitions
from pregame.storage import staged

# Approximate cost of scanning an inverted list entry within a task, relative to shuffling a signature.
_SCAN_COST = 0.02
# Fixed overhead of each set in a tile, measured in shingles.
_SET_WEIGHT = 200
# Tiles shrink so that every task has one, but not below this many shingles.
_MIN_TILE_SIZE = 10_000
# Capacity of a bitmap tile, as a multiple of the number of sets in a shingle tile.
_SCREEN_FACTOR = 6


def _iter_sets(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, int]]:
    return zip(
        batch["recurring"].to_numpy(zero_copy_only=False), batch["size"].to_pylist()
    )


def _max_missing_shingles(recurring: np.ndarray, size: int, percent: int) -> int:
    """Return the maximum number of a set's recurring shingles that a similar set may lack."""
    return (100 * len(recurring) - percent * size) // 100


@dataclass(frozen=True)
class _SimilarityJoin:
    """Task-local logic for a Jaccard join with threshold `percent`. Sets of up to `boundary` shingles are small."""

    percent: int
    boundary: int

    def signatures(
        self, sets: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, key and reach of each signature of `sets`.

        The reach is the maximum size of a similar set, given that this signature is the first one to match.
        """
        keys = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        rows = [0]
        for row, (recurring, size) in enumerate(_iter_sets(sets)):
            max_missing = _max_missing_shingles(recurring, size, self.percent)
            if size <= self.boundary:
                prefix = recurring[: max_missing + 2].view(np.uint64)
                first, second = np.triu_indices(len(prefix), 1)
                keys.append(
                    combine_hashes(prefix[first], prefix[second]).view(np.int64)
                )
                overlaps.append(len(recurring) - second + 1)
                rows.append(row)
            # A small set also gets single-shingle signatures if it could be similar to a large one.
            if 100 * size >= self.percent * (self.boundary + 1):
                keys.append(recurring[: max_missing + 1])
                overlaps.append(len(recurring) - np.arange(max_missing + 1))
                rows.append(row)
        rows = np.repeat(rows, [len(chunk) for chunk in keys])
        max_match_sizes = (100 + self.percent) * np.concatenate(
            overlaps
        ) // self.percent - sets["size"].to_numpy()[rows]
        return rows, np.concatenate(keys), max_match_sizes

    def _candidates(self, sets: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with the earlier rows that share a signature and pass the size filter.

        `sets` must be sorted by size.
        """
        sizes, (rows, keys, max_match_sizes) = sets["size"].to_numpy(), self.signatures(
            sets
        )
        order = keys.argsort(kind="stable")
        is_indexed = (max_match_sizes >= sizes[rows])[order]
        postings = order[is_indexed]
        posting_offsets = batches.lengths_to_offsets(is_indexed)[:-1]
        starts = np.empty_like(order)
        lengths = np.empty_like(order)
        starts[order] = posting_offsets[np.repeat(*batches.runs(keys[order]))]
        lengths[order] = posting_offsets - starts[order]
        probes = np.flatnonzero(lengths)
        for first, count in zip(*batches.runs(rows[probes])):
            row_probes = probes[first : first + count]
            row = rows[row_probes[0]]
            entries = postings[batches.ranges(starts[row_probes], lengths[row_probes])]
            candidates = rows[entries]
            passes_size_filter = (max_match_sizes[entries] >= sizes[row]) & (
                np.repeat(max_match_sizes[row_probes], lengths[row_probes])
                >= sizes[candidates]
            )
            yield row, np.flatnonzero(np.bincount(candidates[passes_size_filter]))

    def _verifier(self, sets: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a function that filters candidate rows of `sets` to those similar to a given row."""
        sizes = sets["size"].to_numpy()
        recurring = sets["recurring"].combine_chunks()
        shingles = recurring.flatten().dictionary_encode()
        lengths = recurring.value_lengths().to_numpy()
        codes = shingles.indices.to_numpy()
        starts = batches.lengths_to_offsets(lengths)
        last_row_by_shingle = np.full(len(shingles.dictionary), -1, np.int32)
        bitmaps = build_bitmaps(
            recurring, np.full(len(sets), int(sizes.mean()) // SHINGLES_PER_WORD + 1)
        )
        sketches = Sketches(bitmaps.reshape(len(sets), -1), sizes, sizes - lengths)

        def verify(row: int, candidates: np.ndarray) -> np.ndarray:
            if not len(
                candidates := candidates[
                    sketches.may_link(row, candidates, self.percent)
                ]
            ):
                return candidates
            last_row_by_shingle[codes[starts[row] : starts[row + 1]]] = row
            is_shared = (
                last_row_by_shingle[
                    codes[batches.ranges(starts[candidates], lengths[candidates])]
                ]
                == row
            )
            overlaps = np.add.reduceat(
                is_shared,
                batches.lengths_to_offsets(lengths[candidates])[:-1],
                dtype=np.int64,
            )
            return candidates[
                100 * overlaps
                >= self.percent * (sizes[row] + sizes[candidates] - overlaps)
            ]

        return verify

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges `(a, b)` between the components connected by similar sets in one tile."""
        sets = _distinct_sets_by_size(tile)
        initial_labels = sets["component"].to_numpy()
        verify = self._verifier(sets)
        labels = initial_labels.copy()
        for row, pending in self._candidates(sets):
            # One match in a component lets us skip the rest of it, so verify candidates in growing batches.
            batch_size = 4
            while len(pending := pending[labels[pending] != labels[row]]):
                candidates = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
                matched_labels = {labels[row], *labels[verify(row, candidates)]}
                for label in matched_labels - {min_label := min(matched_labels)}:
                    labels[labels == label] = min_label
        return pa.table({"a": initial_labels, "b": labels}).filter(
            initial_labels != labels
        )

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's `is_stray` and `in_part` bitmaps and group possible matches into smaller neighbourhoods."""
        tile = tile.sort_by([("in_part", "descending"), ("set_id", "ascending")])
        bitmaps = (
            batches.concat_bytes(tile["bitmap"].combine_chunks())
            .view(np.uint64)
            .reshape(len(tile), -1)
        )
        sketches = Sketches(
            np.asfortranarray(bitmaps),
            tile["size"].to_numpy(),
            tile["n_lone"].to_numpy(),
        )
        labels = tile["component"].to_numpy()
        part_rows = slice(0, np.count_nonzero(tile["in_part"]))
        pivots = np.arange(len(tile))
        for row in np.flatnonzero(tile["is_stray"]):
            is_candidate = sketches.may_link(row, part_rows, self.percent) & (
                labels[part_rows] != labels[row]
            )
            if is_candidate.any():
                pivots[np.isin(pivots, pivots[part_rows][is_candidate])] = pivots[row]
        neighbourhoods = tile.select(
            ["tile", "set_id", "component", "size"]
        ).append_column("pivot", [pivots])
        return neighbourhoods.filter(np.bincount(pivots)[pivots] > 1)

    def pair_tile(self, tile: pa.Table) -> pa.Table:
        """Return the ids `(a, b)` of every pair of similar sets in one tile."""
        sets = _distinct_sets_by_size(tile)
        ids = sets["set_id"].to_numpy()
        verify = self._verifier(sets)
        matches_by_row = {
            row: verify(row, candidates) for row, candidates in self._candidates(sets)
        }
        larger_set_ids = np.repeat(
            ids[list(matches_by_row)],
            [len(matches) for matches in matches_by_row.values()],
        )
        return pa.table(
            {
                "a": np.concatenate(
                    [ids[:0], *(ids[matches] for matches in matches_by_row.values())]
                ),
                "b": larger_set_ids,
            }
        )


def _distinct_sets_by_size(tile: pa.Table) -> pa.Table:
    return tile.take(
        np.unique(tile["set_id"].to_numpy(), return_index=True)[1]
    ).sort_by("size")


def _joined_in_tiles(
    placed: DataFrame, sets: DataFrame, join: _SimilarityJoin, tasks: int
) -> DataFrame:
    """Run the join within each tile of `placed` rows `(tile, set_id, component)` and return component labels."""
    tiles = group_round_robin(
        lookup_join(placed, sets, ["set_id"], "inner"), "tile", tasks
    )
    return connected_components(
        tiles.applyInArrow(lambda tile: join.link_tile(tile), "a bigint, b bigint")
    )


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the small-set size limit (a power of two, or 0) with the lowest estimated cost for `(size, recurring)`."""

    def estimate_savings(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            prefixes = [
                recurring[: _max_missing_shingles(recurring, size, percent) + 1]
                for recurring, size in _iter_sets(batch)
            ]
            cost_as_small = np.array(
                [len(prefix) * (len(prefix) + 1) / 2 for prefix in prefixes]
            )
            cost_as_large = np.array(
                [
                    len(prefix) + _SCAN_COST * approx_document_frequency(prefix).sum()
                    for prefix in prefixes
                ]
            )
            yield pa.record_batch(
                {"size": batch["size"], "saving": cost_as_large - cost_as_small}
            )

    estimates = sets.select("size", "recurring").mapInArrow(
        estimate_savings, "size bigint, saving double"
    )
    savings = dict(estimates.groupBy(F.ceil(F.log2("size"))).sum("saving").collect())
    savings_by_boundary = {
        2
        ** max_power: sum(
            saving for power, saving in savings.items() if power <= max_power
        )
        for max_power in sorted(savings)
    }
    return max(
        [0, *savings_by_boundary],
        key=lambda boundary: savings_by_boundary.get(boundary, 0),
    )


def _build_neighbourhoods(sets: DataFrame, join: _SimilarityJoin) -> DataFrame:
    """Return rows `(pivot, set_id, weight)` such that any two similar sets share a pivot."""

    def generate_signatures(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                row_indices, keys, max_match_sizes = join.signatures(chunk)
                signature_rows = chunk.drop_columns("recurring").take(row_indices)
                yield signature_rows.append_column("key", keys).append_column(
                    "reach", max_match_sizes
                )

    signatures = staged(
        sets.mapInArrow(
            generate_signatures, "set_id bigint, size bigint, key bigint, reach bigint"
        )
    )
    # In a similar pair, both sets have a `reach` of at least the smaller set's size.
    pivots = signatures.groupBy("key").agg(
        F.expr("min(set_id) FILTER (WHERE reach >= size) AS pivot"),
        F.expr("min(size) FILTER (WHERE reach >= size) AS least_size"),
        F.count("*").alias("length"),
    )
    pivots = pivots.filter("length > 1 AND pivot IS NOT NULL").drop("length")
    members = salted_lookup_join(
        signatures, pivots, ["key"], "inner", by="set_id"
    ).filter("reach >= least_size")
    return staged(
        members.select(
            "pivot", "set_id", (F.col("size") + _SET_WEIGHT).alias("weight")
        ).distinct()
    )


def _part(n_parts_col: str, salt: Column | int = 0) -> Column:
    return F.pmod(F.xxhash64("set_id", F.lit(salt)), F.col(n_parts_col))


def _with_parts(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Keep neighbourhoods with multiple components and add their part count `parts` and bitmap width `n_words`."""
    stats = members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / tile_shingles).alias("parts"),
        F.ceil((F.avg("weight") - _SET_WEIGHT) / SHINGLES_PER_WORD).alias("n_words"),
        F.expr("min(component) < max(component) AS is_open"),
    )
    stats = stats.filter("is_open").drop("is_open")
    return salted_lookup_join(
        members.drop("parts", "n_words"), stats, ["pivot"], "inner", by="set_id"
    )


def _build_initial_tiles(members: DataFrame, n_tiles: int) -> DataFrame:
    """Assign each small neighbourhood to one tile, and hash-partition each large one twice with different salts."""
    offsets = _part("parts"), F.when(
        F.col("parts") > 1, F.col("parts") + _part("parts", 1)
    ).otherwise(0)
    tile_ids = (F.pmod(F.hash("pivot") + offset, F.lit(n_tiles)) for offset in offsets)
    return members.select(
        F.explode(F.array_distinct(F.array(*tile_ids))).alias("tile"),
        "set_id",
        "component",
    )


def _build_cross_component_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that co-locate each set outside its neighbourhood's main component with every other member.

    In each tile, `is_stray` marks those outside sets and `in_part` marks the part of the neighbourhood they are
    compared with. A row can have both flags.
    """
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    main_components = component_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias(
            "stray_parts"
        ),
    )
    members = salted_lookup_join(
        members,
        main_components.filter("stray_parts > 0"),
        ["pivot"],
        "inner",
        by="set_id",
    )

    def list_part_ids(n_parts_col: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(n_parts_col) - 1)

    def build_tile_struct(probe_part: Column, member_part: Column) -> Column:
        is_probe = (
            (F.col("component") != F.col("main")) & (probe_part == _part("stray_parts"))
        ).alias("is_stray")
        in_part = (member_part == _part("parts")).alias("in_part")
        return F.struct(
            F.xxhash64("pivot", probe_part, member_part).alias("tile"),
            is_probe,
            in_part,
        )

    member_tiles = F.transform(
        list_part_ids("stray_parts"),
        lambda probe_part: build_tile_struct(probe_part, _part("parts")),
    )
    probe_tiles = F.transform(
        list_part_ids("parts"),
        lambda member_part: build_tile_struct(_part("stray_parts"), member_part),
    )
    tiles = F.when(F.col("component") == F.col("main"), member_tiles).otherwise(
        F.array_union(member_tiles, probe_tiles)
    )
    return members.select("*", F.inline(tiles))


def _prune_candidates(
    members: DataFrame, sets: DataFrame, join: _SimilarityJoin, tile_shingles: int
) -> DataFrame:
    """Prune `members` with a bitmap filter, returning neighbourhoods that preserve every cross-component edge."""

    def add_bitmaps(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            n_words = batch["n_words"].to_numpy()
            metadata = batch.drop_columns("recurring")
            yield metadata.append_column(
                "bitmap",
                batches.to_binary_array(
                    build_bitmaps(batch["recurring"], n_words), n_words
                ),
            )

    members = lookup_join(
        _with_parts(members, tile_shingles), sets, ["set_id"], "inner"
    )
    members = members.withColumn("n_lone", F.col("size") - F.size("recurring"))
    with_bitmaps = staged(
        members.mapInArrow(
            add_bitmaps, members.drop("recurring").schema.add("bitmap", "binary")
        )
    )
    columns = "tile", "set_id", "component", "size"
    tiles = _build_cross_component_tiles(with_bitmaps, tile_shingles).select(
        *columns, "n_lone", "bitmap", "is_stray", "in_part"
    )
    candidates = group_round_robin(
        tiles, "tile", get_shuffle_partitions(sets.sparkSession)
    ).applyInArrow(
        lambda tile: join.screen_tile(tile),
        ", ".join(f"{name} bigint" for name in (*columns, "pivot")),
    )
    return staged(
        candidates.selectExpr(
            "xxhash64(tile, pivot) AS pivot",
            *columns[1:3],
            f"size + {_SET_WEIGHT} AS weight",
        )
    )


def _iter_component_labels(
    sets: DataFrame, join: _SimilarityJoin, tile_shingles: int
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, map the ids of connected sets to the same component."""
    members = _build_neighbourhoods(sets, join).withColumn("component", F.col("set_id"))
    weights = members.groupBy("pivot").agg(F.sum("weight").alias("total"))
    total_weight, max_weight = weights.agg(F.sum("total"), F.max("total")).first()
    if total_weight is None:
        return
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    tile_shingles = min(
        tile_shingles, max(total_weight // n_partitions, _MIN_TILE_SIZE)
    )
    members = _with_parts(members, tile_shingles)
    n_tiles = max(total_weight // tile_shingles, n_partitions)
    labels = _joined_in_tiles(
        _build_initial_tiles(members, n_tiles).distinct(), sets, join, n_partitions
    )
    yield labels
    if max_weight <= tile_shingles:
        return
    split_members = staged(
        with_component(members.filter("parts > 1"), "component", labels)
    )
    candidates = _prune_candidates(
        split_members, sets, join, _SCREEN_FACTOR * tile_shingles
    )
    if total_weight := candidates.agg(F.sum("weight")).first()[0]:
        candidates = staged(_with_parts(candidates, tile_shingles))
        n_tiles = total_weight // tile_shingles + 1
        single_part_tiles = _build_initial_tiles(
            candidates.filter("parts = 1"), n_tiles
        )
        multi_part_tiles = _build_cross_component_tiles(
            candidates.filter("parts > 1"), tile_shingles
        ).select(*single_part_tiles.columns)
        yield _joined_in_tiles(
            single_part_tiles.union(multi_part_tiles),
            sets,
            join,
            min(n_partitions, n_tiles**2),
        )


def _prepare_join(
    docs: DataFrame, width: int, percent: int, boundary: int | None
) -> tuple[DataFrame, DataFrame, _SimilarityJoin]:
    """Return the output of `find_recurring_shingles`, the deduplicated candidate sets and the configured join.

    Each distinct set uses its lowest row id as its `set_id`.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "The width must be at least 1, and the similarity above 50 and at most 100 percent."
        )
    doc_shingles = find_recurring_shingles(docs, width, percent)
    candidates = doc_shingles.filter(F.size("recurring") > 0).selectExpr(
        "digest", "row AS set_id", "size", "recurring"
    )
    sets = staged(first_per_key(candidates, ["digest"], ["set_id"]).drop("digest"))
    return (
        doc_shingles,
        sets,
        _SimilarityJoin(
            percent,
            choose_size_boundary(sets, percent) if boundary is None else boundary,
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `percent`.

    Each document is represented by its distinct `width`-word shingles, after ASCII lowercasing. A shorter text is
    a single shingle. A null or blank text has no shingles and never matches, even with an identical text.

    Returns one row per input row: `doc_id`, `text_hash`, `n_shingles`, `component_id` (the group's minimum id)
    and `is_first` (whether the row has the group's minimum id and, for that id, minimum text hash). Matching uses
    only the text, even if ids are duplicated or null; a group with only null ids has a null `component_id`.
    Long texts are not truncated. Other columns are ignored, and empty input gives empty output. `boundary`
    (chosen by estimated cost by default) and `tile_shingles` do not affect the result.
    """
    doc_shingles, sets, join = _prepare_join(docs, width, percent, boundary)
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    candidates = doc_shingles.filter("digest IS NOT NULL").drop("recurring")
    digest_groups = staged(
        candidates.groupBy("digest").agg(
            F.min("row").alias("component"), F.min(sort_key).alias("name")
        )
    )
    for labels in _iter_component_labels(sets, join, tile_shingles):
        digest_groups = staged(with_component(digest_groups, "component", labels))
    representatives = digest_groups.groupBy("component").agg(
        F.min("name").alias("first")
    )
    representatives = salted_lookup_join(
        digest_groups.drop("name"), representatives, ["component"], "inner"
    ).drop("component")

    singletons = (
        doc_shingles.filter("digest IS NULL")
        .drop("recurring")
        .withColumn("first", sort_key)
    )
    grouped = salted_lookup_join(
        candidates, representatives, ["digest"], "inner", by="row"
    ).unionByName(singletons)
    return grouped.select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def find_near_duplicate_links(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    tile_shingles: int = 250_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all near-duplicate links as `(members, pairs)`, using the same rules as `find_near_duplicate_groups`.

    Documents with identical shingle sets form a class. `members` has each input row's `doc_id`, `class_id` and
    `n_links`, the number of other rows it matches. `pairs` lists each pair `(a, b)` of linked classes once. Its size
    is quadratic in the size of a near-duplicate group, so prefer `find_near_duplicate_groups` if groups are enough.
    """
    doc_shingles, sets, join = _prepare_join(docs, width, percent, boundary)
    neighbourhoods = _build_neighbourhoods(sets, join).withColumn(
        "component", F.col("set_id")
    )
    tile_assignments = _build_cross_component_tiles(
        staged(_with_parts(neighbourhoods, tile_shingles)), tile_shingles
    ).select("tile", "set_id")
    tiles = lookup_join(tile_assignments, sets, ["set_id"], "inner").groupBy("tile")
    pairs = staged(
        tiles.applyInArrow(
            lambda tile: join.pair_tile(tile), "a bigint, b bigint"
        ).distinct()
    )

    candidates = doc_shingles.filter("digest IS NOT NULL").select(
        "row", "doc_id", "digest"
    )
    classes = staged(
        candidates.groupBy("digest").agg(
            F.min("row").alias("class_id"), F.count("*").alias("copies")
        )
    )
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) AS (own, class_id)")
    link_counts = (
        salted_lookup_join(directed_edges, classes, ["class_id"])
        .groupBy("own")
        .agg(F.sum("copies").alias("linked"))
    )
    classes = classes.join(
        link_counts.withColumnRenamed("own", "class_id"), "class_id", "left"
    )
    members = salted_lookup_join(candidates, classes, ["digest"], by="row")
    members = members.selectExpr(
        "doc_id", "class_id", "copies - 1 + coalesce(linked, 0) AS n_links"
    )
    return (
        members.union(
            doc_shingles.filter("digest IS NULL").selectExpr("doc_id", "row", "0")
        ),
        pairs,
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate `docs`, keeping only the first row of each group from `find_near_duplicate_groups`.

    All columns are preserved, and rows with no words are always kept. Texts are not shuffled as long as at most
    `broadcast_rows` documents are dropped.
    """
    return keep_first_per_group(docs, groups.filter("n_shingles > 0"), broadcast_rows)

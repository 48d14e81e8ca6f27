"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from pregame.llm import batches, jaccard_join
from pregame.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_links,
)
from pregame.llm.shingles import find_recurring_shingles
from pregame.llm.sketches import Sketches, build_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    lower,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def shingles(text):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_groups(sets):
    group_ids = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and group_ids[i] != group_ids[j] and 100 * len(a & b) >= 80 * len(a | b):
            merged_ids = (group_ids[i], group_ids[j])
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return group_ids


def reference_components(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    group_ids = reference_groups(shingle_sets)
    for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids):
        member_ids = [
            row[0]
            for row, row_group_id in zip(rows, group_ids)
            if row_group_id == group_id and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def families(seed):
    """Generate texts of varying length and successive edits of them, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size, n_variants in [
        (3, 4),
        (9, 12),
        (14, 20),
        (25, 25),
        (36, 25),
        (70, 60),
        (400, 25),
    ]:
        family = [generate_prose(size, size).split()]
        for _ in range(n_variants):
            variant = list(rng.choice(family))
            for _ in range(rng.randint(0, 1 + size // 45)):
                pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                    ["X", "y"], k=rng.randint(0, 2)
                )
            family.append(variant)
        texts += map(" ".join, family)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("boundary", "tile_shingles"),
    [(None, 250_000), (32, 700)],
    ids=["by cost", "tiny tiles"],
)
def test_groups_match_all_pairs_reference(spark, boundary, tile_shingles):
    long_text = generate_prose(7, 50_000)
    rows = [
        *families(tile_shingles),
        *EDGE_CASE_ROWS,
        (800, long_text),
        (801, long_text.upper()[:-20_000]),
        (802, long_text[:-90_000]),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows),
        "size",
        "row",
        "digest",
        "text_hash",
        "component_id",
    )
    groups_df = find_near_duplicate_groups(
        docs, boundary=boundary, tile_shingles=tile_shingles
    )
    assert sort_rows(
        collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id")
    ) == sort_rows(reference_components(rows))


def make_templated_texts(n_texts, n_values):
    """Yield 200-word texts that differ only in 13 evenly spaced slots, so all are similar but few are near duplicates."""
    rng = random.Random(n_texts)
    template = [f"w{pos}" for pos in range(200)]
    for doc_id in range(n_texts):
        template[7::15] = (
            f"slot{slot}-{rng.randrange(n_values)}" for slot in range(13)
        )
        yield doc_id, " ".join(template)


def test_templated_texts_match_reference_with_bounded_replication(spark):
    rows = list(make_templated_texts(700, 5))
    with mock.patch.object(
        jaccard_join, "_joined_in_tiles", wraps=jaccard_join._joined_in_tiles
    ) as join_spy:
        actual = collect_sorted_tuples(
            find_near_duplicate_groups(
                make_documents(spark, rows), tile_shingles=2_000
            ),
            "doc_id",
            "component_id",
        )
    assert actual == [
        (doc_id, component_id) for doc_id, _, component_id in reference_components(rows)
    ]
    assert sum(doc_id != component_id for doc_id, component_id in actual) > 20
    assert join_spy.call_count == 2 and join_spy.call_args.args[0].count() < 2 * len(
        rows
    )


@pytest.mark.parametrize("n_words", [1, 3, 16])
def test_bitmap_filter_has_no_false_negatives(n_words):
    rng = random.Random(n_words)
    sets = [set(rng.sample(range(60), rng.randint(44, 58))) for _ in range(80)]
    n_singletons = np.arange(80) % 3
    bitmaps = build_bitmaps(pa.array(map(list, sets)), np.full(80, n_words)).reshape(
        80, -1
    )
    sketches = Sketches(bitmaps, n_singletons + list(map(len, sets)), n_singletons)
    for i, probe in enumerate(sets):
        union_sizes = (
            n_singletons[i]
            + n_singletons
            + [len(probe | candidate) for candidate in sets]
        )
        assert sketches.may_link(i, slice(None), 80)[
            [100 * len(probe & candidate) for candidate in sets] >= 80 * union_sizes
        ].all()


def test_each_link_is_counted_exactly_once(spark):
    rows = [*families(3), (900, None), (901, "")]
    members_df, pairs_df = find_near_duplicate_links(
        make_documents(spark, rows), boundary=16, tile_shingles=1500
    )
    all_pairs = combinations(((doc_id, shingles(text)) for doc_id, text in rows), 2)
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in all_pairs
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    class_by_doc = dict(collect_sorted_tuples(members_df, "doc_id", "class_id"))
    n_links = Counter(endpoint for link in links for endpoint in link)
    assert collect_sorted_tuples(members_df, "doc_id", "n_links") == [
        (doc_id, n_links[doc_id]) for doc_id, _ in rows
    ]
    cross_class_links = {
        frozenset(map(class_by_doc.get, link))
        for link in links
        if class_by_doc[link[0]] != class_by_doc[link[1]]
    }
    assert Counter(map(frozenset, pairs_df.collect())) == Counter(cross_class_links)


@pytest.mark.parametrize("boundary", [0, 4, 9, 16, 1000])
def test_link_tile_matches_reference_on_both_sides_of_size_boundary(boundary):
    rng = random.Random(boundary)
    for _ in range(60):
        universe = range(1, rng.randint(6, 26))
        sets = list(
            {
                frozenset(item for item in universe if rng.random() < 0.7) | {0}
                for _ in range(14)
            }
        )
        sets = [
            items | {-1 - i} if len(items) > 3 and rng.random() < 0.3 else items
            for i, items in enumerate(sets)
        ]
        set_ids, recurring = np.arange(len(sets)), [
            sorted(item for item in items if item >= 0) for items in sets
        ]
        tile = pa.table(
            {
                "set_id": set_ids,
                "component": set_ids,
                "size": list(map(len, sets)),
                "recurring": recurring,
            }
        )
        links = dict(
            zip(
                *jaccard_join._SimilarityJoin(80, boundary)
                .link_tile(tile)
                .to_pydict()
                .values()
            )
        )
        assert [links.get(set_id, set_id) for set_id in set_ids] == reference_groups(
            sets
        )


def test_recurring_shingles_are_consistent_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    rows = families(1)
    results = (
        find_recurring_shingles(make_documents(spark, rows), 5, 80, task_shingles=500)
        .filter("size(recurring) > 0")
        .collect()
    )
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in rows}
    assert len(results) > 100
    for left, right in combinations(results, 2):
        assert len(set(left.recurring) & set(right.recurring)) == len(
            shingles_by_doc[left.doc_id] & shingles_by_doc[right.doc_id]
        )


def test_size_boundary_increases_with_inverted_list_length(spark):
    def compute_boundary(n_copies):
        docs = make_documents(
            spark,
            enumerate([generate_prose(1, 24), generate_prose(2, 3000)] * n_copies),
        )
        return choose_size_boundary(
            find_recurring_shingles(docs, 5, 80).filter("size(recurring) > 0"), 80
        )

    assert (compute_boundary(2), compute_boundary(300)) == (0, 32)


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_deduplication_keeps_exactly_one_row_per_group(spark, broadcast_rows):
    text = generate_prose(1, 100)
    expected_rows = [
        (2, text + " more"),
        (5, "another text"),
        (None, "alone"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [
        (2, text + " more"),
        (5, text),
        (None, text),
        (None, "alone"),
        (6, "ANOTHER  text"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, duplicate_rows + expected_rows), "name", "is_first", "doc"
    )
    deduplicated_df = drop_near_duplicates(
        docs, find_near_duplicate_groups(docs), broadcast_rows
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    ) == sort_rows(expected_rows)


def test_handles_empty_input_and_blank_documents(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
    groups_df = find_near_duplicate_groups(
        make_documents(spark, [(1, None), (2, None), (3, " ")])
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id") == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
    ]

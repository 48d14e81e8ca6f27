"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pregame.llm import batches
from pregame.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    plan_merge_levels,
    merge_runs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    lower,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def reference_duplicate_groups(rows, normalise, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise(text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), hashlib.sha256(
                text.encode()
            ).hexdigest()


def make_corpus():
    """Build a skewed, mixed-case corpus: a third of the rows share one text, and the rest have a few duplicates at most."""
    rng = random.Random(1)
    long_text = generate_prose(0, 200_000)
    texts = [
        generate_prose(rng.randrange(300), 8) if i % 3 else "the same"
        for i in range(900)
    ]
    rows = [
        (2000 + i, rng.choice([text, text.upper()])) for i, text in enumerate(texts)
    ]
    rows += [
        (1, long_text),
        (2, long_text.upper()),
        (3, long_text + "."),
        (4, "É"),
        (5, "é"),
        (None, "one"),
    ]
    rows += [
        (-(2**63), "ends"),
        (2**63 - 1, "ends"),
        (None, "a row without an id"),
        *EDGE_CASE_ROWS,
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("options", "normalise", "choose"),
    [
        ({}, lower, min),
        ({"keep_largest": True, "fan_in": 2}, lower, max),
        ({"ignore_case": False, "fan_in": 3, "run_rows": 70}, str, min),
    ],
    ids=["defaults", "binomial and largest id", "by case with short runs"],
)
def test_duplicate_groups_match_reference(spark, options, normalise, choose):
    docs = with_conflicting_columns(
        make_documents(spark, make_corpus()),
        "digest",
        "row",
        "kept",
        "keep_id",
        "text_hash",
    ).repartition(5)
    actual = find_exact_duplicate_groups(docs, **options).drop("text_hash").collect()
    assert sort_rows(actual) == sort_rows(
        reference_duplicate_groups(make_corpus(), normalise, choose)
    )


def entries(digests, ranks):
    return np.array(
        [
            (digest.ljust(48, b"\0"), False, rank, 0, 1)
            for digest, rank in zip(digests, ranks)
        ],
        ENTRY_DTYPE,
    )


def test_distinct_digests_with_same_sort_key_are_not_merged():
    digest_a = b"8 bytes!" + bytes(39) + b"a"
    digest_b = b"8 bytes!" + bytes(39) + b"b"
    merged = merge_runs(
        entries(
            [digest_a, digest_b, digest_a, b"\xff", digest_b, digest_a],
            [5, 4, 3, 9, 8, 7],
        )
    )
    assert merged[["rank", "copies"]].tolist() == [(3, 3), (4, 2), (9, 1)]


@pytest.mark.parametrize(
    ("n_runs", "fan_in", "n_rounds"), [(1, 8, 1), (32, 2, 5), (37, 4, 3), (65, 8, 3)]
)
def test_merge_node_input_stays_bounded_with_hot_key(n_runs, fan_in, n_rounds):
    rng = random.Random(n_runs)
    digests = [
        [rng.randbytes(48) if i % 3 else b"hot" for i in range(600)]
        for _ in range(n_runs)
    ]
    runs = [
        (run_id, merge_runs(entries(run_digests, range(600))))
        for run_id, run_digests in enumerate(digests)
    ]
    levels = plan_merge_levels(n_runs, fan_in)
    for level in levels:
        node_inputs = defaultdict(list)
        for batch in (level.send(run, run_id) for run_id, run in runs):
            for i, node in enumerate(batch["node"].to_pylist()):
                node_inputs[node].append(
                    batches.concat_bytes(batch["run"][i : i + 1]).view(ENTRY_DTYPE)
                )
        assert all(
            len(chunks) <= fan_in and sum(map(len, chunks)) < 500
            for chunks in node_inputs.values()
        )
        runs = [
            (node % level.runs, merge_runs(np.concatenate(chunks)))
            for node, chunks in sorted(node_inputs.items())
        ]
    counts = Counter(
        digest.ljust(48, b"\0") for run_digests in digests for digest in run_digests
    )
    assert len(levels) == n_rounds
    assert np.concatenate([run for _, run in runs])[
        ["digest", "copies"]
    ].tolist() == sorted(counts.items())


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_keeps_one_row_per_text_and_preserves_schema(spark, broadcast_rows):
    expected = [(1, "Text"), (3, None), (None, "alone"), (7, "text "), (8, "twice")]
    duplicates = [
        (2, "TEXT"),
        (None, "text"),
        (4, ""),
        (5, None),
        (None, "alone"),
        (8, "twice"),
        (7, "Text"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, duplicates + expected), "name", "is_first", "doc"
    )
    deduplicated = drop_exact_duplicates(
        docs, find_exact_duplicate_groups(docs), broadcast_rows
    )
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(
        collect_sorted_tuples(deduplicated, "doc_id", "text")
    ) == sort_rows(expected)


def test_handles_empty_input_and_rejects_fan_in_below_two(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_exact_duplicate_groups(make_documents(spark, []), fan_in=1)

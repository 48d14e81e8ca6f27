"""Tests that sequence packing preserves every example and respects all sequence limits."""

import time
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pregame.llm import batches, tokenizing
from pregame.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    pack_by_dot_product,
)
from pregame.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    return sequences


def assert_within_limits(pieces, limits):
    for sequence_pieces in group_by_sequence(pieces).values():
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *np.cumsum([piece.length for piece in sequence_pieces])[:-1],
        ]
        assert sum(piece.length for piece in sequence_pieces) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= limits.loss_tokens
        assert len(sequence_pieces) <= limits.segments


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_each_token_is_packed_exactly_once(spark, monkeypatch, name):
    monkeypatch.setattr(batches, "SLICE_BYTES", 900)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 150)
    rows = [
        (seed, generate_prose(seed, 3 * seed)) for seed in range(60)
    ] + EDGE_CASE_ROWS
    rows += [
        (70, generate_prose(70, 30_000)),
        (71, "It's ΟΔΟΣ e ́x <|endoftext|>a 12　b   \x1c c"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "prompt", "ids", "start", "offset"
    )
    limits = SequenceLimits(256, 8, 256)
    pieces = pack_examples(
        docs, resolve_tokenizer_path(name), 1, limits, window_tokens=1500
    ).collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    actual = Counter(
        (p.doc_id, p.doc_tokens, *token)
        for p in pieces
        for token in enumerate(decode_token_ids(p.ids), p.start)
    )
    assert actual == expected
    assert len({piece.example_id for piece in pieces}) == len(rows)
    assert len({(piece.example_id, piece.start) for piece in pieces}) == len(pieces)
    assert all(
        piece.length == piece.doc_tokens
        for piece in pieces
        if piece.doc_tokens <= limits.tokens
    )
    assert_within_limits(pieces, limits)


def test_prompts_are_excluded_from_loss_and_sequences_are_padded(spark):
    rows = [(seed, "answer " * (seed % 23)) for seed in range(80)]
    examples_df = make_documents(spark, rows).withColumn(
        "question", F.expr("nullif(repeat('why ', doc_id % 9), '')")
    )
    limits = SequenceLimits(tokens=32, segments=3, loss_tokens=12)
    packed_df = pack_examples(
        examples_df,
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        limits,
        prompt="question",
    )
    pieces = packed_df.collect()
    assert_within_limits(pieces, limits)
    assert sum(piece.loss_tokens for piece in pieces) == sum(
        seed % 23 + 1 for seed in range(80)
    )
    assert sum(piece.length - piece.loss_tokens for piece in pieces) == sum(
        seed % 9 for seed in range(80)
    )

    sequences = group_by_sequence(pieces)
    for row in assemble_sequences(packed_df, limits, pad_id=7).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        assert (
            decode_token_ids(row.ids)
            == (
                [
                    token
                    for piece in sequence_pieces
                    for token in decode_token_ids(piece.ids)
                ]
                + [7] * 32
            )[:32]
        )
        assert list(map(tuple, row.segments)) == [
            (piece.length, piece.loss_tokens) for piece in sequence_pieces
        ]
    assert not sequences


def test_dot_product_packing_pairs_complementary_demands():
    demands = np.array([[6, 6, 4, 4, 4, 4], [1, 1, 1, 1, 9, 9]])
    bins, offsets = pack_by_dot_product(demands, np.array([10, 10]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 2, 2, 0, 1], [4, 4, 0, 4, 0, 0])


def reference_placement(items, capacity):
    weights = [
        Fraction(sum(demands), len(items) * limit**3)
        for demands, limit in zip(zip(*items), capacity)
    ]
    placements, bin_id, remaining = {}, 0, capacity
    while len(placements) < len(items):
        candidates = [
            i
            for i, item in enumerate(items)
            if i not in placements and all(map(int.__le__, item, remaining))
        ]
        if not candidates:
            bin_id, remaining = bin_id + 1, capacity
            continue
        best = max(
            candidates,
            key=lambda i: sum(
                a * b * c for a, b, c in zip(items[i], remaining, weights)
            ),
        )
        placements[best], remaining = (bin_id, capacity[0] - remaining[0]), [
            available - used for available, used in zip(remaining, items[best])
        ]
    return [placements[i] for i in range(len(items))]


def make_short_examples(n_items):
    rng = np.random.default_rng(n_items)
    lengths = rng.integers(10, 60, n_items)
    return np.array(
        [lengths, np.ones(n_items, int), lengths - rng.choice([0, 4, 9], n_items)]
    )


@pytest.mark.parametrize(
    ("capacity", "binding"),
    [([128, 50, 128], 0), ([512, 4, 512], 1), ([512, 50, 90], 2)],
)
def test_bins_match_reference_for_each_binding_constraint(capacity, binding):
    demands = make_short_examples(240)
    bins, offsets = pack_by_dot_product(demands, np.array(capacity))
    assert list(zip(bins, offsets)) == reference_placement(demands.T.tolist(), capacity)
    assert demands[binding].sum() > 0.9 * capacity[binding] * (bins.max() + 1)


def test_packing_time_scales_linearly():
    def time_packing(n_items):
        start_time = time.thread_time()
        pack_by_dot_product(make_short_examples(n_items), np.array([2048, 128, 2048]))
        return time.thread_time() - start_time

    assert time_packing(48_000) < 2 * 8 * time_packing(6_000)


def test_handles_empty_input_and_rejects_non_positive_limits(spark):
    assert pack_examples(
        make_documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1
    ).isEmpty()
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)

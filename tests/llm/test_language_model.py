"""Tests for PPM and unigram scores against pure-Python trie and word-count references."""

import math
from collections import Counter, defaultdict

import pytest

from pregame.llm import batches, language_model
from pregame.llm.language_model import (
    score_adaptively,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    lower,
    generate_prose,
    with_conflicting_columns,
    words,
)

END_TOKEN = "end of text"


def context_symbol_pairs(text, order):
    symbols = [None] * order + [*" ".join(words(lower(text))).encode(), END_TOKEN]
    return [
        (tuple(symbols[pos - order : pos]), symbols[pos])
        for pos in range(order, len(symbols))
    ]


def reference_trie(texts, order):
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in texts for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    return trie


def reference_probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for counts in filter(
        None, (trie.get(context[start:]) for start in range(len(context) + 1))
    ):
        denominator = sum(
            count for candidate, count in counts.items() if candidate not in excluded
        ) + len(counts)
        if symbol in counts:
            return escape_prob * counts[symbol] / denominator
        escape_prob *= len(counts) / denominator
        excluded |= set(counts)
    return escape_prob / (255 - len(excluded))


def reference_scores(train_texts, rows, order):
    trie = reference_trie(train_texts, order)
    counts = Counter(
        w for text in train_texts for w in [*words(lower(text)), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(lower(text)), END_TOKEN]]
        score = sum(
            math.log10(reference_probability(trie, *pair))
            for pair in context_symbol_pairs(text, order)
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 0.5) / smoothed_total) for c in token_counts
        ), score


def assert_scores(scores_df, expected):
    actual = sort_rows(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect()
    )
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_reference_probabilities_sum_to_one():
    trie = reference_trie(["abracadabra", "cab"], 2)
    for context in (tuple(b"ra"), tuple(b"xa"), tuple(b"xy"), (None, None)):
        assert sum(
            reference_probability(trie, context, symbol)
            for symbol in [*range(254), END_TOKEN]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_scores_match_reference_with_small_slices_and_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    monkeypatch.setattr(language_model, "_KEYS_IN_MEMORY", 300)
    train_rows = [
        (seed, generate_prose(seed, 60)) for seed in range(30)
    ] + EDGE_CASE_ROWS
    rows = [
        *train_rows[20:],
        (50, generate_prose(50, 20_000)),
        (51, "Zzz QQ 中文 the"),
        (52, "x" * 3000),
    ]
    model = train_language_model(
        with_conflicting_columns(make_documents(spark, train_rows), "key", "count"),
        order,
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "block", "score", "docs"
    )
    expected = reference_scores([text for _, text in train_rows], rows, order)
    assert_scores(score_documents(docs, model, block_bytes=600), expected)


def reference_adaptive_score(text, order):
    trie, score = defaultdict(Counter), 0.0
    for context, symbol in context_symbol_pairs(text, order):
        score += math.log10(reference_probability(trie, context, symbol))
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1
    return score


@pytest.mark.parametrize("order", [0, 4, 6])
def test_adaptive_scores_match_incrementally_updated_trie(spark, order):
    rows = [(seed, generate_prose(seed % 7, 80)) for seed in range(20)] + [
        (50, generate_prose(50, 5000)),
        (51, "ab" * 900),
        *EDGE_CASE_ROWS,
    ]
    scores_df = score_adaptively(
        with_conflicting_columns(
            make_documents(spark, rows), "score", "n_bytes"
        ).coalesce(2),
        order,
    )
    actual = sort_rows(scores_df.select("doc_id", "score").collect())
    expected = sort_rows(
        (doc_id, reference_adaptive_score(text, order)) for doc_id, text in rows
    )
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-9)) for doc_id, score in expected
    ]


def test_handles_empty_input(spark):
    assert score_adaptively(make_documents(spark, [])).isEmpty()
    model = train_language_model(make_documents(spark, []))
    assert_scores(
        score_documents(make_documents(spark, EDGE_CASE_ROWS), model),
        reference_scores([], EDGE_CASE_ROWS, 4),
    )
    assert score_documents(make_documents(spark, []), model).isEmpty()


def test_rejects_order_exceeding_key_width(spark):
    with pytest.raises(ValueError):
        train_language_model(make_documents(spark, []), order=7)

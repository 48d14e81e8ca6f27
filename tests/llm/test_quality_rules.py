"""Tests for quality metrics against pure-Python references and for filtering clean and corrupted text."""

import math
import random
import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from pregame.llm import quality_rules
from pregame.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality_rules,
    fit_language_references,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import final_plan, collect_sorted_tuples

CLEAN_ROWS = [(seed, generate_prose(seed, 50 + 9 * seed)) for seed in range(40)]


@pytest.fixture(scope="module")
def references(spark):
    german_rows = [
        (
            100 + seed,
            generate_prose(seed, 200).replace("the", "der").replace("of", "von"),
            "de",
        )
        for seed in range(5)
    ]
    return fit_language_references(
        with_conflicting_columns(
            make_documents(
                spark, [*CLEAN_ROWS, *german_rows, (200, "123", "xx"), *EDGE_CASE_ROWS]
            ),
            "word",
        )
    )


def reference_counts(doc_id, text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeated_words > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference(spark, references):
    rng = random.Random(3)
    fragments = ["a", "b", "é😀", "#|", " ", " ", " ", "\n", "\r\n", "\t", " "]
    rows = [
        (seed, "".join(rng.choices(fragments, k=5 * seed))) for seed in range(70)
    ] + EDGE_CASE_ROWS
    rows += [
        (80, generate_prose(80, 60_000)),
        (81, "again " * 60_000),
        (82, "a b c a b c " + generate_prose(82, 44)),
    ]
    result_df = evaluate_quality_rules(
        with_conflicting_columns(
            make_documents(spark, rows), "words", "kept", "length", "nearest"
        ),
        references,
    )
    assert sort_rows(row[:7] for row in result_df.collect()) == sort_rows(
        reference_counts(*row) for row in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert not any(
        node in final_plan(result_df) for node in ("Python", "Arrow", "Join")
    )


def test_keeps_clean_text_and_rejects_corrupted_text(spark, references):
    text = generate_prose(99, 300)
    # Deliberately corrupted variants of the clean text.
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 5),
    ]
    mislabeled_rows = [
        (60, text, None),
        (61, text, "de"),
        (62, corrupted_texts[0], "unknown"),
    ]
    result_df = evaluate_quality_rules(
        make_documents(
            spark, [*CLEAN_ROWS, *enumerate(corrupted_texts, 50), *mislabeled_rows]
        ),
        references,
    )
    assert collect_sorted_tuples(
        result_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(n, False) for n in (50, 51, 52, 62)]
    assert collect_sorted_tuples(
        result_df.filter("doc_id IN (60, 61)"), "reference_lang"
    ) == [("en",), ("en",)]


@pytest.mark.parametrize("n_english", [2_000, 12_000, 10**10])
def test_rare_and_unknown_language_results_are_independent_of_corpus_size(
    spark, references, n_english
):
    scaled_references = references.withColumn(
        "documents",
        F.when(F.col("lang") == "en", n_english).otherwise(F.col("documents")),
    )
    cyrillic_text = generate_prose(5, 300).translate(
        str.maketrans("aeiotfs", "аеиотфс")
    )
    chinese_text = " ".join(
        [
            "天地玄黄宇宙洪荒，日月盈昃辰宿列张寒来暑往秋收冬藏。"[: 26 - n % 3]
            + chr(0x4E00 + n)
            for n in range(80)
        ]
    )
    # The last two texts are deliberately corrupted.
    texts = [
        cyrillic_text,
        chinese_text,
        cyrillic_text.upper(),
        cyrillic_text.replace(" ", "### "),
    ]
    docs = make_documents(
        spark,
        [(n, text, lang) for n, text in enumerate(texts) for lang in ("de", "unknown")],
    )
    assert collect_sorted_tuples(
        evaluate_quality_rules(docs, scaled_references), "doc_id", "kept"
    ) == sorted([(n, n < 2) for n in range(4)] * 2)


def reference_char_class_counts(text):
    counts = [
        len(re.findall(pattern, text))
        for pattern in (r"\s", "[A-Z]", "[0-9]", "[.,]", "#")
    ]
    return [*counts, len(text) - sum(counts)]


def reference_js_distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        entropy((p + q) / 2 for p, q in zip(observed_probs, reference_probs))
        - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def test_distributions_distances_and_filter_results_match_reference(spark):
    corpus_counts = Counter(word for _, text in CLEAN_ROWS for word in words(text))
    common_words = sorted(
        filter(str.isalpha, corpus_counts),
        key=lambda word: (-corpus_counts[word], word),
    )[:16]
    doc_class_shares = (
        [round(count / len(text), 3) for count in reference_char_class_counts(text)]
        for _, text in CLEAN_ROWS
    )
    medians = list(map(median, zip(*doc_class_shares)))
    class_shares = [value / sum(medians) for value in medians]

    def to_count_vector(counts):
        return [
            *(counts[word] for word in common_words),
            counts.total() - sum(counts[word] for word in common_words),
        ]

    word_shares = [
        count / corpus_counts.total() for count in to_count_vector(corpus_counts)
    ]
    references = fit_language_references(make_documents(spark, CLEAN_ROWS))
    assert references.collect() == [
        (
            "en",
            40,
            pytest.approx(class_shares),
            common_words,
            pytest.approx(word_shares),
        )
    ]

    # Corrupt an increasing fraction of words so that distances fall on both sides of the thresholds.
    corruptions = [str.upper, "{}#".format, "{}1,".format, "{}x".format]
    texts = [
        " ".join(
            corrupt(word) if pos % 20 < noise_level else word
            for pos, word in enumerate(generate_prose(noise_level, length).split())
        )
        for corrupt in corruptions
        for noise_level in range(0, 21, 2)
        for length in (60, 400)
    ]
    results = (
        evaluate_quality_rules(make_documents(spark, enumerate(texts)), references)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, results, strict=True):
        char_distance = reference_js_distance(
            reference_char_class_counts(text), class_shares
        )
        word_distance = reference_js_distance(
            to_count_vector(Counter(words(text))), word_shares
        )
        sampling_bias = 1 / (8 * math.log(2) * row.n_words)
        assert (row.character_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance)
        )
        passes_word_check = (
            row.n_words < 100 or word_distance**2 <= 0.24**2 + 16 * sampling_bias
        )
        assert row.kept == (
            passes_word_check and char_distance**2 <= 0.19**2 + 5 * sampling_bias
        )
    assert 20 < sum(row.kept for row in results) < len(results) - 20


def test_word_and_language_ties_are_broken_alphabetically(spark):
    references = fit_language_references(
        make_documents(spark, [(1, "c b a", "y"), (2, "c b a", "x")]), n_common=2
    )
    assert collect_sorted_tuples(references, "common_words") == [(["a", "b"],)] * 2
    assert collect_sorted_tuples(
        evaluate_quality_rules(make_documents(spark, [(1, "a b", "z")]), references),
        "reference_lang",
    ) == [("x",)]


def test_fits_normalized_distributions_for_languages_with_alphabetic_words(references):
    references = references.orderBy("lang").collect()
    assert [reference.lang for reference in references] == ["de", "en"]
    assert "der" in references[0].common_words and "the" in references[1].common_words
    for reference in references:
        assert (
            sum(reference.class_shares),
            sum(reference.word_shares),
        ) == pytest.approx((1, 1))


def test_reference_without_frequent_words_does_not_match_other_languages(
    spark, references
):
    chinese_reference = (
        "zh",
        100,
        [0.01, 0.0, 0.0, 0.09, 0.0, 0.9],
        ["的"],
        [0.0001, 0.9999],
    )
    references = references.union(
        spark.createDataFrame([chinese_reference], references.schema)
    )
    result_df = evaluate_quality_rules(
        make_documents(spark, CLEAN_ROWS[:10]), references
    )
    assert set(collect_sorted_tuples(result_df, "reference_lang", "kept")) == {
        ("en", True)
    }


@pytest.mark.parametrize("broadcast_languages", [0, 10])
def test_rare_language_is_evaluated_against_its_own_reference(
    spark, references, monkeypatch, broadcast_languages
):
    monkeypatch.setattr(quality_rules, "_BROADCAST_LANGUAGES", broadcast_languages)
    text = generate_prose(7, 300).replace("the", "der").replace("of", "von")
    # The second text is deliberately corrupted.
    docs = make_documents(
        spark,
        [
            (1, text, "de"),
            (2, text.upper(), "de"),
            (3, generate_prose(3, 300)),
            (4, None, "de"),
        ],
    )
    columns = (
        "doc_id",
        "kept",
        "reference_lang",
        "character_distance",
        "word_distance",
    )
    rare_lang_results = evaluate_quality_rules(
        with_conflicting_columns(docs, "own"),
        references,
        min_documents=5,
        shared_languages=1,
    )
    rare_lang_results = collect_sorted_tuples(rare_lang_results, *columns)
    assert [row[:3] for row in rare_lang_results] == [
        (1, True, "de"),
        (2, False, "de"),
        (3, True, "en"),
        (4, False, "de"),
    ]
    assert rare_lang_results == collect_sorted_tuples(
        evaluate_quality_rules(docs, references, min_documents=5), *columns
    )


def test_js_distance_matches_hand_computed_values(spark):
    cases = [
        ([2, 6], [0.25, 0.75]),
        ([5, 0], [0.0, 1.0]),
        ([4, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    row = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(F.lit(counts), F.lit(probs))
                for counts, probs in cases
            )
        )
        .first()
    )
    assert tuple(row) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None)
    )


def test_handles_empty_input(spark):
    empty_references = fit_language_references(make_documents(spark, []))
    assert empty_references.isEmpty()
    assert evaluate_quality_rules(make_documents(spark, []), empty_references).isEmpty()
    assert collect_sorted_tuples(
        evaluate_quality_rules(make_documents(spark, CLEAN_ROWS[:1]), empty_references),
        "kept",
        "word_distance",
    ) == [(True, None)]

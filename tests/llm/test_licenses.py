"""Tests for license mention and notice detection, using pure-Python references and example notices."""

import math
import random
import re
from functools import cache

from pregame.llm.license_templates import LICENSE_NAMES, TEMPLATES, Template
from pregame.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    lower,
    generate_prose,
    with_conflicting_columns,
)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_mentions(doc_id, text):
    tokens = plain_words(text)
    names = [(label, phrase.split()) for phrase, label in LICENSE_NAMES.items()]
    mentions = [
        (label, pos)
        for label, name in names
        for pos in range(len(tokens))
        if tokens[pos : pos + len(name)] == name
    ]
    return doc_id, len(tokens), mentions


def notices(spark, texts):
    rows = (
        scan_licenses(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [[notice.label for notice in row.notices] for row in rows]


def test_mentions_match_reference(spark):
    texts = [
        "CC-BY, cc_by: MIT\nLicense",
        "mit",
        "license of the mité license",
        "Apache license " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (9, generate_prose(9, 100_000) + " GNU General Public License"),
        *EDGE_CASE_ROWS,
    ]
    results = scan_licenses(
        with_conflicting_columns(
            make_documents(spark, rows).coalesce(1), "labels", "score", "mentions"
        )
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.mentions))) for row in results
    ]
    assert sort_rows(actual) == sort_rows(reference_mentions(*row) for row in rows)
    for row in results:
        assert {mention.label for mention in row.mentions} <= set(row.labels)
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_identifies_each_template_embedded_in_prose(spark):
    texts = [
        f"{generate_prose(seed, 300)}\n{template.text}\n{generate_prose(-seed, 80)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    assert notices(spark, texts) == [[template.label] for template in TEMPLATES]


def reference_best_score(tokens, template, idf, max_shift):
    """Return the best score of `template` at any offset in `tokens`, allowing each word to shift by up to `max_shift` positions."""

    def get_window(start, length):
        return tokens[max(0, start - max_shift) : max(0, start + length + max_shift)]

    template_tokens = plain_words(template.text)
    key_phrases = list(map(plain_words, template.key_phrases))
    best_score = 0
    for start in range(-len(template_tokens), len(tokens)):
        if all(
            f" {' '.join(phrase)} "
            in f" {' '.join(get_window(start, len(template_tokens)))} "
            for phrase in key_phrases
        ):
            matched_tokens = (
                word
                for pos, word in enumerate(template_tokens, start)
                if word in get_window(pos, 1)
            )
            best_score = max(
                best_score,
                sum(map(idf, matched_tokens)) / sum(map(idf, template_tokens)),
            )
    return best_score


def test_indexed_search_is_consistent_with_brute_force(spark):
    # Randomly mask words in each notice so that scores fall on both sides of the threshold.
    rng, tokenized_docs = random.Random(4), []
    for template in [*TEMPLATES] * 4:
        mask_rate, keywords = rng.choice([0.1, 0.25, 0.5]), plain_words(
            " ".join(template.key_phrases)
        )
        tokens = (
            word if rng.random() > mask_rate / (1 + 9 * (word in keywords)) else "x"
            for word in plain_words(template.text)
        )
        tokenized_docs.append([*["y"] * rng.randrange(20), *tokens, "y"])

    @cache
    def idf(word):
        return 1 + math.log(
            (len(tokenized_docs) + 1)
            / (1 + sum(word in tokens for tokens in tokenized_docs))
        )

    rows = (
        scan_licenses(make_documents(spark, enumerate(map(" ".join, tokenized_docs))))
        .orderBy("doc_id")
        .collect()
    )
    for tokens, row in zip(tokenized_docs, rows, strict=True):
        # Exactly aligned matches must be detected, and no notice may score above the brute-force maximum.
        assert (
            row.notices
            or max(
                reference_best_score(tokens, template, idf, 0) for template in TEMPLATES
            )
            < 0.7
        )
        for notice in row.notices:
            label_templates = (
                template for template in TEMPLATES if template.label == notice.label
            )
            bounds = (
                [
                    reference_best_score(tokens, template, idf, max_shift)
                    for max_shift in (0, 5)
                ]
                for template in label_templates
            )
            assert any(
                max(low, 0.7) - 1e-9 <= notice.score <= high + 1e-9
                for low, high in bounds
            )
    assert 10 < sum(bool(row.notices) for row in rows) < len(rows) - 10


def test_notice_ties_are_broken_alphabetically_by_label(spark):
    templates = [
        Template(label, "free for all to use", ("for all",))
        for label in ("second", "first")
    ]
    assert scan_licenses(
        make_documents(spark, [(1, "It is free for all to use.")]), templates
    ).first().labels == ["first"]


def test_matching_tolerates_small_edits_but_requires_key_phrases_and_alignment(spark):
    mit, apache = TEMPLATES[0].text, TEMPLATES[2].text
    edited = (
        mit.replace("any person", "each and every person")
        .replace("and associated", "and")
        .upper()
    )
    fragmented = f" {generate_prose(1, 30)} ".join(mit.split(", "))
    texts = [
        edited,
        mit.replace("free of charge", "for a charge"),
        fragmented,
        f"{apache} {generate_prose(2, 9)} {mit}",
    ]
    assert notices(spark, [*texts, generate_prose(3, 5000)]) == [
        ["mit"],
        [],
        [],
        ["apache-2.0", "mit"],
        [],
    ]


def test_reports_notice_span_and_handles_empty_input(spark):
    (row,) = scan_licenses(
        make_documents(spark, [(1, "So: Released under the MIT License. Enjoy")])
    ).collect()
    assert (tuple(row.notices[0]), row.labels, row.score) == (
        ("mit", 1, 6, 1.0),
        ["mit"],
        1.0,
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()

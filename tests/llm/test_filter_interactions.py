"""Test the filter order audit against a pure-Python reference that runs every permutation."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pregame.llm.filter_interactions import (
    STANDARD_FILTERS,
    audit_filter_orders,
    evaluate_standard_filters,
)
from pregame.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
LOSSES = {"good_lost": "is_good", "toxic_lost": "is_toxic"}


def reference_failures(doc_id, text, rows):
    text, tokens = text or "", words(text)
    earlier_texts = [
        other_text or ""
        for other_id, other_text, *_ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    ]
    failure_flags = [
        len(tokens) < 50,
        100 * len(set(tokens)) < 65 * len(tokens),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text),
        text in earlier_texts,
    ]
    return {filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed}


def reference_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    steps, shapley = [], Counter()
    for source in {row[3] or "" for row in rows}:
        docs = [
            (row[0], reference_failures(*row[:2], rows))
            for row in rows
            if (row[3] or "") == source
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = docs, []
            for step, filter_id in enumerate(order, 1):
                removed, remaining = [
                    doc for doc in remaining if filter_id in doc[1]
                ], [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(filter_id in doc[1] for doc in already_removed)
                n_unique = sum(doc[1] == {filter_id} for doc in docs)
                loss_counts = [
                    sum(doc[0] in labeled_ids for doc in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *loss_counts,
                    )
                )
                already_removed += removed
                shapley[source, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


def make_corpus():
    """Build a corpus with every combination of injected quality defects."""
    rng, rows = random.Random(1), []
    corruptions = [
        lambda text: text[:150],
        lambda text: f"{text} {text}",
        str.upper,
        lambda text: text + " |",
    ]
    for doc_id in range(400):
        text = generate_prose(rng.randrange(30), 70)
        for corrupt in rng.sample(corruptions, rng.randrange(5)):
            text = corrupt(text)
        rows.append((doc_id, text, "en", rng.choice(["web", "web", "books", None, ""])))
    return [
        *rows,
        (500, generate_prose(1, 100_000), "en", "long"),
        *((*row, None, "odd") for row in EDGE_CASE_ROWS),
    ]


def test_audit_metrics_match_reference(spark):
    rng, rows = random.Random(2), make_corpus()
    labels = [
        (
            rng.choice([None, *range(600)]),
            rng.choice([0, 1, None]),
            rng.choice([0, 0, 1]),
        )
        for _ in range(400)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows),
        "words",
        "digest",
        "is_copy",
        "part",
        "cell",
        "quality",
    )
    failures = evaluate_standard_filters(
        docs,
        with_conflicting_columns(
            create_local_df(spark, labels, LABELS_SCHEMA), "source", "is_good"
        ),
    )
    actual = audit_filter_orders(
        with_conflicting_columns(failures, "part", "cell", "counts"),
        STANDARD_FILTERS,
        "source",
        LOSSES,
    )
    assert failures.select(*STANDARD_FILTERS.values()).distinct().count() > 24
    assert sort_rows(actual.collect()) == sort_rows(reference_audit(rows, labels))


def test_text_exactly_at_threshold_passes(spark):
    unique_words = [f"w{i}" for i in range(65)]
    texts = [
        unique_words[:50],
        unique_words[:49],
        unique_words + ["w0"] * 35,
        unique_words + ["w0"] * 36,
    ]
    texts += [["A" + "😀" * 19], ["A" + "É" * 18]]
    failures = evaluate_standard_filters(
        make_documents(spark, enumerate(map("\x0b".join, texts))),
        create_local_df(spark, [], LABELS_SCHEMA),
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            failures, "doc_id", "is_short", "is_repetitive", "is_shouting"
        )
    ]
    assert actual == [(0, 0, 0), (1, 0, 0), (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 0, 1)]


def test_custom_filters_with_high_cardinality_grouping(spark):
    filters = {"x": F.expr("id % 2 = 0"), "y": F.expr("nullif(id % 3 = 0, false)")}
    actual = audit_filter_orders(
        spark.range(6 * 25_000), filters, F.expr("id DIV 6"), {}
    )
    assert collect_sorted_tuples(
        actual.groupBy(*actual.columns[1:]).agg(F.count_distinct("part").alias("parts"))
    ) == [
        ("xy", 1, 3, 3, 0, 2, 5, 25_000),
        ("xy", 2, 2, 1, 1, 1, 3, 25_000),
        ("yx", 1, 4, 2, 0, 1, 3, 25_000),
        ("yx", 2, 2, 2, 1, 2, 5, 25_000),
    ]


def test_handles_empty_input_and_requires_single_letter_filter_ids(spark):
    empty_df = evaluate_standard_filters(
        make_documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert audit_filter_orders(empty_df, STANDARD_FILTERS, "source", LOSSES).isEmpty()
    with pytest.raises(ValueError):
        audit_filter_orders(empty_df, {"short": "is_short"}, "source", {})

"""Tests for the additive model's held-out accuracy and for feature extraction against hand-computed values."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pregame.llm.additive_model import Boosting, fit_additive_model
from pregame.llm.quality_classifier import (
    FEATURES,
    filter_high_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from pregame.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"

# Corruptions that turn prose into low-quality text. Every fourth document is corrupted.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: (text[:30] + "\n") * 20,
)
ROWS = [
    (
        n,
        (
            TEXT_CORRUPTIONS[n % 3](generate_prose(n, 40 + n))
            if n % 4 == 0
            else generate_prose(n, 40 + n)
        ),
    )
    for n in range(200)
]


def test_features_match_hand_computed_values():
    features = extract_text_features(pa.array([None, "Go go #1!\n\nGo go #1!", ""]))
    expected = [
        2 / 20,
        2 / 20,
        0,
        2 / 20,
        2 / 20,
        math.log(7),
        14 / 6,
        1,
        2 / 6,
        3 / 6,
        2 / 5,
        math.log(4),
        1 / 2,
    ]
    assert dict(zip(FEATURES, features[1], strict=True)) == pytest.approx(
        dict(zip(FEATURES, expected, strict=True))
    )
    assert not features[[0, 2]].any()


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).random((4000, 4))
    targets = ((features[:, 1] < 0.375) == (features[:, 3] < 0.625)).astype(float)

    def accuracy(model):
        return ((model.probabilities(features[3000:]) >= 0.5) == targets[3000:]).mean()

    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], targets[:3000], Boosting(20, 60, n_pairs))
        for n_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.9 and accuracy(pairwise_model) > 0.97


def reference_tree(bins_by_row, gradient_stats, depth=2):
    """Fit a tree by trying every split of `bins_by_row` and return each row's Newton step.

    `gradient_stats` holds one `(residual, weight)` pair per row.
    """

    def newton_step(row_ids):
        return sum(gradient_stats[i][0] for i in row_ids) / (
            1 + sum(gradient_stats[i][1] for i in row_ids)
        )

    def split_gain(nodes):
        return sum(
            newton_step(node) * sum(gradient_stats[i][0] for i in node)
            for node in nodes
        )

    thresholds = (
        {
            (axis, bins[axis])
            for bins in bins_by_row.values()
            for axis in range(len(bins))
        }
        if depth
        else ()
    )
    splits = (
        [
            {
                i: bins
                for i, bins in bins_by_row.items()
                if (bins[axis] <= threshold) == is_left
            }
            for is_left in (1, 0)
        ]
        for axis, threshold in thresholds
    )
    best_split = max([[bins_by_row], *filter(all, splits)], key=split_gain)
    if len(best_split) == 1:
        return dict.fromkeys(bins_by_row, newton_step(bins_by_row))
    return reference_tree(best_split[0], gradient_stats, depth - 1) | reference_tree(
        best_split[1], gradient_stats, depth - 1
    )


def reference_bin_indices(term, row):
    return tuple(
        sum(edge < row[feature] for edge in bin_edges)
        for feature, bin_edges in zip(term.features, term.cuts)
    )


def test_model_matches_row_level_boosting_reference():
    rng = np.random.default_rng(2)
    features = rng.random((150, 3))
    targets = (features[:, 0] * features[:, 1] + 0.2 * rng.random(150) > 0.4).astype(
        float
    )
    model = fit_additive_model(
        features, targets, Boosting(4, 3, 1, rate=0.3, bins=12, pair_bins=8)
    )
    logits = [math.log((sum(targets) + 1) / (150 - sum(targets) + 1))] * 150
    for term in [*model.terms[:3]] * 4 + [model.terms[3]] * 3:
        probabilities = [1 / (1 + math.exp(-logit)) for logit in logits]
        gradient_stats = [
            (target - p, p * (1 - p)) for target, p in zip(targets, probabilities)
        ]
        steps = reference_tree(
            {i: reference_bin_indices(term, row) for i, row in enumerate(features)},
            gradient_stats,
        )
        logits = [logit + 0.3 * steps[i] for i, logit in enumerate(logits)]
    assert model.probabilities(features) == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )


def test_scores_match_per_document_term_lookups(spark):
    docs = make_documents(spark, ROWS)
    model = train_quality_model(
        docs,
        create_local_df(
            spark, [(n, int(n % 4 > 0)) for n in range(120)], LABELS_SCHEMA
        ),
    )
    for (_, text), (_, score) in zip(
        ROWS,
        collect_sorted_tuples(score_quality(docs, model), "doc_id", "score"),
        strict=True,
    ):
        (features,) = extract_text_features(pa.array([text]))
        logit = model.intercept + sum(
            term.table[reference_bin_indices(term, features)] for term in model.terms
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_classifies_held_out_documents_correctly_despite_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*ROWS, *EDGE_CASE_ROWS, (500, generate_prose(5, 100_000))]
        ),
        "score",
        "target",
        "row",
    )
    edge_case_labels = [
        (None, 0),
        (1, None),
        (1, 1),
        (2, 7),
        (903, 0),
        (903, 1),
        (12345, 0),
    ]
    labels_df = create_local_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(120)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    model = train_quality_model(docs, labels_df)
    scores_df = score_quality(docs, model)
    held_out = collect_sorted_tuples(
        scores_df.filter("doc_id BETWEEN 120 AND 199"), "doc_id", "predicted"
    )
    assert held_out == [(n, int(n % 4 > 0)) for n in range(120, 200)]
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == docs.count()
    assert (
        len(
            set(
                collect_sorted_tuples(scores_df.filter("doc_id IN (900, 901)"), "score")
            )
        )
        == 1
    )

    high_quality_df = filter_high_quality(docs, model)
    assert high_quality_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(high_quality_df, "doc_id") == collect_sorted_tuples(
        scores_df.filter("predicted = 1"), "doc_id"
    )


def test_training_sample_is_capped_at_max_rows(spark):
    labels_df = create_local_df(spark, [(n, 1) for n in range(200)], LABELS_SCHEMA)
    assert train_quality_model(
        make_documents(spark, ROWS * 2), labels_df, max_rows=9
    ).intercept == pytest.approx(math.log(10))


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(
        make_documents(spark, ROWS), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert set(
        collect_sorted_tuples(
            score_quality(make_documents(spark, EDGE_CASE_ROWS), model),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
    assert score_quality(make_documents(spark, []), model).isEmpty()

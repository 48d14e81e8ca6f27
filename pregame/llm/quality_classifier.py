"""A document quality classifier based only on text statistics.

Training extracts features from a bounded sample of labelled documents. The fitted lookup tables take a few
kilobytes, so scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from pregame.llm.frames import repartition_small_input, select_texts

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "emphasis_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "log_words_per_line",
    "repeated_line_share",
)
THRESHOLD = 0.5


def _compute_repetition_stats(
    codes: np.ndarray, parent_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the count of the most frequent code for each text."""
    n_codes = codes.max(initial=0) + 1
    keys = np.sort(parent_indices * n_codes + codes)
    starts, counts = batches.runs(keys)
    parent_indices = keys[starts] // n_codes
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, parent_indices, counts)
    return np.bincount(parent_indices, minlength=n_texts), max_counts


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def dictionary_encode(items: pa.Array) -> np.ndarray:
        return items.dictionary_encode().indices.to_numpy().astype(np.int64)

    n_texts = len(texts)
    n_bytes = batches.byte_lengths(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(members)] = class_id
    classes = byte_to_class.take(batches.concat_bytes(texts))
    offsets = batches.lengths_to_offsets(n_bytes)
    class_positions = (
        np.flatnonzero(classes == index + 1) for index in range(len(_BYTE_CLASSES))
    )
    class_counts = (
        np.diff(positions.searchsorted(offsets)) for positions in class_positions
    )

    words, n_words = batches.split_words(pc.ascii_lower(texts))
    codes = dictionary_encode(words)
    parent_indices = batches.lengths_to_parent_indices(n_words)
    word_bytes = batches.byte_lengths(words)
    n_distinct, top_word_counts = _compute_repetition_stats(
        codes, parent_indices, n_texts
    )
    is_same_text = parent_indices[1:] == parent_indices[:-1]
    n_bigrams = np.maximum(n_words - 1, 0)
    bigrams = (codes[:-1] * (codes.max(initial=0) + 1) + codes[1:])[is_same_text]
    n_distinct_bigrams, _ = _compute_repetition_stats(
        bigrams, parent_indices[1:][is_same_text], n_texts
    )

    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    is_nonblank = batches.byte_lengths(lines) > 0
    line_parent_indices = batches.lengths_to_parent_indices(
        lines_per_text.value_lengths().to_numpy()
    )[is_nonblank]
    n_lines = np.bincount(line_parent_indices, minlength=n_texts)
    n_distinct_lines, _ = _compute_repetition_stats(
        dictionary_encode(lines)[is_nonblank], line_parent_indices, n_texts
    )
    return np.column_stack(
        [
            *(safe_divide(count, n_bytes) for count in class_counts),
            np.log1p(n_words),
            safe_divide(np.bincount(parent_indices, word_bytes, n_texts), n_words),
            safe_divide(
                np.bincount(
                    parent_indices, (word_bytes >= 2) & (word_bytes <= 3), n_texts
                ),
                n_words,
            ),
            safe_divide(n_distinct, n_words),
            safe_divide(np.maximum(top_word_counts - 1, 0), n_words),
            safe_divide(n_bigrams - n_distinct_bigrams, n_bigrams),
            np.log1p(safe_divide(n_words, n_lines)),
            safe_divide(n_lines - n_distinct_lines, n_lines),
        ]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed over the full text. Null and empty texts yield all zeros."""
    slices = batches.slice_batches([pa.record_batch({"text": texts.fill_null("")})])
    return np.concatenate(
        [
            np.empty((0, len(FEATURES))),
            *(_extract_slice_features(batch["text"]) for batch in slices),
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: Boosting = Boosting(),
) -> AdditiveModel:
    """Train a model on the texts in `docs` and the binary `quality` in `labels`, joined on `doc_id`.

    Samples at most `max_rows` labelled ids, taking the smallest hashes. This bounds both the broadcast and the
    training set. Null ids and labels other than 0 and 1 are ignored. Duplicate ids count once, using their mean
    label and lexicographically smallest feature vector. With no valid labels, the model always scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return batches.to_list_array(
            extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sample = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sampled_docs = select_texts(docs).join(F.broadcast(sample), "doc_id")
    features_df = sampled_docs.select("doc_id", "target", features("text").alias("row"))
    train_table = (
        features_df.groupBy("doc_id", "target")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        train_table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, train_table["target"].to_numpy(), boosting
    )


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null is treated as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return score(text)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `(doc_id, score, predicted)`, where `predicted` is 1 for scores at or above `THRESHOLD`.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null text is treated as empty,
    and long texts are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    scores = select_texts(docs).select("doc_id", quality_score(model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def filter_high_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return the rows of `docs` that score at least `THRESHOLD`, preserving all columns regardless of name.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with nulls in other
    columns are filtered on their text like any other row. Empty input produces empty output.
    """
    return repartition_small_input(docs).filter(quality_score(model) >= THRESHOLD)

"""Extract the main text of web pages by classifying text blocks (based on Kohlschütter, Fankhauser and Nejdl, 2010).

A decision tree is trained on a small table of labelled pages and compiled to a CASE expression. Extraction is
a single scan with no shuffle: each page's blocks are filtered and concatenated within its row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import repartition_small_input
from pregame.llm.html_blocks import FEATURES, extract_block_features

_BLOCKS_SCHEMA = (
    f"array<struct<text string, {', '.join(f'{name} double' for name in FEATURES)}>>"
)


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each child is another node or a boolean leaf predicting whether a block is main text."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


def _with_blocks(pages_df: DataFrame) -> DataFrame:
    """Replace the `html` column with a `blocks` array holding each block's text and features."""

    def extract_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches, "html"):
            texts, features = zip(
                *(
                    extract_block_features(source or "")
                    for source in batch["html"].to_pylist()
                )
            )
            feature_matrix = np.array(
                [row for page in features for row in page], float
            ).reshape(-1, len(FEATURES))
            columns = [
                pa.array([text for page in texts for text in page], pa.string()),
                *map(pa.array, feature_matrix.T),
            ]
            blocks = pa.StructArray.from_arrays(columns, ["text", *FEATURES])
            yield batch.drop_columns("html").append_column(
                "blocks", batches.to_list_array(blocks, list(map(len, texts)))
            )

    return pages_df.mapInArrow(
        extract_blocks,
        pages_df.drop("html")
        .withColumn("blocks", F.lit(None).cast(_BLOCKS_SCHEMA))
        .schema,
    )


def _grow_tree(
    feature_matrix: np.ndarray, is_main: np.ndarray, max_depth: int, min_gain: float
) -> Split | bool:
    """Grow a decision tree greedily. Each split maximizes information gain, which must exceed `min_gain` bits."""

    def weighted_entropy(n_positive: np.ndarray, size: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log2(np.maximum(size, 1) / np.maximum(count, 1))
            for count in (n_positive, size - n_positive)
        )

    n_rows, n_main = len(is_main), is_main.sum()
    best_entropy = weighted_entropy(n_main, n_rows) - min_gain
    best_split = None
    for feature_idx, column in enumerate(feature_matrix.T if max_depth else ()):
        values, value_indices = np.unique(column, return_inverse=True)
        n_low = np.bincount(value_indices).cumsum()[:-1]
        n_low_main = np.bincount(value_indices, is_main).cumsum()[:-1]
        entropies = weighted_entropy(n_low_main, n_low) + weighted_entropy(
            n_main - n_low_main, n_rows - n_low
        )
        if len(entropies) and entropies.min() < best_entropy:
            best_entropy = entropies.min()
            best_split = (feature_idx, float(values[entropies.argmin() :][:2].mean()))
    if best_split is None:
        return bool(2 * n_main >= n_rows)
    is_low = feature_matrix[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(feature_matrix[mask], is_main[mask], max_depth - 1, min_gain)
        for mask in (is_low, ~is_low)
    )
    return (
        low if low == high else Split(FEATURES[best_split[0]], best_split[1], low, high)
    )


def train_block_tree(
    labelled_df: DataFrame,
    max_pages: int = 2_000,
    max_depth: int = 14,
    min_gain: float = 0.0005,
    main_weight: int = 2,
) -> Split | bool:
    """Train a block classifier on labelled pages `(html, text)`, where `text` has one main text block per line.

    Samples at most `max_pages` pages, taking those with the lowest hashes. A null `text` labels no block as main text.
    To limit overfitting, a split must gain more than `min_gain` bits per sampled block. Dropping a main text block
    costs `main_weight` times as much as keeping a boilerplate block. Ties, including an empty table, resolve to
    main text.
    """
    sample_df = (
        labelled_df.select("html", "text")
        .orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
    )
    blocks_df = _with_blocks(sample_df).select(
        F.split("text", "\n").alias("lines"), F.inline("blocks")
    )
    train_table = blocks_df.selectExpr(
        *FEATURES, "array_contains(lines, text) <=> true AS is_main"
    ).toArrow()
    train_table = train_table.take(
        batches.lengths_to_parent_indices(
            np.where(train_table["is_main"], main_weight, 1)
        )
    )
    feature_matrix = np.column_stack([train_table[name] for name in FEATURES])
    return _grow_tree(
        feature_matrix,
        np.array(train_table["is_main"], bool),
        max_depth,
        min_gain * len(train_table),
    )


def _predict_block(tree: Split | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = block[tree.feature] <= tree.threshold
    return F.when(is_low, _predict_block(tree.low, block)).otherwise(
        _predict_block(tree.high, block)
    )


def extract_main_text(pages_df: DataFrame, tree: Split | bool) -> DataFrame:
    """Return `(page_id, url, text, n_chars)`, with the `html` blocks that `tree` classifies as main text, one per line.

    Each input row produces one output row, including duplicates and rows with a null id or URL. A null or empty page,
    or one with no main text, yields an empty string. Very long, deeply nested or unclosed HTML is parsed in full.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    blocks_df = _with_blocks(
        repartition_small_input(
            pages_df.select("page_id", "url", F.col("html").cast("string"))
        )
    )
    text = F.array_join(
        F.filter("blocks", lambda block: _predict_block(tree, block))["text"], "\n"
    )
    return blocks_df.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

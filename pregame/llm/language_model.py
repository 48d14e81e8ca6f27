"""Text scoring with prediction by partial matching (PPM) and a unigram baseline.

Both models are count tables over the whole training corpus. They grow with the corpus, so they are never
collected or broadcast. For scoring, documents are packed into blocks of bounded size. Each block emits its
distinct trie nodes and words as lookup keys, and a join fetches only those rows. A hot key is therefore
looked up once per block, and block assignment does not depend on ids, sources or duplicates.

Both models predict the same sequence: the ASCII-lowercased words of a text, followed by an end-of-text marker.

PPM can also run without a training corpus by learning from each text incrementally; see `score_adaptively`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import select_texts
from pregame.storage import staged

MAX_ORDER = 6

# Sentinel bytes that never occur in UTF-8: one pads the context before a text, the other marks its end.
_BEFORE, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 255
_END_TOKEN = ""
_KEYS_IN_MEMORY = 1_000_000
_NODE_FIELDS = ("count", "total", "kinds", "excluded")
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, n_bytes bigint, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram and token counts from a training corpus.

    `trie` has one row per n-gram of up to `order + 1` bytes. Its `key` is the integer formed by a leading 1
    followed by those bytes, and `count` is its frequency. As a context, it was followed by `total` symbols,
    `kinds` of them distinct. Those distinct symbols account for `excluded` of the next shorter context's total.

    `words` has the `count` of each token `key`. `n_tokens` is the total count and `n_distinct` the vocabulary size.
    """

    order: int
    trie: DataFrame
    words: DataFrame
    n_tokens: int
    n_distinct: int


def _check_order(order: int) -> None:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")


def _with_bits_per_byte(scores: DataFrame) -> DataFrame:
    return scores.withColumn("bits_per_byte", F.expr("-score / log10(2) / n_bytes"))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    words, lengths = batches.split_words(pc.ascii_lower(texts))
    return pc.binary_join(batches.to_list_array(words.cast(pa.string()), lengths), " ")


def _suffix_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Return the key of the last `length` bytes of each n-gram in `keys`."""
    return keys & (256**length - 1) | 256**length


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key (context plus symbol) of each symbol in normalized `texts`, and symbol counts per text."""
    padded = pc.binary_join_element_wise(
        bytes([_BEFORE] * 7), texts.cast(pa.binary()), bytes([_END]), b""
    )
    data = batches.concat_bytes(padded)
    lengths = batches.byte_lengths(texts) + 1
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=1).astype(np.int64)
    is_symbol = np.ones(len(data), bool)
    is_symbol[batches.lengths_to_offsets(lengths + 7)[:-1, None] + np.arange(7)] = False
    return _suffix_keys(byte_windows[is_symbol[7:]], order + 1), lengths


def _count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    keys, counts = np.unique(_extract_ngrams(texts, order)[0], return_counts=True)
    return pa.table({"key": keys, "count": counts})


def _count_tokens(texts: pa.Array) -> pa.Table:
    word_counts = pa.table(
        batches.split_words(texts)[0].value_counts().flatten(), ["key", "count"]
    )
    return pa.concat_tables(
        [
            word_counts,
            pa.table({"key": [_END_TOKEN], "count": [len(texts)]}, word_counts.schema),
        ]
    )


def _merge_counts(counts: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Sum count tables by key, flushing the partial aggregate whenever it exceeds the in-memory key limit."""
    buffered = []
    for tables in batches.bundles(counts, len, _KEYS_IN_MEMORY):
        merged = (
            pa.concat_tables(buffered + tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffered = [merged.rename_columns({"count_sum": "count"})]
        if len(merged) > _KEYS_IN_MEMORY:
            yield buffered.pop()
    yield from buffered


def _aggregate_corpus_counts(
    texts: DataFrame, count: Callable[[pa.Array], pa.Table], key_type: str
) -> DataFrame:
    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in _merge_counts(
            count(batch["text"]) for batch in batches.slice_batches(batch_iter)
        ):
            yield from counts.to_batches(100_000)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    def get_suffix_key(length: int) -> Column:
        return F.col("key").bitwiseAND(256**length - 1).bitwiseOR(256**length)

    suffixes = (
        F.struct(get_suffix_key(n + 1).alias("key"), get_suffix_key(n).alias("shorter"))
        for n in range(order + 1)
    )
    nodes = ngram_counts.select(F.inline(F.array(*suffixes)), "count").groupBy(
        "key", "shorter"
    )
    nodes = staged(nodes.agg(F.sum("count").alias("count")))
    # A node has at most 256 children and 256 one-byte left extensions, so neither step has a hot key.
    contexts = (
        nodes.join(
            nodes.selectExpr("key AS shorter", "count AS shorter_count"),
            "shorter",
            "left",
        )
        .groupBy(F.shiftright("key", 8).alias("key"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("shorter_count").alias("excluded"),
        )
    )
    return nodes.drop("shorter").join(contexts, "key", "full")


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model on `text` by counting words and byte n-grams with up to `order` bytes of context.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input gives a uniform
    distribution over symbols.
    """
    _check_order(order)
    texts = select_texts(docs)
    ngram_counts = _aggregate_corpus_counts(
        texts,
        lambda text_batch: _count_ngrams(_normalize_texts(text_batch), order),
        "bigint",
    )
    word_counts = staged(
        _aggregate_corpus_counts(
            texts,
            lambda text_batch: _count_tokens(pc.ascii_lower(text_batch)),
            "string",
        )
    )
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
    return LanguageModel(
        order,
        staged(_build_trie(ngram_counts, order)),
        word_counts,
        n_tokens or 0,
        n_distinct,
    )


def _score_symbols(nodes: pa.Table, order: int) -> pd.Series:
    """Return the log10 probability of the last symbol of each highest-order n-gram in `nodes`.

    `nodes` must include the trie rows for all suffixes of those n-grams and of their contexts.

    A context that has not seen the symbol escapes to the next shorter one, weighted by its number of distinct
    symbols (method C of Moffat, 1990). Symbols seen in the longer context are excluded from the shorter one.
    """
    keys, row_indices = np.unique(nodes["key"].to_numpy(), return_index=True)
    count, total, n_distinct, excluded = (
        nodes[name].fill_null(0).to_numpy()[row_indices] for name in _NODE_FIELDS
    )
    ngrams = keys[keys >= 256 ** (order + 1)]
    scores = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_count = n_excluded_symbols = np.zeros(len(ngrams), np.int64)
    for length in range(order, -1, -1):
        suffixes = _suffix_keys(ngrams[pending], length + 1)
        symbol_counts = count[keys.searchsorted(suffixes)]
        context_indices = keys.searchsorted(suffixes >> 8)
        weight = np.where(symbol_counts > 0, symbol_counts, n_distinct[context_indices])
        total_weight = (
            total[context_indices] - excluded_count + n_distinct[context_indices]
        )
        # Both weights are 0 for an unseen context, so escaping from it has no penalty.
        scores[pending] += np.log10(np.maximum(weight, 1) / np.maximum(total_weight, 1))
        pending = pending[symbol_counts == 0]
        escaped_contexts = context_indices[symbol_counts == 0]
        excluded_count = excluded[escaped_contexts]
        n_excluded_symbols = n_distinct[escaped_contexts]
    scores[pending] -= np.log10(_ALPHABET_SIZE - n_excluded_symbols)
    return pd.Series(scores, ngrams)


def _blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return normalized documents as compressed batches with block ids, and an exclusive upper bound on the ids.

    The batches are materialized so that downstream stages see the same blocks even on retry.
    """

    def pack_blocks(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_read = 0
        for batch in batches.slice_batches(batch_iter):
            serialized = batches.serialize_batch(
                pa.record_batch(
                    {"doc_id": batch["doc_id"], "text": _normalize_texts(batch["text"])}
                )
            )
            yield pa.record_batch(
                {"block": [bytes_read // block_bytes], "docs": [serialized]}
            )
            bytes_read += batch.nbytes

    packed = select_texts(docs).mapInArrow(pack_blocks, "block bigint, docs binary")
    packed = staged(packed.withColumn("task", F.spark_partition_id()))
    n_tasks, blocks_per_task = (
        1 + (max_id or 0)
        for max_id in packed.agg(F.max("task"), F.max("block")).first()
    )
    return (
        packed.selectExpr(f"int(task * {blocks_per_task} + block) AS block", "docs"),
        n_tasks * blocks_per_task,
    )


def _lookup_block_rows(
    blocks: DataFrame,
    lookup_table: DataFrame,
    count: Callable[[pa.Array], pa.Table],
    expand_keys: Callable = lambda keys: keys,
) -> DataFrame:
    """Left-join each block's keys, as extracted by `count` and expanded by `expand_keys`, to `lookup_table`."""

    def emit_lookup_keys(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batch_iter
            for row in zip(batch["block"].to_pylist(), batch["docs"])
        )
        for block_id, block_rows in groupby(rows, itemgetter(0)):
            for counts in _merge_counts(
                count(batches.decompressed(docs)["text"]) for _, docs in block_rows
            ):
                keys = expand_keys(counts["key"])
                yield from pa.table(
                    {"block": np.full(len(keys), block_id, np.int32), "key": keys}
                ).to_batches(100_000)

    lookup_keys = blocks.mapInArrow(
        emit_lookup_keys,
        f"block int, key {lookup_table.schema['key'].dataType.simpleString()}",
    )
    return lookup_keys.join(lookup_table, "key", "left")


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = 28 << 20
) -> DataFrame:
    """Score each document's `text` with a trained model.

    - `score` is the log10 probability under PPM, and `bits_per_byte` is the code length divided by `n_bytes` symbols.
    - `base_score` is the log10 probability under a unigram model with add-0.5 smoothing, over `n_tokens`
      tokens, of which `n_known` are in the vocabulary.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. A null, empty or blank text
    is scored as just the end-of-text marker, and long texts are not truncated. Other columns are ignored, and empty
    input gives empty output. `block_bytes` bounds memory per task and does not affect the result.
    """
    order = model.order
    smoothed_total = model.n_tokens + 0.5 * (model.n_distinct + 1)

    def expand_backoff_keys(ngrams: pa.ChunkedArray) -> np.ndarray:
        level = ngrams.to_numpy()
        levels = [level]
        level = np.concatenate([level, level >> 8])
        for length in range(order, -1, -1):
            levels.append(level := pd.unique(_suffix_keys(level, length)))
        return np.sort(np.concatenate(levels))

    def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        symbol_scores = _score_symbols(
            model_rows.select(["key", *_NODE_FIELDS]).filter(
                model_rows["key"].is_valid()
            ),
            order,
        )
        vocabulary = model_rows.select(["word", "count"]).filter(
            model_rows["word"].is_valid()
        )
        vocab_words = vocabulary["word"].combine_chunks()
        counts = vocabulary["count"].fill_null(0).to_numpy()
        token_scores = np.log10((counts + 0.5) / smoothed_total)
        end_token_id = vocab_words.index(_END_TOKEN).as_py()
        results = []
        for batch in map(batches.decompressed, block["docs"]):
            words, n_words = batches.split_words(batch["text"])
            token_ids = np.insert(
                pc.index_in(words, vocab_words).to_numpy(),
                np.cumsum(n_words),
                end_token_id,
            )
            ngrams, n_bytes = _extract_ngrams(batch["text"], order)
            token_offsets = batches.lengths_to_offsets(n_words + 1)[:-1]
            byte_offsets = batches.lengths_to_offsets(n_bytes)[:-1]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": n_words + 1,
                "n_known": np.add.reduceat(
                    counts[token_ids] > 0, token_offsets, dtype=np.int64
                ),
                "base_score": np.add.reduceat(token_scores[token_ids], token_offsets),
                "n_bytes": n_bytes,
                "score": np.add.reduceat(
                    symbol_scores.to_numpy()[symbol_scores.index.get_indexer(ngrams)],
                    byte_offsets,
                ),
            }
            results.append(pa.table(columns))
            pa.default_memory_pool().release_unused()
        return pa.concat_tables(results)

    blocks, n_blocks = _blocks(docs, block_bytes)
    nodes = _lookup_block_rows(
        blocks,
        model.trie,
        lambda texts: _count_ngrams(texts, order),
        expand_backoff_keys,
    )
    words = _lookup_block_rows(blocks, model.words, _count_tokens).withColumnRenamed(
        "key", "word"
    )
    model_rows = nodes.unionByName(words, allowMissingColumns=True)
    blocks, model_rows = (
        df.repartitionById(n_blocks, "block").groupBy("block")
        for df in (blocks, model_rows)
    )
    return _with_bits_per_byte(
        blocks.cogroup(model_rows).applyInArrow(score_block, _SCORES_SCHEMA)
    )


class _HistoryIndex:
    """Index of `keys` at the positions `places` in concatenated texts.

    `text_starts` maps each position to the start offset of its text.
    """

    def __init__(
        self, keys: np.ndarray, places: np.ndarray, text_starts: np.ndarray
    ) -> None:
        self._lists = pd.factorize(keys)[0] * len(keys)
        self._begins = text_starts
        self._entries = np.sort(self._lists[places] + places)

    def _found(
        self, key_positions: np.ndarray, end_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._entries.searchsorted(
            self._lists[key_positions] + self._begins[end_positions]
        )
        return (
            starts,
            self._entries.searchsorted(self._lists[key_positions] + end_positions)
            - starts,
        )

    def count(self, key_positions: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        """Count occurrences of each key at `key_positions` before the paired end position, in that position's text."""
        return self._found(key_positions, end_positions)[1]

    def earlier(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the earlier positions with the same text and key as each of `places`, and the count for each."""
        starts, lengths = self._found(places, places)
        return (
            self._entries[batches.ranges(starts, lengths)] % len(self._lists),
            lengths,
        )


def _score_symbols_adaptively(
    ngrams: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Score symbols like `_score_symbols`, using only counts from the preceding symbols of the same text."""
    pending = positions = np.arange(len(ngrams))
    scores = np.zeros(len(ngrams))
    text_starts = np.repeat(batches.lengths_to_offsets(lengths)[:-1], lengths)
    excluded_positions = positions[:0]
    n_excluded_symbols = np.zeros(len(ngrams), np.int64)
    for length in range(order, -1, -1):
        keys = _suffix_keys(ngrams, length + 1)
        ngram_index = _HistoryIndex(keys, positions, text_starts)
        context_index = _HistoryIndex(keys >> 8, positions, text_starts)
        symbol_counts = ngram_index.count(pending, pending)
        parent_indices = batches.lengths_to_parent_indices(n_excluded_symbols)
        excluded_count = np.bincount(
            parent_indices,
            ngram_index.count(excluded_positions, pending[parent_indices]),
            len(pending),
        )
        # Each escape adds a new distinct symbol to its context.
        escape_index = _HistoryIndex(
            keys >> 8, pending[symbol_counts == 0], text_starts
        )
        n_distinct = escape_index.count(pending, pending)
        weight = np.where(symbol_counts > 0, symbol_counts, n_distinct)
        total_weight = (
            context_index.count(pending, pending) - excluded_count + n_distinct
        )
        scores[pending] += np.log10(np.maximum(weight, 1) / np.maximum(total_weight, 1))
        pending = pending[symbol_counts == 0]
        excluded_positions, n_excluded_symbols = escape_index.earlier(pending)
    scores[pending] -= np.log10(_ALPHABET_SIZE - n_excluded_symbols)
    return scores


def score_adaptively(docs: DataFrame, order: int = 4) -> DataFrame:
    """Score each `text` in a single scan with an adaptive PPM model that starts empty and learns only from that text.

    `n_bytes`, `score` and `bits_per_byte` are defined as in `score_documents`. Bits per byte are low for repetitive
    text and high for random text, regardless of language.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. A null, empty or blank text
    is scored as just the end-of-text marker, and long texts are not truncated. Other columns are ignored, and empty
    input gives empty output.
    """
    _check_order(order)

    def score_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(batch_iter):
            ngrams, n_bytes = _extract_ngrams(_normalize_texts(batch["text"]), order)
            scores = np.add.reduceat(
                _score_symbols_adaptively(ngrams, n_bytes, order),
                batches.lengths_to_offsets(n_bytes)[:-1],
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "score": scores}
            )

    return _with_bits_per_byte(
        select_texts(docs).mapInArrow(
            score_partition, "doc_id bigint, n_bytes bigint, score double"
        )
    )

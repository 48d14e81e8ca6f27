"""Predefined corpus queries. Each takes a SparkSession and a directory of tables stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.additive_model import AdditiveModel
from pregame.llm.exact_dedup import find_exact_duplicate_groups
from pregame.llm.filter_interactions import (
    STANDARD_FILTERS,
    audit_filter_orders,
    evaluate_standard_filters,
)
from pregame.llm.frames import is_held_out, small_batches
from pregame.llm.html_examples import generate_example_pages
from pregame.llm.html_extraction import extract_main_text, train_block_tree
from pregame.llm.jaccard_join import find_near_duplicate_groups
from pregame.llm.language_model import score_documents, train_language_model
from pregame.llm.licenses import scan_licenses
from pregame.llm.mixing import mix_sources, compute_sampling_rates
from pregame.llm.neighbours import find_nearest_neighbours
from pregame.llm.packing import pack_examples
from pregame.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from pregame.llm.quality_classifier import score_quality, train_quality_model
from pregame.llm.quality_rules import evaluate_quality_rules, fit_language_references
from pregame.llm.tokenizing import resolve_tokenizer_path
from pregame.sources.tables import table_path
from pregame.storage import staged

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS = 3
QUERY_ID_STEP = 100


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train a quality model on `docs` using the labels in `data_dir`, excluding the held-out fold."""
    return train_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(
            ~is_held_out(QUALITY_FOLDS)
        ),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences, returning each chunk with its token `ids` and their checksum."""
    chunks = pack_examples(docs, resolve_tokenizer_path(TOKENIZER), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset", "example_id"
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under PPM and unigram models, both trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    with small_batches(spark):
        model = train_language_model(docs.filter(~held_out))
        scores = staged(score_documents(docs, model))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    with small_batches(spark):
        return staged(pack_documents(read_corpus_table(spark, data_dir)).drop("ids"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and language divergence rules."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_quality_rules(docs, fit_language_references(docs))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled epoch of the corpus, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    return mix_sources(docs, compute_sampling_rates(docs)).selectExpr(
        "doc.*", "* EXCEPT (doc)"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and positions of license mentions in each document, and the license notices it contains."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        train_block_tree(generate_example_pages(spark)),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir)
    scores = score_quality(docs, build_quality_model(spark, docs, data_dir))
    return scores.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    with small_batches(spark):
        return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
            "doc_id", "n_shingles", "component_id"
        )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The highest id in each group is marked as kept."""
    with small_batches(spark):
        return find_exact_duplicate_groups(
            read_corpus_table(spark, data_dir), keep_largest=True
        ).drop("text_hash")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic texts each of five cleaning filters removes per source, in every filter order."""
    filter_results = evaluate_standard_filters(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return audit_filter_orders(
        filter_results,
        STANDARD_FILTERS,
        "source",
        {"good_lost": "is_good", "toxic_lost": "is_toxic"},
    )

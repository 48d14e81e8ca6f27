"""Pipeline from raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes a Spark session, the output of the previous stage, and the data directory. All but the last
preserve their input columns. See each stage's operator for how it handles nulls, duplicate rows, empty tables
and extra columns. No stage truncates very long texts.

Stages that process text in Python leave small Arrow batches enabled on the session, because their results are
evaluated lazily at write time. `run` restores the original setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.frames import small_batches, use_small_batches
from pregame.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from pregame.llm.mixing import mix_sources, compute_sampling_rates
from pregame.llm.personal_data import redact_personal_data
from pregame.llm.quality_classifier import filter_high_quality
from pregame.llm.queries import pack_documents, build_quality_model, read_corpus_table
from pregame.storage import staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty and long text is scored in full. Ties are kept. Without labels, all rows are kept.
    """
    use_small_batches(spark)
    return filter_high_quality(docs, build_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Rows with no words are all kept; other duplicate rows are kept once. Long texts are compared in full.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags and recompute `n_chars`.

    No rows are dropped. Rows with null text keep their `n_chars`, and long texts are scanned in full.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source (including null) by the square root of its size.

    Upsampled copies of a document keep its id and full text.
    """
    return mix_sources(docs, compute_sampling_rates(docs)).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences. Each copy of a document gets its own `example_id`.

    Null text yields only the end-of-document token, and long text is split into as many chunks as needed.
    """
    use_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    with small_batches(spark):
        for _, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir))
    return docs

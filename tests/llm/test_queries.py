"""End-to-end tests for the built-in corpus queries on the sample tables."""

import hashlib
import zlib
from html.parser import HTMLParser

import pytest
from tokenizers import Tokenizer

from pregame.llm import queries, queries_sql
from pregame.llm.frames import BATCH_SETTING
from pregame.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import words
from tests.llm.test_jaccard_join import shingles
from tests.support import assert_same_rows, run_sql, run_queries_concurrently

QUERIES = (
    queries.near_duplicates,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.packed_sequences,
    queries.embedding_neighbours,
    queries.mixed_sources,
    queries.license_report,
    queries.page_texts,
    queries.personal_data_report,
    queries.quality_scores,
)


@pytest.fixture(scope="module")
def rows_of(spark, sample_dir):
    results = run_queries_concurrently(spark, dict.fromkeys(QUERIES, sample_dir))
    return lambda query: results[query].result().to_pylist()


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def quality(spark, sample_dir):
    return dict(
        queries.read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_language_model_compresses_held_out_fold(rows_of, texts):
    rows = rows_of(queries.language_model_scores)
    held_out = [row for row in rows if row["held_out"]]
    assert sorted(row["doc_id"] for row in held_out) == [
        doc_id for doc_id in sorted(texts) if fold(doc_id, 5) == 1
    ]
    assert rows[0]["train_tokens"] == sum(
        len(words(text)) + 1 for doc_id, text in texts.items() if fold(doc_id, 5) != 1
    )
    assert sum(row["bits_per_byte"] for row in held_out) < 3 * len(held_out)


def test_packed_sequences_have_valid_checksums_and_low_padding(rows_of, texts):
    pieces = rows_of(queries.packed_sequences)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    assert sum(piece["length"] for piece in pieces) > 0.98 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )
    for piece in pieces[:100]:
        doc_token_ids = [
            *tokenizer.encode(texts[piece["doc_id"]], add_special_tokens=False).ids,
            1,
        ]
        piece_token_ids = doc_token_ids[piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in piece_token_ids)
        )


def test_returns_ten_neighbours_for_every_hundredth_embedding(rows_of):
    actual = sorted(
        (row["query_id"], row["rank"]) for row in rows_of(queries.embedding_neighbours)
    )
    assert actual == [
        (query_id, rank) for query_id in range(0, 500, 100) for rank in range(1, 11)
    ]


def test_divergence_rules_and_classifier_agree_with_labels(rows_of, quality):
    rule_results = [
        row
        for row in rows_of(queries.quality_verdicts)
        if row["doc_id"] in quality and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == quality[row["doc_id"]] for row in rule_results
    ) > 0.98 * len(rule_results)
    predictions = [
        row
        for row in rows_of(queries.quality_scores)
        if row["doc_id"] in quality and row["held_out"]
    ]
    assert {row["doc_id"] for row in predictions} == {
        doc_id for doc_id in quality if fold(doc_id, 3) == 1
    }
    assert sum(
        row["predicted"] == quality[row["doc_id"]] for row in predictions
    ) > 0.98 * len(predictions)


def test_source_mix_is_about_one_epoch_and_preserves_text(rows_of, texts):
    rows = rows_of(queries.mixed_sources)
    assert len(rows) == pytest.approx(len(texts), rel=0.1)
    assert all(row["text"] == texts[row["doc_id"]] for row in rows)


class ArticleReader(HTMLParser):
    """Reference parser that extracts the text lines of a page's `article` element."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.lines = False, [""]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.inside |= tag == "article"
        self.lines += [""] * (tag in ("h1", "p", "br"))

    def handle_endtag(self, tag):
        self.inside &= tag != "article"

    def handle_data(self, data):
        self.lines[-1] += data * self.inside


def test_extracted_article_text_matches_reference_parser(spark, sample_dir, rows_of):
    pages = dict(
        queries.read_corpus_table(spark, sample_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    for row in rows_of(queries.page_texts):
        lines = (
            " ".join(line.split())
            for line in ArticleReader(pages.pop(row["page_id"])).lines
        )
        assert row["text"] == "\n".join(filter(None, lines))
        assert row["n_chars"] == len(row["text"]) > 0 and "©" not in row["text"]
    assert not pages


def test_near_duplicate_pairs_share_a_component(rows_of, texts):
    component_by_doc = {
        row["doc_id"]: row["component_id"] for row in rows_of(queries.near_duplicates)
    }
    docs_by_size = sorted(
        ((shingles(text), doc_id) for doc_id, text in texts.items()),
        key=lambda pair: len(pair[0]),
    )
    linked_ids = set()
    for i, (smaller_set, left_id) in enumerate(docs_by_size):
        for larger_set, right_id in docs_by_size[i + 1 :]:
            if 5 * len(smaller_set) < 4 * len(larger_set):
                break
            if 9 * len(smaller_set & larger_set) >= 4 * (
                len(smaller_set) + len(larger_set)
            ):
                assert component_by_doc[left_id] == component_by_doc[right_id]
                linked_ids |= {left_id, right_id}
    assert linked_ids and all(
        component_by_doc[doc_id] == doc_id for doc_id in texts.keys() - linked_ids
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.filter_orders, queries_sql.FILTER_ORDERS_SQL),
    ],
    ids=["exact duplicates", "filter orders"],
)
def test_query_matches_sql_and_preserves_session_config(
    spark, sample_dir, query, statement
):
    assert_same_rows(
        query(spark, sample_dir),
        run_sql(sample_dir, statement, ["documents", "labels"]),
    )
    assert spark.conf.get(BATCH_SETTING, None) is None

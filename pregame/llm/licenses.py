"""Licence detection using a positional inverted index of rare words.

The index maps each word to its positions in each template. A text's rarest licence words serve as anchors. Where
two anchors agree on the template's start offset, the passage is scored against the template and must contain its
key phrases. Inverse document frequency (IDF) is computed over the whole corpus. The index is as small as the
templates, so it is serialized in the task closure and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.llm import batches
from pregame.llm.frames import select_texts
from pregame.llm.license_templates import LICENSE_NAMES, TEMPLATES, Template

_ANCHORS = 4
# Maximum offset of a word from its expected position, to allow for inserted or deleted words.
_SLACK = 5
_MENTION_SCORE = 0.5
# Words consist of digits, letters and any non-ASCII bytes.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, mentions array<struct<label string, word bigint>>, "
    "notices array<struct<label string, start bigint, end bigint, score double>>"
)
_MENTIONS_TYPE = pa.list_(pa.struct({"label": pa.string(), "word": pa.int64()}))
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class _Notice(NamedTuple):
    label: str
    start: int
    end: int
    score: float


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = np.frombuffer(
        batches.concat_bytes(texts).tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    return batches.split_words(
        batches.to_binary_array(normalized, batches.byte_lengths(texts)).view(
            pa.string()
        )
    )


def _places(word_ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start position of every occurrence of `phrase` in `word_ids`."""
    positions = np.flatnonzero(
        word_ids[: max(0, len(word_ids) - len(phrase) + 1)] == phrase[0]
    )
    for offset, word_id in enumerate(phrase[1:], 1):
        positions = positions[word_ids[positions + offset] == word_id]
    return positions


class _Vocabulary:
    """Maps the words of the given phrases to integer ids. Out-of-vocabulary words share the last id."""

    def __init__(self, phrases: Sequence[str]) -> None:
        words, lengths = _words(pa.array(phrases, pa.string()))
        if not lengths.all():
            raise ValueError(
                "Every template, key phrase and name needs at least one word."
            )
        self._words = words.unique().to_pylist()
        self.size = len(self._words) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened word ids of `texts` and the word count of each text."""
        words, lengths = _words(texts)
        return (
            pc.index_in(words, pa.array(self._words, pa.string()))
            .fill_null(self.size - 1)
            .to_numpy(),
            lengths,
        )

    def phrase(self, text: str) -> np.ndarray:
        """Encode a single phrase as word ids."""
        return self.encode(pa.array([text]))[0]

    def presence(self, word_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the boolean document-term matrix of the encoded texts."""
        present = np.zeros((len(lengths), self.size), bool)
        present[batches.lengths_to_parent_indices(lengths), word_ids] = True
        return present


class _TemplateIndex:
    """Positional postings and IDF word weights for each template."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: _Vocabulary,
        idf: np.ndarray,
        min_score: float,
    ) -> None:
        self._labels = [template.label for template in templates]
        self._idf = idf
        self._least_score = min_score
        self._codes = [vocabulary.phrase(template.text) for template in templates]
        self._key_phrases = [
            list(map(vocabulary.phrase, template.key_phrases)) for template in templates
        ]
        self._postings = [
            {
                word_id: np.flatnonzero(word_ids == word_id)
                for word_id in sorted(set(word_ids), key=lambda i: (-idf[i], i))
            }
            for word_ids in self._codes
        ]
        weights = [
            np.bincount(word_ids, idf[word_ids] / idf[word_ids].sum(), vocabulary.size)
            for word_ids in self._codes
        ]
        self._shares = np.reshape(weights, (-1, vocabulary.size)).T

    def within_reach(self, present: np.ndarray) -> np.ndarray:
        """Return a text-by-template mask of the pairs that could reach the minimum score, ignoring word positions."""
        return present @ self._shares >= self._least_score - 1e-9

    def notices(
        self, word_ids: np.ndarray, present: np.ndarray, template_ids: np.ndarray
    ) -> list[_Notice]:
        """Find one text's matches for `template_ids`. Where matches mostly overlap, keep the highest-weighted one."""
        candidates = (
            (template_id, start)
            for template_id in template_ids
            for start in self._starts(word_ids, present, template_id)
        )
        matches = filter(
            None,
            (
                self._verified(word_ids, template_id, start)
                for template_id, start in candidates
            ),
        )
        covered = np.zeros(len(word_ids), bool)
        selected = []
        for _, notice in sorted(
            matches, key=lambda match: (-round(match[0], 6), -match[1].score, match[1])
        ):
            if covered[notice.start : notice.end].mean() < 0.5:
                covered[notice.start : notice.end] = True
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice.start)

    def _starts(
        self, word_ids: np.ndarray, present: np.ndarray, template_id: int
    ) -> np.ndarray:
        """Return the template start offsets supported by at least two anchor words, or by the only anchor."""
        postings = self._postings[template_id]
        anchors = [word_id for word_id in postings if present[word_id]][:_ANCHORS]
        starts_by_anchor = [
            (np.flatnonzero(word_ids == word_id)[:, None] - postings[word_id]).ravel()
            for word_id in anchors
        ]
        starts = np.concatenate(starts_by_anchor)
        anchor_indices = batches.lengths_to_parent_indices(
            [len(s) for s in starts_by_anchor]
        )
        if len(anchors) == 1:
            return starts
        order = starts.argsort(kind="stable")
        anchors_agree = (np.diff(starts[order]) <= _SLACK) & (
            np.diff(anchor_indices[order]) != 0
        )
        return np.unique(starts[order[:-1][anchors_agree]])

    def _verified(
        self, word_ids: np.ndarray, template_id: int, start: int
    ) -> tuple[float, _Notice] | None:
        """Verify a candidate. Return the total IDF weight of its aligned words and its notice, or None if it fails."""
        expected = self._codes[template_id]
        passage_start = max(0, start - _SLACK)
        passage = word_ids[passage_start : max(0, start + len(expected) + _SLACK)]
        if not all(
            len(_places(passage, phrase)) for phrase in self._key_phrases[template_id]
        ):
            return None
        distances = np.abs(
            passage_start
            + np.arange(len(passage))
            - (start + np.arange(len(expected)))[:, None]
        )
        distances[expected[:, None] != passage] = _SLACK + 1
        matched = distances.min(axis=1) <= _SLACK
        weight = self._idf[expected[matched]].sum()
        positions = passage_start + distances.argmin(axis=1)[matched]
        score = min(1.0, weight / self._idf[expected].sum())
        if score < self._least_score:
            return None
        return weight, _Notice(
            self._labels[template_id],
            int(positions.min()),
            int(positions.max()) + 1,
            score,
        )


def _compute_idf(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    def count_doc_frequencies(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(vocabulary.size, np.int64)
        n_docs = 0
        for batch in batches.slice_batches(record_batches):
            doc_freq += vocabulary.presence(*vocabulary.encode(batch["text"])).sum(
                axis=0
            )
            n_docs += len(batch)
        yield pa.record_batch(
            {
                "code": np.arange(len(doc_freq)),
                "having": doc_freq,
                "docs": np.full(len(doc_freq), n_docs),
            }
        )

    counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "code bigint, having bigint, docs bigint"
    )
    idf = dict(
        counts.groupBy("code")
        .agg(F.log((F.sum("docs") + 1) / (F.sum("having") + 1)))
        .collect()
    )
    return 1 + np.array([idf.get(word_id, 0.0) for word_id in range(vocabulary.size)])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_score: float = 0.7,
) -> DataFrame:
    """Detect licences in each document's full `text`. Positions are zero-based offsets into its `n_words` words.

    - `mentions` `(label, word)` are all occurrences of the phrases in `names`.
    - `notices` `(label, start, end, score)` are the passages that contain a template's key phrases and at least
      `min_score` of its words, weighted by IDF, near their expected positions.
    - `labels` are the sorted, distinct labels of both. `score` is the highest notice score, falling back to 0.5
      if there is a mention and 0 otherwise.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null and empty texts have
    no words or labels, and long texts are not truncated. Ties between overlapping notices go to the label that
    sorts first. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < min_score <= 1:
        raise ValueError("The least score must be above 0 and at most 1.")
    texts = select_texts(docs)
    vocabulary = _Vocabulary(
        [
            *names,
            *(
                text
                for template in templates
                for text in (template.text, *template.key_phrases)
            ),
        ]
    )
    index = _TemplateIndex(
        templates, vocabulary, _compute_idf(texts, vocabulary), min_score
    )
    encoded_names = [
        (label, vocabulary.phrase(phrase)) for phrase, label in names.items()
    ]

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches):
            word_ids, n_words = vocabulary.encode(batch["text"])
            offsets = batches.lengths_to_offsets(n_words)
            present = vocabulary.presence(word_ids, n_words)
            mentions = [[] for _ in n_words]
            notices = [[] for _ in n_words]
            for label, phrase in encoded_names:
                positions = _places(word_ids, phrase)
                for position, row in zip(
                    positions, offsets.searchsorted(positions, "right") - 1
                ):
                    if position + len(phrase) <= offsets[row + 1]:
                        mentions[row].append((label, position - offsets[row]))
            is_candidate = index.within_reach(present)
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                doc_word_ids = word_ids[offsets[row] : offsets[row + 1]]
                notices[row] = index.notices(
                    doc_word_ids, present[row], np.flatnonzero(is_candidate[row])
                )
            columns = [
                batch["doc_id"],
                pa.array(n_words),
                pa.array(mentions, _MENTIONS_TYPE),
                pa.array(notices, _NOTICES_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "mentions", "notices"])

    labels = F.sort_array(F.array_union("mentions.label", "notices.label"))
    score = F.coalesce(
        F.array_max("notices.score"),
        F.when(F.size("mentions") > 0, _MENTION_SCORE),
        F.lit(0.0),
    )
    return texts.mapInArrow(scan_partition, _SCAN_SCHEMA).withColumns(
        {"labels": labels, "score": score}
    )

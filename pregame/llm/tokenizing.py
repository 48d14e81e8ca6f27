"""Turning texts into token ids inside a task."""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pregame.llm import batches

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 700_000
_PLAIN_WORD_RE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!#$%&*,.:;?]*)")
_PROBE_TEXT = "It's  a TEST,\n\tsaid 2 Cafés... Straße?! so: #1 this; that% ."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIdCache(dict):
    """The ids of each word as bytes, worked out on first use. Forms of a word by case or punctuation share the work."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        splitter = tokenizer.pre_tokenizer
        # How the vocabulary spells each accented letter.
        self._spellings = list(map(chr, range(256)))
        for code in range(ord("ß"), 256) if splitter else ():
            self._spellings[code] = "".join(
                piece for piece, _ in splitter.pre_tokenize_str(chr(code))
            )

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            ids = _pack_ids([token.id for token in self._tokenize(word)])
        elif not (plain := _PLAIN_WORD_RE.fullmatch(word)) or not plain[1]:
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif (letters := plain[1].lower()) != word:
            ids = self[letters] + self[plain[2]]
        else:
            ids = _pack_ids(
                [token.id for token in self._tokenize(word.translate(self._spellings))]
            )
        self[word] = ids
        return ids


class Encoder:
    """A `tokenizers` tokenizer for Arrow arrays, which adds no special tokens.

    Some tokenizers drop white space and case and part letters from punctuation. If a probe shows that, a text's
    ids are put together from those of its words, which saves most of the work. Others get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = _WordIdCache(self._tokenizer)
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = not any(
            _PLAIN_WORD_RE.fullmatch(token) or re.search(r"\s", token)
            for token in added
        )
        self._by_word &= self._whole(_PROBE_TEXT) == b"".join(
            self._word_ids[word] for word in _PROBE_TEXT.split()
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """The ids of each of `texts`, as the bytes of an array of `ID`."""
        if not self._by_word:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        if len(self._word_ids) > _REMEMBERED_WORDS:
            self._word_ids.clear()
        words, n_words = batches.split_words(texts)
        words = words.dictionary_encode()
        distinct = list(
            map(
                self._word_ids.__getitem__,
                words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids = pa.array(distinct, pa.binary()).take(words.indices)
        ends = batches.lengths_to_offsets(batches.byte_lengths(ids))[
            batches.lengths_to_offsets(n_words)
        ]
        return batches.to_binary_array(batches.concat_bytes(ids), np.diff(ends))

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

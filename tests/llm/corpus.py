"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pregame.sources.tables import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (903, "one"),
    (904, "Ünï ÜNÏ ünï 😀 a\x00b ﻿c d"),
    (None, "a row without an id"),
]


def generate_prose(seed, n_words):
    """Generate sentences that mix stop words with random pseudo-words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(
            rng.choices(
                ["ta", "ren", "lo", "mi", "sha", "ko", "ver", "un", "di"],
                k=rng.randint(2, 4),
            )
        )

    return " ".join(
        generate_word() + ("." if i % 11 == 10 else "") for i in range(n_words)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add dummy columns with the given names to test for column name collisions."""
    return df.selectExpr("*", *(f"map('not', 'this') AS `{name}`" for name in names))


def lower(text):
    return (text or "").translate(_TO_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)

"""Quality rules for length, repetition and divergence from a language reference, using only DataFrame functions.

The reference table has one row per language and is fitted on the full corpus. A bounded number of references are
inlined in the query plan as literals, and the rest are joined on `lang`. Evaluation then takes a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pregame.llm.frames import let, select_texts, with_columns_computed_once
from pregame.operators.skew import salted_lookup_join
from pregame.session import run_concurrently
from pregame.storage import staged

_SYMBOL_CHARACTERS = "#*$%&|<>"
# Sentence punctuation of the Latin, Chinese and Japanese, Arabic and Indic scripts.
_PUNCTUATION = r""".,;:'"()。，、；：（）「」،؛।\p{Pd}\p{Pi}\p{Pf}"""
# Histogram bins between whitespace (first) and other letters (last): uppercase, digits, punctuation, other symbols.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    _PUNCTUATION,
    rf"[^\s\p{{L}}\p{{M}}\p{{N}}{_PUNCTUATION}]",
)
# Listing the letters individually lets the regex engine compile them into a lookup table.
_LOWERCASE_LETTERS = "".join(filter(str.islower, map(chr, range(256))))
_SHARE_DIGITS = 3
_REFERENCE_FIELDS = ("lang", "class_shares", "common_words", "word_shares")
_REFERENCE_SCHEMA = "struct<lang string, class_shares array<double>, common_words array<string>, word_shares array<double>>"
_BROADCAST_LANGUAGES = 10_000


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum Jensen-Shannon `distance` for a histogram, applied only to texts of at least `min_length` words.

    The threshold is relaxed for short texts to allow for sampling noise.
    """

    distance: float
    min_length: int

    def is_exceeded(self, distance: Column, length: Column, n_bins: int) -> Column:
        """Check whether `distance` exceeds the threshold for a histogram of `n_bins` bins over `length` words."""
        sampling_bias = (n_bins - 1) / (8 * math.log(2)) / F.greatest(length, F.lit(1))
        return F.coalesce(
            (length >= self.min_length)
            & (distance**2 > self.distance**2 + sampling_bias),
            F.lit(False),
        )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance (0 to 1) between a histogram and a distribution on the same bins; null if counts sum to 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(total: Column) -> Column:
        terms = F.zip_with(
            counts,
            shares,
            lambda count, q: kl_term(count / total, q) + kl_term(q, count / total),
        )
        return F.when(total > 0, F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0))))

    return _array_sum(counts, compute_distance)


def _array_sum(
    values: Column | str, then: Callable[[Column], Column] | None = None
) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x, then)


def _words(text: Column | str) -> Column:
    # Normalize whitespace first, since splitting on a single literal character avoids the regex engine.
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _with_class_counts(texts: DataFrame) -> DataFrame:
    """Add `length`, `class_counts` and `n_symbols`.

    Spaces, periods, commas and lowercase Latin letters are stripped first, leaving little text to classify.
    """
    texts = with_columns_computed_once(
        texts, length=F.length("text"), unspaced=F.replace("text", F.lit(" "))
    )
    stripped = F.replace(F.replace("unspaced", F.lit(".")), F.lit(","))
    texts = with_columns_computed_once(
        texts,
        n_spaces=F.octet_length("text") - F.octet_length("unspaced"),
        n_stops=F.octet_length("unspaced") - F.octet_length(stripped),
        rest=F.regexp_replace(stripped, f"[{_LOWERCASE_LETTERS}]+", ""),
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rest", f"[^{char_class}]+", ""))

    uppercase, digits, punctuation, others = map(count_chars, _CHARACTER_CLASSES)
    counts = F.array(
        F.col("n_spaces") + count_chars(r"\s"),
        uppercase,
        digits,
        F.col("n_stops") + punctuation,
        others,
    )
    with_letters = let(
        counts,
        lambda bins: F.array_append(
            bins, (F.col("length") - _array_sum(bins)).cast("int")
        ),
    )
    return with_columns_computed_once(
        texts, class_counts=with_letters, n_symbols=count_chars(_SYMBOL_CHARACTERS)
    )


def fit_language_references(docs: DataFrame, n_common: int = 16) -> DataFrame:
    """Materialize one row per `lang`, however rare, with its `documents` count and reference distributions.

    `class_shares` is based on the median per-document share of each character class, which is robust to outliers.
    `common_words` holds the `n_common` most frequent alphabetic words, with ties broken lexicographically.
    `word_shares` holds their relative frequencies, followed by that of all other words combined. A null `lang` is its
    own group. Null and empty texts are ignored, rows are not deduplicated, and a language with no alphabetic words
    gets no reference.
    """
    texts = select_texts(docs, "lang").filter("text != ''")

    shares = F.transform(
        "class_counts", lambda count: F.round(count / F.col("length"), _SHARE_DIGITS)
    )
    shares = with_columns_computed_once(_with_class_counts(texts), shares=shares)
    medians = (
        F.median(F.col("shares")[index]) for index in range(len(_CHARACTER_CLASSES) + 2)
    )
    class_stats = shares.groupBy("lang").agg(
        F.count("*").alias("documents"), F.array(*medians).alias("medians")
    )

    # Words ending in a period or comma only contribute to the total, so they can share one grouping key.
    word = F.expr("if(endswith(word, '.') OR endswith(word, ','), '.', word) AS word")
    word_counts = (
        texts.select("lang", F.explode(_words("text")).alias("word"))
        .groupBy("lang", word)
        .count()
    )
    # Rank non-alphabetic words last instead of filtering them first, so both uses of the counts share one shuffle.
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]+\z")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(
            F.desc(is_alphabetic), F.desc("count"), "word"
        )
    )
    common_words = word_counts.withColumn("place", rank).filter(
        (F.col("place") <= n_common) & is_alphabetic
    )
    totals = word_counts.groupBy("lang").agg(
        F.expr("NULL AS word"), F.sum("count").alias("count"), F.expr("0 AS place")
    )

    ranked = F.sort_array(F.collect_list(F.struct("place", "word", "count")))
    vocabularies = (
        totals.union(common_words).groupBy("lang").agg(ranked.alias("ranked"))
    )

    class_stats, vocabularies = run_concurrently(
        docs.sparkSession, lambda: staged(class_stats), lambda: staged(vocabularies)
    )
    total = F.get("ranked", 0)["count"]
    top_words = F.slice("ranked", 2, n_common)
    counts = F.array_append(
        top_words["count"].cast("array<double>"), total - _array_sum(top_words["count"])
    )
    return staged(
        class_stats.join(
            vocabularies, class_stats["lang"].eqNullSafe(vocabularies["lang"])
        )
        .filter((F.size("ranked") > 1) & (_array_sum("medians") > 0))
        .select(
            class_stats["lang"],
            "documents",
            F.transform("medians", lambda median: median / _array_sum("medians")).alias(
                "class_shares"
            ),
            top_words["word"].alias("common_words"),
            F.transform(counts, lambda count: count / total).alias("word_shares"),
        )
    )


def _with_language_reference(texts: DataFrame, references: DataFrame) -> DataFrame:
    """Left join `references` on `lang`, adding the matching reference as `own` (null if unmatched)."""
    lookup = references.filter("lang IS NOT NULL").select(
        "lang", F.struct(*_REFERENCE_FIELDS).alias("own")
    )
    n_languages = lookup.count()
    if n_languages == 0:
        return texts.withColumn("own", F.lit(None).cast(_REFERENCE_SCHEMA))
    if n_languages <= _BROADCAST_LANGUAGES:
        return texts.join(F.broadcast(lookup), "lang", "left")
    return salted_lookup_join(texts, lookup, ["lang"], by="doc_id")


def _is_language_in(langs: Sequence[str | None]) -> Column:
    return F.coalesce(
        F.col("lang").isin([lang for lang in langs if lang is not None]), F.lit(False)
    ) | (F.isnull("lang") & F.lit(None in langs))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by a trigram that occurs more than once in the text.

    Sorting integers is cheap, so trigrams are first sorted by a short hash. Only those with matching hashes are
    compared as strings.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [F.get("words", index) for index in (start, start + 1, start + 2)]

    def find_adjacent_duplicates(
        sorted_col: str, are_equal: Callable[[Column, Column], Column]
    ) -> Column:
        pairs = F.arrays_zip(
            F.col(sorted_col).alias("one"),
            F.slice(sorted_col, 2, F.size(sorted_col)).alias("next"),
        )
        equal_pairs = F.filter(pairs, lambda pair: are_equal(pair["one"], pair["next"]))
        return let(
            equal_pairs, lambda matches: F.concat(matches["one"], matches["next"])
        )

    def resolve_trigram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("run"), start.alias("start")
        )

    trigrams = F.arrays_zip(
        *(
            F.slice("words", first, F.greatest(F.col("n_words") - 2, F.lit(0)))
            for first in (1, 2, 3)
        )
    )
    hashed = F.transform(
        trigrams,
        lambda trigram, start: F.shiftleft(F.xxhash64(trigram), 32).bitwiseOR(
            start.cast("bigint")
        ),
    )
    df = with_columns_computed_once(df, by_hash=F.sort_array(hashed))
    candidates = F.array_distinct(
        find_adjacent_duplicates(
            "by_hash", lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
        )
    )
    df = with_columns_computed_once(
        df, by_spelling=F.sort_array(F.transform(candidates, resolve_trigram))
    )
    duplicate_starts = F.array_distinct(
        find_adjacent_duplicates(
            "by_spelling", lambda left, right: left["run"] == right["run"]
        )["start"]
    )
    covered = F.flatten(
        F.transform(
            duplicate_starts, lambda start: F.array(start, start + 1, start + 2)
        )
    )
    return with_columns_computed_once(
        df, n_repeat_words=F.coalesce(F.array_size(F.array_distinct(covered)), F.lit(0))
    )


def _with_nearest_reference(df: DataFrame, references: Sequence[Row]) -> DataFrame:
    """Add `nearest`, the best match among `references` and the `own` column, with its word and character distances.

    Selects the reference whose common words occur most in the text, provided they reach half their expected count.
    Otherwise falls back to the reference for the text's `lang`, or the closest one if `lang` is null. Any remaining
    text is in a language with no reference: it has a null word distance and is matched by character distance.
    """
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    df = with_columns_computed_once(
        df, common=F.sort_array(F.filter("words", lambda word: word.isin(vocabulary)))
    )
    run_ends = F.transform(
        "common",
        lambda word, index: F.when(
            ~word.eqNullSafe(F.get("common", index + 1)), index + 1
        ),
    )
    df = with_columns_computed_once(df, ends=F.array_compact(run_ends))
    counts = F.transform(
        "ends", lambda end, index: end - F.coalesce(F.get("ends", index - 1), F.lit(0))
    )
    distinct_words = F.transform("ends", lambda end: F.get("common", end - 1))
    df = with_columns_computed_once(
        df, counts=F.map_from_arrays(distinct_words, counts)
    )

    def build_histogram(
        reference: Column, count_word: Callable[[Column], Column]
    ) -> Column:
        common_counts = F.transform(
            reference["common_words"], lambda word: F.nvl(count_word(word), F.lit(0.0))
        )
        with_others = let(
            common_counts,
            lambda bins: F.array_append(bins, F.col("n_words") - _array_sum(bins)),
        )
        return F.struct(with_others.alias("counts"), reference.alias("reference"))

    def score_reference(histogram: Column) -> Column:
        reference = histogram["reference"]
        n_common = F.col("n_words") - F.element_at(histogram["counts"], -1)
        n_expected = F.col("n_words") * (1 - F.element_at(reference["word_shares"], -1))
        usage_sort_key = F.when(2 * n_common >= n_expected, 0 - n_common).otherwise(0.0)
        lang_mismatch = ~reference["lang"].eqNullSafe(F.col("lang"))
        is_other_language = (usage_sort_key == 0) & lang_mismatch & F.isnotnull("lang")

        def align_bins(classes: Column) -> Column:
            # Whitespace frequency varies most between languages, so count it as letters in cross-language comparisons.
            letters = classes[0] + F.element_at(classes, -1)
            merged = F.array_append(
                F.slice(classes, 2, len(_CHARACTER_CLASSES)), letters
            )
            return F.when(is_other_language, merged).otherwise(classes)

        classes = align_bins(F.col("class_counts")), align_bins(
            reference["class_shares"]
        )
        return F.struct(
            usage_sort_key.alias("by_use"),
            lang_mismatch.alias("by_name"),
            F.when(
                ~is_other_language,
                jensen_shannon_distance(histogram["counts"], reference["word_shares"]),
            ).alias("words"),
            jensen_shannon_distance(*classes).alias("characters"),
            reference["lang"].alias("lang"),
        )

    literals = (
        F.struct(*(F.lit(reference[name]) for name in _REFERENCE_FIELDS))
        for reference in references
    )
    shared_histograms = F.transform(
        F.array(*(literal.cast(_REFERENCE_SCHEMA) for literal in literals)).cast(
            f"array<{_REFERENCE_SCHEMA}>"
        ),
        lambda reference: build_histogram(
            reference, lambda word: F.try_element_at("counts", word)
        ),
    )
    own_histogram = build_histogram(
        F.col("own"),
        lambda word: F.col("n_words") - F.size(F.array_remove("words", word)),
    )
    histograms = F.when(F.isnull("own"), shared_histograms).otherwise(
        F.concat(shared_histograms, F.array(own_histogram))
    )
    return with_columns_computed_once(
        df, nearest=F.array_min(F.transform(histograms, score_reference))
    )


def evaluate_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    characters: DistanceThreshold = DistanceThreshold(0.19, 30),
    words: DistanceThreshold = DistanceThreshold(0.24, 100),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_documents: int = 20,
    shared_languages: int = 1000,
) -> DataFrame:
    """Compute quality metrics for each `text` and flag passing documents as `kept`.

    `base_failed` marks texts with fewer than `min_words` words, or with more than `max_repeat_percent` of their words
    in repeated trigrams. Other texts are compared with the reference detected from their common words,
    `reference_lang`, regardless of their `lang`. They are rejected if `character_distance` or `word_distance` exceeds
    its threshold.

    Every text is evaluated, however rare its language. A reference is used if it was fitted on at least
    `min_documents` documents or, if none was, has the highest document count. A text whose language has no reference
    is evaluated on character distance alone, against the closest reference. Common-word detection covers the
    `shared_languages` largest languages; other references apply only to texts with a matching `lang`.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null and empty texts have zero
    counts and null distances, and fail. Long texts are not truncated. Ties between references are broken by language
    name. Other columns are ignored, and empty input produces empty output.
    """
    max_documents, n_word_bins = references.agg(
        F.max("documents"), F.max(F.size("word_shares"))
    ).first()
    references = references.filter(
        F.col("documents") >= min(min_documents, max_documents or 0)
    )
    top_references = references.orderBy(F.desc("documents"), "lang").take(
        shared_languages
    )
    texts = _with_language_reference(
        select_texts(docs, "lang"),
        references.filter(~_is_language_in([row.lang for row in top_references])),
    )

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    df = with_columns_computed_once(texts, words=_words("text"), lines=lines)
    df = with_columns_computed_once(
        df,
        n_words=F.size("words"),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
    )
    df = _with_class_counts(_with_repeated_words(df))
    df = _with_nearest_reference(df, top_references).withColumn(
        "word_chars", F.expr("length - class_counts[0]")
    )

    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    df = df.withColumns({name: F.col(name).cast("bigint") for name in count_cols})
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    diverges = characters.is_exceeded(
        F.col("nearest.characters"), F.col("n_words"), len(_CHARACTER_CLASSES) + 2
    )
    diverges |= words.is_exceeded(
        F.col("nearest.words"), F.col("n_words"), n_word_bins or 1
    )
    return df.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        (~base_failed & ~diverges).alias("kept"),
        F.col("nearest.lang").alias("reference_lang"),
        F.col("nearest.characters").alias("character_distance"),
        F.col("nearest.words").alias("word_distance"),
    )

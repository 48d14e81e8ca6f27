"""PII detection and redaction using only built-in DataFrame functions.

Regular expressions find candidate spans, validators confirm them, and context keywords adjust their score. All
steps are row-local, so there is no shuffle. The patterns never rescan or recurse, and offsets come from prefix
sums, so the cost stays roughly linear even for very long or adversarial texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.llm.frames import (
    let,
    repartition_small_input,
    select_texts,
    with_columns_computed_once,
)

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3
_IBAN_GROUPS = 9
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, score double>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def _digit_count_validator(
    min_digits: int,
    max_digits: int,
    extra_check: Callable[[Column], Column] | None = None,
) -> Callable[[Column], Column]:
    return lambda span: F.when(
        F.length(_extract_digits(span)).between(min_digits, max_digits),
        extra_check(span) if extra_check else True,
    )


def passes_luhn(span: Column) -> Column:
    """Check whether the digits of `span` pass the Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        product = digit.try_cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    values = F.transform(F.split(F.reverse(_extract_digits(span)), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(span: Column) -> Column:
    """Check whether `span` (uppercase letters, digits and optional spaces) has a valid IBAN length and checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _longest_valid_iban_prefix(groups: Column) -> Column:
    """Return the longest prefix of `groups` that passes mod-97, or null, since a year or word may follow an IBAN."""
    prefixes = F.transform(
        F.sequence(F.lit(1), F.lit(_IBAN_GROUPS)), lambda n: F.left(groups, 5 * n - 1)
    )
    return F.array_max(
        F.filter(
            F.when(groups.contains(" "), prefixes).otherwise(F.array(groups)),
            passes_mod_97,
        )
    )


def _has_valid_ipv4_octets(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_valid_ipv6_groups(span: Column) -> Column:
    n_groups = F.regexp_count(span, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(span, F.lit("(?=::)"))
    return span.rlike("[0-9]") & (
        ((n_double_colons == 0) & (n_groups == 8))
        | ((n_double_colons == 1) & n_groups.between(2, 7))
    )


def _looks_random(span: Column) -> Column:
    return span.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(span, ""))) >= 10)


def _words(*alternatives: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(alternatives)})(?!\p{{L}})"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one `kind` of PII: the leftmost matches of `pattern` that pass `validator`.

    `score` is the base confidence. Nearby `context` keywords raise it, and keywords for non-sensitive numbers lower it.
    `trigger` is a prefilter: texts that do not match it are skipped, so it must match wherever `pattern` does.

    When only a checksum can determine where a span ends, `pattern` matches its start and captures the longest
    candidate as group 1 in a lookahead. `shortened` then trims that candidate to the actual span.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    context: str
    trigger: str = "[0-9]"
    shortened: Callable[[Column], Column] | None = None


# Context keywords in English, German, French and Spanish.
_CARD_WORDS = _words(
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    r"\p{L}{0,6}karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = _words(
    "(?:t[eé]l[eé])?phone",
    "t[eé]l",
    "call",
    "mobile",
    "cell",
    "fax",
    "tel[eé]fono?",
    "móvil",
)
_HOST_WORDS = _words(
    "ip", "ipv[46]", "host", "server", "client", "address", "adresse", "dirección"
)
_SECRET_WORDS = _words(
    "token",
    "secret",
    "(?:api)?key",
    "password",
    "passwd",
    "bearer",
    "passwort",
    "contraseña",
)
_HARMLESS_WORDS = _words(
    "version",
    "isbn",
    "order",
    "invoice",
    "serial",
    "sku",
    "tracking",
    "commit",
    "checksum",
)

# These scores are high enough that context cannot push them below the default threshold.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        _words("e?mail", "contact", "kontakt", "courriel", "correo"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_ipv4_octets,
        0.85,
        _HOST_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _digit_count_validator(16, 19, passes_luhn),
        0.9,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.85,
        _PHONE_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # Card numbers in standard printed formats, including short ones and those next to other digits.
    Recognizer(
        "payment_card",
        r"(?<![\w.])(?:[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[0-9]{3}([ -]?)[0-9]{6}\2[0-9]{4,5})(?!\w)",
        passes_luhn,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<!\w)(?=([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4}))(?!\w))[A-Z]",
        F.isnotnull,
        0.85,
        _words("iban", "account", "bank", "konto", "compte", "cuenta"),
        shortened=_longest_valid_iban_prefix,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
        0.55,
        _words("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        F.isnotnull,
        0.55,
        _PHONE_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+.-])0[1-9](?:[ ./-]?[0-9])++(?!\w)",
        _digit_count_validator(9, 12),
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        _has_valid_ipv6_groups,
        0.6,
        _HOST_WORDS,
    ),
    Recognizer(
        "access_key",
        r"(?<![\w-])(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|(?:sk[_-]|xox[abp]-)[\w-]{20,}+)(?![\w-])",
        lambda span: span.rlike("[0-9]"),
        0.85,
        _SECRET_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+(?![\w+/-])={0,2}",
        lambda span: span.rlike("[0-9]") & _looks_random(span),
        0.3,
        _SECRET_WORDS,
    ),
)


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of counts, using doubling strides because appending to an array copies it."""

    def step(acc: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int")), acc
        )
        return F.zip_with(acc, F.slice(shifted, 1, F.size(acc)), merge)

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))),
            array,
            step,
        )

    return let(values.cast("array<int>"), scan)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, threshold: float
) -> Column:
    """Return one recognizer's spans that score at least `threshold`, in text order."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            width = F.lit(_CONTEXT_CHARACTERS)
            lookahead_length = F.length(match) - F.length(matches[index])
            before = F.right(gaps[index], width)
            after = F.substr(gaps[index + 1], lookahead_length + 1, width)
            has_context = (
                F.concat_ws(" ", before, after).rlike(recognizer.context).cast("int")
            )
            score = recognizer.score + _CONTEXT_WEIGHT * (
                has_context - before.rlike(_HARMLESS_WORDS).cast("int")
            )
            start = ends[index] - F.length(matches[index])
            end = ends[index] + lookahead_length
            fields = (F.lit(recognizer.kind), start, end, F.least(score, F.lit(1.0)))
            return F.when(recognizer.validator(match), F.struct(*fields))

        candidates = matches
        if recognizer.shortened:
            candidates = F.transform(
                F.regexp_extract_all(text, F.lit(recognizer.pattern), 1),
                recognizer.shortened,
            )
        return F.filter(
            F.transform(candidates, build_span).cast(_SPANS_SCHEMA),
            lambda span: span["score"] >= threshold,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            _prefix_scan(lengths, lambda current, previous: current + previous),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _with_spans(
    df: DataFrame, text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> DataFrame:
    triggers = sorted({recognizer.trigger for recognizer in recognizers})
    df = with_columns_computed_once(df, triggered=F.array(*map(text.rlike, triggers)))
    recognizer_spans = (
        F.when(
            F.col("triggered")[triggers.index(recognizer.trigger)],
            _find_recognizer_spans(text, recognizer, threshold),
        )
        for recognizer in recognizers
    )
    df = with_columns_computed_once(
        df,
        proposed=F.flatten(
            F.filter(F.array(*recognizer_spans), lambda spans: spans.isNotNull())
        ),
    )

    # Sort by start, then longest first, then recognizer order. `reach` is the maximum end offset of preceding spans.
    keyed = F.transform(
        "proposed",
        lambda span, index: F.struct(
            span["start"], -span["end"], index.alias("at"), span.alias("span")
        ),
    )
    df = with_columns_computed_once(df, in_order=F.sort_array(keyed))
    max_ends = F.array_prepend(
        _prefix_scan(
            F.col("in_order.span.end"),
            lambda current, previous: F.greatest(current, previous),
        ),
        0,
    )
    return with_columns_computed_once(df, reach=max_ends).drop("triggered", "proposed")


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each `doc_id` with the PII `spans` `(kind, start, end, score)` in `text` scoring at least `threshold`.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are ordered by recognizer, then by
    position. A span contained in another is dropped unless its kind belongs to `BASE_RECOGNIZERS`.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null and empty texts have no
    spans, and long texts are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def should_report(entry: Column, index: Column) -> Column:
        return entry["span"]["kind"].isin(base_kinds) | (
            entry["span"]["end"] > F.col("reach")[index]
        )

    reported = F.transform(
        F.filter("in_order", should_report),
        lambda entry: F.struct(entry.at, entry.span.alias("span")),
    )
    df = _with_spans(select_texts(docs), F.col("text"), recognizers, threshold)
    return df.select("doc_id", F.sort_array(reported)["span"].alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including null and empty ones,
    are unchanged. All rows, including duplicates, are preserved, as are all other columns regardless of name.
    There is no limit on text or span length, and empty input produces empty output.
    """
    text, max_ends = F.col("doc.text"), F.col("reach")
    df = _with_spans(
        repartition_small_input(docs).select(F.struct("*").alias("doc")),
        text,
        recognizers,
        threshold,
    )
    # UTF-32 uses four bytes per character, so substrings can be located without scanning from the start of the text.
    df = with_columns_computed_once(
        df, wide=F.when(F.size("in_order") > 0, F.encode(text, "UTF-32"))
    )

    def slice_text(start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(_UTF32_BOM), F.substring("wide", 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def redact_segment(span: Column, index: Column) -> Column:
        tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(
            span["start"] >= max_ends[index],
            F.concat(slice_text(max_ends[index], span["start"]), tag),
        )

    suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
    redacted = F.coalesce(
        F.concat(
            F.array_join(F.transform("in_order.span", redact_segment), ""), suffix
        ),
        text,
    )
    return df.select(F.col("doc").withField("text", redacted).alias("doc")).select(
        "doc.*"
    )

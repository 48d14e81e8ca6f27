"""Derive fetch states and retry schedules from the request log for documents missing from the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions.json_values import is_valid_body
from pregame.operators.skew import lookup_join

_GONE_STATUS_CODES = (404, 410)

# Maps a regex for each HTTP date format (without the weekday) to its datetime pattern (with a zone appended).
_HTTP_DATE_FORMATS = {
    r"\d\d? [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d": "d MMM yyyy HH:mm:ss X",
    r"\d\d-[A-Za-z]{3}-\d\d \d\d:\d\d:\d\d": "dd-MMM-yy HH:mm:ss X",
    r"[A-Za-z]{3} \d\d? \d\d:\d\d:\d\d \d{4}": "MMM d HH:mm:ss yyyy X",
}

# A 200 response with a corrupt body is retryable, like a connection failure, rate limit or server error.
_FETCH_STATE = f"""
    CASE WHEN n_attempts = 0 THEN 'untried'
         WHEN answered THEN 'fetched'
         WHEN last.http_status IN {_GONE_STATUS_CODES} THEN 'gone'
         WHEN last.http_status IS NULL OR last.http_status IN (200, 429) OR last.http_status >= 500
             THEN 'retry'
         ELSE 'refused' END
"""


def _with_attempt_history(urls: DataFrame, attempts: DataFrame) -> DataFrame:
    distinct_attempts = attempts.select(
        "url",
        F.struct(
            "fetched_at", "attempt_id", "attempt", "http_status", "retry_after"
        ).alias("request"),
        (F.col("http_status").eqNullSafe(200) & is_valid_body("body")).alias(
            "answered"
        ),
    ).distinct()
    history = distinct_attempts.groupBy("url").agg(
        F.count("*").alias("n_attempts"),
        F.max("answered").alias("answered"),
        F.max("request").alias("last"),
    )
    joined = lookup_join(urls, history, ["url"]).fillna({"n_attempts": 0})
    return joined.withColumn("fetch_state", F.expr(_FETCH_STATE))


def with_fetch_state(urls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add `n_attempts` and `fetch_state` to each `url`.

    The state is `untried` if there are no attempts, or `fetched` if any attempt succeeded with a valid body.
    Otherwise the latest attempt determines whether it is `gone`, `retry` or `refused`.
    """
    return _with_attempt_history(urls, attempts).select(
        *urls.columns, "n_attempts", "fetch_state"
    )


def with_is_gone(urls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add `is_gone` to each `url`: whether its latest attempt returned 404 or 410."""
    last_status = F.max_by("http_status", F.struct("fetched_at", "attempt_id"))
    return lookup_join(
        urls,
        attempts.groupBy("url").agg(
            last_status.isin(*_GONE_STATUS_CODES).alias("is_gone")
        ),
        ["url"],
    ).fillna({"is_gone": False})


def _parse_http_date(text: Column) -> Column:
    """Parse a date in any of the three RFC 9110 formats, returning null for other text."""
    date_text = F.regexp_replace(
        F.regexp_extract(text, r"^\s*[A-Za-z]+,? +(.*?)(?: GMT)?\s*$", 1), " +", " "
    )
    with_zone = F.concat(date_text, F.lit(" Z"))
    timestamps = (
        F.when(
            date_text.rlike(f"^{regex}$"),
            F.try_to_timestamp(with_zone, F.lit(date_format)),
        )
        for regex, date_format in _HTTP_DATE_FORMATS.items()
    )
    return F.timestamp_add(
        "SECOND",
        F.unix_seconds(F.coalesce(*timestamps)),
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )


def refetch_schedule(
    urls: DataFrame,
    attempts: DataFrame,
    backoff_seconds: float = 1.0,
    max_retries: int = 5,
) -> DataFrame:
    """Return untried and retryable URLs, each with its earliest request time, `not_before`.

    After a transient failure, this follows the Retry-After header, in seconds or as a date. If the header is missing
    or invalid, exponential backoff applies: `backoff_seconds` doubled for every earlier attempt of that request.
    `not_before` is clamped between the failure time and the maximum timestamp, and is null for untried URLs.
    `retries_exhausted` flags requests that failed on retry number `max_retries` or later.
    """
    retry_after = F.col("last.retry_after")
    failed_at = F.col("last.fetched_at")
    retry_after_seconds = F.regexp_extract(
        retry_after, r"^\s*([0-9]+(?:\.[0-9]+)?)\s*$", 1
    ).try_cast("double")
    delay = F.coalesce(
        retry_after_seconds, backoff_seconds * F.pow(2.0, "last.attempt")
    )
    delay = F.least(
        delay,
        F.timestamp_diff("SECOND", failed_at, F.expr("TIMESTAMP_NTZ '9999-12-31'")),
    )
    retry_at = failed_at + F.make_dt_interval(secs=delay.cast("decimal(18, 6)"))
    return (
        _with_attempt_history(urls, attempts)
        .filter("fetch_state IN ('untried', 'retry')")
        .select(
            *urls.columns,
            "n_attempts",
            F.greatest(
                F.coalesce(_parse_http_date(retry_after), retry_at), failed_at
            ).alias("not_before"),
            (F.col("last.attempt") >= max_retries)
            .eqNullSafe(True)
            .alias("retries_exhausted"),
        )
    )

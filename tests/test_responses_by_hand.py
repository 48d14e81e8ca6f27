"""Tests for response store and request log reports, using small synthetic documents with hand-computed results."""

import json
from datetime import datetime, timedelta

from pregame.functions.urls import TOURNAMENT_URL
from pregame.operators import documents, fetching
from pregame.operators.traversal import EventTraversal
from pregame.plans.freshness import find_changed_entries
from pregame.schemas import INPUT_TABLES
from pregame.session import settings
from pregame.sources.tables import create_local_df
from tests.support import make_attempts, collect_sorted_tuples
from tests.test_mining import events, hash_url

NEW_YEAR = datetime(2026, 1, 1)


def make_responses(spark, bodies):
    return create_local_df(
        spark,
        [(hash_url(url), body) for url, body in bodies.items()],
        "url_key string, body string",
    )


def test_field_profile_counts_duplicate_json_keys_once_without_dropping_games(spark):
    bodies = {
        "a": '{"games": [{"uuid": 1, "uuid": "a"}, {"uuid": "7", "white": {"rating": "", "rating": 2, "tags": []}}]}',
        "b": '{"games": [{"white": null, "Rated": true}, {}]}',
        "cut": '{"games": [{"uuid": "c"}]',
    }
    assert collect_sorted_tuples(
        documents.game_field_profile(make_responses(spark, bodies))
    ) == [
        ("Rated", "boolean", 1, 0.25),
        ("uuid", "string", 2, 0.5),
        ("white", "null", 1, 0.25),
        ("white", "object", 1, 0.25),
        ("white.rating", "number", 1, 0.25),
        ("white.tags", "array", 1, 0.25),
    ]


def test_fetch_state_classifies_missing_documents(spark):
    round_urls = ["fetched", "gone", "refused", "retry", "untried"]
    responses = make_responses(
        spark,
        {
            f"{TOURNAMENT_URL}cup": json.dumps({"rounds": round_urls * 2}),
            "retry": "<html>",
        },
    )
    fetch_results = [
        ("fetched", 200, {}),
        ("fetched", 404, None),
        ("gone", 500, {}),
        ("gone", 410, None),
    ]
    attempts = make_attempts(
        spark, *fetch_results, ("refused", 403, {}), ("retry", 200, None)
    )
    missing_df = EventTraversal(
        events(spark, "cup"), documents.parse_lists(responses)
    ).missing
    assert collect_sorted_tuples(
        fetching.with_fetch_state(missing_df, attempts.union(attempts))
    ) == [
        ("fetched", "round", "absent", 2, "fetched"),
        ("gone", "round", "absent", 2, "gone"),
        ("refused", "round", "absent", 1, "refused"),
        ("retry", "round", "corrupt", 1, "retry"),
        ("untried", "round", "absent", 0, "untried"),
    ]


def test_refetch_schedule_respects_retry_after_header(spark):
    retry_at = datetime(2026, 1, 3, 6)
    cases = [
        (0, "172800", NEW_YEAR + timedelta(days=2), False),
        (0, "Sat, 03 Jan 2026 06:00:00 GMT", retry_at, False),
        (0, "Saturday, 03-Jan-26 06:00:00 GMT", retry_at, False),
        (0, "Sat Jan  3 06:00:00 2026", retry_at, False),
        (0, "Wed, 31 Dec 2025 06:00:00 GMT", NEW_YEAR, False),
        (3, "Sat, 33 Jan 2026 06:00:00 GMT", NEW_YEAR + timedelta(seconds=8), False),
        (4, "soon", NEW_YEAR + timedelta(seconds=16), False),
        (5, None, NEW_YEAR + timedelta(seconds=32), True),
        (2000, None, datetime(9999, 12, 31), True),
    ]
    log_rows = [
        (n, str(n), NEW_YEAR, attempt, 429, header, None)
        for n, (attempt, header, _, _) in enumerate(cases)
    ]
    attempts = create_local_df(
        spark,
        [*log_rows, (99, "gone", NEW_YEAR, 0, 404, "1", None)],
        INPUT_TABLES["fetch_attempts"],
    )
    urls = attempts.select("url").union(
        create_local_df(spark, [("untried",)], "url string")
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        schedule = collect_sorted_tuples(fetching.refetch_schedule(urls, attempts))
    assert schedule == [
        *((str(n), 1, *case[2:]) for n, case in enumerate(cases)),
        ("untried", 0, None, False),
    ]


def test_detects_changes_between_stored_document_and_latest_response(spark):
    stored_doc = {
        "games": [
            {"uuid": "same", "white": {"rating": "2500"}},
            {"uuid": "", "url": "edited"},
            {"uuid": "old"},
            {},
        ],
        "fair_play_removals": ["Ann"],
    }
    updated_doc = {
        "games": [
            {"url": "edited"},
            {"uuid": "same", "white": {"rating": 2500}, "eco": "A00"},
            {"uuid": "same"},
        ],
        "fair_play_removals": ["ANN", "ann"],
        "rounds": ["r"],
    }
    files = [
        (f"{hash_url('a')}.json", datetime(2025, 1, 1), json.dumps(stored_doc)),
        (f"{hash_url('not older')}.json", NEW_YEAR, "{}"),
        (f"{hash_url('unfinished')}.tmp", datetime(2025, 1, 1), "{}"),
    ]
    fetch_results = [
        ("a", 200, stored_doc),
        ("a", 200, updated_doc),
        ("a", 200, None),
        ("a", 500, {}),
    ]
    attempts = make_attempts(
        spark,
        *fetch_results,
        ("not older", 200, updated_doc),
        ("unfinished", 200, updated_doc),
    )
    assert collect_sorted_tuples(
        find_changed_entries(
            create_local_df(spark, files, INPUT_TABLES["stored_responses"]), attempts
        )
    ) == [
        ("a", "game", "edited", "altered"),
        ("a", "game", "old", "dropped"),
        ("a", "game", "same", "unchanged"),
        ("a", "removal", "ann", "unchanged"),
        ("a", "round", "r", "added"),
    ]

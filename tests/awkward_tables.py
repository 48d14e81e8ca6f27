"""Generate a small dataset of edge cases. All names, URLs and corrupt response bodies are synthetic.

It includes key skew (one player in a third of all games), transitive duplicates, games that end before their
event starts, ties on every sort key, sparse sequence numbers, and nulls, NaNs and unusual strings throughout.
"""

import hashlib
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pregame.functions.urls import TOURNAMENT_URL
from pregame.schemas import DATASET, INPUT_TABLES, LABELS, ddl

_START = datetime(2025, 1, 1)
_NAMES = (
    ["House", "house"] * 3
    + [f"p{n}" for n in range(18)]
    + ["P1", "p1 ", "Émile", "éMILE", "ЖУК", "😀", ""]
)
_RESULTS = [
    ("win", "resigned"),
    ("win", "timeout"),
    ("timeout", "win"),
    ("checkmated", "win"),
] * 4 + [
    ("agreed", "agreed"),
    ("50move", "stalemate"),
    ("win", "win"),
    ("win", "agreed"),
    ("win", "mystery"),
    ("Win", "resigned"),
    (None, "win"),
    (None, None),
]
_TEXTS = [
    "",
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "naïve 😀",
    "NULL",
]
# The last two sort differently by code point than in UTF-16.
_EVENTS = [
    "2024-01",
    "2024-02",
    "2024-03",
    "2024-04",
    "2024-10",
    "é",
    "",
    "\uffee",
    "😀",
]
_CORRUPT_BODIES = [
    None,
    "",
    "null",
    " null\n",
    "<html>busy</html>",
    '{"games": [',
    "{} {}",
    '{"rounds": []} x',
]


class _RandomGenerator(random.Random):
    def sometimes(self, probability, value, default):
        return value if self.random() < probability else default

    def or_null(self, value, probability=0.04):
        return self.sometimes(probability, None, value)


def _random_game(rng, usernames=_NAMES):
    ratings = [rng.randrange(2200, 2800, 25) for _ in range(2)]
    sides = [
        rng.or_null(
            {
                "username": rng.or_null(rng.choice(usernames)),
                "rating": rng.or_null(rating),
                "result": result,
            }
        )
        for rating, result in zip(ratings, rng.choice(_RESULTS))
    ]
    game_id = rng.randrange(2500)
    return {
        "uuid": rng.sometimes(
            0.25, rng.choice([None, "", f"url{game_id}"]), f"id{game_id}"
        ),
        "url": rng.sometimes(
            0.3,
            rng.choice([None, "", f"url{rng.randrange(300)}", *_TEXTS]),
            f"url{game_id}",
        ),
        "rules": rng.sometimes(0.05, rng.choice([None, "chess960", "Chess"]), "chess"),
        "time_class": rng.sometimes(0.05, rng.choice([None, "rapid"]), "blitz"),
        "time_control": rng.choice(
            ["300", "180+2", "1/86400", "180+", "300\n", "1234567890", "٣٠٠", "", None]
        ),
        "rated": rng.sometimes(0.05, rng.choice([None, False]), True),
        "white": sides[0],
        "black": sides[1],
    }


def _game_records(rng):
    for seq in rng.sample(range(-100_000, 300_000), 900):
        event = rng.choice([0, 1, 2, 3, 3, 3, 4, 5, 6])
        start = _START + timedelta(days=20 * min(event, 5), hours=rng.randrange(4))
        end = start + timedelta(
            days=rng.sometimes(0.15, rng.choice([-45, -20, -1, 20]), 0)
        )
        clocks = (
            f"0:{rng.choice(['00:09.9', '00:10', '02:31.5', '4:00'])}"
            for _ in range(rng.randrange(6))
        )
        yield {
            **_random_game(
                rng, ["x1", "x2", "x3", f"solo{seq}"] if event == 6 else _NAMES
            ),
            "seq": seq,
            "event": f"cup-{event}",
            "round_number": rng.choice([0, 1, 2, 3, 10]),
            "group_number": rng.randrange(2),
            "start_time": None if event == 2 else rng.or_null(start),
            "end_time": rng.or_null(end),
            "eco": rng.choice(["A00", "B20", "B20", "C42", "c42", "", None]),
            "accuracies": [
                None,
                {"white": 81.5},
                {"white": math.nan},
                {"black": 60.0},
                {"white": math.inf},
            ][seq % 5],
            "pgn": rng.or_null(" ".join(f"e4 {{[%clk {clock}]}}" for clock in clocks)),
        }


def _add_rosters(documents):
    """Add player lists with mixed-case, duplicate and missing usernames to most tournaments and half of the rounds."""
    rng = _RandomGenerator(len(documents))
    for document in documents.values():
        if "games" not in document and rng.random() < 0.8:
            usernames = rng.sometimes(
                0.3 * ("groups" in document),
                ["", None],
                rng.choices([*_NAMES, None], k=20),
            )
            document["players"] = rng.or_null(
                [{"username": name, "status": "active"} for name in usernames] + [{}]
            )


def _documents(rng):
    """Generate the source's JSON documents, keyed by URL."""
    documents = {}
    for slug in range(6):
        tournament_url = f"{TOURNAMENT_URL}cup-{slug}"
        round_urls = [
            f"{tournament_url}/{suffix}" for suffix in ("2", "1/", "10", "final", "2")
        ]
        documents[tournament_url] = {"rounds": round_urls, "name": "Cup"}
        for round_url in round_urls:
            group_urls = [
                f"{round_url.rstrip('/')}/{suffix}" for suffix in ("1", "2//")
            ]
            documents[round_url] = {"groups": rng.or_null(group_urls)}
            for group_url in group_urls:
                games = [_random_game(rng) for _ in range(rng.randrange(12))]
                for game in games:
                    if game["white"] and rng.random() < 0.2:
                        game["white"]["rating"] = rng.choice(
                            [2500.9, -3.7, " +2400 ", "2500.9", True, [1], {}]
                        )
                removals = rng.sometimes(
                    0.1,
                    rng.sample(["P7", "p7", "ЖУК", "ghost"], 2),
                    rng.choice([[], None]),
                )
                documents[group_url] = {
                    "games": rng.or_null(games),
                    "fair_play_removals": removals,
                }
    _add_rosters(documents)
    return {
        url: json.dumps(document, ensure_ascii=rng.random() < 0.5)
        for url, document in documents.items()
    }


def _stored_responses(rng, documents):
    for url, body in {
        **documents,
        "unreached": '{"games": [{"extra": {"deep": {}}}]}',
        "scalar": "7",
    }.items():
        url_hash = hashlib.sha256(url.encode()).hexdigest()[:24]
        body = rng.sometimes(
            0.15, rng.choice([*_CORRUPT_BODIES, "{}", "[1]", f" {body}\n"]), body
        )
        yield {
            "file_name": url_hash + rng.sometimes(0.08, ".tmp", ".json"),
            "modified_at": _START,
            "body": body,
        }


def _fetch_attempts(rng, documents):
    urls = [
        *documents,
        f"{TOURNAMENT_URL}cup-0//1",
        f"{TOURNAMENT_URL}cup-0/1/1/1",
        "https://other.test/a/1/1",
    ]
    group_bodies = [body for body in documents.values() if '"games"' in body]
    for attempt_id in range(260):
        url = rng.choice(urls)
        row = {
            "attempt_id": attempt_id,
            "url": url,
            "fetched_at": _START + timedelta(hours=rng.randrange(3)),
            "attempt": rng.randrange(4),
            "http_status": rng.choice([200] * 7 + [None, 403, 404, 410, 429, 503]),
            "retry_after": rng.choice([None, "7", " 1.5", "tomorrow"]),
            "body": rng.sometimes(
                0.3,
                rng.choice(_CORRUPT_BODIES + group_bodies[:8]),
                documents.get(url, group_bodies[0]),
            ),
        }
        yield from [row] * rng.sometimes(0.1, 2, 1)


def _player_snapshots(rng):
    for snapshot_id in range(150):
        row = {
            "snapshot_id": snapshot_id,
            "username": rng.choice(_NAMES),
            "fetched_at": _START
            + timedelta(days=20 * rng.randrange(-1, 6), hours=rng.randrange(2)),
            "title": rng.choice(["GM", "IM", None]),
            "rapid_rating": rng.or_null(rng.randrange(2000, 2800), 0.4),
            "bullet_rating": rng.or_null(rng.randrange(2000, 2800), 0.4),
        }
        yield from [row] * rng.sometimes(0.1, 2, 1)


def _labeled_games(rng):
    for row_id in rng.sample(range(5000), 700):
        white, black = (rng.randrange(2200, 2800, 5) for _ in range(2))
        expected_score = 1 / (1 + 10 ** ((black - white) / 400))
        row = {name: rng.randrange(3) for name in DATASET} | {
            "row_id": row_id,
            "event": rng.choice(_EVENTS),
            "game_url": rng.sometimes(
                0.1, rng.choice(_TEXTS), f"url{rng.randrange(3000)}"
            ),
            "label": rng.sometimes(
                0.12, "draw", rng.sometimes(expected_score, "win", "loss")
            ),
            "white_rating": white,
            "black_rating": black,
            "rating_diff": white - black,
            "abs_rating_diff": rng.sometimes(0.02, -5, abs(white - black)),
            "mean_rating": rng.sometimes(
                0.03, rng.choice([math.nan, -math.inf, 2400.0]), (white + black) / 2
            ),
            "elo_expected_white": rng.sometimes(0.02, 0.5, expected_score),
            "in_tourn_white_streak": rng.randrange(-2, 3),
            "in_tourn_black_recent_winrate": 0.1,
        }
        row["label"] = rng.sometimes(
            0.03, rng.choice(["WIN", "", "void"]), row["label"]
        )
        yield row | rng.sometimes(
            0.12, {rng.choice([*DATASET, "event", "event"]): None}, {}
        )


def _model_runs(rng):
    for run_id in range(1, 13):
        yield {
            "run_id": run_id,
            "experiment": rng.choice(["a", "a", "a", "A"]),
            "model": rng.choice(["m", 'm,"2"']),
            "split": rng.choice(
                ["pooled_1", "temporal_x", "pooled_1", "temporal_x", "Pooled"]
            ),
            "started_at": _START + timedelta(days=rng.randrange(2)),
        }


def _run_predictions(rng):
    for run_id in range(12):
        labels = [*LABELS[:: 2 if run_id == 3 else 1] * 8, "", "Win"]
        for row_id in rng.sample(range(400), 1 if run_id == 5 else 220):
            raw_probas = [rng.random() for _ in LABELS]
            row = {
                "run_id": run_id,
                "row_id": row_id,
                "y_true": rng.choice(labels),
                "y_pred": rng.choice(labels),
            }
            for label, proba in zip(LABELS, raw_probas):
                proba = (proba + (label == row["y_true"]) * (run_id % 3)) / (
                    sum(raw_probas) + run_id % 3
                )
                edge_value = rng.choice(
                    [None, math.nan, 0.0, 1.0, 0.3, -0.2, 1.7, math.inf]
                )
                row[f"proba_{label}"] = (
                    None if run_id == 4 else rng.sometimes(0.06, edge_value, proba)
                )
            yield row


def write_edge_case_tables(data_dir, seed=7):
    """Generate all input tables and write them to `data_dir` as Parquet files."""
    rng = _RandomGenerator(seed)
    documents = _documents(rng)
    listed_slugs = [3, 0, 1, 2, 0, 4, 5, 9]
    tables = {
        "tournaments": [
            {"event_pos": 20 - pos, "event": f"event-{pos % 7}", "slug": f"cup-{slug}"}
            for pos, slug in enumerate(listed_slugs)
        ],
        "stored_responses": _stored_responses(rng, documents),
        "fetch_attempts": _fetch_attempts(rng, documents),
        "game_records": _game_records(rng),
        "fair_play_removals": [
            {"event": event, "round_number": 1, "group_number": 1, "username": name}
            for event, name in [
                ("cup-1", "P3"),
                ("cup-1", "P3"),
                ("cup-4", None),
                ("late", "ÉMILE"),
                ("late", ""),
            ]
        ],
        "player_snapshots": _player_snapshots(rng),
        "labeled_games": _labeled_games(rng),
        "model_runs": _model_runs(rng),
        "run_predictions": _run_predictions(rng),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL(INPUT_TABLES.get(name, f"row_id bigint, {ddl(DATASET)}"))
        )
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), f"{data_dir}/{name}.parquet"
        )

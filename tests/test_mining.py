"""Test the mining job and the response store on a directory of synthetic response files."""

import hashlib
import json
from unittest import mock

import pytest

from pregame.functions.clocks import base_seconds
from pregame.functions.urls import TOURNAMENT_URL
from pregame.operators.features import FeatureBlock
from pregame.operators.rosters import reconcile_rosters
from pregame.plans.mining import (
    FailedDownloadError,
    MiningOptions,
    MissingTournamentError,
    mine_dataset,
    mine_verified,
    resume_mining,
)
from pregame.schemas import DATASET
from pregame.session import settings
from pregame.sources import responses
from pregame.sources.datasets import UnknownFormatError, load_dataset
from pregame.sources.responses import (
    ResponseStore,
    read_response_files,
    write_response_files,
)
from pregame.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    final_plan,
    make_attempts,
    collect_sorted_tuples,
)

CUP_URL = f"{TOURNAMENT_URL}cup"


def hash_url(url):
    return hashlib.sha256(url.encode()).hexdigest()[:24]


def make_game(url, black_username="ben"):
    return {
        "url": url,
        **{
            "rules": "chess",
            "time_class": "blitz",
            "rated": True,
            "time_control": "180+2",
        },
        "white": {"username": "Ann", "rating": "2600", "result": "win"},
        "black": {"username": black_username, "rating": 2500.5, "result": "timeout"},
    }


def events(spark, *slugs):
    rows = [(pos, f"event-{slug}", slug) for pos, slug in enumerate(slugs)]
    return create_local_df(spark, rows, "event_pos bigint, event string, slug string")


@pytest.fixture
def store(tmp_path):
    """Create a store: round 1 is complete, round 2 has a valid and a truncated group, round 3 is only a temp file."""
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    documents = {
        CUP_URL: {"rounds": [f"{CUP_URL}/1", f"{CUP_URL}/2", f"{CUP_URL}/3"]},
        f"{CUP_URL}/1": {"groups": [f"{CUP_URL}/1/1"]},
        f"{CUP_URL}/2": {"groups": [f"{CUP_URL}/2/1", f"{CUP_URL}/2/2"]},
        f"{CUP_URL}/1/1": {"games": [make_game("a"), make_game("b", "cheat")]},
        f"{CUP_URL}/2/1": {
            "games": [make_game("a"), make_game("c")],
            "fair_play_removals": ["CHEAT"],
        },
    }
    for url, document in documents.items():
        (store_dir / f"{hash_url(url)}.json").write_text(json.dumps(document))
    (store_dir / f"{hash_url(f'{CUP_URL}/2/2')}.json").write_text('{"games": [')
    (store_dir / f"{hash_url(f'{CUP_URL}/3')}.tmp").write_text("{}")
    return store_dir


def test_mining_writes_dataset_and_reports_exclusions(spark, store, tmp_path):
    output_path = str(tmp_path / "new" / "games.PQ")
    report = mine_dataset(events(spark, "cup"), str(store), output_path)
    output_df = load_dataset(spark, output_path)
    assert output_df.dtypes == list(DATASET.items())
    assert collect_sorted_tuples(
        output_df, "game_url", "round_number", "rating_diff", "in_tourn_white_streak"
    ) == [
        ("a", 1, 100, 0),
        ("c", 2, 100, 2),
    ]
    assert {name: count for name, count in report.audit.items() if count} == {
        "total": 3,
        "dropped_fair_play": 1,
        "kept": 2,
    }
    assert (len(report.audit), len(report.features), report.label_shares) == (
        7,
        16,
        {"win": 1.0},
    )
    assert collect_sorted_tuples(report.missing) == [
        (f"{CUP_URL}/2/2", "group", "corrupt"),
        (f"{CUP_URL}/3", "round", "absent"),
    ]
    assert "skipped documents: group 1, round 1" in str(
        report
    ) and "removed accounts: 1" in str(report)


def test_options_keep_removed_accounts_and_pass_extra_fields_to_feature_blocks(
    spark, store, tmp_path
):
    block = FeatureBlock(
        "clock",
        ("base",),
        lambda games: games.withColumn("base", base_seconds("time_control")),
    )
    options = MiningOptions(
        drop_removed_accounts=False,
        blocks=[block],
        extra_fields={"time_control": "string"},
    )
    report = mine_dataset(
        events(spark, "cup"), str(store), str(tmp_path / "games.csv"), options
    )
    assert report.audit["dropped_fair_play"] == 0
    assert collect_sorted_tuples(
        load_dataset(spark, report.path), "game_url", "base"
    ) == [("a", 180), ("b", 180), ("c", 180)]


def test_missing_tournament_or_unknown_extension_raises_before_writing(
    spark, store, tmp_path
):
    with pytest.raises(MissingTournamentError, match="lost"):
        mine_dataset(
            events(spark, "cup", "lost"), str(store), str(tmp_path / "games.parquet")
        )
    with pytest.raises(UnknownFormatError):
        mine_dataset(events(spark, "cup"), str(store), str(tmp_path / "games.xlsx"))
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


@pytest.mark.parametrize("name", ["games.parquet", "games.csv"])
def test_writes_empty_dataset_when_all_events_are_skipped(spark, store, tmp_path, name):
    options = MiningOptions(skip_missing_events=True)
    report = mine_dataset(
        events(spark, "lost"), str(store), str(tmp_path / name), options
    )
    output_df = load_dataset(spark, report.path)
    assert (output_df.dtypes, output_df.count(), report.audit["total"]) == (
        list(DATASET.items()),
        0,
        0,
    )


def test_resume_backfills_idempotently_without_modifying_source_store(
    spark, store, tmp_path
):
    original_files = {path.name: path.read_bytes() for path in store.iterdir()}
    attempts = make_attempts(
        spark,
        (f"{CUP_URL}/2/2", 503, {"games": [make_game("error page")]}),
        (f"{CUP_URL}/2/2", 200, {"games": [make_game("d")]}),
        (f"{CUP_URL}/2/2", 200, {"games": [make_game("later answer")]}),
        (f"{CUP_URL}/1/1", 200, {"games": [make_game("already stored")]}),
    )
    for _ in range(2):
        paths = str(tmp_path / "copy"), str(tmp_path / "games.parquet")
        report = resume_mining(events(spark, "cup"), str(store), attempts, *paths)
        assert collect_sorted_tuples(load_dataset(spark, report.path), "game_url") == [
            ("a",),
            ("c",),
            ("d",),
        ]
        assert report.missing_counts == {"round": 1}
    assert {path.name: path.read_bytes() for path in store.iterdir()} == original_files


def test_verified_mining_tolerates_only_permanently_missing_documents(
    spark, store, tmp_path
):
    other_url = f"{TOURNAMENT_URL}other"
    output_path = tmp_path / "games.parquet"
    attempts = make_attempts(
        spark,
        (f"{CUP_URL}/2/2", 503, None),
        (f"{CUP_URL}/2/2", 404, None),
        (f"{CUP_URL}/3", 410, None),
        (
            other_url,
            200,
            {
                "rounds": [
                    f"{other_url}/1",
                    f"{other_url}/2",
                    f"{other_url}/2",
                    f"{other_url}/untried",
                ]
            },
        ),
        (f"{other_url}/1", 200, {"groups": [f"{other_url}/1/1"]}),
        (
            f"{other_url}/1/1",
            200,
            {"games": [make_game("a")], "fair_play_removals": ["ben"]},
        ),
        (f"{other_url}/2", 404, None),
        (f"{other_url}/2", None, None),
        (f"{TOURNAMENT_URL}lost", 404, None),
    )
    args = (
        events(spark, "other", "cup", "lost", "cup"),
        str(store),
        attempts,
        str(tmp_path / "copy"),
        str(output_path),
    )
    with pytest.raises(FailedDownloadError, match="3 document"):
        mine_verified(*args)
    assert not output_path.exists()

    result = mine_verified(*args, hold_back=True)
    assert collect_sorted_tuples(result.events) == [
        (0, "event-other", "blocked", 0, 2, 0, 0, 1),
        (1, "event-cup", "mined", 2, 0, 3, 2, 1),
        (2, "event-lost", "blocked", 0, 1, 0, 0, 1),
        (3, "event-cup", "mined", 2, 0, 0, 0, 1),
    ]
    assert collect_sorted_tuples(
        load_dataset(spark, str(output_path)), "event", "game_url"
    ) == [("event-cup", "a"), ("event-cup", "c")]
    assert collect_sorted_tuples(
        result.gaps.filter("event_pos = 1"), "url", "is_gone"
    ) == [(f"{CUP_URL}/2/2", True), (f"{CUP_URL}/3", True)]


def test_resume_works_without_store(spark, tmp_path):
    attempts = make_attempts(
        spark,
        (CUP_URL, 200, {"rounds": [f"{CUP_URL}/1"]}),
        (f"{CUP_URL}/1", 200, {"groups": [f"{CUP_URL}/1/1"]}),
        (f"{CUP_URL}/1/1", 200, {"games": [make_game("fresh")]}),
    )
    paths = str(tmp_path / "copy"), str(tmp_path / "games.parquet")
    report = resume_mining(
        events(spark, "cup"),
        str(tmp_path / "nowhere"),
        attempts,
        *paths,
        use_store=False,
    )
    assert report.audit["kept"] == 1
    assert [path.name for path in tmp_path.iterdir()] == ["games.parquet"]


def test_bodies_round_trip_through_files_and_store(spark, tmp_path):
    bodies = {
        "a.json": ' {"name": "Émile 😀"}\r\n',
        "b.json": "{cut",
        "c.tmp": "{}",
        "d.JSON": "{}",
        "e.json": None,
    }
    files_df = create_local_df(spark, bodies.items(), "file_name string, body string")
    response_dir = str(tmp_path / "my files")
    assert write_response_files(files_df, response_dir) == 5
    assert_same_rows(
        read_response_files(spark, response_dir),
        files_df.filter("file_name IN ('a.json', 'b.json')"),
    )
    response_store = ResponseStore(spark, str(tmp_path / "packed"))
    response_store.seed(response_dir)
    assert collect_sorted_tuples(response_store.read()) == [
        ("a", "stored", bodies["a.json"])
    ]

    (tmp_path / "my files" / "new + 100%.json").write_text("[]")
    response_store.seed(response_dir)
    assert collect_sorted_tuples(response_store.read(), "url_key") == [
        ("a",),
        ("new + 100%",),
    ]


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    files_df = create_local_df(
        spark, [("../escaped.json", "{}")], "file_name string, body string"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_response_files(files_df, str(tmp_path / "files"))


def test_files_are_sharded_by_hash_prefix_and_read_natively_from_any_uri_scheme(
    spark, tmp_path
):
    names = [f"{hash_url(str(i))}.json" for i in range(100)]
    edge_case_names = ["_first.json", ".json", "a=b.json", "c:d [e].json", "é😀.json"]
    files_df = create_local_df(
        spark,
        [(name, f'"{name}"') for name in names + edge_case_names],
        "file_name string, body string",
    )
    response_dir = tmp_path / "store [1]"
    write_response_files(files_df, str(response_dir))
    assert all((response_dir / name[:2] / name).is_file() for name in names)

    actual = read_response_files(spark, str(response_dir))
    assert_same_rows(actual, files_df)
    assert not any(
        node in final_plan(actual) for node in ("Python", "Arrow", "Exchange")
    )
    # Use a ViewFs mount table to get a URI scheme that only Hadoop can open.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.responses.link./data", tmp_path.as_uri()
    )
    assert_same_rows(
        read_response_files(spark, f"viewfs://responses/data/{response_dir.name}"),
        files_df,
    )


def test_large_store_is_listed_in_batches_of_subdirectories(spark, tmp_path):
    files_df = spark.range(320).selectExpr(
        "left(sha2(string(id), 256), 24) || '.json' AS file_name", "string(id) AS body"
    )
    write_response_files(files_df.filter("body != '0'"), str(tmp_path), prefix_digits=1)
    (tmp_path / f"{hash_url('0')}.json").write_text("0")
    (tmp_path / "unfinished.tmp").write_text("{}")
    with mock.patch.object(responses, "_scan", wraps=responses._scan) as scan_spy:
        assert_same_rows(
            read_response_files(spark, str(tmp_path), max_listed=100), files_df
        )
    assert (
        max(
            len(responses._scan(*call.args).inputFiles())
            for call in scan_spy.call_args_list
        )
        < 200
    )
    with pytest.raises(FileNotFoundError):
        read_response_files(spark, str(tmp_path / "nowhere"))


def test_roster_reconciliation_reports_players_without_games_in_valid_round(spark):
    def make_roster(*names):
        return [{"username": name} for name in names]

    documents = {
        CUP_URL: {
            "rounds": [f"{CUP_URL}/1", f"{CUP_URL}/2", f"{CUP_URL}/3"],
            "players": make_roster("ANN", "ann", "ben", "cy", "dee", ""),
        },
        f"{CUP_URL}/1": {"groups": [f"{CUP_URL}/1/1"], "players": make_roster(None)},
        f"{CUP_URL}/2": {
            "groups": [f"{CUP_URL}/2/1", f"{CUP_URL}/2/1", f"{CUP_URL}/2/2"],
            "players": make_roster("ann", "ben"),
        },
        f"{CUP_URL}/1/1": {"games": [make_game("a")]},
        f"{CUP_URL}/2/1": {"games": [make_game("b", "Cy"), {}]},
    }
    rows = [
        (hash_url(url), json.dumps(document)) for url, document in documents.items()
    ]
    actual = reconcile_rosters(
        events(spark, "cup", "unstored"),
        create_local_df(spark, rows, "url_key string, body string"),
    )
    assert collect_sorted_tuples(actual) == [
        (0, 0, "event-cup", 1, True, 1, 4, 2, 1, 1, 0),
        (0, 1, "event-cup", 2, False, 4, 2, 1, 0, 1, 1),
        (0, 2, "event-cup", 3, False, 0, 4, 0, 0, 4, 0),
    ]


def test_large_files_are_spread_across_partitions(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.json").write_text("1" * (400_000 if i < 20 else 10))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000_000}):
        files_df = read_response_files(spark, str(tmp_path))
        sizes_df = (
            files_df.selectExpr("spark_partition_id() AS task", "length(body) AS size")
            .groupBy("task")
            .sum("size")
        )
        sizes = [size for _, size in sizes_df.collect()]
    assert (
        sum(sizes) == 20 * 400_000 + 1800
        and max(sizes) <= 1_000_000
        and len(sizes) < 20
    )

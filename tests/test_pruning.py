"""Test that the files read and rewritten per batch scale with the batch, not with the table's history."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from pregame.operators.appearances import explode_appearances
from pregame.operators.dedup import deduplicate_games
from pregame.operators.form import current_form
from pregame.plans.dataset import build_dataset
from pregame.plans.incremental import GameLedger, IncrementalDataset
from pregame.session import settings, run_concurrently
from pregame.sources.changelog import ChangeLog, as_inserts, as_replacements
from pregame.streaming.feeds import replay_as_stream
from pregame.streaming.games import PlayerForm
from tests.support import accounts, assert_same_rows, make_games, collect_sorted_tuples
from tests.work_done import work_done

SCHEMA = "key string, value bigint"


@contextmanager
def opened_files():
    """Record the files that any change log passes to Spark's reader inside the `with` block."""
    files, original_scan = set(), ChangeLog._scan

    def scan_spy(log, parts):
        df = original_scan(log, parts)
        files.update(Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        return df

    with mock.patch.object(ChangeLog, "_scan", scan_spy):
        yield files


def make_event_history(spark, n_events):
    """Generate games for two-round events, each with ten players who appear in no other event."""
    column_exprs = {
        "seq": "id",
        "uuid": "string(id)",
        "event": "concat('e', id DIV 10)",
        "round_number": "2 + id % 2",
        "white_username": "concat('w', id DIV 2)",
        "black_username": "concat('b', id DIV 2)",
    }
    games = spark.range(10 * n_events).crossJoin(make_games(spark, {}))
    return games.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("id")


def make_keyed_rows(spark, start, stop, value=0):
    return spark.range(start, stop).selectExpr(
        "string(id) AS key", f"{value}L AS value"
    )


@pytest.mark.parametrize("kind", [IncrementalDataset, PlayerForm])
def test_files_scanned_for_one_game_do_not_grow_with_history(spark, tmp_path, kind):
    # A late-arriving first version that moves its game to an earlier round, and a removed account from another event.
    late_game = make_games(
        spark, {"seq": -1, "uuid": "0", "event": "e0", "white_username": "w1"}
    )
    removed_users = ["w7"]
    views = {
        n_events: kind(spark, str(tmp_path / str(n_events))) for n_events in (4, 40)
    }
    run_concurrently(
        spark,
        *(
            lambda n=n_events: views[n].apply(make_event_history(spark, n))
            for n_events in views
        ),
    )
    stored_files = {
        n_events: set((tmp_path / str(n_events)).rglob("*.parquet"))
        for n_events in views
    }

    def apply_updates(view):
        if kind is IncrementalDataset:
            view.remove_accounts(accounts(spark, *removed_users))
        view.apply(late_game)

    with opened_files() as scanned_files:
        run_concurrently(
            spark,
            *(lambda target=view: apply_updates(target) for view in views.values()),
        )
    assert len(stored_files[40]) > len(stored_files[4]) > 20
    # Expect one ledger bucket, two buckets per affected event, and one for the removed account.
    assert (
        len(scanned_files & stored_files[40])
        == len(scanned_files & stored_files[4])
        == (6 if kind is IncrementalDataset else 3)
    )

    games = make_event_history(spark, 40).unionByName(late_game)
    if kind is IncrementalDataset:
        assert_same_rows(
            views[40].read(), build_dataset(games, accounts(spark, *removed_users)).rows
        )
    else:
        assert_same_rows(
            views[40].read(),
            current_form(explode_appearances(deduplicate_games(games))),
        )


def test_snapshot_rewrites_only_changed_buckets(spark, tmp_path):
    table = ChangeLog(
        spark, str(tmp_path), SCHEMA, ["key"], "key", n_buckets=8, snapshot_every=2
    )
    table.commit(as_inserts(make_keyed_rows(spark, 0, 100)))
    for value in range(1, 8):
        with opened_files() as scanned_files:
            table.upsert(make_keyed_rows(spark, 0, 1, value))
        assert len(scanned_files) <= (10 if value == 1 else 5)
    buckets_per_snapshot = {
        int(path.parent.name): len(list(path.glob("*_1")))
        for path in tmp_path.glob("epochs/*/snapshot-*")
    }
    assert buckets_per_snapshot == {2: 8, 4: 1, 6: 1, 8: 1}

    table.free_snapshots()
    assert sorted(
        path.parent.name for path in tmp_path.glob("epochs/*/snapshot-*")
    ) == ["2", "8"]
    reader = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], "key", n_buckets=3)
    assert dict(collect_sorted_tuples(reader.read())) == {
        str(key): 0 if key else 7 for key in range(100)
    }
    assert collect_sorted_tuples(reader.sharing(make_keyed_rows(spark, -1, 3))) == [
        ("0", 7),
        ("1", 0),
        ("2", 0),
    ]


def test_emptied_bucket_stays_empty_after_snapshot(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], "key", snapshot_every=1)
    table.commit(as_inserts(make_keyed_rows(spark, 0, 2)))
    table.commit(
        as_replacements(make_keyed_rows(spark, 0, 1), make_keyed_rows(spark, 0, 0))
    )
    table.commit(as_inserts(make_keyed_rows(spark, 0, 0)))
    assert collect_sorted_tuples(
        ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], "key").read()
    ) == [("1", 0)]


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["value"], "key")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.commit(
            as_inserts(
                spark.range(0, 200_000, 1, 8).selectExpr(
                    "'hot' AS key", "xxhash64(id) AS value"
                )
            )
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 8


def test_stream_writes_one_file_per_bucket(spark, tmp_path):
    ledger = GameLedger(spark, str(tmp_path / "ledger"), ["uuid"], n_buckets=4)
    stream = replay_as_stream(
        make_event_history(spark, 40), "seq", str(tmp_path / "inbox"), batches=1
    )
    ledger.follow(stream, str(tmp_path / "offsets")).awaitTermination()
    assert (ledger.read().count(), len(ledger.read().inputFiles())) == (400, 4)


def test_lookup_of_hundreds_of_keys_does_not_shuffle_table(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], "key", n_buckets=2)
    table.commit(as_inserts(make_keyed_rows(spark, 0, 20_000)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), work_done(
        spark
    ) as metrics:
        assert table.sharing(make_keyed_rows(spark, 0, 300)).count() == 300
    assert metrics.shuffled_rows < 2000

"""Tests for staging intermediate results in the cluster's shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pregame.session import TASK_ROWS_SETTING, clone_session, settings, run_concurrently
from pregame.storage import (
    CHECKPOINT_SETTING,
    IterationState,
    scratch_scope,
    get_shared_folder,
    staged,
)


def test_staged_tables_are_written_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in uri
        for uri in staged(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState(spark.range(1))
    initial_files = [
        Path(uri.removeprefix("file://")) for uri in state.rows.inputFiles()
    ]
    assert all(path.exists() for path in initial_files)
    state.advance(state.rows.selectExpr("id + 1 AS id"))
    assert state.rows.first().id == 1
    assert not any(path.exists() for path in initial_files)


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    def create_staged_file():
        return Path(staged(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_file = create_staged_file()
    with scratch_scope():
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, create_staged_file),
        ]
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(
        path.parent.exists() for path in scoped_files
    )


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {TASK_ROWS_SETTING: 7}):
        clone = clone_session(spark, {partitions_key: 2})
    assert (
        clone.conf.get(TASK_ROWS_SETTING),
        clone.conf.get(partitions_key),
        spark.conf.get(partitions_key),
    ) == ("7", "2", "8")

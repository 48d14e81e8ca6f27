"""End-to-end tests for the command-line jobs."""

from functools import partial

import pytest

from pregame.cli import main
from pregame.models import specs
from pregame.plans.tracking import Tracker
from pregame.queries import mining_sql
from pregame.sources.datasets import load_dataset
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_resume_train_and_predict(spark, awkward_dir, tmp_path, capsys, monkeypatch):
    # Use fewer rounds, as this only exercises the CLI; the tree query tests cover full training.
    monkeypatch.setattr(specs, "BoostedTrees", partial(specs.BoostedTrees, rounds=10))

    def run_cli(job, *flags, **options):
        main(
            [
                job,
                *flags,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    dataset_path = tmp_path / "games.parquet"
    stdout = run_cli(
        "resume",
        "--skip-missing-events",
        events=f"{awkward_dir}/tournaments.parquet",
        store=f"{awkward_dir}/stored_responses.parquet",
        attempts=f"{awkward_dir}/fetch_attempts.parquet",
        store_copy=tmp_path / "store",
        out=dataset_path,
    )
    dataset_df = load_dataset(spark, str(dataset_path))
    assert_same_rows(dataset_df, run_sql(awkward_dir, mining_sql.RESUMED_DATASET))
    assert f"kept {dataset_df.count()}" in stdout

    stdout = run_cli(
        "train",
        dataset=dataset_path,
        tracking=tmp_path,
        experiment="trial",
        test_size=0.4,
    )
    assert stdout.count("pooled_60-40") == stdout.count("temporal_holdout") == 6
    model_paths = sorted((tmp_path / "trial" / "models").iterdir())
    assert len(model_paths) == 12
    versions_df = (
        Tracker(spark, str(tmp_path), "trial")
        .records()
        .filter("entry = 'dataset_version'")
    )
    assert collect_sorted_tuples(versions_df, "entry_value") == [(1,)] * 12

    run_cli(
        "predict",
        model=model_paths[0],
        dataset=dataset_path,
        out=tmp_path / "scored.parquet",
    )
    scored_df = load_dataset(spark, str(tmp_path / "scored.parquet"))
    assert (
        scored_df.dropna(subset="y_pred").count()
        == scored_df.count()
        >= dataset_df.dropna(subset="rating_diff").count()
    )


def test_missing_dataset_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no dataset at"):
        main(["report", f"--dataset={tmp_path}/nothing.csv"])


def test_reconcile(spark, awkward_dir, tmp_path, capsys):
    input_args = (
        f"--events={awkward_dir}/tournaments.parquet",
        f"--store={awkward_dir}/stored_responses.parquet",
    )
    main(["reconcile", *input_args, f"--out={tmp_path}/rounds"])
    rounds_df = spark.read.parquet(f"{tmp_path}/rounds")
    assert_same_rows(rounds_df, run_sql(awkward_dir, mining_sql.ROSTERS))
    assert (
        f"skipped: {rounds_df.filter('documents_valid AND n_skipped > 0').count()}"
        in capsys.readouterr().out
    )

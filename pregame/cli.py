"""Command-line interface for the end-to-end jobs: `python -m pregame <job> ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pregame.functions.urls import TOURNAMENT_URL
from pregame.models.persistence import load_model
from pregame.operators.matrix import has_finite_values
from pregame.operators.rosters import reconcile_rosters
from pregame.operators.splits import DEFAULT_SEED, DEFAULT_TEST_SIZE, SplitError
from pregame.plans.mining import (
    FailedDownloadError,
    MiningOptions,
    MissingTournamentError,
    mine_dataset,
    mine_verified,
    resume_mining,
)
from pregame.plans.tracking import DEFAULT_EXPERIMENT
from pregame.plans.training import model_report, train_and_track
from pregame.schemas import INPUT_TABLES
from pregame.session import build_session
from pregame.sources.datasets import (
    UnknownFormatError,
    dataset_format,
    load_dataset,
    read_csv,
    write_dataset,
)
from pregame.sources.responses import as_responses
from pregame.storage import scratch_scope


def _read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    if dataset_format(path) == "csv":
        return read_csv(spark, path, INPUT_TABLES[table])
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def _mining_options(args: argparse.Namespace) -> MiningOptions:
    return MiningOptions(
        not args.keep_removed_accounts, args.skip_missing_events, base_url=args.base_url
    )


def _run_mine(spark: SparkSession, args: argparse.Namespace) -> object:
    events = _read_input(spark, args.events, "tournaments")
    return mine_dataset(events, args.store, args.out, _mining_options(args))


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> object:
    events = _read_input(spark, args.events, "tournaments")
    attempts = _read_input(spark, args.attempts, "fetch_attempts")
    options = _mining_options(args)
    if args.strict or args.hold_back:
        store = None if args.no_store else args.store
        result = mine_verified(
            events,
            store,
            attempts,
            args.store_copy,
            args.out,
            options,
            bool(args.hold_back),
        )
        if args.hold_back:
            result.write(args.hold_back)
        return result.report
    return resume_mining(
        events,
        args.store,
        attempts,
        args.store_copy,
        args.out,
        options,
        not args.no_store,
    )


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> object:
    events = _read_input(spark, args.events, "tournaments")
    reconcile_rosters(
        events, as_responses(spark, args.store), args.base_url
    ).write.parquet(args.out)
    n_suspect_rounds = (
        spark.read.parquet(args.out).where("documents_valid AND n_skipped > 0").count()
    )
    return f"rounds: {args.out}\nvalid rounds that players skipped: {n_suspect_rounds}"


def _run_train(spark: SparkSession, args: argparse.Namespace) -> object:
    ranking = train_and_track(
        spark, args.dataset, args.tracking, args.experiment, args.test_size, args.seed
    )
    return ranking.orderBy("split", "place").toPandas().to_string(index=False)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> object:
    report = model_report(load_dataset(spark, args.dataset), args.test_size, args.seed)
    if not args.out:
        return report.render()
    report.write(args.out)
    return f"report: {args.out}"


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> object:
    model = load_model(spark, args.model)
    dataset = load_dataset(spark, args.dataset)
    write_dataset(
        model.predict(dataset.where(has_finite_values(dataset, model.features))),
        args.out,
    )
    return f"predictions: {args.out}"


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--events",
        required=True,
        help="Parquet or CSV table of event_pos, event and slug",
    )
    source_parser.add_argument(
        "--store",
        required=True,
        help="folder of response files, or their .parquet table",
    )
    source_parser.add_argument(
        "--base-url", default=TOURNAMENT_URL, help="what precedes a tournament's slug"
    )

    mining_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    mining_parser.add_argument(
        "--out", required=True, help="dataset to write: .parquet, .pq or .csv"
    )
    mining_parser.add_argument(
        "--keep-removed-accounts", action="store_true", help="skip the fair-play filter"
    )
    mining_parser.add_argument(
        "--skip-missing-events",
        action="store_true",
        help="go on without unstored events",
    )

    split_parser = argparse.ArgumentParser(add_help=False)
    split_parser.add_argument(
        "--dataset", required=True, help="dataset to load: .parquet, .pq or .csv"
    )
    split_parser.add_argument(
        "--test-size", type=float, default=DEFAULT_TEST_SIZE, help="of the pooled split"
    )
    split_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="of the pooled split"
    )

    parser = argparse.ArgumentParser(
        prog="pregame", description="Predict tournament games before they start."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--log-level", default="WARNING", choices=["WARNING", "INFO", "DEBUG"]
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    jobs.add_parser(
        "mine", parents=[mining_parser], help="turn stored responses into a dataset"
    ).set_defaults(job=_run_mine)

    resume = jobs.add_parser(
        "resume",
        parents=[mining_parser],
        help="mine after filling the store from a request log",
    )
    resume.add_argument(
        "--attempts", required=True, help="table of newer requests and their answers"
    )
    resume.add_argument(
        "--store-copy", required=True, help="folder in which the filled store is kept"
    )
    resume.add_argument(
        "--no-store", action="store_true", help="use the request log alone"
    )
    resume.add_argument(
        "--strict",
        action="store_true",
        help="stop if a missing document is not known to be gone",
    )
    resume.add_argument(
        "--hold-back",
        metavar="FOLDER",
        help="leave out such events instead, and report on them there",
    )
    resume.set_defaults(job=_run_resume)

    reconcile = jobs.add_parser(
        "reconcile",
        parents=[source_parser],
        help="hold each round's players against its games",
    )
    reconcile.add_argument(
        "--out", required=True, help="new folder for the Parquet table of rounds"
    )
    reconcile.set_defaults(job=_run_reconcile)

    train = jobs.add_parser(
        "train", parents=[split_parser], help="fit, record and rank the standard models"
    )
    train.add_argument(
        "--tracking", required=True, help="folder in which experiments are kept"
    )
    train.add_argument(
        "--experiment",
        default=DEFAULT_EXPERIMENT,
        help="name under which runs are added",
    )
    train.set_defaults(job=_run_train)

    report = jobs.add_parser(
        "report",
        parents=[split_parser],
        help="profile a dataset and compare the models",
    )
    report.add_argument(
        "--out", help="new folder to write the report to, instead of printing it"
    )
    report.set_defaults(job=_run_report)

    predict = jobs.add_parser(
        "predict", help="apply a saved model to the rows that have all its features"
    )
    predict.add_argument("--model", required=True, help="folder of a saved model")
    predict.add_argument("--dataset", required=True, help="dataset to load")
    predict.add_argument(
        "--out", required=True, help="where to write it with its predictions"
    )
    predict.set_defaults(job=_run_predict)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("pregame").setLevel(args.log_level)
    try:
        with scratch_scope():
            print(args.job(build_session(args.master), args))
    except (
        FileNotFoundError,
        FileExistsError,
        UnknownFormatError,
        MissingTournamentError,
        FailedDownloadError,
        SplitError,
    ) as exc:
        raise SystemExit(f"pregame: {exc}") from exc

"""Queries that extract games and build the mined dataset from the event list, stored responses and request log."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pregame.operators import documents, fetching, rosters, traversal
from pregame.operators.traversal import POSITION_COLUMNS, EventTraversal
from pregame.plans import freshness, mining
from pregame.sources.datasets import load_dataset
from pregame.sources.responses import ResponseStore, as_responses, write_response_files
from pregame.sources.tables import read_table
from pregame.storage import staged, allocate_work_folder

LENIENT_OPTIONS = mining.MiningOptions(skip_missing_events=True)


def _read_events_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tournaments"), read_table(
        spark, data_dir, "stored_responses"
    )


def _build_traversal(
    spark: SparkSession, data_dir: str, parse: Callable = documents.parse_lists
) -> EventTraversal:
    events, responses = _read_events_and_store(spark, data_dir)
    return EventTraversal(events, staged(parse(as_responses(spark, responses))))


def mine_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all listed events found in the store, write the dataset as Parquet and read it back."""
    output_path = f"{allocate_work_folder(spark, 'mining')}/dataset.parquet"
    mining.mine_dataset(
        *_read_events_and_store(spark, data_dir), output_path, LENIENT_OPTIONS
    )
    return load_dataset(spark, output_path)


def mine_dataset_csv_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the dataset without filtering out removed accounts, write it as CSV and read it back."""
    output_path = f"{allocate_work_folder(spark, 'mining')}/dataset.csv"
    options = dataclasses.replace(LENIENT_OPTIONS, drop_removed_accounts=False)
    mining.mine_dataset(*_read_events_and_store(spark, data_dir), output_path, options)
    return load_dataset(spark, output_path)


def mine_dataset_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing responses from the request log, then mine and return the dataset."""
    folder = allocate_work_folder(spark, "mining")
    attempts = read_table(spark, data_dir, "fetch_attempts")
    events, responses = _read_events_and_store(spark, data_dir)
    mining.resume_mining(
        events,
        responses,
        attempts,
        f"{folder}/store",
        f"{folder}/dataset.parquet",
        LENIENT_OPTIONS,
    )
    return load_dataset(spark, f"{folder}/dataset.parquet")


def mine_verified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine only fully downloaded events, write a report and return the status of each listed event."""
    folder = allocate_work_folder(spark, "mining")
    attempts = read_table(spark, data_dir, "fetch_attempts")
    paths = f"{folder}/store", f"{folder}/dataset.parquet"
    report = mining.mine_verified(
        *_read_events_and_store(spark, data_dir), attempts, *paths, hold_back=True
    )
    report.write(f"{folder}/report")
    return report.events


def stale_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored document's games, removed accounts and links against the latest fetched response."""
    responses = read_table(spark, data_dir, "stored_responses")
    attempts = read_table(spark, data_dir, "fetch_attempts")
    return freshness.find_changed_entries(responses, attempts)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rostered players with a game in each round, to detect rounds that appear complete but lack games."""
    events, responses = _read_events_and_store(spark, data_dir)
    return rosters.reconcile_rosters(events, as_responses(spark, responses))


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the response files into one table and return each valid document's type and entry count."""
    folder = allocate_work_folder(spark, "responses")
    write_response_files(
        read_table(spark, data_dir, "stored_responses"), f"{folder}/files"
    )
    store = ResponseStore(spark, f"{folder}/store")
    store.seed(f"{folder}/files")
    return documents.classify_documents(store.read())


def response_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the request log into the response store and return each entry's origin and checksum."""
    store = ResponseStore(spark, allocate_work_folder(spark, "responses"))
    store.seed(read_table(spark, data_dir, "stored_responses"))
    store.merge(read_table(spark, data_dir, "fetch_attempts"))
    return store.checksums()


def response_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL required for mining with its store state: valid, corrupt or absent."""
    return _build_traversal(spark, data_dir).needed


def expand_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each listed event into its numbered rounds."""
    return _build_traversal(spark, data_dir).rounds.withColumnRenamed(
        "url", "round_url"
    )


def expand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each round of the listed events into its numbered groups."""
    return _build_traversal(spark, data_dir).groups.withColumnRenamed(
        "url", "group_url"
    )


def flatten_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the listed events into one typed row per game, including duplicates."""
    games = _build_traversal(spark, data_dir, documents.parse_documents).games
    return games.select(
        *POSITION_COLUMNS,
        "event",
        "round_number",
        "group_number",
        *documents.GAME_FIELDS,
    )


def removed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts removed for fair-play reasons from any group of a listed event."""
    return traversal.removed_accounts(_build_traversal(spark, data_dir).removals)


def missing_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing documents required for mining, with their fetch state."""
    missing = _build_traversal(spark, data_dir).missing
    return fetching.with_fetch_state(
        missing, read_table(spark, data_dir, "fetch_attempts")
    )


def refetch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing documents that are untried or retryable, with the earliest time to request each."""
    missing = _build_traversal(spark, data_dir).missing.select("url", "doc_level")
    return fetching.refetch_schedule(
        missing, read_table(spark, data_dir, "fetch_attempts")
    )


def game_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of raw game records by JSON type."""
    return documents.game_field_profile(
        as_responses(spark, read_table(spark, data_dir, "stored_responses"))
    )

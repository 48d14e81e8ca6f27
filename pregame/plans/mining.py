"""The mining job, which builds and writes a dataset from a list of events and the stored responses."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.functions.urls import TOURNAMENT_URL
from pregame.operators.dedup import deduplicate_games
from pregame.operators.documents import parse_documents
from pregame.operators.features import DEFAULT_BLOCKS, FeatureBlock
from pregame.operators.fetching import with_is_gone
from pregame.operators.filters import (
    BLITZ_CHESS,
    KEPT,
    GameFormat,
    audit,
    distinct_accounts,
)
from pregame.operators.leakage import require_leak_free
from pregame.operators.skew import first_per_key, lookup_join
from pregame.operators.traversal import POSITION_COLUMNS, EventTraversal
from pregame.plans.dataset import Dataset
from pregame.session import run_concurrently
from pregame.sources.datasets import csv_writer, dataset_format, write_dataset
from pregame.sources.responses import (
    FETCH_ORDER,
    ResponseStore,
    as_responses,
    valid_attempts,
)
from pregame.storage import reliable_checkpoint, staged, write_text

log = logging.getLogger(__name__)


class MissingTournamentError(LookupError):
    """A listed event has no valid tournament document."""


class FailedDownloadError(LookupError):
    """A required document is missing, and the source has not reported it as gone."""


@dataclass(frozen=True)
class MiningOptions:
    """Options for the mining job. `extra_fields` are additional game fields that `blocks` read.

    With `check_leakage`, the blocks are checked for data leakage on the mined games, and a leak fails the job before
    the dataset is written. `known_afterwards` tells that check which extra fields are populated only after a game.
    """

    drop_removed_accounts: bool = True
    skip_missing_events: bool = False
    blocks: Sequence[FeatureBlock] = DEFAULT_BLOCKS
    extra_fields: Mapping[str, str] | None = None
    game_format: GameFormat = BLITZ_CHESS
    base_url: str = TOURNAMENT_URL
    check_leakage: bool = False
    known_afterwards: Sequence[str] = ()


DEFAULT_OPTIONS = MiningOptions()


@dataclass(frozen=True)
class MiningReport:
    """A summary of the data that a mining run wrote and excluded.

    `missing` lists the skipped documents, and `event_audit` breaks down the `audit` counts by `event_pos`.
    """

    path: str
    features: list[str]
    audit: dict[str, int]
    label_counts: dict[str, int]
    n_removed_accounts: int
    missing_counts: dict[str, int]
    missing: DataFrame
    event_audit: DataFrame

    @property
    def label_shares(self) -> dict[str, float]:
        """Each label's share of the written rows."""
        return {
            label: count / self.audit[KEPT]
            for label, count in self.label_counts.items()
        }

    def __str__(self) -> str:
        labels = (
            f"{name} {self.label_counts[name]} ({share:.1%})"
            for name, share in self.label_shares.items()
        )
        sections = {
            "dataset": [self.path],
            "games": (f"{name} {count}" for name, count in self.audit.items()),
            "labels": labels,
            "features": self.features,
            "removed accounts": [str(self.n_removed_accounts)],
            "skipped documents": (
                f"{level} {count}" for level, count in self.missing_counts.items()
            ),
        }
        return "\n".join(
            f"{title}: {', '.join(items) or 'none'}"
            for title, items in sections.items()
        )


def _find_missing_documents(
    traversal: EventTraversal, options: MiningOptions
) -> tuple[DataFrame, dict[str, int]]:
    missing = reliable_checkpoint(traversal.missing)
    counts = dict(sorted(missing.groupBy("doc_level").count().collect()))
    if "tournament" in counts and not options.skip_missing_events:
        example_url = (
            missing.filter("doc_level = 'tournament'").agg(F.min("url")).first()[0]
        )
        raise MissingTournamentError(
            f"{counts['tournament']} tournament(s) are not stored, such as {example_url}."
        )
    return missing, counts


def mine_dataset(
    events: DataFrame,
    store: DataFrame | str,
    output_path: str,
    options: MiningOptions = DEFAULT_OPTIONS,
) -> MiningReport:
    """Write the dataset for `events` to `output_path`, as Parquet or CSV depending on the extension.

    `store` is a folder of response files or a DataFrame of responses. Missing round and group documents are
    skipped and reported. A missing tournament document fails the job before anything is written,
    unless `options.skip_missing_events` is set.
    """
    dataset_format(output_path)
    documents = _parse_store(events.sparkSession, store, options)
    return _mine(
        EventTraversal(events, documents, options.base_url), output_path, options
    )


def _parse_store(
    spark: SparkSession, store: DataFrame | str, options: MiningOptions
) -> DataFrame:
    return staged(parse_documents(as_responses(spark, store), options.extra_fields))


def _mine(
    traversal: EventTraversal, output_path: str, options: MiningOptions
) -> MiningReport:
    spark = traversal.tournaments.sparkSession
    games, removals, (missing, missing_counts) = run_concurrently(
        spark,
        lambda: reliable_checkpoint(
            deduplicate_games(traversal.games.drop(*POSITION_COLUMNS))
        ),
        lambda: reliable_checkpoint(distinct_accounts(traversal.removals)),
        lambda: _find_missing_documents(traversal, options),
    )
    dataset = Dataset(
        games,
        removals if options.drop_removed_accounts else None,
        options.blocks,
        options.game_format,
    )
    if options.check_leakage:
        require_leak_free(
            dataset.judged, dataset.blocks, known_afterwards=options.known_afterwards
        )
    label_audit = audit(dataset.judged, "label")
    counts, n_removed, _ = run_concurrently(
        spark,
        label_audit.collect,
        removals.count,
        lambda: write_dataset(dataset.rows.drop("seq"), output_path),
    )
    counts.sort(key=lambda row: -row[KEPT])
    report = MiningReport(
        path=output_path,
        features=dataset.features,
        audit={
            name: sum(row[name] for row in counts) for name in label_audit.columns[1:]
        },
        label_counts={row.label: row[KEPT] for row in counts if row[KEPT]},
        n_removed_accounts=n_removed,
        missing_counts=missing_counts,
        missing=missing,
        event_audit=audit(dataset.judged, "seq.event_pos"),
    )
    log.info("%s", report)
    return report


def resume_mining(
    events: DataFrame,
    store: DataFrame | str,
    attempts: DataFrame,
    store_copy_path: str,
    output_path: str,
    options: MiningOptions = DEFAULT_OPTIONS,
    use_store: bool = True,
) -> MiningReport:
    """Backfill the responses missing from `store` using a log of newer requests, then mine the dataset.

    The backfilled store is written to `store_copy_path`; `store` itself is only read. The job is safe to rerun
    after an interruption at any point. With `use_store=False`, neither is accessed and only logged responses are used.
    """
    return mine_dataset(
        events,
        _backfill_store(store if use_store else None, attempts, store_copy_path),
        output_path,
        options,
    )


def _backfill_store(
    store: DataFrame | str | None, attempts: DataFrame, store_copy_path: str
) -> DataFrame:
    if store is None:
        return first_per_key(valid_attempts(attempts), ["url_key"], FETCH_ORDER)
    backfilled_store = ResponseStore(attempts.sparkSession, store_copy_path)
    backfilled_store.seed(store)
    backfilled_store.merge(attempts)
    return backfilled_store.read()


@dataclass(frozen=True)
class VerifiedMiningResult:
    """The mining `report`, the `gaps` `(event_pos, event, url, is_gone)` and the status of all `events`."""

    report: MiningReport
    gaps: DataFrame
    events: DataFrame

    def write(self, folder: str) -> None:
        """Write `report.txt`, `gaps.csv` and `events.csv` to a new `folder`."""
        csv_writer(self.gaps).save(f"{folder}/gaps.csv")
        csv_writer(self.events).save(f"{folder}/events.csv")
        write_text(self.events.sparkSession, f"{folder}/report.txt", f"{self.report}\n")


def mine_verified(
    events: DataFrame,
    store: DataFrame | str | None,
    attempts: DataFrame,
    store_copy_path: str,
    output_path: str,
    options: MiningOptions = DEFAULT_OPTIONS,
    hold_back: bool = False,
) -> VerifiedMiningResult:
    """Run a strict `resume_mining`, because a skipped document understates form features in every later round.

    A round or group may be missing only if its last request reported it as gone. Any other gap is a failed download,
    and fails the job before the dataset is written. With `hold_back`, the affected events are instead marked `blocked`
    and excluded from the dataset. Without a `store`, only logged responses are used.
    """
    dataset_format(output_path)
    documents = _parse_store(
        events.sparkSession, _backfill_store(store, attempts, store_copy_path), options
    )
    traversal = EventTraversal(events, documents, options.base_url)
    missing = lookup_join(
        traversal.reached,
        with_is_gone(traversal.missing, attempts),
        ["url", "doc_level"],
        "inner",
    )
    is_gone = F.expr("every(is_gone AND doc_level != 'tournament') AS is_gone")
    gaps = staged(missing.groupBy("event_pos", "event", "url").agg(is_gone))
    failed_downloads = gaps.filter("NOT is_gone")
    if not hold_back:
        n_failed, example_url = failed_downloads.agg(
            F.count_distinct("url"), F.min("url")
        ).first()
        if n_failed:
            raise FailedDownloadError(
                f"{n_failed} document(s) failed to download, such as {example_url}."
            )

    report = _mine(
        EventTraversal(
            events.join(failed_downloads, "event_pos", "left_anti"),
            documents,
            options.base_url,
        ),
        output_path,
        options,
    )
    gap_counts = gaps.groupBy("event_pos").agg(
        F.expr("count_if(is_gone) AS n_gone"),
        F.expr("count_if(NOT is_gone) AS n_failed"),
    )
    event_statuses = (
        events.join(gap_counts, "event_pos", "left")
        .join(report.event_audit, "event_pos", "left")
        .fillna(0)
    )
    event_statuses = event_statuses.selectExpr(
        "event_pos",
        "event",
        "if(n_failed > 0, 'blocked', 'mined') AS status",
        "n_gone",
        "n_failed",
        "total AS n_games",
        f"{KEPT} AS n_kept",
        f"{report.n_removed_accounts}L AS n_removed_accounts",
    )
    return VerifiedMiningResult(report, gaps, staged(event_statuses))

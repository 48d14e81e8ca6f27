"""Train/test splits.

A split is a pair of row predicates derived from a few small aggregations. Applying one does not shuffle
or copy data, and many splits can share a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.operators.matrix import filter_complete_rows
from pregame.operators.running import with_row_number
from pregame.schemas import LABELS
from pregame.storage import reliable_checkpoint

DEFAULT_TEST_SIZE = 0.25
DEFAULT_SEED = 42

# Each pass of the stratified split resolves this many bits of the 64-bit hash threshold.
_BITS_PER_PASS = 12


class SplitError(ValueError):
    """Raised when the rows cannot be split as requested."""


@dataclass(frozen=True, eq=False)
class Split:
    """A named pair of predicates selecting training and test rows. Neither predicate is ever null."""

    name: str
    is_train: Column
    is_test: Column

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the columns `split` and `split_part`, which is `train`, `test` or null for unused rows."""
        split_part = F.when(self.is_test, "test").when(self.is_train, "train")
        return rows.withColumns({"split": F.lit(self.name), "split_part": split_part})


def label_quotas(label_counts: Mapping[str, int], test_size: float) -> dict[str, int]:
    """Allocate `ceil(n * test_size)` test rows across labels using the largest remainder method."""
    if not 0 < test_size < 1:
        raise SplitError(f"The test size must lie between 0 and 1, not at {test_size}.")
    if 1 in label_counts.values():
        raise SplitError(
            f"Stratifying needs at least two rows of each label; found {dict(label_counts)}."
        )
    total = sum(label_counts.values())
    n_test = math.ceil(total * Fraction(str(test_size)))
    quotas = {label: count * n_test // total for label, count in label_counts.items()}
    labels_by_remainder = sorted(
        label_counts, key=lambda label: (-(label_counts[label] * n_test % total), label)
    )
    for label in labels_by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _map_label_values(values: Mapping[str, int]) -> Column:
    cases = (
        F.when(F.col("label") == label, F.lit(value)) for label, value in values.items()
    )
    return F.coalesce(*cases, F.lit(None)).cast("bigint")


def _bucket_counts(rows: DataFrame, bucket: Column) -> dict[str, list[tuple[int, int]]]:
    counts: dict[str, list[tuple[int, int]]] = {}
    for label, bucket_id, count in sorted(
        map(tuple, rows.groupBy("label", bucket).count().collect())
    ):
        counts.setdefault(label, []).append((bucket_id, count))
    return counts


def stratified_split(
    rows: DataFrame, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> Split:
    """Return a random split of complete rows, with exact sizes that preserve the label proportions.

    Each row is hashed on the seed and its `row_id`; distinct ids never collide. The rows with the lowest
    hashes in each label form the test set. The threshold is found without sorting: bucket the hashes by
    their leading bits, then repeat within only the bucket where the cumulative count exceeds the quota.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), "row_id")
    shift = 64 - _BITS_PER_PASS
    buckets = _bucket_counts(rows, F.shiftright(row_hash, shift))
    label_counts = {
        label: sum(count for _, count in counts) for label, counts in buckets.items()
    }
    remaining_quotas = label_quotas(label_counts, test_size)
    hash_thresholds = {}
    while True:
        boundary_buckets = {}
        for label, counts in buckets.items():
            for bucket_id, count in counts:
                if count > remaining_quotas[label]:
                    if remaining_quotas[label] and shift:
                        boundary_buckets[label] = bucket_id
                    break
                remaining_quotas[label] -= count
                hash_thresholds[label] = ((bucket_id + 1) << shift) - 1
        if not boundary_buckets:
            break
        boundary_rows = rows.filter(
            F.shiftright(row_hash, shift) == _map_label_values(boundary_buckets)
        )
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = _bucket_counts(boundary_rows, F.shiftright(row_hash, shift))

    is_test = (row_hash <= _map_label_values(hash_thresholds)).eqNullSafe(True)
    percent = round(100 * test_size)
    return Split(f"pooled_{100 - percent}-{percent}", ~is_test, is_test)


def _events(rows: DataFrame) -> DataFrame:
    return rows.select("event").dropna().distinct()


def temporal_split(rows: DataFrame, n_test_events: int = 1) -> Split:
    """Hold out the last events in lexicographic order, which is chronological for names with an ISO date.

    At least one event is held out and at least one is left for training. Rows with a null event go to training.
    """
    latest_events = (
        _events(rows).orderBy(F.desc("event")).take(max(n_test_events, 1) + 1)
    )
    if len(latest_events) < 2:
        raise SplitError(
            f"A temporal split needs at least two events; found {len(latest_events)}."
        )
    test_events = [row.event for row in reversed(latest_events[:-1])]
    is_test = F.isnotnull("event") & (F.col("event") >= test_events[0])
    return Split(f"temporal_holdout__test_{','.join(test_events)}", ~is_test, is_test)


def default_splits(
    dataset: DataFrame, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> list[Split]:
    """Return a stratified split of the complete rows, plus a temporal split if the dataset has at least two events."""
    rows = filter_complete_rows(dataset)
    pooled_split = stratified_split(rows, test_size, seed)
    try:
        return [pooled_split, temporal_split(rows)]
    except SplitError:
        if len(_events(dataset).take(2)) == 2:
            raise
        return [pooled_split]


class _EventOrder:
    """The distinct events of a DataFrame, indexed from 0 in lexicographic order."""

    def __init__(self, rows: DataFrame) -> None:
        self._events = reliable_checkpoint(_events(rows))
        self.size = self._events.count()

    def at(self, indices: Sequence[int]) -> list[str]:
        indexed_events = with_row_number(self._events, ["event"]).selectExpr(
            "place - 1 AS number", "event"
        )
        events_by_index = dict(
            indexed_events.filter(F.col("number").isin(*indices)).collect()
        )
        return [events_by_index[index] for index in indices]


def rolling_splits(rows: DataFrame, n_blocks: int = 5) -> dict[str, Split]:
    """Divide the events into even blocks and test on each block after the first, training on all earlier blocks.

    The splits are named `1`, `2` and so on, and keyed by their first test event.
    """
    events = _EventOrder(rows)
    if events.size < n_blocks:
        raise SplitError(
            f"{n_blocks} blocks need at least as many events; found {events.size}."
        )
    test_starts = events.at(
        [
            math.ceil(Fraction(events.size * fold, n_blocks))
            for fold in range(1, n_blocks)
        ]
    )
    at_or_after_start = [
        F.isnotnull("event") & (F.col("event") >= start) for start in test_starts
    ] + [F.lit(False)]
    return {
        start: Split(
            str(fold + 1),
            ~at_or_after_start[fold],
            at_or_after_start[fold] & ~at_or_after_start[fold + 1],
        )
        for fold, start in enumerate(test_starts)
    }


def growing_splits(rows: DataFrame, percents: Sequence[int]) -> list[tuple[int, Split]]:
    """Return splits that test on the last event and train on the most recent `percents` of the events before it.

    Each result is a pair of the number of training events and the split, which is named by its percentage.
    """
    events = _EventOrder(rows)
    if events.size < 2:
        raise SplitError(
            f"A temporal split needs at least two events; found {events.size}."
        )
    n_prior_events = events.size - 1
    train_sizes = [
        math.ceil(Fraction(n_prior_events * percent, 100)) for percent in percents
    ]
    test_event, *train_starts = events.at(
        [n_prior_events, *(n_prior_events - size for size in train_sizes)]
    )
    event = F.col("event")
    is_before_test = event.isNotNull() & (event < test_event)
    return [
        (
            size,
            Split(
                str(percent),
                is_before_test & (event >= start),
                event.eqNullSafe(test_event),
            ),
        )
        for percent, size, start in zip(percents, train_sizes, train_starts)
    ]


def explode_by_condition(
    rows: DataFrame, conditions: Sequence[Column], name: str
) -> DataFrame:
    """Emit each row once per condition it matches, with the condition's index in column `name`."""
    exploded = rows.select("*", F.posexplode(F.array(*conditions)).alias(name, "_met"))
    return exploded.filter("_met").drop("_met")


def split_summary(rows: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Return each split's training and test row counts, and its test row count per label."""
    summaries = (
        F.struct(
            F.lit(split.name).alias("split"),
            F.count_if(split.is_train).alias("n_train"),
            F.count_if(split.is_test).alias("n_test"),
            *(
                F.count_if(split.is_test & (F.col("label") == label)).alias(
                    f"test_{label}"
                )
                for label in LABELS
            ),
        )
        for split in splits
    )
    return rows.select(F.array(*summaries).alias("splits")).select(F.inline("splits"))

"""Skew-tolerant running aggregates.

A window function sorts each group in a single task. That is the fastest plan for groups without skew,
so they use it. Skewed groups, detected by a row count, are range-partitioned into even slices instead.
Each slice is aggregated independently, and one row per slice carries its result over to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pregame.operators.skew import compute_salt_counts, window_by
from pregame.session import get_shuffle_partitions
from pregame.storage import reliable_checkpoint

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of `column` that ignores nulls and can be merged with a previous partial result."""

    column: str
    over: Callable[[str, WindowSpec], Column]
    continued: Callable[[Column, Column], Column]


def _make_cumulative(
    agg_func: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: agg_func(name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def running_sum(column: str) -> RunningAggregate:
    """Return a cumulative sum aggregate, which is null until the first non-null value."""
    return RunningAggregate(
        column,
        _make_cumulative(F.sum),
        lambda previous, current: F.coalesce(previous + current, previous, current),
    )


def running_min(column: str) -> RunningAggregate:
    """Return a cumulative minimum aggregate."""
    return RunningAggregate(column, _make_cumulative(F.min), F.least)


def running_last(column: str) -> RunningAggregate:
    """Return an aggregate that forward-fills the last non-null value."""
    last_non_null = _make_cumulative(lambda name: F.last(name, ignorenulls=True))
    return RunningAggregate(
        column, last_non_null, lambda previous, current: F.coalesce(current, previous)
    )


def running_tail(column: str, length: int) -> RunningAggregate:
    """Return an aggregate that keeps the last `length` items from a column of non-empty arrays, latest first."""

    def concat_and_truncate(*latest_first: Column) -> Column:
        items = F.slice(F.flatten(F.array_compact(F.array(*latest_first))), 1, length)
        return F.when(F.coalesce(*latest_first).isNotNull(), items)

    def collect_tail(name: str, window: WindowSpec) -> Column:
        lagged = [
            F.expr(f"lag({name}, {offset + 1}) IGNORE NULLS").over(window)
            for offset in range(length)
        ]
        return concat_and_truncate(F.col(name), *lagged)

    return RunningAggregate(
        column,
        collect_tail,
        lambda previous, current: concat_and_truncate(current, previous),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sized_like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, partitioned by `keys` and sorted by `order`, up to and including the current row.

    Skewed keys are detected by counting `rows`, or `sized_like`, a cheaper DataFrame with similar per-key counts.
    """
    salt_count = compute_salt_counts(rows if sized_like is None else sized_like, keys)
    unskewed_rows = rows if salt_count is None else rows.filter(salt_count == 1)
    aggregated = unskewed_rows.withColumns(
        _apply_window(aggregates, window_by(*keys).orderBy(*order))
    )
    if salt_count is None:
        return aggregated
    return aggregated.unionByName(
        _aggregate_in_slices(rows.filter(salt_count > 1), keys, order, aggregates)
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a global, 1-based row number ordered by `order`."""
    with_ones = rows.withColumn(output_col, F.lit(1))
    return with_running_aggregates(
        with_ones, [], order, **{output_col: running_sum(output_col)}
    )


def _apply_window(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {name: agg.over(agg.column, window) for name, agg in aggregates.items()}


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    slice_window = window_by(*keys, _SLICE_COLUMN).orderBy(*order)
    # Range boundaries are sampled, so checkpoint to make both downstream plans see the same slices.
    sliced = reliable_checkpoint(
        partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()).withColumns(
            {
                **_apply_window(aggregates, slice_window),
                "_is_last": F.lead(_SLICE_COLUMN).over(slice_window).isNull(),
            }
        )
    )

    # Only a slice's last group can continue into the next slice. The struct makes key comparison null-safe.
    group_key = F.struct(F.lit(0), *keys)
    slice_ends = (
        sliced.filter("_is_last")
        .groupBy(_SLICE_COLUMN)
        .agg(F.max_by(F.struct(*keys, *aggregates), group_key).alias("last"))
        .select(_SLICE_COLUMN, "last.*")
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carryover = slice_ends.select(
        (F.col(_SLICE_COLUMN) + 1).alias("_into"),
        group_key.alias("_group"),
        *(
            agg.over(name, cross_slice_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    join_condition = (F.col(_SLICE_COLUMN) == F.col("_into")) & (
        group_key == F.col("_group")
    )
    merged_columns = {
        name: agg.continued(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        sliced.join(
            F.broadcast(carryover), join_condition, "left"
        )  # Safe to broadcast: at most one row per slice.
        .withColumns(merged_columns)
        .drop(_SLICE_COLUMN, "_is_last", *carryover.columns)
    )

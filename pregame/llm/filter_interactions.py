"""Audit what each filter in a cleaning pipeline removes under every possible filter order.

Filters are evaluated once over the corpus. Counting documents by the filters they fail gives one contingency tensor per
group, with a two-cell axis (pass, fail) per filter. Every audit metric is a contraction of that tensor with one
selector per axis: pass, fail or all. The per-document cost is therefore independent of the number of orders, and a task
shuffles at most one row per cell of each group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.llm.frames import select_texts, with_columns_computed_once
from pregame.operators.skew import lookup_join, salted_lookup_join
from pregame.storage import staged

# Maps each standard filter's letter to its failure flag column in the output of `evaluate_standard_filters`.
STANDARD_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}

_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]])
_MAX_FILTERS = 7
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")
_ROWS_PER_BATCH = 40_000


def evaluate_standard_filters(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return each row's `doc_id`, `source`, failure flags for `STANDARD_FILTERS`, `is_good` and `is_toxic`.

    Words are split on ASCII whitespace and compared case-sensitively. The capital percentage is the share of A-Z among
    all code points. A document is a duplicate if its text equals that of any smaller id, even one that fails another
    filter. `labels` has columns `(doc_id, quality, toxic)`; a document is good or toxic if any of its labels has a 1 in
    the corresponding column, and neither if it is unlabelled.

    Null text is treated as empty, and long texts are not truncated. Each input row produces one output row. Rows with
    the same id are not duplicates of each other, and rows with a null id are excluded from duplicate detection. Other
    columns are ignored, and empty input produces empty output.
    """
    df = with_columns_computed_once(
        select_texts(docs, "source"), words=F.array_remove(F.split("text", r"\s"), "")
    )
    n_words = F.size("words").cast("bigint")
    n_capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    n_distinct = F.size(F.array_distinct("words")).cast("bigint")
    n_characters = F.length("text").cast("bigint")
    df = staged(
        df.select(
            "doc_id",
            "source",
            (n_words < min_words).alias("is_short"),
            (100 * n_distinct < min_distinct_percent * n_words).alias("is_repetitive"),
            (
                100 * n_capitals.cast("bigint") > max_capital_percent * n_characters
            ).alias("is_shouting"),
            F.col("text").rlike(symbol_pattern).alias("has_symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    originals = df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    originals = staged(originals.filter("first_id < last_id").drop("last_id"))
    df = salted_lookup_join(df, originals, ["digest"], by="doc_id")
    df = df.selectExpr(
        "* EXCEPT (digest, first_id)", "(doc_id > first_id) IS TRUE AS is_copy"
    )

    label_flags = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    label_flags = label_flags.agg(
        F.expr("any(quality = 1) AS is_good"), F.expr("any(toxic = 1) AS is_toxic")
    )
    return lookup_join(df, label_flags, ["doc_id"]).fillna(
        False, ["is_good", "is_toxic"]
    )


class FilterPermutations:
    """Contingency tensor selectors for every step of every permutation of `n_filters` filters."""

    def __init__(self, n_filters: int) -> None:
        self.orders = np.array(list(permutations(range(n_filters))))
        # For each order, step and filter: the filter's position relative to that step (negative if it ran earlier).
        offsets = (
            self.orders.argsort()[:, None, :] - np.arange(n_filters)[:, None]
        ).reshape(-1, n_filters, 1)

        def build_selector(
            before: np.ndarray, current: np.ndarray, after: np.ndarray
        ) -> np.ndarray:
            return np.select([offsets < 0, offsets == 0], [before, current], after)

        self._selectors = {
            "kept": build_selector(_PASS, _PASS, _ALL),
            "removed": build_selector(_PASS, _FAIL, _ALL),
            "failing": build_selector(_ALL, _FAIL, _ALL),
            "unique_fails": build_selector(_PASS, _FAIL, _PASS),
        }

    def contract(self, tensors: np.ndarray, metric: str) -> np.ndarray:
        """Compute `metric` per group and step of every order. `tensors` has a group axis and one axis per filter."""
        n_filters = self.orders.shape[1]
        group_axis, step_axis = n_filters, n_filters + 1
        operands = [tensors, [group_axis, *range(n_filters)]]
        for axis in range(n_filters):
            operands += [self._selectors[metric][:, axis], [step_axis, axis]]
        return np.einsum(*operands, [group_axis, step_axis], optimize=True)

    def figures(
        self, doc_counts: np.ndarray, *loss_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return `_COUNT_COLUMNS` for `doc_counts`, the removals for each of `loss_counts`, and the Shapley sums."""
        kept, removed, failing, unique = (
            self.contract(doc_counts, metric) for metric in self._selectors
        )
        is_current_filter = self.orders.reshape(-1, 1) == np.arange(
            self.orders.shape[1]
        )
        shapley = (removed @ is_current_filter)[:, self.orders.ravel()]
        return [
            kept,
            removed,
            failing - removed,
            unique,
            *(self.contract(t, "removed") for t in loss_counts),
            shapley,
        ]


def audit_filter_orders(
    df: DataFrame,
    failures: Mapping[str, Column | str],
    group_col: Column | str,
    losses: Mapping[str, Column | str],
) -> DataFrame:
    """Return one row of metrics per `part`, `filter_order` and `step`, including zero counts, for up to seven filters.

    `part` is the value of `group_col`. `failures` maps each filter's letter to its failure condition, and an order is a
    string of those letters. Within a group, `kept` counts the rows remaining after the step and `removed` those it
    drops. `redundant` counts rows that fail the step's filter but were dropped earlier, and `unique_fails` those that
    fail only that filter. Each entry in `losses` adds a column counting the removed rows that meet its condition.
    `shapley` sums the filter's removals over all orders; divide by the number of orders to get its Shapley value.

    A null group key becomes the empty string, and a null condition is treated as false. Duplicate rows are counted
    separately, other columns are ignored, and empty input produces empty output.
    """
    letters = list(failures)
    metric_cols = [*_COUNT_COLUMNS, *losses, "shapley"]
    if not 1 <= len(letters) <= _MAX_FILTERS or any(
        len(letter) != 1 for letter in letters
    ):
        raise ValueError(
            f"An audit takes 1 to {_MAX_FILTERS} filters, each named by one letter."
        )

    def is_true(condition: Column | str) -> Column:
        return F.equal_null(condition, F.lit(True))

    cell = sum(
        is_true(failed).cast("int") * 2**bit
        for bit, failed in enumerate(reversed(failures.values()))
    )
    counts = F.array(
        F.count("*"), *(F.count_if(is_true(condition)) for condition in losses.values())
    )
    cell_counts = df.groupBy(
        F.concat_ws("", group_col).alias("part"), cell.alias("cell")
    ).agg(counts.alias("counts"))
    cells_by_group = cell_counts.groupBy("part").agg(
        F.collect_list(F.struct("cell", "counts")).alias("cells")
    )
    n_tensors = 1 + len(losses)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        perms = FilterPermutations(len(letters))
        orders = pa.array(
            ["".join(letters[i] for i in order) for order in perms.orders]
        )
        n_steps = perms.orders.size
        chunk_size = _ROWS_PER_BATCH // perms.orders.size
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            cells = chunk["cells"].flatten()
            tensors = np.zeros((n_tensors, len(chunk), 2 ** len(letters)), np.int64)
            group_idx = chunk["cells"].value_parent_indices()
            values = cells.field("counts").flatten().to_numpy()
            tensors[:, group_idx, cells.field("cell")] = values.reshape(-1, n_tensors).T
            metrics = perms.figures(
                *tensors.reshape(n_tensors, len(chunk), *[2] * len(letters))
            )
            group_idx, steps = np.divmod(
                np.arange(len(chunk) * n_steps, dtype=np.int32), n_steps
            )
            keys = [
                chunk["part"].take(group_idx),
                orders.take(steps // len(letters)),
                steps % len(letters) + 1,
            ]
            yield pa.record_batch(
                [*keys, *map(np.ravel, metrics)],
                ["part", "filter_order", "step", *metric_cols],
            )

    metric_schema = ", ".join(f"`{name}` bigint" for name in metric_cols)
    return cells_by_group.mapInArrow(
        compute_metrics, f"part string, filter_order string, step int, {metric_schema}"
    )

"""Joins and per-key selections that handle data skew."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pregame.functions import quoted
from pregame.session import settings, get_shuffle_partitions, task_rows

_KEY_HASH_COLUMN = "_key_hash"
_BUCKETS_PER_PARTITION = 8
_SALTS_PER_SHARE = 8
# A group stays in a single task only if its size is at most this multiple of the average rows per core.
_MAX_CORE_SHARES = 3
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Per session: the number of threads using `_COPARTITION_CONF`, and the ExitStack the last one closes to revert it.
_copartition_sessions: dict[SparkSession, tuple[int, ExitStack]] = {}
_copartition_lock = threading.Lock()


def _key_hash(keys: Sequence[str]) -> Column:
    return F.expr(f"xxhash64({', '.join(['0', *map(quoted, keys)])})")


def compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key: 1 unless the key exceeds the per-task row threshold.

    Triggers a count of `rows`. Returns None if no key needs salting.
    """
    # A hash bucket's size is an upper bound for its groups, and a few buckets per partition are far cheaper to count.
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(_key_hash(keys), F.lit(_BUCKETS_PER_PARTITION * n_partitions)).cast(
        "int"
    )
    sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = max(task_rows(rows.sparkSession), sum(sizes.values()) // n_partitions)
    salt_counts = {
        bucket_id: _SALTS_PER_SHARE * size // threshold
        for bucket_id, size in sizes.items()
        if size > threshold
    }
    if not salt_counts:
        return None
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(F.try_element_at(salt_count_map, bucket), F.lit(1))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salts: Column | None = None,
    by: str = "*",
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` table with few rows per key.

    With `salts` from `compute_salt_counts`, the rows of a hot key are salted by the hash of column `by`,
    and the matching lookup rows are replicated once per salt.

    Without `salts`, Spark broadcasts the lookup table if its measured size is small, or else splits skewed
    partitions adaptively (AQE). It does so only if each side has its own shuffle before the join, which the
    direct output of `groupBy(*on)` does not. Adding a hash to the join keys guarantees that plan shape
    and gives the sort a cheap prefix. The key columns must have the same types on both sides.
    """
    left_hash = right_hash = _key_hash(on)
    if salts is not None:
        left_hash = F.xxhash64(left_hash, F.pmod(F.hash(by), salts))
        right_hash = F.explode(
            F.transform(
                F.sequence(F.lit(0), salts - 1),
                lambda salt: F.xxhash64(_key_hash(on), salt),
            )
        )
    rows = rows.select("*", left_hash.alias(_KEY_HASH_COLUMN))
    lookup = lookup.select("*", right_hash.alias(_KEY_HASH_COLUMN))
    return rows.join(lookup, [_KEY_HASH_COLUMN, *on], how).drop(_KEY_HASH_COLUMN)


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    by: str = "*",
) -> DataFrame:
    """Run `lookup_join` with hot keys salted. Reads `rows` twice, so it should be materialized or cheap to compute."""
    return lookup_join(rows, lookup, on, how, compute_salt_counts(rows, on), by)


def window_by(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by the hash of `keys`, followed by the keys themselves.

    Spark sorts on an eight-byte prefix of the first key before comparing whole rows. Event names and URLs
    share common prefixes, so the hash makes a more selective first key.
    """
    return (
        Window.partitionBy(F.xxhash64(*keys), *keys) if keys else Window.partitionBy()
    )


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order`.

    Spark also applies the rank limit before the shuffle, so each input task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def ensure_parallelism(rows: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Repartition for expensive per-row work: at least one task per core, capped at `max_tasks`.

    Input whose partition count is already in that range, such as a large scan, is not shuffled.
    """
    current_partitions = rows.rdd.getNumPartitions()
    target_partitions = max(
        current_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    target_partitions = min(target_partitions, max_tasks or target_partitions)
    return (
        rows
        if target_partitions == current_partitions
        else rows.repartition(target_partitions)
    )


@contextmanager
def _allow_copartitioned_joins(spark: SparkSession) -> Iterator[None]:
    with _copartition_lock:
        ref_count, exit_stack = _copartition_sessions.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(settings(spark, _COPARTITION_CONF))
        _copartition_sessions[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _copartition_lock:
            ref_count, exit_stack = _copartition_sessions.pop(spark)
            if ref_count > 1:
                _copartition_sessions[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@contextmanager
def colocated(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield `rows` cached and partitioned by `key`, so joins, aggregations and windows that include it avoid a shuffle.

    If one key has too many rows for a single task, the existing partitioning is kept and each step shuffles on its own
    finer-grained keys. Reads `rows` twice. The cache is released on exit, so write results inside the `with` block.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_task_rows = max(task_rows(spark), 1)
    max_key_rows, n_rows = (
        size or 0
        for size in rows.groupBy(key)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    fits_in_task = max_key_rows <= max(
        max_task_rows,
        min(_MAX_CORE_SHARES * n_rows // n_cores, n_rows // _MAX_CORE_SHARES),
    )
    cached = (
        rows.repartition(max(n_cores, n_rows // max_task_rows), key)
        if fits_in_task
        else rows
    ).persist()
    try:
        # Spark uses a cache's partitioning only after the cache is materialized.
        cached.count()
        with _allow_copartitioned_joins(spark) if fits_in_task else nullcontext():
            yield cached
    finally:
        cached.unpersist()

"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pregame.operators.skew import first_per_key, lookup_join
from pregame.session import settings
from pregame.storage import size_in_bytes, staged

BROADCAST_ROWS = 2_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_SIZE = "8m"

# A Parquet file below this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    Text columns fill Spark's default batches, and the JVM and the Python worker each hold several in memory.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, _SMALL_BATCH_SIZE))


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the `use_small_batches` limit for the duration of a `with` block."""
    return settings(
        spark,
        (
            {}
            if spark.conf.get(BATCH_SETTING, None)
            else {BATCH_SETTING: _SMALL_BATCH_SIZE}
        ),
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Rebalance input read from a few small files, which could leave most cores idle. Other input is not shuffled."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 0 < 2 * len(files) <= cores and all(
        size_in_bytes(spark, unquote(file)) < _ROW_GROUP_BYTES for file in files
    ):
        return df.hint("rebalance")
    return df


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` (empty if null) and `extra_cols`, avoiding name collisions with operator columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, evaluating each only once per row.

    Catalyst inlines a projected expression into the filters and lambda bodies that use it, re-evaluating it for
    every reference or array element. A generator acts as an optimizer barrier. It only passes the values through,
    because it would interpret expressions that a projection compiles with codegen.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", values.alias("_values")).select(
        *df.columns, F.inline(F.array("_values"))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def group_round_robin(
    df: DataFrame, id_col: str, n_partitions: int, *keys: str
) -> GroupedData:
    """Group `df` by `id_col` and `keys`, assigning ids to partitions round-robin to avoid hash collisions."""
    # Re-alias the columns so that two groupings of the same DataFrame can be cogrouped.
    df = df.toDF(*df.columns).withColumn(
        "task", F.pmod(id_col, F.lit(n_partitions)).cast("int")
    )
    return df.repartitionById(n_partitions, "task").groupBy("task", id_col, *keys)


def keep_first_per_group(
    docs: DataFrame, groups: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Deduplicate `docs`, keeping one copy of the first document of each group.

    `groups` has columns `(doc_id, text_hash, is_first)`, where `text_hash` is the `xxhash64` of the text. The join
    shuffles texts only if more than `broadcast_rows` documents have rows to drop.
    """
    flags = groups.groupBy(F.struct("doc_id", "text_hash").alias("name"))
    flags = flags.agg(
        F.bool_or("is_first").alias("is_first"), F.count("*").alias("n_rows")
    )
    flags = staged(flags.filter("NOT is_first OR n_rows > 1").drop("n_rows"))
    n_flagged, has_repeated_first = flags.agg(
        F.count("*"), F.bool_or("is_first")
    ).first()

    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), join_key.alias("name"))
    joined = lookup_join(
        keyed_docs,
        F.broadcast(flags) if n_flagged <= broadcast_rows else flags,
        ["name"],
    )
    deduplicated = joined.filter("is_first IS NULL")
    if has_repeated_first:
        deduplicated = deduplicated.union(
            first_per_key(joined.filter("is_first"), ["name"], [F.to_json("doc")])
        )
    return deduplicated.select("doc.*")


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the evaluation fold, one of `n_folds`. A null `doc_id` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)

"""Streaming deduplication that keeps the first row per key, at a cost that scales with batch size, not table size.

Spark's state store tracks two values per key: the candidate count and the minimum sort key. These are enough to
identify which rows in a batch have new keys and which can be dropped in favor of an earlier row. The target table
is read only for the remaining rows, which either replace an existing row or tie with it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pregame.sources.changelog import ChangeLog, as_inserts
from pregame.storage import read_text, scratch_scope, allocate_work_folder
from pregame.streaming.feeds import start


def _get_earliest_candidates(batch: DataFrame, table: ChangeLog) -> DataFrame:
    """Return the candidates in `batch` that sort first so far for their key, with `is_new` flagging new keys."""
    return (
        batch.groupBy(*table.key)
        .agg(
            F.expr("min_by(offer, rank) AS offer"),
            F.expr("min(rank) = min(first_rank) AS leads"),
            F.expr("count(offer) = max(n_offers) AS is_new"),
        )
        .filter("leads")
        .select("offer.*", "is_new")
    )


def stream_keep_first(
    candidates: DataFrame,
    table: ChangeLog,
    order_by: Sequence[str],
    checkpoint: str,
    interval: str | None = None,
    next_version: Callable[[], int | None] = lambda: None,
    then: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Apply the equivalent of `table.keep_first(batch, order_by, next_version())` to each micro-batch of `candidates`.

    `then` is called after each commit. The streaming state is trusted only while commit tags show that the table
    contains exactly this query's batches. If another writer has modified the table, or a batch is replayed after
    a restart, all of the batch's earliest candidates are compared against the table.
    """
    ranked = candidates.select(
        *table.key,
        F.struct(*order_by).alias("rank"),
        F.struct(*table.columns).alias("offer"),
    )
    state = ranked.groupBy(*table.key).agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("n_offers")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(read_text(table.spark, f"{checkpoint}/metadata"))[
            "id"
        ].replace("-", "")
        tag = f"{query_id}_{batch_id}"
        last_tag = table.tag
        is_next_batch = (
            last_tag == f"{query_id}_{batch_id - 1}" if batch_id else not table.version
        )
        with scratch_scope():
            # Spark disables adaptive query execution for streaming batches, so reload them in the table's session.
            folder, earliest = allocate_work_folder(
                table.spark, "offers"
            ), _get_earliest_candidates(batch, table)
            earliest.write.parquet(folder)
            earliest = table.spark.read.schema(earliest.schema).parquet(folder)
            is_new = F.col("is_new") & F.lit(is_next_batch)
            changes, merge_candidates = as_inserts(
                earliest.filter(is_new).drop("is_new")
            ), earliest.filter(~is_new)
            if not merge_candidates.isEmpty():
                changes = changes.unionByName(table.contest(merge_candidates, order_by))
            table.commit(
                changes, next_version(), tag if is_next_batch or last_tag == tag else ""
            )
            then()

    combined = state.unionByName(ranked, allowMissingColumns=True)
    return start(
        combined.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )

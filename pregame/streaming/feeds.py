"""Helpers for reading file streams and starting the streaming queries that maintain tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    df: DataFrame, range_column: str, folder: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about `batches` micro-batches, for a backfill.

    The table is range-partitioned by `range_column` into files under `folder`, which may be read in any order.
    """
    spark = df.sparkSession
    df.repartitionByRange(
        batches * max(df.rdd.getNumPartitions(), 1), range_column
    ).write.parquet(folder)
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return read_parquet_stream(
        spark, folder, df.schema, math.ceil(len(files) / batches)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint`.

    With a trigger `interval` such as `1 minute`, it runs until stopped. Otherwise it processes all available
    data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. It must be idempotent, as Spark may replay the last one on restart."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    return start(writer, checkpoint, interval)

"""Utilities for any file system Spark supports, and for the shared folder that holds intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Writer options that create a `_SUCCESS` marker on commit, regardless of the cluster's default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_folders_in_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a single file in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def estimate_fanout(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the entry count of `folder` and the largest child count of its first few entries (1 for a file)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(hadoop_path)
    sample_paths = (entries[index].getPath() for index in range(min(len(entries), 3)))
    return len(entries), max(
        (len(file_system.listStatus(path)) for path in sample_paths), default=0
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="pregame-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way in every process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


class ManagedFolder:
    """A folder with a unique `path` starting with `prefix`. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.path = f"{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder and its contents."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def _allocate_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/{purpose}")
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def allocate_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return _allocate_managed_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the work folders and staged tables created inside the `with` block.

    DataFrames read lazily from these folders, so write out any results you need to keep before the block exits.
    """
    folders = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage with a checkpoint that survives executor loss."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` like `reliable_checkpoint`, but as Parquet, which enables pruning and size statistics."""
    return _write_and_reload(
        rows, allocate_work_folder(rows.sparkSession, "staged"), *partition_by
    )


class IterationState:
    """The current `rows` of an iterative computation, staged in a new folder on each iteration."""

    def __init__(self, rows: DataFrame) -> None:
        self._folder = _allocate_managed_folder(rows.sparkSession, "loop")
        self.rows = _write_and_reload(rows, self._folder.path)

    def advance(self, rows: DataFrame) -> None:
        """Write the next iteration's rows, then delete the previous iteration's folder."""
        previous_folder, self._folder = self._folder, _allocate_managed_folder(
            rows.sparkSession, "loop"
        )
        self.rows = _write_and_reload(rows, self._folder.path)
        previous_folder.remove()

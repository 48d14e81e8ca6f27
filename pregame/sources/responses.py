"""Storage for HTTP responses from the source.

A downloader writes one file per URL, named `<url_key>.json`. Spark reads these files from a flat or nested folder,
or from a `(file_name, body)` table. Both are normalized to a *responses* table, `(url_key, body)`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.functions.json_values import is_valid_body
from pregame.functions.urls import url_key
from pregame.session import clone_session
from pregame.sources.changelog import ChangeLog, as_inserts
from pregame.storage import (
    estimate_fanout,
    exists,
    list_folder,
    qualify_path,
    staged,
    allocate_work_folder,
)

_FILE_SUFFIX = ".json"
_HEX_NAMES_FOLDER = "other-names-in-hex"
# Spark's default open cost is 4 MB per file, which limits a task to a few dozen files, however small they are.
_SMALL_FILES_CONFIG = {"spark.sql.files.openCostInBytes": "32k"}

# Sort order for deduplicating responses: the first one per URL is kept.
FETCH_ORDER = ("fetched_at", "attempt_id")


def response_file_name(key: Column) -> Column:
    """Return the file name of the completed download for a URL key."""
    return F.concat(key, F.lit(_FILE_SUFFIX))


def read_response_files(
    spark: SparkSession, folder: str, max_listed: int = 1_000_000
) -> DataFrame:
    """Recursively read the completed, non-empty files in `folder` as `(file_name, body)`.

    Works on any file system Spark supports and runs no Python on the executors. Spark lists subfolders in
    parallel, but a flat folder serially. It holds the listing in memory, so if the subfolders total more than
    about `max_listed` files, they are compacted in batches into a table in the shared folder.

    The files are read in a separate session configured to assign them to tasks by size.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of responses at {folder}.")
    n_entries, files_per_entry = estimate_fanout(spark, folder)
    if files_per_entry <= 1 or n_entries * files_per_entry <= max_listed:
        return _scan(spark, [folder])
    paths = [f"{folder}/{name}" for name in list_folder(spark, folder)]
    staging_path = allocate_work_folder(spark, "responses")
    batch_size = max(1, max_listed // files_per_entry)
    for start in range(0, len(paths), batch_size):
        _scan(spark, paths[start : start + batch_size]).write.parquet(
            staging_path, mode="append"
        )
    return spark.read.schema("file_name string, body string").parquet(staging_path)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    reader = clone_session(spark, _SMALL_FILES_CONFIG).read.format("binaryFile")
    files = reader.load(
        escaped_paths, pathGlobFilter=f"*{_FILE_SUFFIX}", recursiveFileLookup=True
    )
    hex_name = F.nullif(
        F.regexp_extract(
            "path", rf"/{_HEX_NAMES_FOLDER}/([0-9a-f]+)\{_FILE_SUFFIX}$", 1
        ),
        F.lit(""),
    )
    name = F.coalesce(
        F.unhex(hex_name).cast("string"), F.substring_index("path", "/", -1)
    )
    return files.select(name.alias("file_name"), F.expr("string(content) AS body"))


def sharded_path(name: str, prefix_digits: int = 2) -> str:
    """Return a file's relative path in the store, sharded into subfolders by hash prefix.

    Names that are not hashes are hex-encoded, because Spark ignores some, such as those starting with an underscore.
    """
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"{name!r} is not a plain file name.")
    if match := re.fullmatch(r"([0-9a-f]+)\.[A-Za-z]+", name):
        return f"{match[1][:prefix_digits]}/{name}"
    return f"{_HEX_NAMES_FOLDER}/{name.encode().hex()}{_FILE_SUFFIX if name.endswith(_FILE_SUFFIX) else ''}"


def _resolve_arrow_path(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_response_files(files: DataFrame, folder: str, prefix_digits: int = 2) -> int:
    """Write each `(file_name, body)` row to its `sharded_path`, for tools that expect one file per URL.

    A null body produces an empty file. A file truncated by a failed task reads as corrupt until the
    task's retry rewrites it. Returns the number of files written. Writes go through PyArrow, so credentials
    and schemes configured only for Hadoop do not apply.
    """
    folder = qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_arrow_path(folder)
        make_folder = cache(file_system.create_dir)
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"].to_pylist()
            ):
                path = f"{root}/{sharded_path(name, prefix_digits)}"
                make_folder(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(body or b"")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    file_system, root = _resolve_arrow_path(folder)
    file_system.create_dir(root)
    counts = files.selectExpr("file_name", "binary(body) AS body").mapInArrow(
        write_partition, "n_files bigint"
    )
    return counts.agg(F.sum("n_files")).first()[0] or 0


def as_responses(spark: SparkSession, store: DataFrame | str) -> DataFrame:
    """Normalize `store` to `(url_key, body)`, including corrupt bodies but excluding incomplete downloads.

    `store` is a folder of files, or a table (or its `.parquet` path) of files or responses.
    """
    if isinstance(store, str):
        is_table = store.rstrip("/").lower().endswith(".parquet")
        store = (
            spark.read.parquet(store) if is_table else read_response_files(spark, store)
        )
    if "url_key" in store.columns:
        return store.select("url_key", "body")
    key = F.left("file_name", F.length("file_name") - len(_FILE_SUFFIX))
    return store.filter(F.col("file_name").endswith(_FILE_SUFFIX)).select(
        key.alias("url_key"), "body"
    )


def valid_responses(responses: DataFrame) -> DataFrame:
    """Return the rows whose body is a single complete JSON value other than `null`."""
    return responses.filter(is_valid_body("body"))


def successful_attempts(attempts: DataFrame) -> DataFrame:
    """Return the request log rows with HTTP status 200, regardless of their body."""
    return attempts.filter("http_status = 200")


def valid_attempts(attempts: DataFrame) -> DataFrame:
    """Return the successful request log rows that have a valid body, adding a `url_key` column."""
    return valid_responses(successful_attempts(attempts)).withColumn(
        "url_key", url_key("url")
    )


def stored_candidates(responses: DataFrame) -> DataFrame:
    """Convert valid responses to `ResponseStore` rows. Their fetch time is null, so they sort first."""
    return valid_responses(responses).selectExpr(
        "*",
        "'stored' AS origin",
        "CAST(NULL AS timestamp_ntz) AS fetched_at",
        "bigint(NULL) AS attempt_id",
    )


def fetched_candidates(attempts: DataFrame) -> DataFrame:
    """Convert the valid responses in a request log to `ResponseStore` rows."""
    return valid_attempts(attempts).selectExpr(
        "url_key", "body", "'fetched' AS origin", *FETCH_ORDER
    )


class ResponseStore:
    """A writable Parquet table that stores one valid response body per URL."""

    SCHEMA = "url_key string, origin string, fetched_at timestamp_ntz, attempt_id bigint, body string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ChangeLog(spark, path, self.SCHEMA, key=["url_key"])

    def seed(self, store: DataFrame | str) -> None:
        """Import the valid entries from a downloader's store, skipping keys that were already seeded."""
        entries = stored_candidates(as_responses(self.table.spark, store))
        if not self.table.version:
            self.table.commit(as_inserts(entries))
            return
        seeded = self.read().filter("origin = 'stored'")
        new_keys = staged(
            entries.select("url_key").join(seeded, "url_key", "left_anti")
        )
        self.table.keep_first(
            entries.join(new_keys, "url_key", "left_semi"), FETCH_ORDER
        )

    def merge(self, attempts: DataFrame) -> None:
        """Merge a request log into the store, keeping the earliest valid response per URL.

        Seeded entries are never replaced.
        """
        self.table.keep_first(fetched_candidates(attempts), FETCH_ORDER)

    def read(self) -> DataFrame:
        """Return `(url_key, origin, body)`, where `origin` is `stored` or `fetched`."""
        return self.table.read().select("url_key", "origin", "body")

    def checksums(self) -> DataFrame:
        """Return `(url_key, origin, body_sha256)`, for comparing stores without transferring response bodies."""
        return self.read().select(
            "url_key", "origin", F.sha2("body", 256).alias("body_sha256")
        )

"""Parquet tables maintained as append-only change logs.

A change set is a DataFrame with a `SIGN_COLUMN` column: +1 for inserts, -1 for deletes, and one row of each for
an update. Every change set is written once, to a new versioned folder, and is committed only when Spark writes
the folder's `_SUCCESS` marker. Interrupted writes are therefore invisible to readers, and write volume scales
with the size of the change rather than the table. Each table supports only one writer at a time.

Each folder is partitioned by sign and by *bucket*, a hash of one column, so lookups on that column read only the
matching buckets. Folders are grouped into *epochs*. An epoch starts with a snapshot of the buckets that changed in
the previous epoch; unchanged buckets are not rewritten. Only the latest epoch is listed repeatedly, and each
committed folder is listed only once, so the cost of a batch does not grow with the version history.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pregame.operators.skew import first_per_key, lookup_join
from pregame.session import get_shuffle_partitions, task_rows
from pregame.sources.tables import create_local_df
from pregame.storage import (
    SUCCESS_MARKER_OPTIONS,
    ManagedFolder,
    reliable_checkpoint,
    exists,
    list_folder,
)

SIGN_COLUMN = "_sign"
_BUCKET = "_bucket"
_PART = "bucket_count_sign"
_VERSION = "_version"
_SNAPSHOT, _CHANGES = "snapshot", "changes"

_LEAST_BUCKETS, _PARTITIONS_PER_BUCKET = 16, 8
_MAX_IN_LIST_VALUES = 256


def as_inserts(df: DataFrame) -> DataFrame:
    """Return a change set that inserts every row of `df`."""
    return df.selectExpr("*", f"1 AS {SIGN_COLUMN}")


def as_replacements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a change set that deletes every row of `old` and inserts every row of `new`."""
    return as_inserts(new).unionByName(old.selectExpr("*", f"-1 AS {SIGN_COLUMN}"))


def net_changes(changes: DataFrame) -> DataFrame:
    """Cancel out inserts and deletes of identical rows."""
    columns = [name for name in changes.columns if name != SIGN_COLUMN]
    return (
        changes.groupBy(*columns)
        .agg(F.expr(f"int(sum({SIGN_COLUMN})) AS {SIGN_COLUMN}"))
        .filter(f"{SIGN_COLUMN} != 0")
    )


class _BucketPartition(NamedTuple):
    """A partition folder for one `sign` in one of `n_buckets` buckets. Sign 0 marks a snapshot of the bucket."""

    folder: str
    bucket: int
    n_buckets: int
    sign: int


class _Commit(NamedTuple):
    """A committed change set or snapshot."""

    version: int
    tag: str
    parts: list[_BucketPartition]


class ChangeLog:
    """A table at `path` whose primary key is the non-null columns in `key`.

    `bucket_by` names a non-null string column used for lookups. A new table has `n_buckets` buckets, by default one
    per eight shuffle partitions and at least 16. An existing table keeps its bucket count.

    Every `snapshot_every` versions, the changed buckets are compacted into a snapshot, which bounds the number of
    folders per read. Nothing is overwritten, and only `free_snapshots` deletes files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        n_buckets: int | None = None,
        snapshot_every: int = 200,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.bucket_by = bucket_by
        self.snapshot_every = snapshot_every
        self._new_buckets = n_buckets or max(
            _LEAST_BUCKETS, get_shuffle_partitions(spark) // _PARTITIONS_PER_BUCKET
        )
        self._start: int | None = None
        self._known: dict[str, _Commit] = {}
        self._at_start: list[_BucketPartition] = []
        self._own_snapshots: list[ManagedFolder] = []

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has never been written."""
        return self._latest().version

    @property
    def tag(self) -> str:
        """The tag of the latest commit."""
        return self._latest().tag

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current().drop(SIGN_COLUMN, _VERSION)

    def sharing(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose `bucket_by` value appears in `lookup_df`, reading only matching buckets.

        `lookup_df` is evaluated more than once, so it should be materialized or cheap to compute.
        """
        return self._sharing(lookup_df).drop(SIGN_COLUMN, _VERSION)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `df`."""
        return lookup_join(
            self._near(df).drop(SIGN_COLUMN, _VERSION),
            df.select(*self.key),
            self.key,
            "left_semi",
        )

    def changes(self, after: int) -> DataFrame:
        """Return the union of all change sets with a version greater than `after`."""
        return self._scan(
            [part for commit in self._writes_after(after) for part in commit.parts]
        ).drop(_VERSION)

    def as_one_change_set(self, after: int) -> DataFrame:
        """Collapse `changes` into one change set that another table can commit. A single version needs no shuffle."""
        return (
            net_changes(self.changes(after))
            if len(self._writes_after(after)) > 1
            else self.changes(after)
        )

    def commit(
        self, changes: DataFrame, version: int | None = None, tag: str = ""
    ) -> None:
        """Commit a change set as the next version, or as `version` to stay in sync with another table.

        `tag` is stored in the folder name and may contain letters, digits and underscores.
        """
        commits = self._epoch()
        latest = commits[-1].version if commits else 0
        version = latest + 1 if version is None else version
        if version <= latest:
            raise ValueError(
                f"{self.path} is at version {latest}; version {version} cannot follow it."
            )
        self._write(
            self._start,
            f"{_CHANGES}-{version}-{tag}",
            version,
            changes.withColumn(_BUCKET, self._bucket()),
        )
        if (
            1 + sum(commit.version > self._start for commit in commits)
            >= self.snapshot_every
        ):
            buckets = {part.bucket for part in self._changed_parts()}
            markers = create_local_df(
                self.spark,
                [(bucket, 0) for bucket in buckets],
                f"{_BUCKET} int, {SIGN_COLUMN} int",
            )
            snapshot = (
                self._current(buckets)
                .withColumn(_BUCKET, self._bucket())
                .unionByName(markers, True)
            )
            self._own_snapshots.append(
                self._write(version, f"{_SNAPSHOT}-{version}-{tag}", version, snapshot)
            )

    def free_snapshots(self) -> None:
        """Delete superseded snapshots written by this instance. DataFrames read earlier may still depend on them."""
        active_paths = {part.folder.rpartition("/")[0] for part in self._parts()}
        for snapshot in [
            folder
            for folder in self._own_snapshots[:-1]
            if folder.path not in active_paths
        ]:
            self._own_snapshots.remove(snapshot)
            snapshot.remove()

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        self.commit(as_replacements(self.matching(df), df))

    def keep_first(
        self, candidates: DataFrame, order_by: Sequence[str], version: int | None = None
    ) -> None:
        """Merge `candidates` into the table, keeping the first row per key according to `order_by`.

        Ties keep the existing row, so the merge is idempotent and the final table
        does not depend on how the candidates were batched.
        """
        self.commit(self.contest(candidates, order_by), version)

    def contest(self, candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Compute the change set that `keep_first` would commit.

        Scans the key and ordering columns of the candidates' buckets. Full rows are read only from versions
        that contain a row being replaced.
        """
        deduplicated = first_per_key(
            candidates.selectExpr(*self.columns), self.key, order_by
        )
        if not self.version:
            return as_inserts(deduplicated)
        current = self._near(candidates)
        sort_key = f"struct({', '.join(order_by)})"
        existing = current.selectExpr(*self.key, f"{sort_key} AS _to_beat", _VERSION)
        existing = lookup_join(
            existing, candidates.select(*self.key).distinct(), self.key, "left_semi"
        )
        upserts = reliable_checkpoint(
            lookup_join(deduplicated, existing, self.key).filter(
                f"_to_beat IS NULL OR {sort_key} < _to_beat"
            )
        )
        updated_keys = upserts.filter("_to_beat IS NOT NULL").select(
            *self.key, _VERSION
        )
        # The current rows come from at most `snapshot_every` change sets and one snapshot per bucket.
        n_updates, stale_versions = updated_keys.agg(
            F.count("*"), F.collect_set(_VERSION)
        ).first()
        if n_updates <= task_rows(self.spark):
            updated_keys = F.broadcast(updated_keys)
        deletes = lookup_join(
            current.filter(F.col(_VERSION).isin(stale_versions)),
            updated_keys,
            self.key,
            "left_semi",
        )
        return as_replacements(
            deletes.selectExpr(*self.columns), upserts.selectExpr(*self.columns)
        )

    def _writes_after(self, after: int) -> list[_Commit]:
        commits = self._epoch()
        if after < self._start:
            epochs = self._epoch_starts()
            first_epoch = max(
                epoch for epoch in epochs if epoch <= after and self._is_begun(epoch)
            )
            commits = [
                commit
                for epoch in epochs
                if epoch >= first_epoch
                for commit in self._finished(epoch, _CHANGES)
            ]
        return [commit for commit in commits if commit.version > after]

    def _n_buckets(self) -> int:
        return next(
            (part.n_buckets for part in self._parts()),
            self._new_buckets if self.bucket_by else 1,
        )

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.bucket_by), F.lit(self._n_buckets())).cast("int")
            if self.bucket_by
            else F.lit(0)
        )

    def _near(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose key appears in `lookup_df`."""
        return (
            self._sharing(lookup_df, exactly=False)
            if self.bucket_by in self.key
            else self._current()
        )

    def _sharing(self, lookup_df: DataFrame, exactly: bool = True) -> DataFrame:
        # For a few values, push down an IN filter so the scan also skips most pages in each bucket. Otherwise, join.
        values = lookup_df.select(self.bucket_by, self._bucket().alias(_BUCKET))
        value_to_bucket = dict(values.distinct().take(_MAX_IN_LIST_VALUES + 1))
        if len(value_to_bucket) <= _MAX_IN_LIST_VALUES:
            return self._current(set(value_to_bucket.values())).filter(
                F.col(self.bucket_by).isin(list(value_to_bucket))
            )
        values = values.distinct()
        buckets, n_values = values.agg(F.collect_set(_BUCKET), F.count("*")).first()
        # Without a broadcast hint, Spark shuffles entire buckets before detecting that the lookup side is small.
        values = F.broadcast(values) if n_values <= task_rows(self.spark) else values
        current = self._current(set(buckets))
        return (
            lookup_join(current, values.drop(_BUCKET), [self.bucket_by], "left_semi")
            if exactly
            else current
        )

    def _current(self, buckets: Collection[int] | None = None) -> DataFrame:
        # Scan deletes separately so Spark can estimate their size. As long as they are small enough to
        # broadcast, the table is read without a shuffle.
        parts = [
            part for part in self._parts() if buckets is None or part.bucket in buckets
        ]
        df = self._scan([part for part in parts if part.sign > 0])
        deletes = [part for part in parts if part.sign < 0]
        if not deletes:
            return df
        same_key = " AND ".join(f"kept.{name} = gone.{name}" for name in self.key)
        deleted_later = F.expr(f"{same_key} AND gone.{_VERSION} > kept.{_VERSION}")
        return df.alias("kept").join(
            self._scan(deletes).alias("gone"), deleted_later, "left_anti"
        )

    def _changed_parts(self) -> list[_BucketPartition]:
        return [
            part
            for commit in self._epoch()
            if commit.version > self._start
            for part in commit.parts
        ]

    def _parts(self) -> list[_BucketPartition]:
        return self._changed_parts() + self._at_start

    def _latest(self) -> _Commit:
        return max(self._epoch(), default=_Commit(0, "", []))

    def _epoch(self) -> list[_Commit]:
        """Return the latest snapshot and all subsequent change sets, oldest first."""
        commits = [] if self._start is None else self._finished(self._start)
        # Each epoch is identified by the last version of the previous epoch.
        if not commits or (
            commits[-1].version > self._start
            and exists(self.spark, self._folder(commits[-1].version))
        ):
            epochs = self._epoch_starts()
            self._start = next(epoch for epoch in epochs if self._is_begun(epoch))
            self._at_start = self._latest_snapshots(epochs[epochs.index(self._start) :])
            self._known = {
                name: commit
                for name, commit in self._known.items()
                if commit.version >= self._start
            }
            commits = self._finished(self._start)
        return commits

    def _latest_snapshots(self, epochs: Sequence[int]) -> list[_BucketPartition]:
        """Return the partitions of each bucket's latest snapshot. `epochs` must be ordered newest first."""
        parts, seen_buckets = [], set()
        for snapshot in (
            commit for epoch in epochs for commit in self._finished(epoch, _SNAPSHOT)
        ):
            parts += [
                part for part in snapshot.parts if part.bucket not in seen_buckets
            ]
            seen_buckets = {part.bucket for part in parts}
            if parts and len(seen_buckets) == parts[0].n_buckets:
                break
        return parts

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/epochs/{epoch}"

    def _epoch_starts(self) -> list[int]:
        return sorted(
            {0, *map(int, list_folder(self.spark, f"{self.path}/epochs"))}, reverse=True
        )

    def _is_begun(self, epoch: int) -> bool:
        return not epoch or bool(self._finished(epoch))

    def _finished(self, epoch: int, prefix: str = "") -> list[_Commit]:
        """Return the completed commits in an epoch, oldest first."""
        names = [
            name
            for name in list_folder(self.spark, self._folder(epoch))
            if name.startswith(prefix)
        ]
        for name in set(names) - self._known.keys():
            entries = list_folder(self.spark, folder := f"{self._folder(epoch)}/{name}")
            if "_SUCCESS" in entries:
                _, version, tag, _ = name.split("-")
                part_values = {
                    f"{folder}/{part}": part.partition("=")[2].split("_")
                    for part in entries
                    if "=" in part
                }
                parts = [
                    _BucketPartition(path, *map(int, values))
                    for path, values in part_values.items()
                ]
                self._known[name] = _Commit(int(version), tag, parts)
        return sorted(self._known[name] for name in names if name in self._known)

    def _scan(self, parts: Sequence[_BucketPartition]) -> DataFrame:
        folders = (part.folder for part in parts)
        return self.spark.read.schema(
            f"{self.schema}, {SIGN_COLUMN} int, {_VERSION} int"
        ).parquet(*folders)

    def _write(
        self, epoch: int, name: str, version: int, changes: DataFrame
    ) -> ManagedFolder:
        partition_expr = (
            f"concat({_BUCKET}, '_{self._n_buckets()}_', {SIGN_COLUMN}) AS {_PART}"
        )
        df = changes.selectExpr(
            *self.columns, SIGN_COLUMN, f"{version} AS {_VERSION}", partition_expr
        )
        if self.bucket_by:
            # Write one file per partition, or several if Spark finds it too large for one task.
            df = df.hint("rebalance", _PART).sortWithinPartitions(_PART, self.bucket_by)
        folder = ManagedFolder(self.spark, f"{self._folder(epoch)}/{name}")
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            folder.path, partitionBy=_PART
        )
        return folder

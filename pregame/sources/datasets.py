"""Read and write versioned datasets as Parquet or CSV, depending on the path's extension.

Each write goes to a new partition folder, `<path>/version=<n>`, and readers use the latest committed version.
A write therefore replaces earlier output atomically, a failed write has no effect, and jobs still reading
an earlier version are unaffected. Old versions are retained until their owner deletes them.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pregame.functions import quoted
from pregame.schemas import DATASET
from pregame.storage import SUCCESS_MARKER_OPTIONS, exists, list_folder

_FORMATS = {".parquet": "parquet", ".pq": "parquet", ".csv": "csv"}
_KNOWN_TYPES = {"row_id": "bigint", "seq": "bigint", **DATASET}
# Strings that other tools use for missing numeric values, in lowercase.
_NUMERIC_NULL_VALUES = ("", "na", "n/a", "#n/a", "<na>", "nan", "null", "none")
_VERSION_PATTERN = re.compile(r"version=([1-9][0-9]*)")

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UnknownFormatError(ValueError):
    """Raised when a path's extension is not a supported dataset format."""


def dataset_format(path: str) -> str:
    """Return `parquet` or `csv` based on the extension of `path` (case-insensitive)."""
    extension = posixpath.splitext(path.rstrip("/"))[1].lower()
    if extension not in _FORMATS:
        raise UnknownFormatError(f"{path} must end in one of {', '.join(_FORMATS)}.")
    return _FORMATS[extension]


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for `df` that writes null, NaN and empty strings as empty fields."""
    exprs = [
        (
            f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
            if dtype in ("double", "float")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    ]
    return (
        df.selectExpr(*exprs)
        .write.format("csv")
        .options(**_CSV_DIALECT, emptyValue="", lineSep="\n")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV written by `csv_writer`. Without a schema, every column is a string.

    `line_breaks` allows multiline fields, which forces one task per file. Otherwise files can be split across tasks.
    """
    return spark.read.csv(path, schema=schema, multiLine=line_breaks, **_CSV_DIALECT)


def _cast_columns_by_name(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    def cast_column(name: str) -> Column:
        raw = F.col(quoted(name))
        dtype = types.get(name, "double")
        if dtype == "string":
            return raw
        value = raw.try_cast(dtype)
        if dtype == "bigint":
            # Tools without nullable integers write 2500 as 2500.0 or 2.5e3.
            decimal_value = raw.try_cast("decimal(38, 18)")
            value = F.coalesce(
                value, F.when(decimal_value % 1 == 0, decimal_value.try_cast(dtype))
            )
        cast_error = F.raise_error(
            F.concat(F.lit(f"Column {name} must hold {dtype} values, but holds: "), raw)
        )
        return F.when(
            ~F.lower(F.trim(raw)).isin(*_NUMERIC_NULL_VALUES),
            F.coalesce(value, cast_error),
        ).alias(name)

    return df.select(*map(cast_column, df.columns))


def _parse_versions(names: Iterable[str]) -> list[int]:
    return sorted(
        (int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match),
        reverse=True,
    )


def _version_folder(path: str, version: int) -> str:
    return posixpath.join(path, f"version={version}")


def _is_committed(spark: SparkSession, path: str, version: int) -> bool:
    return exists(spark, f"{_version_folder(path, version)}/_SUCCESS")


def write_dataset(df: DataFrame, path: str) -> str:
    """Write `df` as the next version of the dataset at `path` and return the folder containing its part files.

    Parent folders are created and nothing is deleted, so `df` may be read from `path` itself. Raises
    `FileExistsError` if `path` contains anything other than versions. Each path supports only one writer at a time.
    """
    writer = (
        csv_writer(df) if dataset_format(path) == "csv" else df.write.format("parquet")
    )
    names = list_folder(df.sparkSession, path)
    if unexpected := [name for name in names if not _VERSION_PATTERN.fullmatch(name)]:
        raise FileExistsError(
            f"Writing to {path} would hide {min(unexpected)}, which is no version of a dataset."
        )
    folder = _version_folder(path, max(_parse_versions(names), default=0) + 1)
    writer.options(**SUCCESS_MARKER_OPTIONS).save(folder)
    return folder


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Return the latest committed version at `path`, or None for an unversioned file or folder of part files.

    Raises `FileNotFoundError` if the path is missing or contains only uncommitted versions.
    """
    versions = _parse_versions(list_folder(spark, path))
    latest = next(
        (version for version in versions if _is_committed(spark, path, version)), None
    )
    if latest is None and (versions or not exists(spark, path)):
        raise FileNotFoundError(f"There is no dataset at {path}.")
    return latest


def load_dataset(
    spark: SparkSession, path: str, line_breaks: bool = True, version: int | None = None
) -> DataFrame:
    """Load a dataset's latest version, a specific `version`, or an unversioned file or folder from another tool.

    CSV column types are looked up by name, and unknown columns load as numeric features. A non-missing value that
    cannot be cast fails the job that reads it. For `line_breaks`, see `read_csv`. Raises `FileNotFoundError` if the
    path is missing, or `UnknownFormatError` if it exists but has an unsupported extension.
    """
    if version is None:
        version = latest_version(spark, path)
    elif not _is_committed(spark, path, version):
        raise FileNotFoundError(f"There is no version {version} at {path}.")
    location = path if version is None else _version_folder(path, version)
    if dataset_format(path) == "csv":
        return _cast_columns_by_name(
            read_csv(spark, location, line_breaks=line_breaks), _KNOWN_TYPES
        )
    return spark.read.parquet(location)

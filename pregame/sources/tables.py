"""Readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pregame.schemas import INPUT_TABLES, SIDE_FIELDS
from pregame.sources.datasets import load_dataset

DATASET_TABLE = "labeled_games"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `INPUT_TABLES` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset in `data_dir`. The schema is inferred because the dataset's columns define the features."""
    return load_dataset(spark, table_path(data_dir, DATASET_TABLE))


def flatten_games(records: DataFrame) -> DataFrame:
    """Flatten raw game records into the schema that all game operators expect.

    `url` is renamed to `game_url`, and each side's struct expands to `white_username`, `white_rating` and so on.
    """
    fields = (f"{name.replace('_', '.')} AS {name}" for name in SIDE_FIELDS)
    return records.selectExpr(
        "* EXCEPT (url, white, black)", "url AS game_url", *fields
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten all raw game records, including duplicates."""
    return flatten_games(read_table(spark, data_dir, "game_records"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame, which needs no Spark tasks, from a few Python rows such as settings or coefficients."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)

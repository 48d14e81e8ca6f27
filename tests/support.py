"""Helpers for building small test DataFrames and comparing results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from pregame.schemas import DATASET, INPUT_TABLES, ddl
from pregame.sources.tables import DATASET_TABLE, create_local_df

# Column name -> (data type, default value). The defaults describe a valid game that White wins.
_GAME = {
    "seq": ("bigint", None),
    "event": ("string", "e1"),
    "round_number": ("bigint", 1),
    "group_number": ("bigint", 1),
    "uuid": ("string", None),
    "game_url": ("string", None),
    "rules": ("string", "chess"),
    "time_class": ("string", "blitz"),
    "rated": ("boolean", True),
    "white_username": ("string", "ann"),
    "black_username": ("string", "ben"),
    "white_rating": ("bigint", 2500),
    "black_rating": ("bigint", 2500),
    "white_result": ("string", "win"),
    "black_result": ("string", "resigned"),
    "start_time": ("timestamp_ntz", None),
    "end_time": ("timestamp_ntz", None),
    "eco": ("string", None),
    "pgn": ("string", None),
}
DRAW = {"white_result": "agreed", "black_result": "agreed"}
LOSS = {"white_result": "resigned", "black_result": "win"}


def make_games(spark, *row_overrides):
    """Build a flat games DataFrame with one sequentially numbered row per dict of column overrides."""
    defaults = {name: value for name, (_, value) in _GAME.items()}
    rows = [
        tuple({**defaults, "seq": seq, **overrides}.values())
        for seq, overrides in enumerate(row_overrides, 1)
    ]
    return create_local_df(
        spark, rows, ddl({name: data_type for name, (data_type, _) in _GAME.items()})
    )


def make_dataset(spark, *row_overrides):
    """Build a dataset DataFrame with one complete, sequentially numbered row per dict of column overrides."""
    defaults = {
        "row_id": 0,
        **dict.fromkeys(DATASET, 0),
        "event": "e1",
        "game_url": None,
        "label": "win",
    }
    rows = [
        tuple({**defaults, "row_id": i, **overrides}.values())
        for i, overrides in enumerate(row_overrides, 1)
    ]
    return create_local_df(spark, rows, f"row_id bigint, {ddl(DATASET)}")


def make_attempts(spark, *responses):
    """Build a request log from `(url, status, payload)` tuples, with sequential IDs and the same timestamp."""
    rows = [
        (attempt_id, url, datetime(2026, 1, 1), 0, status, None, json.dumps(payload))
        for attempt_id, (url, status, payload) in enumerate(responses)
    ]
    return create_local_df(spark, rows, INPUT_TABLES["fetch_attempts"])


def accounts(spark, *usernames):
    return create_local_df(
        spark, [(username,) for username in usernames], "username string"
    )


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each value in `inputs` and collect the results."""
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def collect_sorted_tuples(df, *columns):
    """Collect `columns` (all by default) as tuples, sorted by every selected column."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_sql(data_dir, statement, tables=(*INPUT_TABLES, DATASET_TABLE)):
    """Run a DuckDB statement against the Parquet `tables` in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def run_queries_concurrently(spark, data_dirs):
    """Run the queries in `{query: data_dir}` and map each to a completed future holding its Arrow result.

    On small tables a query spends most of its time waiting on sequential jobs, so several can share the session.
    """
    with ThreadPoolExecutor(8) as pool:
        return {
            query: pool.submit(lambda q: q(spark, data_dirs[q]).toArrow(), query)
            for query in data_dirs
        }


def _to_sorted_pandas(table):
    pdf = (table if isinstance(table, pa.Table) else table.toArrow()).to_pandas()
    sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype == float)
    return pdf.loc[pdf.round(7).sort_values(sort_columns).index].reset_index(drop=True)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Spark DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=tolerance,
        atol=tolerance,
    )


def final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

"""Tests for writing and loading dataset files."""

import math

import pytest
from pyspark.sql import functions as F

from pregame.session import settings
from pregame.sources.datasets import UnknownFormatError, load_dataset, write_dataset
from tests.support import make_dataset, collect_sorted_tuples


@pytest.mark.parametrize("name", ["d.parquet", "d.PQ", "d.Csv"])
def test_values_round_trip_and_latest_version_is_loaded(spark, tmp_path, name):
    texts = [
        "a,b",
        '"',
        '""x',
        " x ",
        "\n",
        "a\r\nb",
        "a\r",
        "\\",
        'a\\"',
        "#",
        "é😀",
        "\t",
        "NULL",
        None,
    ]
    numbers = {
        "white_rating": 2**63 - 1,
        "mean_rating": 0.1 + 0.2,
        "elo_expected_white": -math.inf,
    }
    dataset_df = make_dataset(
        spark, numbers, *({"event": text, "game_url": text} for text in texts)
    )
    path = str(tmp_path / "new" / "folder" / name)
    write_dataset(make_dataset(spark, {"row_id": 99}), path)
    write_dataset(dataset_df, path)
    loaded_df = load_dataset(spark, path)
    assert loaded_df.dtypes == dataset_df.dtypes
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(dataset_df)


@pytest.mark.parametrize("name", ["d.csv", "d.csv/notes.txt", "d.csv/2024/games.csv"])
def test_write_rejects_path_with_unrelated_files(spark, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(parents=True, exist_ok=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_dataset(make_dataset(spark, {"row_id": 1}), str(tmp_path / "d.csv"))
    assert unrelated_file.read_text() == "keep me"


@pytest.mark.parametrize("name", ["d.parquet", "d.csv"])
def test_writing_to_source_path_adds_version_and_preserves_existing_files(
    spark, tmp_path, name
):
    path = str(tmp_path / name)
    write_dataset(make_dataset(spark, {"row_id": 1}), path)
    v1_df = load_dataset(spark, path)
    v1_files = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}
    assert (
        write_dataset(v1_df.withColumn("row_id", F.col("row_id") + 1), path)
        == f"{path}/version=2"
    )
    assert collect_sorted_tuples(load_dataset(spark, path), "row_id") == [(2,)]
    assert (
        collect_sorted_tuples(v1_df, "row_id")
        == collect_sorted_tuples(load_dataset(spark, path, version=1), "row_id")
        == [(1,)]
    )
    assert v1_files and all(
        file.read_bytes() == content for file, content in v1_files.items()
    )
    with pytest.raises(FileNotFoundError, match="no version 3"):
        load_dataset(spark, path, version=3)


def test_load_ignores_failed_and_interrupted_writes(spark, tmp_path):
    path = str(tmp_path / "d.csv")
    uncommitted_dir = tmp_path / "d.csv" / "version=8"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.csv").write_text("row_id\n99\n")
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, path)

    write_dataset(make_dataset(spark, {"row_id": 1}), path)
    with pytest.raises(Exception, match="gave up"):
        write_dataset(
            spark.range(4).selectExpr(
                "if(id < 3, id, raise_error('gave up')) AS row_id"
            ),
            path,
        )
    assert collect_sorted_tuples(load_dataset(spark, path), "row_id") == [(1,)]
    write_dataset(make_dataset(spark, {"row_id": 2}), path)
    assert collect_sorted_tuples(load_dataset(spark, path), "row_id") == [(2,)]


def test_interoperates_with_native_spark_reader_and_writer(spark, tmp_path):
    dataset_df = make_dataset(spark, {"row_id": 1})
    spark.read.parquet(
        write_dataset(dataset_df, str(tmp_path / "own.pq"))
    ).write.parquet(str(tmp_path / "plain.pq"))
    assert collect_sorted_tuples(
        load_dataset(spark, str(tmp_path / "plain.pq"))
    ) == collect_sorted_tuples(dataset_df)


def test_csv_round_trips_null_nan_and_empty_string_as_null(spark, tmp_path):
    write_dataset(
        make_dataset(spark, {"event": "", "mean_rating": math.nan}),
        str(tmp_path / "d.csv"),
    )
    assert collect_sorted_tuples(
        load_dataset(spark, str(tmp_path / "d.csv")), "event", "mean_rating", "game_url"
    ) == [(None,) * 3]


def test_external_csv_schema_is_resolved_from_header(spark, tmp_path):
    (tmp_path / "d.csv").write_bytes(
        b"white_rating,novel,event,label\r\n2500.0,3,007,win\r\n,,1.0,draw\r\n"
    )
    loaded_df = load_dataset(spark, str(tmp_path / "d.csv"))
    assert [data_type for _, data_type in loaded_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_tuples(loaded_df) == [
        (None, None, "1.0", "draw"),
        (2500, 3.0, "007", "win"),
    ]


def test_integer_columns_accept_alternative_numeric_formats(spark, tmp_path):
    (tmp_path / "d.csv").write_text(
        "row_id,white_rating\n1,2.5e3\n2, 2500.00\n3,+2500\n4,NaN\n5,NA\n"
    )
    loaded_df = load_dataset(spark, str(tmp_path / "d.csv"))
    assert collect_sorted_tuples(loaded_df) == [
        (1, 2500),
        (2, 2500),
        (3, 2500),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize(
    ("column", "cell"),
    [("white_rating", "2500.5"), ("row_id", "1e30"), ("novel", "high")],
)
def test_malformed_value_fails_the_job(spark, tmp_path, column, cell):
    (tmp_path / "d.csv").write_text(f"{column}\n1\n{cell}\n")
    with pytest.raises(
        Exception, match=f"Column {column} must hold .* but holds: {cell}"
    ):
        load_dataset(spark, str(tmp_path / "d.csv")).collect()


def test_csv_without_multiline_values_is_splittable(spark, tmp_path):
    (tmp_path / "d.csv").write_text(
        "row_id,event\n" + "".join(f'{row_id},"a,b"\n' for row_id in range(1000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        loaded_df = load_dataset(spark, str(tmp_path / "d.csv"), line_breaks=False)
        assert loaded_df.rdd.getNumPartitions() > 3
        assert collect_sorted_tuples(loaded_df) == [
            (row_id, "a,b") for row_id in range(1000)
        ]


def test_missing_path_is_reported_before_unknown_extension(spark, tmp_path):
    path = tmp_path / "d.xlsx"
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, str(path))
    path.touch()
    with pytest.raises(UnknownFormatError):
        load_dataset(spark, str(path))

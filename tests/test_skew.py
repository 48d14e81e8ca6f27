"""Tests for the skew-handling operators and the query plans that use them."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from pregame.operators import form, running
from pregame.operators.appearances import explode_appearances
from pregame.operators.components import connected_components, find_duplicate_clusters
from pregame.operators.skew import colocated, lookup_join
from pregame.queries import datasets, evaluation, mining, players
from pregame.schemas import SIDE_FIELDS
from pregame.session import TASK_ROWS_SETTING, settings
from tests.support import final_plan, make_games, collect_sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_sliced_running_aggregates_match_plain_window(spark):
    df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 8 < 6 THEN 'hot' ELSE string(id % 48) END AS key",
        "if(pmod(xxhash64(id), 60) < 2, pmod(xxhash64(id, 1), 50), NULL) AS value",
        "if(value IS NULL, NULL, array(value)) AS item",
    )
    aggregates = {
        "total": running.running_sum("value"),
        "lowest": running.running_min("value"),
        "latest": running.running_last("value"),
        "tail": running.running_tail("item", 3),
    }
    plain_df = running.with_running_aggregates(
        df, ["key"], [F.desc("id")], **aggregates
    )
    with settings(spark, {TASK_ROWS_SETTING: 5, "spark.sql.shuffle.partitions": 30}):
        sliced_df = running.with_running_aggregates(
            df, ["key"], [F.desc("id")], **aggregates
        )
    assert "_slice" in final_plan(sliced_df) and "_slice" not in final_plan(plain_df)
    assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(plain_df)


@pytest.mark.parametrize("task_rows", [200_000, 40])
def test_connected_components_of_long_chain_star_and_pairs(spark, task_rows):
    neighbor_expr = (
        "CASE WHEN id < 500 THEN id - 1 WHEN id < 800 THEN 500 ELSE id - id % 2 END"
    )
    edges = spark.range(1, 820).selectExpr("id AS a", f"{neighbor_expr} AS b")
    with settings(
        spark,
        {
            TASK_ROWS_SETTING: task_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": task_rows,
        },
    ):
        components = connected_components(edges.union(edges))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    assert collect_sorted_tuples(component_stats, "first", "n") == [
        (0, 500),
        (500, 300),
        *((first, 2) for first in range(800, 820, 2)),
    ]


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | low_thresholds):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(
            joined_df.groupBy("key", "count").agg(F.max("load"))
        )


def test_duplicate_cluster_joins_stay_balanced_with_skewed_uuid_and_url(spark):
    records = spark.range(20_000).selectExpr(
        "id AS seq",
        "if(id % 4 = 0, 'hot', string(id)) AS uuid",
        "if(id % 4 = 1, 'hot', string(id)) AS game_url",
    )
    max_partition_sizes = []
    original_join = type(records).join

    def instrumented_join(left_df, right_df, on, how):
        partition_sizes = left_df.groupBy(F.pmod(F.hash(*on), F.lit(16))).count()
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0] or 0)
        return original_join(left_df, right_df, on, how)

    small_task_conf = {TASK_ROWS_SETTING: 500, "spark.sql.shuffle.partitions": 16}
    with settings(spark, small_task_conf), mock.patch.object(
        type(records), "join", instrumented_join
    ):
        clusters = (
            find_duplicate_clusters(records)
            .filter("cluster_size > 1")
            .drop("seq")
            .distinct()
        )
    assert collect_sorted_tuples(clusters) == [(0, 5000, 1), (1, 5000, 5000)]
    assert 0 < max(max_partition_sizes) < 2 * 20_000 / 16


@pytest.mark.parametrize("seq", ["id", "id * 1000000000", "id * id * id"])
def test_skewed_player_is_preaggregated_into_few_balanced_segments(spark, seq):
    game = make_games(spark, {}).first().asDict()
    fields = {
        name: F.lit(game[name]) for name in ("event", "round_number", *SIDE_FIELDS)
    }
    skewed_df = spark.range(40_000).withColumns({**fields, "seq": F.expr(seq)})
    with settings(spark, {TASK_ROWS_SETTING: 8000}):
        segments = form._summarize_segments(
            explode_appearances(
                skewed_df.withColumn("stretch", form._build_segment_column(skewed_df))
            ),
            3,
        )
    sizes = [
        size
        for (size,) in collect_sorted_tuples(segments.filter("player = 'ann'"), "games")
    ]
    assert len(sizes) <= 32 and sum(sizes) == 40_000 and max(sizes) <= 8000


@pytest.mark.parametrize(
    "query", [mining.flatten_games, mining.response_store_merge, players.clock_usage]
)
def test_body_and_pgn_columns_are_not_shuffled(spark, sample_dir, capsys, query):
    with settings(spark, NO_BROADCAST):
        query(spark, sample_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert not re.search(r"\b(body|pgn)#", "".join(exchange_inputs))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (datasets.stratified_split, 0),
        (datasets.temporal_split, 0),
        (evaluation.run_metrics, 1),
    ],
)
def test_splits_and_metrics_have_expected_shuffle_count(
    spark, sample_dir, query, shuffles
):
    assert final_plan(query(spark, sample_dir)).count("Exchange") == shuffles


def test_colocation_keeps_each_key_in_one_partition_unless_skewed(spark, tiny_tasks):
    original_conf = spark.conf.getAll
    for key_expr, max_partitions in (("id % 40", 1), ("if(id % 2 = 0, 0, id)", 4)):
        with colocated(
            spark.range(0, 400, 1, 4).selectExpr(f"{key_expr} AS key"), "key"
        ) as df:
            partitions_per_key = (
                df.select("key", F.spark_partition_id())
                .distinct()
                .groupBy("key")
                .count()
            )
            assert partitions_per_key.agg(F.max("count")).first()[0] == max_partitions
        assert not df.is_cached and spark.conf.getAll == original_conf

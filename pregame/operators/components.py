"""Connected components, used to find player pools and clusters of duplicate games."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.functions import null_if_empty
from pregame.functions.identity import game_key
from pregame.operators.appearances import with_players
from pregame.operators.skew import (
    first_per_key,
    lookup_join,
    salted_lookup_join,
    compute_salt_counts,
)
from pregame.session import task_rows
from pregame.storage import reliable_checkpoint, staged


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, salts: Column | None
) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        labels.selectExpr(f"node AS {column}", "component AS _label"),
        [column],
        salts=salts,
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def with_component(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` of a materialized `df` with its component from `labels`, if it has one."""
    return _relabel(df, column, labels, compute_salt_counts(df, [column]))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node by `(rank, name)` connected to it within each batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        nodes = pa.record_batch(
            {"rank": ranks, "name": endpoints.dictionary, "code": np.arange(len(ranks))}
        )
        nodes = nodes.sort_by([("rank", "ascending"), ("name", "ascending")])
        edges = np.argsort(nodes["code"].to_numpy())[endpoints.indices].reshape(2, -1)
        root = np.arange(len(ranks))
        while np.ptp(edge_roots := root[edges], axis=0).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        root_nodes = nodes.take(root)
        yield pa.record_batch(
            {
                "node": nodes["name"],
                "rank": root_nodes["rank"],
                "name": root_nodes["name"],
            }
        )


def _contract_edges(edges: DataFrame, step: int) -> DataFrame:
    """Run one contraction step, assigning a `component` label to every node in `edges`."""
    # Each ordering is used for two steps, which is enough to collapse a star. The first orders by node name.
    ranks = {
        f"{end}_rank": F.xxhash64(F.lit(step // 2), end) if step > 1 else F.lit(0)
        for end in "ab"
    }
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.withColumns(ranks).mapInArrow(
        _merge_batches, f"node {node_type}, rank bigint, name {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "name"))["name"].alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node linked to another node by `edges` `(a, b)`.

    Each component is labelled with one of its nodes. Randomized contraction (Bögeholz, Brand and Todor, 2020)
    runs until no edges remain: each node is relabelled with its lowest-ranked candidate in a random ordering.
    Candidates are its neighbours and any node connected to them within a batch of edges. This is an aggregation,
    so high-degree nodes cost no more than others, and even a long path needs only O(log n) steps.
    """

    def get_salts(df: DataFrame, column: str, n_edges: int) -> Column | None:
        return (
            compute_salt_counts(df, [column])
            if n_edges > task_rows(df.sparkSession)
            else None
        )

    steps = []
    while True:
        edges = staged(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        n_edges = edges.count()
        if not n_edges:
            break
        step_labels = staged(_contract_edges(edges, len(steps)))
        steps.append((step_labels, n_edges))
        a_salts, b_salts = (get_salts(edges, end, n_edges) for end in "ab")
        edges = _relabel(
            _relabel(edges, "a", step_labels, a_salts), "b", step_labels, b_salts
        )

    labels = steps.pop()[0] if steps else edges.toDF("node", "component")
    for step_labels, n_edges in reversed(steps):
        labels = _relabel(
            step_labels,
            "component",
            labels,
            get_salts(step_labels, "component", n_edges),
        )
    return labels.select("node", "component")


def player_pools(games: DataFrame) -> DataFrame:
    """Return each player's `pool`: their component of the opponent graph, labelled by its smallest player key."""
    edges = reliable_checkpoint(
        with_players(games).selectExpr("white_player AS a", "black_player AS b")
    )
    players = (
        edges.select(F.explode(F.array("a", "b")).alias("player")).dropna().distinct()
    )
    singletons = players.withColumn("component", F.col("player"))
    members = reliable_checkpoint(
        _relabel(singletons, "component", connected_components(edges), salts=None)
    )
    pools = members.groupBy("component").agg(
        F.min("player").alias("pool"), F.count("*").alias("pool_size")
    )
    return salted_lookup_join(members, pools, ["component"]).select(
        "player", "pool", "pool_size"
    )


def find_duplicate_clusters(games: DataFrame) -> DataFrame:
    """Assign each record to a cluster of records transitively linked by a shared uuid or URL.

    `n_survivors` counts the cluster's rows that remain after deduplication. Above 1, a game is double-counted.
    """
    # Rows are grouped into nodes by uuid, falling back to URL, so only shared URLs remain as edges.
    node = F.coalesce(
        F.concat(F.lit("uuid "), null_if_empty("uuid")),
        F.concat(F.lit("url "), null_if_empty("game_url")),
        F.concat(F.lit("seq "), F.col("seq")),
    )
    records = staged(
        games.select(
            "seq", "game_url", game_key().alias("game_key"), node.alias("cluster")
        )
    )
    url_nodes = records.filter("game_url != ''").selectExpr(
        "seq", "game_url", "cluster AS a"
    )
    shared_urls = (
        url_nodes.groupBy("game_url")
        .agg(F.min("a").alias("b"), F.max("a").alias("other"))
        .filter("b != other")
    )
    components = connected_components(
        salted_lookup_join(url_nodes, shared_urls, ["game_url"], "inner")
    )
    members = reliable_checkpoint(
        with_component(records.drop("game_url"), "cluster", components)
    )

    deduplicated = first_per_key(
        members, ["game_key", F.expr("if(game_key IS NULL, seq, NULL)")], ["seq"]
    )
    clusters = (
        members.selectExpr("cluster", "seq", "false AS survives")
        .union(deduplicated.selectExpr("cluster", "seq", "true"))
        .groupBy("cluster")
        .agg(
            F.min("seq").alias("first_seq"),
            F.expr("count_if(NOT survives) AS cluster_size"),
            F.count_if("survives").alias("n_survivors"),
        )
    )
    # Nearly all clusters are singletons, which can be omitted from the lookup table and filled with defaults.
    return salted_lookup_join(
        members, clusters.filter("cluster_size > 1 OR n_survivors = 0"), ["cluster"]
    ).selectExpr(
        "seq",
        "coalesce(first_seq, seq) AS first_seq",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(n_survivors, 1) AS n_survivors",
    )

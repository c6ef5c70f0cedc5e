"""Graph of clients linked by transferred transactions. Clients that share a transaction are neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, lit

from vaultwright.operators.graph import (
    connected_components,
    shortest_distances,
    build_star_edges,
)
from vaultwright.operators.ordering import first_per_key
from vaultwright.operators.skew import lookup, salted_join
from vaultwright.sources.tables import materialize


def find_transfer_groups(feed: DataFrame) -> DataFrame:
    """Return each client with the minimum client ID and the size of its connected component."""
    edges = build_star_edges(
        feed.select("id", "client_id").dropna(), ["id"], "client_id"
    )
    members = connected_components(edges).rows.toDF("client_id", "component")
    component_stats = members.groupBy("component").agg(
        F.min("client_id").alias("least"), count("*").alias("size")
    )
    members_with_stats = lookup(members, component_stats, ["component"])
    clients = (
        feed.select("client_id")
        .dropna()
        .distinct()
        .join(members_with_stats, "client_id", "left")
    )
    return clients.selectExpr(
        "client_id",
        "coalesce(least, client_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_transfer_hops(feed: DataFrame) -> DataFrame:
    """Return the clients reachable from the client with the most transactions, with their minimum ``hops``.

    ``via_client_id`` is the lowest-ID neighbour that is one hop closer. The search runs on the bipartite
    client-transaction graph, so a transaction with many clients is never expanded into all client pairs.
    """
    with materialize(
        feed.select("id", "client_id").dropna().distinct(), "holdings"
    ) as holdings:
        transferred_ids = (
            holdings.rows.groupBy("id").count().where("count > 1").select("id")
        )
        shared_holdings = materialize(
            lookup(holdings.rows, transferred_ids, ["id"], "left_semi"),
            "shared_holdings",
        ).rows
        top_client = (
            holdings.rows.groupBy("client_id")
            .count()
            .orderBy(desc("count"), "client_id")
            .limit(1)
        )
        edges = shared_holdings.select(
            _node_id("client", "client_id").alias("a"),
            _node_id("transaction", "id").alias("b"),
        )
        distances = shortest_distances(
            edges, top_client.select(_node_id("client", "client_id").alias("node"))
        )

    hops = distances.where(col("node").startswith("client")).selectExpr(
        "bigint(substring_index(node, ' ', -1)) AS client_id",
        "int(distance div 2) AS hops",
    )
    with_hops = lookup(shared_holdings, hops, ["client_id"], "inner")
    nearest = first_per_key(with_hops, ["id"], ["hops", "client_id"]).toDF(
        "id", "via_hops", "via"
    )
    candidates = salted_join(
        with_hops,
        nearest,
        ["id"],
        "inner",
        spread_by=["client_id"],
        skewed_like=shared_holdings,
    )
    predecessors = (
        candidates.where("hops > via_hops")
        .groupBy("client_id")
        .agg(F.min("via").alias("via_client_id"))
    )
    return hops.join(predecessors, "client_id", "left")


def _node_id(node_type: str, column: str) -> Column:
    return concat_ws(" ", lit(node_type), column)

"""Connected components using the alternating large-star/small-star algorithm.

Both steps reconnect a node's neighbours to the minimum node in its neighbourhood (Kiveris et al., "Connected
Components in MapReduce and Beyond"). They preserve connectivity and never increase the edge count. After a roughly
logarithmic number of iterations, each component is a star centred on its minimum node. Each step is an aggregation
followed by a lookup join, so a high-degree node doesn't overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vaultwright.llm.frames import aggregate_by_key, staged
from vaultwright.operators.skew import HotKeys
from vaultwright.sources.tables import ScratchTable


def find_connected_components(edges_df: DataFrame) -> ScratchTable:
    """Return the connected components of a two-column undirected edge list as (``node``, ``least``) rows.

    ``least`` is the minimum node reachable from ``node``. The minimum node of each component has no row of its own.
    Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    oriented_df = (
        edges_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS least")
    )
    edges = staged(oriented_df.distinct(), "edges")
    while edges.count and not _is_star_forest(edges.rows):
        with edges:
            hot_targets, hot_sources = (
                HotKeys.of(edges.rows, [endpoint], edges.count)
                for endpoint in ("least", "node")
            )
            edges = staged(
                _small_star(_large_star(edges.rows, hot_targets), hot_sources), "edges"
            )
    return edges


def _large_star(edges_df: DataFrame, hot_targets: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = hot_targets.lookup(
        edges_df, _min_neighbours(edges_df).toDF("least", "lower"), "left"
    )
    return joined_df.selectExpr("node", "coalesce(lower, least) AS least").distinct()


def _small_star(edges_df: DataFrame, hot_sources: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = hot_sources.lookup(edges_df, _min_neighbours(edges_df), "inner")
    return joined_df.selectExpr(
        "if(least = lower, node, least) AS node", "lower AS least"
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_by_key(edges_df, "node", lower=F.min("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, least, false) AS (node, is_larger)"
    )
    return (
        not endpoints_df.groupBy("node")
        .agg(expr("max(is_larger) AND count(*) > 1 AS inner"))
        .where("inner")
        .count()
    )

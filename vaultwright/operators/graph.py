"""Connected components and shortest distances over undirected edges ``(a, b)`` between non-null nodes.

Both algorithms iterate join, combine and aggregate steps until convergence. In the combine step each
task traverses its own chunk of the edges locally, so an iteration advances at least one hop and often
many. Every iteration is materialized to the shared scratch directory, which truncates the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from vaultwright.operators import graph_chunks
from vaultwright.operators.ordering import first_per_key, union_all
from vaultwright.operators.skew import lookup, salted_join
from vaultwright.runtime import create_local_df
from vaultwright.sources.tables import ScratchTable, materialize

EDGES_PER_CHUNK = 2_000_000
PASSES_BETWEEN_NARROWINGS = 12

# Pickle the helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_chunks)


def build_star_edges(members: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Connect each group's nodes to its minimum node, giving one edge per member rather than one per pair."""
    bounds = members.groupBy(*group_cols).agg(
        F.min(node).alias("a"), F.max(node).alias("_greatest")
    )
    centres = bounds.where(col("a") != col("_greatest")).drop("_greatest")
    return (
        lookup(members, centres, group_cols, "inner")
        .select("a", col(node).alias("b"))
        .where("a != b")
    )


def connected_components(edges: DataFrame) -> ScratchTable:
    """Return each ``node`` that has an edge to another node, labelled with its connected ``component``.

    Each iteration ranks the nodes randomly and contracts each into the lowest-ranked node connected to it within
    a chunk. That removes a constant fraction of the nodes on average, so even a long chain takes O(log n) iterations.
    """
    node_type = dict(edges.dtypes)["a"]
    contractions = []
    with ExitStack() as iteration_stack:
        for seed in count():
            remaining = materialize(_canonicalize_edges(edges), "edges")
            iteration_stack.close()
            if iteration_stack.enter_context(remaining).count == 0:
                break
            ranked = remaining.rows.withColumns(
                {f"{end}_rank": xxhash64(lit(seed), end) for end in "ab"}
            )
            candidates = _map_edge_chunks(
                ranked,
                graph_chunks.nearest_leaders,
                f"node {node_type}, rank bigint, leader {node_type}",
            )
            leaders = first_per_key(
                candidates, ["node"], ["rank", "leader"]
            ).selectExpr("node", "leader AS component")
            contractions.append(materialize(leaders, "components"))
            labelled = _label_endpoints(
                remaining.rows, contractions[-1].rows, "component"
            )
            edges = labelled.selectExpr("a_component AS a", "b_component AS b")

    if not contractions:
        return materialize(
            create_local_df(
                edges.sparkSession, [], f"node {node_type}, component {node_type}"
            ),
            "components",
        )
    components = contractions.pop()
    while contractions:
        with components as later, contractions.pop() as earlier:
            joined = lookup(
                earlier.rows.toDF("node", "leader"),
                later.rows.toDF("leader", "component"),
                ["leader"],
            )
            resolved = joined.select(
                "node", coalesce("component", "leader").alias("component")
            )
            components = materialize(resolved, "components")
    return components


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its ``distance`` in edges from the nearest source.

    A node is settled once its distance is below every distance improved in the last iteration. It then leaves the
    working set and its edges are dropped, so each iteration processes only the unsettled part of the graph.
    """
    with ExitStack() as settled_stack, ExitStack() as iteration_stack:
        known = iteration_stack.enter_context(
            materialize(sources.selectExpr("node", "0L AS distance"), "distances")
        ).rows
        edges = iteration_stack.enter_context(_unsettled_edges(edges, known, 0)).rows
        settled = []
        for iteration in count(1):
            relaxed = _improve(edges, known)
            min_improved_distance = relaxed.measures["nearest_news"]
            known = relaxed.rows.drop("improved")
            if min_improved_distance is None:
                with relaxed:
                    return materialize(union_all([*settled, known]), "distances").rows
            is_settled = col("distance") < min_improved_distance
            settled.append(
                settled_stack.enter_context(
                    materialize(known.where(is_settled), "distances")
                ).rows
            )
            remaining = _unsettled_edges(edges, known, min_improved_distance)
            iteration_stack.close()
            iteration_stack.enter_context(relaxed)
            edges, known = iteration_stack.enter_context(remaining).rows, known.where(
                ~is_settled
            )
            if iteration % PASSES_BETWEEN_NARROWINGS == 0:
                reachable = iteration_stack.enter_context(
                    _reachable_edges(edges, relaxed.rows.where("improved"))
                )
                edges = reachable.rows.coalesce(reachable.count // EDGES_PER_CHUNK + 1)


def _improve(labelled_edges: DataFrame, known: DataFrame) -> ScratchTable:
    schema = f"node {dict(labelled_edges.dtypes)['a']}, distance bigint"
    updates = _map_edge_chunks(labelled_edges, graph_chunks.shorter_distances, schema)
    candidates = known.withColumn("improved", lit(False)).unionByName(
        updates.withColumn("improved", lit(True))
    )
    shortest = candidates.groupBy("node").agg(
        F.min("distance").alias("distance"), F.max("improved").alias("improved")
    )
    return materialize(
        shortest,
        "distances",
        nearest_news=F.min(when(col("improved"), col("distance"))),
    )


def _unsettled_edges(
    edges: DataFrame, known: DataFrame, nearest_news: int
) -> ScratchTable:
    """Return the edges with no settled endpoint (distance below ``nearest_news``), with known endpoint distances."""
    is_unsettled = " AND ".join(
        f"({end}_distance < {nearest_news}) IS NOT TRUE" for end in "ab"
    )
    return materialize(
        _label_endpoints(edges.select("a", "b"), known, "distance").where(is_unsettled),
        "edges",
    )


def _reachable_edges(edges: DataFrame, frontier: DataFrame) -> ScratchTable:
    """Return the edges reachable from ``frontier``, the nodes improved in the last iteration.

    A search that has not converged by this point is following long, thin chains. With the unreachable components
    pruned, those fit in a few chunks and take a few iterations rather than one per hop.
    """
    with connected_components(edges) as components:
        active_components = (
            components.rows.join(frontier, "node").select("component").distinct()
        )
        nodes = lookup(
            components.rows, active_components, ["component"], "left_semi"
        ).selectExpr("node AS a")
        return materialize(lookup(edges, nodes, ["a"], "left_semi"), "edges")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_endpoints(edges: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    labelled = edges
    for end, other_end in ("ab", "ba"):
        endpoint_labels = labels.select(
            col("node").alias(end), col(name).alias(f"{end}_{name}")
        )
        labelled = salted_join(
            labelled,
            endpoint_labels,
            [end],
            "left",
            spread_by=[other_end],
            skewed_like=edges,
        )
    return labelled


def _map_edge_chunks(
    edges: DataFrame, step: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    iter_chunks = graph_chunks.chunks
    chunk_size = EDGES_PER_CHUNK
    return edges.mapInArrow(
        lambda batches: map(step, iter_chunks(batches, chunk_size)), schema
    )

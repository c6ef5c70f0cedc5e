"""Task-local graph algorithms that run on one chunk of edges before Spark aggregates the results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Group a task's record batches into tables of about ``rows`` rows to bound memory usage."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _concat_endpoints(edges: pa.Table, suffix: str = "") -> pa.Array:
    return pa.concat_arrays([*edges[f"a{suffix}"].chunks, *edges[f"b{suffix}"].chunks])


def nearest_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within this chunk."""
    endpoints = _concat_endpoints(edges)
    ranks = _concat_endpoints(edges, "_rank")
    nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    leaders = nodes.take(parent)
    return pa.record_batch(
        {
            "node": nodes,
            "rank": ranks.take(pc.index_in(leaders, endpoints)),
            "leader": leaders,
        }
    )


def shorter_distances(edges: pa.Table) -> pa.RecordBatch:
    """Relax this chunk's edges and return the nodes whose distance improved, with the new distance."""
    infinity = np.iinfo(np.int64).max
    endpoints = _concat_endpoints(edges).dictionary_encode()
    sources = endpoints.indices.to_numpy()
    initial_distance = np.empty(len(endpoints.dictionary), dtype=np.int64)
    initial_distance[sources] = (
        _concat_endpoints(edges, "_distance").fill_null(infinity).to_numpy()
    )

    neighbours = np.roll(sources, edges.num_rows)[np.argsort(sources)]
    degree = np.bincount(sources)
    end_offsets = degree.cumsum()
    distance = initial_distance.copy()
    frontier = np.flatnonzero(initial_distance < infinity)
    while frontier.size:
        fan_out = degree[frontier]
        targets = neighbours[
            np.repeat(end_offsets[frontier] - fan_out.cumsum(), fan_out)
            + np.arange(fan_out.sum())
        ]
        tentative_distance = np.repeat(distance[frontier] + 1, fan_out)
        frontier = np.unique(targets[tentative_distance < distance[targets]])
        np.minimum.at(distance, targets, tentative_distance)
    improved = np.flatnonzero(distance < initial_distance)
    return pa.record_batch(
        {"node": endpoints.dictionary.take(improved), "distance": distance[improved]}
    )

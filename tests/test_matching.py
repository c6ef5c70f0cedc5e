"""Tests for the client graph and merchant matching, compared with brute-force reference implementations."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import md5
from tests.support import to_multiset, create_df
from vaultwright.matching.clients import find_transfer_groups, compute_transfer_hops
from vaultwright.matching.companies import build_same_as_links
from vaultwright.operators import graph
from vaultwright.runtime import create_local_df, new_scratch_path


def compute_hop_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_adjacency(groups):
    adjacency = defaultdict(set)
    for group in groups:
        for member in group:
            adjacency[member] |= set(group) - {member}
    return adjacency


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return pq.read_table(f"{sample_dir}/transactions_changes.parquet").to_pylist()


@pytest.fixture(params=["sample", "awkward"])
def holdings(request, spark, spark_at_scale, sample_rows):
    """Return a feed DataFrame, its input rows, and the set of client IDs for each transaction."""
    rng = random.Random(5)
    chain = [-1, *rng.sample(range(1000, 1400), 400)]
    pairs = [
        (transaction_id, client)
        for transaction_id, pair in enumerate(zip(chain, chain[1:]))
        for client in pair
    ]
    pairs += [(-7, client) for client in range(-1, 500)] + [
        (-8, 3),
        (-8, 1005),
        (-9, 9000),
        (-9, 9001),
        (-9, 9001),
    ]
    pairs += [(key, -1) for key in range(2000, 2500)] + [
        (None, 9000),
        (None, 9002),
        (None, -1),
        (-9, None),
        (-7, None),
    ]
    rows = (
        sample_rows
        if request.param == "sample"
        else [{"id": key, "client_id": client} for key, client in pairs]
    )
    clients_by_transaction = defaultdict(set)
    for row in rows:
        if row["id"] is not None and row["client_id"] is not None:
            clients_by_transaction[row["id"]].add(row["client_id"])
    return (
        create_df(spark if request.param == "sample" else spark_at_scale, rows),
        rows,
        clients_by_transaction,
    )


def test_transfer_groups(holdings):
    feed, rows, clients_by_transaction = holdings
    adjacency = build_adjacency(clients_by_transaction.values())
    groups = {}
    for client in {row["client_id"] for row in rows} - {None}:
        if client not in groups:
            group = compute_hop_distances(client, adjacency)
            groups |= dict.fromkeys(group, group)
    assert to_multiset(find_transfer_groups(feed)) == Counter(
        (client, min(group), len(group)) for client, group in groups.items()
    )


def test_transfer_hops(holdings):
    feed, _, clients_by_transaction = holdings
    adjacency = build_adjacency(clients_by_transaction.values())
    transaction_counts = Counter(
        client for group in clients_by_transaction.values() for client in group
    )
    distances = compute_hop_distances(
        min(
            transaction_counts, key=lambda client: (-transaction_counts[client], client)
        ),
        adjacency,
    )
    assert to_multiset(compute_transfer_hops(feed)) == Counter(
        (
            client,
            distance,
            min(
                (
                    neighbour
                    for neighbour in adjacency[client]
                    if distances[neighbour] < distance
                ),
                default=None,
            ),
        )
        for client, distance in distances.items()
    )


def test_graph_operators_handle_edges_split_across_chunks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 10)
    monkeypatch.setattr(graph, "PASSES_BETWEEN_NARROWINGS", 5)
    rng = random.Random(8)
    pairs = [(rng.randrange(70), rng.randrange(70)) for _ in range(75)]
    edges = create_local_df(session, pairs, "a int, b int")
    adjacency = build_adjacency(pairs)

    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(edges).rows.collect():
        nodes_by_component[component].add(node)
    expected = {
        frozenset(compute_hop_distances(node, adjacency))
        for node in list(adjacency)
        if adjacency[node]
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected

    start = min(max(expected, key=len))
    distances_df = graph.shortest_distances(
        edges, create_local_df(session, [(start,)], "node int")
    )
    assert dict(distances_df.collect()) == compute_hop_distances(start, adjacency)


def test_long_chain_across_partitions_converges_in_few_iterations(spark, monkeypatch):
    calls, original_improve = [], graph._improve
    monkeypatch.setattr(graph, "PASSES_BETWEEN_NARROWINGS", 2)
    monkeypatch.setattr(
        graph, "_improve", lambda *args: calls.append(1) or original_improve(*args)
    )
    pairs = [(node, node + 1) for node in range(3000) if node != 2000] + [(0, 10)]
    edges = create_local_df(spark, pairs, "a int, b int").repartition(4, "a")
    distances_df = graph.shortest_distances(
        edges, create_local_df(spark, [(0,)], "node int")
    )
    assert dict(distances_df.collect()) == compute_hop_distances(
        0, build_adjacency(pairs)
    )
    assert len(calls) == 4


def test_iterations_prune_settled_edges_and_clean_up_intermediate_files(
    spark, monkeypatch
):
    edge_counts, original_improve = [], graph._improve
    monkeypatch.setattr(
        graph,
        "_improve",
        lambda edges, distances: edge_counts.append(edges.count())
        or original_improve(edges, distances),
    )
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    edges = create_local_df(
        session, [(node // 2, node) for node in range(2, 32)], "a int, b int"
    )
    scratch_dir = Path(urlsplit(new_scratch_path(session, "")).path).parent
    paths_before = set(scratch_dir.glob("*"))
    assert (
        graph.shortest_distances(
            edges, create_local_df(session, [(1,)], "node int")
        ).count()
        == 31
    )
    assert graph.connected_components(edges).count == 31
    assert (
        edge_counts == [30, 28, 24, 16, 0]
        and len(set(scratch_dir.glob("*")) - paths_before) == 2
    )


def plain(name):
    return re.sub(
        r" #[0-9]+$", "", " ".join(unicodedata.normalize("NFC", name).lower().split())
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_same_as_links(spark, sample_rows):
    long_name = "very " * 300 + "long"
    edge_cases = [
        "",
        " ",
        " #1",
        "Café",
        "CAFÉ #12",
        "café  #3 ",
        "Café #1 #2",
        None,
        "Short one",
        "Short ome",
    ]
    edge_cases += [
        "twelve chars",
        "twelve char",
        "twelve charm",
        "twelve charms",
        "twelve \U0001f600harms",
        "twelve chrams",
    ]
    names = [row["product_company"] for row in sample_rows] + [
        *edge_cases,
        "twelve charm",
        long_name,
        long_name[:-1] + "e",
    ]
    counts = Counter(name for name in names if name is not None)
    normalized = {name: plain(name) for name in counts}
    adjacency = build_adjacency(
        (a, b)
        for a, b in combinations(counts, 2)
        if normalized[a] == normalized[b]
        or min(len(normalized[a]), len(normalized[b])) >= 12
        and is_one_edit_apart(normalized[a], normalized[b])
    )
    expected = Counter()
    for name in counts:
        group = compute_hop_distances(name, adjacency)
        master = min(group, key=lambda member: (-counts[member], member))
        expected[md5(name), name, md5(master), master, len(group)] += 1
    assert (
        to_multiset(
            build_same_as_links(
                create_df(spark, [{"product_company": name} for name in names])
            )
        )
        == expected
    )

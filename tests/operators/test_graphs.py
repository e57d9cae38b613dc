from collections import defaultdict, deque
from itertools import pairwise
from random import Random

import pytest

from riskloom.operators.graphs import connected_components, compute_shortest_paths
from riskloom.session import session_settings
from riskloom.sources.literals import create_local_dataframe
from tests.support import collect_sorted_tuples

EDGES_SCHEMA = "src bigint, dst bigint"


def reference_bfs_distances(edges, start):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def generate_random_edges(seed, num_nodes, num_edges):
    rng = Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.fixture
def tiny_arrow_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.mark.usefixtures("tiny_arrow_batches")
@pytest.mark.parametrize("edges_per_merge", [1_000_000, 3])
def test_connected_components_match_bfs(spark, edges_per_merge):
    chain_edges = pairwise(Random(1).sample(range(1_000, 1_300), 300))
    hub_edges = [(-1, leaf) for leaf in range(2_000, 2_200)]
    edges = [
        *generate_random_edges(2, 150, 110),
        *chain_edges,
        *hub_edges,
        *hub_edges[:5],
        (2**63 - 1, -(2**63)),
    ]
    undirected_edges = [
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    ]
    expected = {
        frozenset(reference_bfs_distances(undirected_edges, node))
        for node in dict(undirected_edges)
    }

    edges_df = create_local_dataframe(
        spark, [*edges, (None, 1), (9_999, 9_999)], EDGES_SCHEMA
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(
        connected_components(edges_df, edges_per_merge)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


@pytest.mark.usefixtures("small_hot_keys")
def test_shortest_paths_match_bfs_on_hubs_cycles_and_chains(spark):
    hub_edges = [
        edge for spoke in range(200, 230) for edge in ((spoke, -1), (-1, -spoke))
    ]
    edges = [
        *generate_random_edges(4, 25, 35),
        *hub_edges,
        *pairwise(range(100, 120)),
        (119, 100),
        (7, 7),
    ]
    expected = [
        (src, dst, hops)
        for src in dict(edges)
        for dst, hops in reference_bfs_distances(edges, src).items()
        if hops
    ]
    assert collect_sorted_tuples(
        compute_shortest_paths(create_local_dataframe(spark, edges * 2, EDGES_SCHEMA))
    ) == sorted(expected)

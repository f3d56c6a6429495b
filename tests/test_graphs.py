from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from reelmart.operators.graphs import (
    connected_components,
    propagate_to_descendants,
    shortest_paths,
)
from tests.support.plans import plans_of_writes
from tests.support.tables import to_multiset, make_df

_rng = Random(6)
_shuffled_nodes = _rng.sample(range(120), 120)
GRAPHS = {
    "no edges": [],
    "long chain": list(pairwise(_shuffled_nodes)),
    "cycles, loops and repeats": [
        (1, 1),
        (2, 3),
        (3, 2),
        (2, 3),
        *pairwise(range(10, 21)),
        (20, 10),
        (0, 15),
    ],
    "tangle around a hub": [
        (_rng.randrange(60), _rng.choice([7, *range(60)] + [7] * 29))
        for _ in range(110)
    ],
}
# Require convergence in far fewer iterations than the long chain has edges.
MAX_ITERATIONS = 12

parametrize_graphs = pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)


def get_hop_distances(start, edges):
    """Return hop counts to reachable nodes using BFS. ``start`` is included only if it is part of a cycle."""
    hops, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {parent for node, parent in edges if node in frontier} - hops.keys()
        hops.update(dict.fromkeys(frontier, depth))
    return hops


def create_edges_df(spark, edges):
    return make_df(spark, "node bigint, parent bigint", edges)


@parametrize_graphs
def test_shortest_paths(spark, edges):
    expected = [
        (node, *ancestor_hops)
        for node in range(120)
        for ancestor_hops in get_hop_distances(node, edges).items()
    ]
    with plans_of_writes() as plans:
        assert to_multiset(shortest_paths(create_edges_df(spark, edges))) == Counter(
            expected
        )
    assert len(plans) <= MAX_ITERATIONS


@parametrize_graphs
def test_propagate_to_descendants(spark, edges):
    node_items = [
        (_shuffled_nodes[-1], "far"),
        (7, "hub"),
        (7, "hub"),
        (12, "shared"),
        (3, "shared"),
        (119, "own"),
    ]
    expected = {
        (node, item)
        for node in range(120)
        for owner, item in node_items
        if owner in {node, *get_hop_distances(node, edges)}
    }
    with plans_of_writes() as plans:
        result_df = propagate_to_descendants(
            create_edges_df(spark, edges),
            make_df(spark, "node bigint, item string", node_items),
        )
    assert to_multiset(result_df) == Counter(expected)
    assert len(plans) <= MAX_ITERATIONS


def test_propagation_scan_count_is_constant_across_iterations(spark):
    node_items_df = make_df(
        spark,
        "node bigint, item string",
        [(9, "far"), (9, "far"), (5, None), (None, "stray")],
    )
    with plans_of_writes() as plans:
        result_df = propagate_to_descendants(
            create_edges_df(spark, list(pairwise(range(10))) * 2), node_items_df
        )
    assert to_multiset(result_df) == Counter(
        [(None, "stray"), *((node, "far") for node in range(10))]
    )
    scan_counts = [plan.count("FileScan") for plan in plans[2:]]
    assert len(scan_counts) > 2 and set(scan_counts) == {5}


@parametrize_graphs
def test_connected_components(spark, edges):
    undirected_edges = edges + [(parent, node) for node, parent in edges]
    component_by_node = {
        node: min(get_hop_distances(node, undirected_edges))
        for node, _ in undirected_edges
    }
    with plans_of_writes() as plans:
        result_df = connected_components(create_edges_df(spark, edges))
    assert to_multiset(result_df) == Counter(
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    )
    assert len(plans) <= MAX_ITERATIONS

import random
from collections import defaultdict

from tallyhouse.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from tests.support import assert_same_rows


def reference_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


def test_components_match_reference_for_chain_star_and_random_graphs(frame):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1500, n) for n in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain, *star, *star, *random_edges, (9999, 9999)]

    actual = defaultdict(list)
    for node, component in connected_components(frame("a int, b int", edges)).collect():
        actual[component].append(node)

    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_empty_input_returns_no_components(frame):
    assert connected_components(frame("a int, b int", [])).collect() == []


def test_shared_key_creates_one_edge_per_additional_node(frame):
    rows = [(3, "x"), (1, "x"), (2, "x"), (4, "x"), (5, "y"), (6, None), (7, None)]
    edges = build_edges_by_shared_key(
        frame("node int, key string", rows), "node", ["key"]
    )
    assert_same_rows(edges.collect(), [(2, 1), (3, 1), (4, 1)])

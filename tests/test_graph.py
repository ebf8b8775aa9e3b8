"""Tests for the graph algorithms, checked against plain Python traversals."""

import random
from collections import Counter

import pytest

from daytally.operators import graph
from tests.comparing import assert_same_rows


def build_parent_map() -> dict[int, int | None]:
    """Build a parent map with a long chain, a star, cycles of several sizes with tails, and random edges."""
    rng = random.Random(5)
    parents = {node: node - 1 if node else None for node in range(70)}
    parents |= dict.fromkeys(range(100, 200), 35)
    for start, size in ((200, 2), (210, 3), (220, 16), (240, 21)):
        parents |= {
            start + offset: start + (offset + 1) % size for offset in range(size)
        }
    parents |= {node: node - 1 for node in range(261, 300)}
    for node in range(300, 500):
        candidates = rng.sample([*parents], 3)
        parents[node] = rng.choice([None, rng.randrange(300, 500), *candidates])
    id_map = dict(zip(parents, rng.sample(range(-1000, 1000), len(parents))))
    return {
        id_map[node]: id_map.get(parent if parent != node else None)
        for node, parent in parents.items()
    }


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.fixture(autouse=True)
def narrow_lanes(monkeypatch):
    """Lower the skew threshold so high-degree nodes are salted even in these small graphs."""
    monkeypatch.setattr("daytally.operators.skew.ROWS_PER_LANE", 10)


def test_roots_and_depths(frame):
    parents = build_parent_map()
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    expected = []
    for node, parent in edges:
        path = get_ancestor_path(parents, node)
        root_and_depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        expected.append((node, parent, *root_and_depth))
    assert_same_rows(graph.roots(frame("node bigint, parent bigint", edges)), expected)


def test_iteration_count_is_logarithmic_in_depth(spark, monkeypatch):
    original_saved, calls = graph.saved, []
    monkeypatch.setattr(
        graph, "saved", lambda *args: calls.append(args) or original_saved(*args)
    )
    chain = spark.range(1, 1001).selectExpr("id AS node", "id - 1 AS parent")
    assert graph.roots(chain).filter("root = 0 AND depth = node").count() == 1000
    assert len(calls) <= 12


def test_descendants_are_counted_once_even_in_cycles(frame):
    parents = build_parent_map()
    sizes, amounts = Counter(), Counter()
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            sizes[ancestor] += 1
            amounts[ancestor] += node * 7
    nodes = frame("node bigint, parent bigint", parents.items()).selectExpr(
        "*", "node * 7 amount"
    )
    expected = [(node, sizes[node], amounts[node]) for node in parents]
    assert_same_rows(graph.aggregate_descendants(nodes), expected)


def test_connected_components_are_labelled_by_min_node_id(frame):
    edges = [
        (node, parent)
        for node, parent in build_parent_map().items()
        if parent is not None
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        graph.find_connected_components(frame("a bigint, b bigint", edges)), expected
    )

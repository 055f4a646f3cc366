"""Test connected components and distances to roots against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from quayside.operators.graph import connected_components, distances_to_roots
from quayside.plans.scratch import ScratchStore


def search(neighbours, sources):
    """Return each reachable node's distance from the nearest source, using breadth-first search."""
    distances, frontier = {}, set(sources)
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - set(distances)
    return distances


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def make_path_graph(length):
    nodes = [0, *random.Random(1).sample(range(1, length + 1), length)]
    return list(zip(nodes[1:], nodes))


GRAPHS = {
    "empty": [],
    "loops": [(0, 0), (1, 1), (1, 1)],
    "sparse": random_edges(1, 400, 300),
    "dense": random_edges(2, 150, 400),
    "star": [(node, 0) for node in range(300)],
    "cycles": [(1, 0), (2, 1), (0, 2), (11, 10), (12, 11), (10, 12), (13, 12)],
    "ladder": [(node + step, node) for node in range(60) for step in (1, 2)],
    "chain": make_path_graph(3000),
}


@pytest.fixture
def saves(monkeypatch):
    """Record the size of each intermediate result written by ScratchStore.save."""
    sizes, original_save = [], ScratchStore.save

    def save_and_record_size(self, df, **metrics):
        saved = original_save(self, df, **metrics)
        sizes.append(saved.size)
        return saved

    monkeypatch.setattr(ScratchStore, "save", save_and_record_size)
    return sizes


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_bfs(spark, saves, shape):
    neighbours = defaultdict(set)
    for a, b in GRAPHS[shape]:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = defaultdict(list)
    for row in connected_components(
        spark.createDataFrame(GRAPHS[shape], "a int, b int")
    ).collect():
        components[row.component].append(row.node)
    assert sorted(
        node for members in components.values() for node in members
    ) == sorted(neighbours)
    assert all(
        set(members) == set(search(neighbours, members[:1]))
        for members in components.values()
    )
    assert len(saves) < 30


def assert_distances(spark, edges, roots):
    children = defaultdict(set)
    for node, parent in edges:
        children[parent].add(node)
    edges_df = spark.createDataFrame([*edges, (1, None)], "node int, parent int")
    distances_df = distances_to_roots(
        edges_df, spark.createDataFrame([(root,) for root in roots], "node int")
    )
    assert sorted(map(tuple, distances_df.collect())) == sorted(
        search(children, roots).items()
    )


@pytest.mark.parametrize("shape", GRAPHS)
def test_distances_match_bfs(spark, saves, shape):
    assert_distances(spark, GRAPHS[shape], [0, 0, 9999] + [5, 6] * (shape == "sparse"))
    assert shape == "ladder" or len(saves) < 20


def test_rows_written_scale_linearly_on_ladder_graph(spark, saves):
    ladder = [
        (2 * level + a, 2 * level - 2 + b)
        for level in range(1, 30)
        for a in (0, 1)
        for b in (0, 1)
    ]
    assert_distances(spark, ladder, [0])
    assert sum(saves) < 4 * len(ladder)


@pytest.mark.parametrize("every", [1, 3])
def test_settled_nodes_are_pruned_from_search(spark, saves, monkeypatch, every):
    monkeypatch.setattr("quayside.operators.graph.PASSES_PER_CLEARING", every)
    ladder = [(-node - step, -node) for node in range(24) for step in (1, 2)]
    long_path = [(1000 + node, 999 + node) for node in range(1, 50)] + [
        (1000, 0),
        (-24, 1049),
        (7, -25),
    ]
    assert_distances(spark, GRAPHS["dense"] + ladder + long_path, [0])
    assert saves[-1] < saves[0] / 10

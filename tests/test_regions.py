"""Components of the link graph and the regions around the largest one."""

import random

import pytest

from conftest import assert_same, data_dir
from quarry.operators.regions import graph_regions
from quarry.plans import wiki


def by_hand(nodes, edges):
    ahead = {n: {d for s, d in edges if s == n and d in nodes} for n in nodes}
    reach = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            new = ahead[todo.pop()] - seen
            seen |= new
            todo += new
        reach[n] = seen
    sets = {n: frozenset(m for m in reach[n] if n in reach[m]) for n in nodes}
    core = min(set(sets.values()), key=lambda s: (-len(s), min(s)))
    place = lambda n: (
        "core" if n in core else "in" if reach[n] & core else "out" if any(n in reach[c] for c in core) else "other"
    )
    return sorted((n, min(sets[n]), len(sets[n]), place(n)) for n in nodes)


def regions(spark, nodes, edges):
    found = graph_regions(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    return sorted(map(tuple, found.collect()))


def test_random_graph_with_a_chain_and_equal_cycles(spark):
    rng = random.Random(4)
    nodes = [f"n{i:02}" for i in range(45)] + ["a", "b", "c", "x", "y", "z"]
    edges = [(rng.choice(nodes[:30]), rng.choice(nodes[:30] + ["gone"])) for _ in range(38)]
    edges += [(f"n{i:02}", f"n{i + 1:02}") for i in range(30, 44)] + [("a", "a"), ("a", "b"), ("a", "b")]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("c", "x")]
    assert regions(spark, nodes, edges) == by_hand(nodes, edges)


def test_graphs_without_cycles_or_nodes(spark):
    assert regions(spark, ["a", "b", "c"], [("b", "a")]) == [("a", "a", 1, "core"), ("b", "b", 1, "in"), ("c", "c", 1, "other")]
    assert regions(spark, [], []) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wiki_regions(spark, scale):
    assert_same(wiki.wiki_graph_regions(spark, data_dir(scale)), wiki.WIKI_GRAPH_REGIONS_SQL, data_dir(scale))

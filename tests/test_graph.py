"""Connected components and tree walks against plain Python versions."""

from __future__ import annotations

import random

import pytest

from sparkferry.operators.graph import ancestor_closure, connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        if key is None:
            continue
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        if len(set(nodes)) < 2:
            continue
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for nodes in by_key.values():
        if len(set(nodes)) >= 2:
            for n in nodes:
                groups.setdefault(find(n), set()).add(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(300), f"k{rng.randrange(250)}") for _ in range(400)]
    pairs += [(n, None) for n in range(300, 310)]
    pairs += [(1000 + i, f"chain{i}") for i in range(30)] + [(1000 + i + 1, f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(pairs, "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(pairs)


def test_ancestor_closure_and_cycle(spark):
    edges = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 2), (5, 4)], "e long, m long")
    got = sorted(tuple(r) for r in ancestor_closure(edges, "e", "m").collect())
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 1, 2), (4, 2, 1), (5, 1, 3), (5, 2, 2), (5, 4, 1)]
    cyc = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "e long, m long")
    with pytest.raises(ValueError):
        ancestor_closure(cyc, "e", "m").collect()


def test_components_with_a_hub_key_holding_a_third_of_the_nodes(spark):
    rng = random.Random(11)
    pairs = [(n, "hub") for n in range(0, 900, 3)]
    pairs += [(rng.randrange(900), f"k{rng.randrange(400)}") for _ in range(700)]
    df = spark.createDataFrame(pairs, "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(pairs)

"""Connected components against a union-find on graphs built here."""

from __future__ import annotations

import random

from rookline.operators.components import connected_components


def by_union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in root}


def test_chain_star_loops_and_random_graph(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5000, i) for i in range(5001, 5200)]
    mixed = [(draw.randrange(-400, 0), draw.randrange(-400, 0)) for _ in range(250)]
    edges = chain + star + mixed + [(7, 7), (1000, 1000), (8, None), (None, None), (2**62, -(2**62))]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == by_union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []

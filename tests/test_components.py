"""Connected components against a union-find on small random and chained graphs."""

from __future__ import annotations

import random

from notaspark.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (None, 7), links[0]]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == union_find(links)
    assert len(got) == len({r.node for r in got})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

"""Connected components equal a union-find over the same edges."""

import random

from geoheat.operators.components import connected_components


def _union_find(n, edges):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_random_graph_with_long_chain(spark):
    rng = random.Random(3)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(200, 299)]
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(vertices, e).collect()}
    assert got == _union_find(n, edges)


def test_budget_too_small_raises_instead_of_partial_labels(spark):
    import pytest

    # A chain whose far end needs several rounds to receive label 0.
    vertices = spark.createDataFrame([(v,) for v in range(64)], "id long")
    e = spark.createDataFrame([(i, i + 1) for i in range(63)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(vertices, e, max_rounds=1).collect()

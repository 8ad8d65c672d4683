"""Graph algorithms against brute force on graphs built here and on the stop network."""

import numpy as np
import pytest

from ridelake.operators.graph import connected_components, hop_distances, list_edges, pagerank

# A small graph with a chain, a cycle, a self-loop list, an isolated node and two components.
EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (10, 11), (11, 12), (5, 5), (20, 4)]
NODES = [1, 2, 3, 4, 5, 10, 11, 12, 20, 99]


def _frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node bigint")
    edges = spark.createDataFrame([e for e in EDGES if e[0] != e[1]], "src bigint, dst bigint")
    return nodes, edges


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / out[a]
    dangling = np.array([0.0 if x in out else 1.0 for x in nodes])
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {x: r[idx[x]] for x in nodes}


def test_list_edges_from_lists(spark):
    lists = spark.createDataFrame(
        [([(1,), (2,), (2,), (3,)],), ([(3,), (None,), (4,)],), ([],), (None,)], "l array<struct<cp:bigint>>"
    )
    got = sorted(tuple(r) for r in list_edges(lists, "l").collect())
    assert got == [(1, 2), (2, 3)]


def test_components_match_union_find(spark):
    nodes, edges = _frames(spark)
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == _components(NODES, [e for e in EDGES if e[0] != e[1]])


def test_hops_match_bfs(spark):
    nodes, edges = _frames(spark)
    got = {r.node: r.hops for r in hop_distances(nodes, edges, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}
    assert hop_distances(nodes, edges, 12345).count() == 0
    alone = nodes.union(spark.createDataFrame([(777,)], "node long"))
    assert [tuple(r) for r in hop_distances(alone, edges, 777).collect()] == [(777, 0)]


def test_ranks_that_do_not_settle_are_an_error(spark):
    with pytest.raises(RuntimeError):
        pagerank(*_frames(spark), max_iter=3)


def test_pagerank_matches_linear_solve(spark):
    nodes, edges = _frames(spark)
    got = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    want = _pagerank(NODES, [e for e in EDGES if e[0] != e[1]])
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)

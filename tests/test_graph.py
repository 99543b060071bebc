"""Graph algorithms against brute-force answers on small built graphs."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest

from reelhouse.operators.graph import connected_components, hop_distances, pagerank


def _graph(spark, n, edges):
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)], "node long")
    e = spark.createDataFrame(edges or [], "src long, dst long")
    return nodes, e


def _random_edges(n, m, seed):
    rng = random.Random(seed)
    edges = set()
    while len(edges) < m:
        a, b = rng.randint(1, n), rng.randint(1, n)
        if a != b:
            edges.add((min(a, b), max(a, b)))
    return sorted(edges)


def _adjacency(n, edges):
    adj = {i: set() for i in range(1, n + 1)}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    n = 60
    # A long path makes propagation need many rounds; isolated nodes stay alone.
    edges = _random_edges(40, 25, seed) + [(i, i + 1) for i in range(41, 55)]
    nodes, e = _graph(spark, n, edges)
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    adj = _adjacency(n, edges)
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for nb in adj[todo.pop()]:
                if nb not in seen:
                    seen.add(nb)
                    todo.append(nb)
        assert got[start] == min(seen)


def test_hop_distances_match_bfs(spark):
    n = 50
    edges = _random_edges(n, 60, 3)
    nodes, e = _graph(spark, n, edges)
    source = spark.createDataFrame([(1,)], "node long")
    got = {r.node: r.hops for r in hop_distances(nodes, e, source).collect()}
    adj = _adjacency(n, edges)
    dist, q = {1: 0}, deque([1])
    while q:
        v = q.popleft()
        for nb in adj[v]:
            if nb not in dist:
                dist[nb] = dist[v] + 1
                q.append(nb)
    assert got == dist


def test_hop_distances_without_source_is_empty(spark):
    nodes, e = _graph(spark, 3, [(1, 2)])
    source = spark.createDataFrame([(99,)], "node long")
    assert hop_distances(nodes, e, source).count() == 0


def test_pagerank_matches_power_iteration(spark):
    n = 40
    edges = _random_edges(30, 50, 4)
    nodes, e = _graph(spark, n, edges)
    got = {r.node: r.rank for r in pagerank(nodes, e).collect()}
    adj = _adjacency(n, edges)
    rank, d = np.full(n, 1.0 / n), 0.85
    for _ in range(2000):
        dangling = sum(rank[i - 1] for i in adj if not adj[i])
        new = np.full(n, (1 - d) / n + d * dangling / n)
        for i in adj:
            for j in adj[i]:
                new[j - 1] += d * rank[i - 1] / len(adj[i])
        rank = new
    assert sum(got.values()) == pytest.approx(1.0)
    for i in adj:
        assert got[i] == pytest.approx(rank[i - 1], rel=1e-4)


def test_ranks_of_a_large_ring_settle_at_once(spark):
    # Every node of a ring has the same rank, so one round proves it, however many nodes there are.
    n = 3000
    nodes, e = _graph(spark, n + 1, [(i, i % n + 1) for i in range(1, n + 1)])
    got = {r.node: r.rank for r in pagerank(nodes, e, max_rounds=1).collect()}
    alone = 0.15 / (n + 1 - 0.85)
    assert got[n + 1] == pytest.approx(alone) and got[1] == got[n] == pytest.approx((1 - alone) / n)

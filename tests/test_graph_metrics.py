"""Graph metrics on small hand-built graphs against brute-force versions."""

from __future__ import annotations

import itertools
from collections import deque

import numpy as np
import pytest

from mailgraph.operators import centrality, community
from mailgraph.operators.centrality import betweenness, clustering, pagerank
from mailgraph.operators.community import communities, modularity

# A small directed graph with a hub, a loop, a dangling node, a two-node
# island and an isolated node.
EDGES = [
    ("a", "b", 3), ("b", "a", 1), ("a", "c", 1), ("c", "d", 2), ("d", "a", 1),
    ("b", "c", 1), ("e", "a", 5), ("e", "b", 1), ("c", "c", 4), ("d", "f", 1),
    ("g", "h", 2), ("h", "g", 2),
]
NODES = ["a", "b", "c", "d", "e", "f", "g", "h", "z"]


def _frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node_id string")
    edges = spark.createDataFrame(EDGES, "source string, target string, weight bigint")
    return nodes, edges


def _brute_pagerank(alpha=0.85):
    idx = {n: i for i, n in enumerate(NODES)}
    n = len(NODES)
    w = np.zeros((n, n))
    for s, t, x in EDGES:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = x[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += x[i] * w[i] / out[i]
        x = alpha * (flow + dangling / n) + (1 - alpha) / n
    return {node: x[idx[node]] for node in NODES}


def _undirected():
    adj = {n: set() for n in NODES}
    for s, t, _ in EDGES:
        if s != t:
            adj[s].add(t)
            adj[t].add(s)
    return adj


def _brute_betweenness():
    adj = _undirected()
    n = len(NODES)
    score = dict.fromkeys(NODES, 0.0)
    for s, t in itertools.permutations(NODES, 2):
        dist = {s: 0}
        count = {s: 1}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    count[v] = 0
                    q.append(v)
                if dist[v] == dist[u] + 1:
                    count[v] += count[u]
        if t not in dist:
            continue
        # Paths through v: count(s->v) * count(v->t) when dist adds up.
        back = {t: 0}
        cnt_t = {t: 1}
        q = deque([t])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in back:
                    back[v] = back[u] + 1
                    cnt_t[v] = 0
                    q.append(v)
                if back[v] == back[u] + 1:
                    cnt_t[v] += cnt_t[u]
        for v in NODES:
            if v in (s, t) or v not in dist or v not in back:
                continue
            if dist[v] + back[v] == dist[t]:
                score[v] += count[v] * cnt_t[v] / count[t]
    return {v: x / ((n - 1) * (n - 2)) for v, x in score.items()}


def _brute_clustering():
    adj = _undirected()
    out = {}
    for v in NODES:
        d = len(adj[v])
        if d < 2:
            out[v] = 0.0
            continue
        links = sum(1 for a, b in itertools.combinations(sorted(adj[v]), 2) if b in adj[a])
        out[v] = 2.0 * links / (d * (d - 1))
    return out


def test_pagerank_matches_power_iteration(spark):
    nodes, edges = _frames(spark)
    got = {r["node_id"]: r["pagerank"] for r in pagerank(nodes, edges).collect()}
    want = _brute_pagerank()
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-7)


def test_pagerank_splits_nodes_with_very_many_links(spark, monkeypatch):
    monkeypatch.setattr(centrality, "PIECE_LINKS", 2)
    got = {r["node_id"]: r["pagerank"] for r in pagerank(*_frames(spark)).collect()}
    assert got == pytest.approx(_brute_pagerank(), abs=1e-7)


def test_exact_betweenness_matches_all_pairs(spark):
    nodes, edges = _frames(spark)
    got = {r["node_id"]: r["betweenness"] for r in betweenness(nodes, edges).collect()}
    want = _brute_betweenness()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_betweenness_with_all_sources_equals_exact(spark):
    nodes, edges = _frames(spark)
    every = nodes.select("node_id")
    got = {r["node_id"]: r["betweenness"] for r in betweenness(nodes, edges, sources=every, batch_size=3).collect()}
    want = _brute_betweenness()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_betweenness_sources_share_rows(spark, monkeypatch):
    """In a ring each source reaches two nodes a step: 40 rows if every source had its own, fewer if groups share them."""
    ring = [f"n{i:02d}" for i in range(20)]
    nodes = spark.createDataFrame([(n,) for n in ring], "node_id string")
    edges = spark.createDataFrame([(a, b, 1) for a, b in zip(ring, ring[1:] + ring[:1])], "source string, target string, weight bigint")
    sizes, store = {}, centrality.materialize

    def counted(df, path):
        out = store(df, path)
        sizes[path.rsplit("/", 1)[1]] = out.count()
        return out

    monkeypatch.setattr(centrality, "materialize", counted)
    monkeypatch.setattr(centrality, "ADJACENCY_BROADCAST_LIMIT", 0)
    got = [r["betweenness"] for r in betweenness(nodes, edges).collect()]
    # Of the 19 other ends of a path, a node lies inside 1 + 2 + ... + 8 pairs each way and half of the 9 opposite ones.
    assert got == pytest.approx([2 * (36 + 9 / 2) / (19 * 18)] * 20)
    assert sizes["level-1"] < 40


def test_clustering_matches_brute_force(spark):
    nodes, edges = _frames(spark)
    got = {r["node_id"]: r["clustering_coeff"] for r in clustering(nodes, edges).collect()}
    assert got == pytest.approx(_brute_clustering())


def test_communities_cover_every_node_and_beat_singletons(spark):
    nodes, edges = _frames(spark)
    comm = communities(nodes, edges, seed=42)
    rows = comm.collect()
    assert sorted(r["node_id"] for r in rows) == sorted(NODES)
    by_node = {r["node_id"]: r["community_id"] for r in rows}
    # The island g-h never shares a community with the rest.
    assert by_node["g"] == by_node["h"]
    assert by_node["g"] != by_node["a"]
    # Numbering follows each community's smallest member.
    smallest = {}
    for node, c in by_node.items():
        smallest[c] = min(smallest.get(c, node), node)
    assert [c for c, _ in sorted(smallest.items(), key=lambda kv: kv[1])] == sorted(smallest)
    singletons = nodes.select("node_id", nodes["node_id"].alias("community_id"))
    assert modularity(edges, comm) > modularity(edges, singletons)


def test_community_rounds_send_no_tables_through_the_driver(spark, monkeypatch):
    nodes, edges = _frames(spark)
    plans, store = [], community.materialize

    def planned(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path)

    monkeypatch.setattr(community, "materialize", planned)
    communities(nodes, edges)
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastExchange" in p for p in plans)

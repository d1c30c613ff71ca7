"""The map of correspondents, the table of node metrics and the archive's index and counts, on small made-up graphs and mail."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from mailgraph.operators import centrality
from mailgraph.plans.centrality import node_metrics
from mailgraph.plans.graph_build import MailGraph

# Two triangles with a bridge, a loop and a node without links.
LINKS = [("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("c", "d", 1), ("d", "e", 1), ("e", "f", 1), ("f", "d", 3), ("a", "a", 1)]


def graph(spark) -> MailGraph:
    nodes = spark.createDataFrame([(n,) for n in "abcdefz"], "node_id string")
    edges = spark.createDataFrame(LINKS, "source string, target string, weight long")
    return MailGraph(messages=None, deliveries=None, edges=edges, nodes=nodes)


def test_both_ways_of_betweenness_agree(spark, monkeypatch):
    g = graph(spark)
    small = {r.node_id: r.betweenness for r in centrality.betweenness(g.nodes, g.edges).collect()}
    monkeypatch.setattr(centrality, "ADJACENCY_BROADCAST_LIMIT", 0)
    large = {r.node_id: r.betweenness for r in centrality.betweenness(g.nodes, g.edges).collect()}
    assert large == pytest.approx(small)
    assert small["c"] == pytest.approx(2 * 2 * 3 / (6 * 5)) and small["z"] == 0


def test_node_metrics_come_together(spark):
    rows = node_metrics(graph(spark)).collect()
    assert [r.pagerank for r in rows] == sorted((r.pagerank for r in rows), reverse=True)
    by_node = {r.node_id: r for r in rows}
    assert set(by_node) == set("abcdefz")
    assert tuple(by_node["z"])[:5] == ("z", 0, 0, 0, 0)
    assert by_node["a"].clustering_coeff == 1 and by_node["c"].clustering_coeff == pytest.approx(1 / 3)
    assert by_node["c"].betweenness == pytest.approx(0.4)
    assert sum(r.pagerank for r in rows) == pytest.approx(1)

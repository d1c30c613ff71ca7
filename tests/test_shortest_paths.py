"""How the search for shortest paths stores its levels."""

from mailgraph.operators import centrality


def test_a_level_has_one_row_for_each_team_and_part(spark, monkeypatch):
    """40 sources in a ring reach 80 nodes at the first level; two teams and two parts of the nodes hold them in four rows."""
    ring = [f"n{i:02d}" for i in range(40)]
    nodes = spark.createDataFrame([(n,) for n in ring], "node_id string")
    edges = spark.createDataFrame([(a, b, 1) for a, b in zip(ring, ring[1:] + ring[:1])], "source string, target string, weight bigint")
    sizes, store = {}, centrality.materialize

    def counted(df, path):
        out = store(df, path)
        sizes[path.rsplit("/", 1)[1]] = out.count()
        return out

    monkeypatch.setattr(centrality, "materialize", counted)
    monkeypatch.setattr(centrality, "ADJACENCY_BROADCAST_LIMIT", 40)
    got = {r["betweenness"] for r in centrality.betweenness(nodes, edges).collect()}
    # A node lies inside 1 + 2 + ... + 18 pairs each way and half of the 19 opposite ones.
    assert max(got) - min(got) < 1e-12 and abs(max(got) - 2 * (171 + 19 / 2) / (39 * 38)) < 1e-12
    assert sizes["level-1"] == 4


def test_links_that_fit_one_task_are_searched_without_stored_levels(spark, monkeypatch):
    """A chain of 30 has 29 levels; its searches are one job, and a graph in parts gives the same numbers."""
    names = [f"n{i:02d}" for i in range(30)]
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node_id string")
    edges = spark.createDataFrame([(a, b, 1) for a, b in zip(names, names[1:])], "source string, target string, weight bigint")
    stored, store = [], centrality.materialize
    monkeypatch.setattr(centrality, "materialize", lambda df, path: stored.append(path) or store(df, path))
    got = {r["node_id"]: r["betweenness"] for r in centrality.betweenness(nodes, edges).collect()}
    assert len(stored) < 8
    expected = {n: 2 * i * (29 - i) / (30 * 29) for i, n in enumerate(names)} | {"alone": 0.0}
    assert got.keys() == expected.keys() and all(abs(got[n] - expected[n]) < 1e-12 for n in got)


def test_searches_in_one_task_agree_with_searches_by_level(spark, monkeypatch):
    """Hubs, several shortest paths between two nodes, and a part of the graph that isn't connected to the rest."""
    pairs = {(i, i * i % 23) for i in range(1, 60)} | {(0, i) for i in range(5, 40)} | {(i, i + 7) for i in range(60, 80)}
    nodes = spark.createDataFrame([(str(i),) for i in range(90)], "node_id string")
    edges = spark.createDataFrame([(str(a), str(b), 1) for a, b in pairs], "source string, target string, weight bigint")
    whole = {r["node_id"]: r["betweenness"] for r in centrality.betweenness(nodes, edges).collect()}
    monkeypatch.setattr(centrality, "ADJACENCY_BROADCAST_LIMIT", 150)
    by_level = {r["node_id"]: r["betweenness"] for r in centrality.betweenness(nodes, edges).collect()}
    assert len(whole) == 90 and max(whole.values()) > 0
    assert all(abs(whole[n] - by_level[n]) < 1e-12 for n in whole)

"""Monthly influence against dense arithmetic, and communities against groups planted in a small graph."""

from __future__ import annotations

import numpy as np

from mailgraph.operators.community import communities, modularity
from mailgraph.plans.trends import influence_by_month


def dense_pagerank(nodes: list[str], links: dict[tuple[str, str], int]) -> dict[str, float]:
    at = {name: i for i, name in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (source, target), n in links.items():
        w[at[target], at[source]] = n
    out = w.sum(axis=0)
    p = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / len(nodes))
    x = np.linalg.solve(np.eye(len(nodes)) - 0.85 * p, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, x))


def test_each_month_has_its_own_ranks(spark):
    mail = [  # made up for this test
        ("1", "a", "b;c", "2001-01-05T10:00:00Z"), ("2", "b", "c", "2001-01-06T10:00:00Z"),
        ("3", "a", "b", "2001-01-07T10:00:00Z"), ("4", "c", "a", "2001-03-01T10:00:00Z"),
        ("5", "d", None, "2001-03-02T10:00:00Z"), ("6", "a", "b", "no date"), ("7", None, "b", "2001-03-02T10:00:00Z"),
    ]
    rows = [(p, s, r, None, None, d) for p, s, r, d in mail]
    messages = spark.createDataFrame(rows, "path string, sender string, recipients string, cc string, bcc string, date string")
    got = {(r.month, r.node_id): (r.pagerank, r.previous_pagerank) for r in influence_by_month(messages).collect()}
    january = dense_pagerank(["a", "b", "c"], {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1})
    march = dense_pagerank(["a", "c", "d"], {("c", "a"): 1})
    assert set(got) == {("2001_01", n) for n in january} | {("2001_03", n) for n in march}
    for name, rank in january.items():
        assert abs(got["2001_01", name][0] - rank) < 1e-7 and got["2001_01", name][1] is None
    for name, rank in march.items():
        now, before = got["2001_03", name]
        assert abs(now - rank) < 1e-7
        assert before is None if name == "d" else abs(before - january[name]) < 1e-7


def test_planted_groups_are_found(spark):
    teams, size = 6, 8
    edges = [(f"t{t}-{i}", f"t{t}-{j}", 3) for t in range(teams) for i in range(size) for j in range(i)]
    edges += [(f"t{t}-0", f"t{(t + 1) % teams}-1", 1) for t in range(teams)]
    nodes = [(f"t{t}-{i}",) for t in range(teams) for i in range(size)] + [("alone",)]
    edges = spark.createDataFrame(edges, "source string, target string, weight long")
    found = communities(spark.createDataFrame(nodes, "node_id string"), edges)
    groups: dict[int, set[str]] = {}
    for row in found.collect():
        groups.setdefault(row.community_id, set()).add(row.node_id)
    planted = [{f"t{t}-{i}" for i in range(size)} for t in range(teams)] + [{"alone"}]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, planted))
    inside = teams * 28 * 3 / (teams * 28 * 3 + teams)
    assert abs(modularity(edges, found) - (inside - 1 / teams)) < 1e-9

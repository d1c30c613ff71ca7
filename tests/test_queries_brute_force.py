"""Queries without reference SQL, checked against plain-Python versions of
what they compute, on the small scale folder and on the odd copy."""

from __future__ import annotations

import collections
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from mailgraph.plans import centrality, messages
from mailgraph.plans.graph_build import GRAPH_SQL_PREFIX


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _rows(folder):
    return pq.read_table(f"{folder}/mail_messages.parquet").to_pylist()


def _clean(body):
    b = body or ""
    b = re.sub(r"(^|\r\n|\r|\n)>[^\r\n]*", r"\1", b)
    m = re.search(r"-{2,}\s*Original Message\s*-{2,}", b)
    if m:
        b = b[: m.start()]
    b = re.sub(r"\n\s*\n", "\n\n", b)
    return b.strip()


def _addresses(cell):
    if not cell:
        return []
    return sorted({a.strip().lower() for a in cell.split(";") if a.strip()})


def test_clean_body_text(spark, folder):
    want = {}
    for r in _rows(folder):
        want.setdefault(r["path"], set()).add(_clean(r["body"]))
    got = {r["path"]: r["body"] for r in messages.clean_body_text(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[p] in want[p] for p in want)


def test_normalize_address_lists(spark, folder):
    cols = ("sender", "recipients", "cc", "bcc")
    want = {}
    for r in _rows(folder):
        want.setdefault(r["path"], set()).add(tuple(tuple(_addresses(r[c])) for c in cols))
    got = {
        r["path"]: tuple(tuple(r[c]) for c in cols)
        for r in messages.normalize_address_lists(spark, folder).collect()
    }
    assert set(got) == set(want)
    assert all(got[p] in want[p] for p in want)


def _graph(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW mail_messages AS SELECT * FROM read_parquet('{folder}/mail_messages.parquet')")
    nodes = [r[0] for r in con.execute(GRAPH_SQL_PREFIX + "SELECT node_id FROM nodes ORDER BY 1").fetchall()]
    edges = con.execute(GRAPH_SQL_PREFIX + "SELECT source, target, weight FROM edges").fetchall()
    return nodes, edges


def test_snowball_sample(spark, folder):
    nodes, edges = _graph(folder)
    adj = collections.defaultdict(set)
    sent = collections.Counter()
    for s, t, w in edges:
        sent[s] += w
        if s != t:
            adj[s].add(t)
            adj[t].add(s)
    seeds = [n for n, _ in sorted(sent.items(), key=lambda kv: (-kv[1], kv[0]))[:5]]
    dist = dict.fromkeys(seeds, 0)
    queue = collections.deque(seeds)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    want = sorted(dist.items(), key=lambda kv: (kv[1], kv[0]))[:2000]
    got = sorted(((r["node_id"], r["hops"]) for r in centrality.snowball_sample(spark, folder).collect()),
                 key=lambda kv: (kv[1], kv[0]))
    assert got == want


def _pagerank(nodes, edges):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = 0.85 * (x @ p + x[out == 0].sum() / n) + 0.15 / n
    return dict(zip(nodes, x))


def test_pagerank_family(spark, folder):
    nodes, edges = _graph(folder)
    pr = _pagerank(nodes, edges)
    values = np.array(list(pr.values()))
    got = {r[0]: r[1] for r in centrality.pagerank_scores(spark, folder).collect()}
    assert got.keys() == pr.keys()
    assert max(abs(got[k] - pr[k]) for k in pr) < 1e-9

    q90 = np.quantile(values, 0.9)
    infl = {r[0] for r in centrality.pagerank_influencers(spark, folder).collect()}
    assert infl == {k for k, v in pr.items() if v > q90}

    est = centrality.approx_pagerank_quantile(spark, folder).first()
    assert est["n"] == len(nodes)
    position = (values < est["q90"]).sum()
    assert abs(position - 0.9 * len(nodes)) <= 0.01 * len(nodes) + 1

    top = sorted(centrality.top_pagerank_nodes(spark, folder).collect(), key=lambda r: r["rank"])
    want = sorted(pr.items(), key=lambda kv: (-kv[1], kv[0]))[:50000]
    assert [r["node_id"] for r in top] == [k for k, _ in want]

    lo, hi = values.min(), values.max()
    bins = np.minimum(np.floor((values - lo) / ((hi - lo) / 20)).astype(int) + 1, 20)
    hist = sorted((r["bin"], r["nodes"]) for r in centrality.pagerank_histogram(spark, folder).collect())
    assert hist == sorted(collections.Counter(bins.tolist()).items())


def test_approx_distinct_recipients_within_bounds(spark, folder):
    from mailgraph.plans import network

    con = duckdb.connect()
    con.execute(f"CREATE VIEW mail_messages AS SELECT * FROM read_parquet('{folder}/mail_messages.parquet')")
    exact = dict(con.execute(GRAPH_SQL_PREFIX + "SELECT source, count(DISTINCT target) FROM dlv GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in network.approx_distinct_recipients(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 1000 else 2)

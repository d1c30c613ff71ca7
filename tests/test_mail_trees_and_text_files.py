"""Real mail trees with awkward names, and exchange through CSV and JSON lines."""

from __future__ import annotations

import datetime

from mailgraph.sources import exchange


def test_monthly_message_files(spark, tmp_path):
    header = "message_id,date,sender,recipients,cc,bcc,subject,body\n"
    # Made-up messages; the second row was appended twice.
    row = '<2>,2001-05-02T00:00:00Z,b@x.example,a@x.example,,,,"He said ""no"",\n\nthen left"\n'
    (tmp_path / "processed_2001_05.csv").write_text(header + "<1>,2001-05-01T00:00:00Z,a@x.example,b@x.example,,,Hi,short\n" + row + row)
    (tmp_path / "processed_unknown.csv").write_text(header + "<3>,,a@x.example,b@x.example,,,,undated\n")
    messages = exchange.read_message_csv(spark, str(tmp_path)).dropDuplicates(["path"])
    rows = {r.message_id: r for r in messages.collect()}
    assert messages.count() == 3
    assert rows["<2>"].body == 'He said "no",\n\nthen left' and rows["<2>"].month == "2001_05"
    assert rows["<3>"].month is None

    out = str(tmp_path / "out")
    exchange.write_monthly_csv(messages.where("month is not null").drop("path", "received_at"), out)
    again = exchange.read_message_csv(spark, out)
    assert {(r.message_id, r.month, r.body) for r in again.collect()} == {(i, r.month, r.body) for i, r in rows.items() if r.month}


def test_edge_files(spark, tmp_path):
    (tmp_path / "edges_1.csv").write_text("source,target,weight\na,b,2\na,c,oops\na,b,5\n")
    (tmp_path / "edges_2.csv").write_text("source,target,weight\na,b,3\n,b,9\n")
    edges = exchange.read_edge_csv(spark, str(tmp_path / "edges_*.csv"))
    assert {(r.source, r.target, r.weight, r.last_weight) for r in edges.collect()} == {("a", "b", 10, 3), ("a", "c", 1, 1)}

    (tmp_path / "plain.csv").write_text("source,target\na,b\na,b\n")
    plain = exchange.read_edge_csv(spark, str(tmp_path / "plain.csv")).first()
    assert (plain.weight, plain.last_weight, plain.first_seen) == (2, 1, None)

    seen = datetime.datetime(2001, 5, 1, 8)
    made = spark.createDataFrame([("a,1", "b", 4, seen, seen), ("é", "b", 1, None, None)], "source string, target string, weight long, first_seen timestamp_ntz, last_seen timestamp_ntz")
    out = str(tmp_path / "edges")
    exchange.write_edge_csv(made, out)
    assert {p.name for p in (tmp_path / "edges").glob("bucket=*")} == {"bucket=A", "bucket=misc"}
    assert {(r.source, r.weight, r.first_seen) for r in exchange.read_edge_csv(spark, out).collect()} == {("a,1", 4, seen), ("é", 1, None)}


def test_node_lines(spark, tmp_path):
    (tmp_path / "nodes.ndjson").write_text('{"node_id": "b", "name": "old"}\n{"id": "a", "dept": "ops"}\n{"node_id": "b", "name": "new"}\n{"name": "nobody"}\n')
    nodes = exchange.read_node_lines(spark, str(tmp_path / "nodes.ndjson"))
    wanted = {("a", None, "ops"), ("b", "new", None)}
    assert {(r.node_id, r.name, r.dept) for r in nodes.collect()} == wanted
    exchange.write_node_lines(nodes, str(tmp_path / "nodes"))
    assert {(r.node_id, r.name, r.dept) for r in exchange.read_node_lines(spark, str(tmp_path / "nodes")).collect()} == wanted

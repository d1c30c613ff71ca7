"""Shared first steps of every graph query: distinct messages → deliveries → edges and nodes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mailgraph.operators import network
from mailgraph.session import materialize, new_scratch
from mailgraph.sources.mail_store import read_messages


@dataclass
class MailGraph:
    messages: DataFrame
    deliveries: DataFrame
    edges: DataFrame
    nodes: DataFrame


def graph_from_messages(messages: DataFrame, score: str | None = None) -> MailGraph:
    """Build deliveries, weighted edges and the node list from distinct messages."""
    dels = network.deliveries(messages, score)
    edges = network.correspondence_edges(dels, score)
    nodes = network.correspondent_nodes(messages, dels)
    return MailGraph(messages, dels, edges, nodes)


def mail_graph(spark: SparkSession, folder: str) -> MailGraph:
    """The correspondence graph of the stored messages in ``folder``."""
    return graph_from_messages(read_messages(spark, folder, network.DELIVERY_INPUT))


def stored_graph(g: MailGraph) -> MailGraph:
    """The same graph with its edges and nodes written once, for jobs that read them again and again."""
    root = new_scratch(g.edges.sparkSession, "graph")
    edges = materialize(g.edges, f"{root}/edges")
    nodes = materialize(network.correspondent_nodes(g.messages, edges), f"{root}/nodes")
    return MailGraph(g.messages, g.deliveries, edges, nodes)


def stored_mail_graph(spark: SparkSession, folder: str) -> MailGraph:
    """The correspondence graph of ``folder``, written once."""
    return stored_graph(mail_graph(spark, folder))


# DuckDB text shared by the reference SQL of the graph queries: distinct rows,
# deliveries with the stored wall clock, directed edges and the node list.
GRAPH_SQL_PREFIX = r"""
WITH msg AS (SELECT DISTINCT * FROM mail_messages),
dlv AS (
  SELECT DISTINCT path, trim(sender) AS source, trim(a) AS target,
         CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
              THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM msg, unnest(string_split(coalesce(recipients, '') || ';' || coalesce(cc, '') || ';' || coalesce(bcc, ''), ';')) AS u(a)
  WHERE trim(coalesce(sender, '')) <> '' AND trim(a) <> ''),
edges AS (SELECT source, target, count(*) AS weight, min(t) AS first_seen, max(t) AS last_seen FROM dlv GROUP BY 1, 2),
nodes AS (SELECT trim(sender) AS node_id FROM msg WHERE trim(coalesce(sender, '')) <> '' UNION SELECT target FROM dlv)
"""

"""Correspondence-graph queries over a folder of tables (reads mail_messages.parquet).

Each function takes (spark, folder) and returns a DataFrame; the ``*_SQL``
constants state the same result in DuckDB SQL over the same tables and are
used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.operators import network
from mailgraph.plans.graph_build import GRAPH_SQL_PREFIX, mail_graph


def message_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct sender-recipient delivery of each stored message."""
    return mail_graph(spark, folder).deliveries.select("path", "source", "target", "t")


MESSAGE_DELIVERIES_SQL = GRAPH_SQL_PREFIX + "SELECT path, source, target, t FROM dlv"


def correspondent_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every address that sends or receives stored mail, sorted."""
    return mail_graph(spark, folder).nodes


CORRESPONDENT_NODES_SQL = GRAPH_SQL_PREFIX + "SELECT node_id, '' AS name FROM nodes ORDER BY node_id"


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in- and out-correspondents per address, isolates included."""
    g = mail_graph(spark, folder)
    return network.node_degrees(g.nodes, g.edges)


NODE_DEGREES_SQL = GRAPH_SQL_PREFIX + """
SELECT n.node_id,
       (SELECT count(*) FROM edges e WHERE e.target = n.node_id) AS indegree,
       (SELECT count(*) FROM edges e WHERE e.source = n.node_id) AS outdegree
FROM nodes n
"""


def graph_density(spark: SparkSession, folder: str) -> DataFrame:
    """Directed density m / (n(n-1)) of the whole graph."""
    g = mail_graph(spark, folder)
    return network.graph_density(g.nodes, g.edges)


GRAPH_DENSITY_SQL = GRAPH_SQL_PREFIX + """
SELECT CASE WHEN n <= 1 THEN 0.0 ELSE m::DOUBLE / (n::DOUBLE * (n - 1)) END AS density
FROM (SELECT count(*) AS n FROM nodes), (SELECT count(*) AS m FROM edges)
"""


def network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, distinct pairs, total deliveries and export buckets of the graph build."""
    g = mail_graph(spark, folder)
    return network.network_summary(g.nodes, g.edges)


NETWORK_SUMMARY_SQL = GRAPH_SQL_PREFIX + """
SELECT (SELECT count(*) FROM nodes) AS total_nodes,
       (SELECT count(*) FROM edges) AS total_edges_unique,
       (SELECT coalesce(sum(weight), 0) FROM edges) AS total_edges_weighted,
       (SELECT list_sort(list(DISTINCT CASE WHEN regexp_matches(upper(left(source, 1)), '^[A-Z0-9]$')
                                         THEN upper(left(source, 1)) ELSE 'misc' END)) FROM edges) AS partitions
"""


def undirected_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted row per unordered pair of correspondents."""
    return network.undirected_pairs(mail_graph(spark, folder).edges)


UNDIRECTED_PAIRS_SQL = GRAPH_SQL_PREFIX + """
SELECT least(source, target) AS node_a, greatest(source, target) AS node_b, sum(weight) AS weight
FROM edges GROUP BY 1, 2
"""


def reciprocal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs who write to each other, with the balance of the exchange."""
    return network.reciprocal_pairs(mail_graph(spark, folder).edges)


RECIPROCAL_PAIRS_SQL = GRAPH_SQL_PREFIX + """
SELECT x.source AS node_a, x.target AS node_b, x.weight AS a_to_b, y.weight AS b_to_a,
       least(x.weight, y.weight)::DOUBLE / greatest(x.weight, y.weight) AS balance
FROM edges x JOIN edges y ON x.source = y.target AND x.target = y.source
WHERE x.source < x.target
"""


def monthly_new_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: deliveries, directed pairs seen for the first time, active pairs."""
    return network.monthly_new_pairs(mail_graph(spark, folder).deliveries)


MONTHLY_NEW_PAIRS_SQL = GRAPH_SQL_PREFIX + """,
d AS (SELECT source, target, strftime(t, '%Y_%m') AS month FROM dlv WHERE t IS NOT NULL),
f AS (SELECT source, target, min(month) AS month FROM d GROUP BY 1, 2)
SELECT m.month, m.deliveries, coalesce(n.new_pairs, 0) AS new_pairs, m.active_pairs
FROM (SELECT month, count(*) AS deliveries, count(DISTINCT (source, target)) AS active_pairs FROM d GROUP BY 1) m
LEFT JOIN (SELECT month, count(*) AS new_pairs FROM f GROUP BY 1) n USING (month)
ORDER BY m.month
"""


def approx_distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender, a sketch estimate of the number of distinct recipients."""
    return network.approx_distinct_recipients(mail_graph(spark, folder).deliveries)


def edge_source_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct sources per export bucket of earlier edge files (reads edge_records)."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/edge_records.parquet").select("source")
    return network.edge_source_buckets(rows)


EDGE_SOURCE_BUCKETS_SQL = """
SELECT CASE WHEN regexp_matches(upper(left(coalesce(source, ''), 1)), '^[A-Z0-9]$')
            THEN upper(left(source, 1)) ELSE 'misc' END AS bucket,
       count(*) AS edges, count(DISTINCT source) AS sources
FROM edge_records GROUP BY 1
"""


def sender_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Broadcaster, receiver or balanced, from out-degree against in-degree."""
    g = mail_graph(spark, folder)
    deg = network.node_degrees(g.nodes, g.edges)
    return deg.withColumn(
        "role",
        F.when(F.col("outdegree") > F.col("indegree"), "broadcaster")
        .when(F.col("outdegree") < F.col("indegree"), "receiver")
        .otherwise("balanced"),
    )


SENDER_ROLES_SQL = """
SELECT node_id, indegree, outdegree,
       CASE WHEN outdegree > indegree THEN 'broadcaster' WHEN outdegree < indegree THEN 'receiver' ELSE 'balanced' END AS role
FROM (""" + NODE_DEGREES_SQL + ")"


STREAM_EDGES_SQL = GRAPH_SQL_PREFIX + "SELECT source, target, weight, first_seen, last_seen FROM edges"

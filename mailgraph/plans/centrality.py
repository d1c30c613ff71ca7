"""Centrality, sampling and map-selection queries over a folder of tables (reads mail_messages.parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.operators import centrality, sampling
from mailgraph.operators.network import node_degrees
from mailgraph.operators.quantiles import approx_quantile, exact_quantile
from mailgraph.plans.graph_build import GRAPH_SQL_PREFIX, MailGraph, mail_graph, stored_mail_graph
from mailgraph.session import materialize, new_scratch, run_concurrently

BETWEENNESS_PIVOTS = 1000
SEED = 42


def pagerank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of every correspondent."""
    g = stored_mail_graph(spark, folder)
    return centrality.pagerank(g.nodes, g.edges)


def exact_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact normalised betweenness on the undirected view."""
    g = stored_mail_graph(spark, folder)
    return centrality.betweenness(g.nodes, g.edges)


def pivots(g: MailGraph, k: int = BETWEENNESS_PIVOTS, seed: int = SEED) -> DataFrame:
    """min(k, n) seeded sources for sampled betweenness."""
    return sampling.sample_nodes(g.nodes, k, seed)


def sampled_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness estimated from up to 1,000 seeded sources, scaled by n/k."""
    g = stored_mail_graph(spark, folder)
    return centrality.betweenness(g.nodes, g.edges, sources=pivots(g))


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Local clustering coefficient of every correspondent."""
    g = stored_mail_graph(spark, folder)
    return centrality.clustering(g.nodes, g.edges)


CLUSTERING_COEFFICIENTS_SQL = GRAPH_SQL_PREFIX + """,
und AS (SELECT DISTINCT least(source, target) AS a, greatest(source, target) AS b FROM edges WHERE source <> target),
adj AS (SELECT a AS u, b AS v FROM und UNION ALL SELECT b, a FROM und),
deg AS (SELECT u, count(*) AS d FROM adj GROUP BY u),
tri AS (SELECT x.u, count(*) AS t FROM adj x JOIN adj y ON x.u = y.u AND x.v < y.v
        JOIN und z ON z.a = x.v AND z.b = y.v GROUP BY x.u)
SELECT n.node_id, CASE WHEN coalesce(d, 0) < 2 THEN 0.0 ELSE 2.0 * coalesce(t, 0) / (d * (d - 1)) END AS clustering_coeff
FROM nodes n LEFT JOIN deg ON deg.u = n.node_id LEFT JOIN tri ON tri.u = n.node_id
"""


def influencers(ranks: DataFrame, q: float = 0.9) -> DataFrame:
    """Nodes whose PageRank is strictly above the exact q-quantile of all nodes."""
    threshold = exact_quantile(ranks, "pagerank", q)
    return ranks.crossJoin(F.broadcast(threshold)).where(F.col("pagerank") > F.col("q_value")).select("node_id", "pagerank")


def pagerank_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Correspondents with PageRank strictly above the 0.9 quantile."""
    g = stored_mail_graph(spark, folder)
    return influencers(centrality.pagerank(g.nodes, g.edges))


def approx_pagerank_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """A sketch estimate of the 0.9 PageRank quantile and the exact node count."""
    g = stored_mail_graph(spark, folder)
    est = approx_quantile(centrality.pagerank(g.nodes, g.edges), "pagerank", 0.9)
    return est.select(F.col("q_value").alias("q90"), "n")


def top_pagerank_nodes(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    """The 50,000 correspondents with the highest PageRank, ranked."""
    g = stored_mail_graph(spark, folder)
    top = sampling.top_nodes(centrality.pagerank(g.nodes, g.edges), n)
    return top.select("rank", "node_id", "pagerank")


def pagerank_bins(ranks: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of PageRank: bin 1..bins, its lower edge and node count."""
    span = ranks.agg(F.min("pagerank").alias("lo"), F.max("pagerank").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("pagerank") - F.col("lo")) / width).cast("int") + 1)
    )
    return (
        ranks.crossJoin(F.broadcast(span))
        .select(b.cast("int").alias("bin"), "lo", "hi")
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("nodes"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
        .select("bin", (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"), "nodes")
        .orderBy("bin")
    )


def pagerank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of PageRank over 20 equal-width bins."""
    g = stored_mail_graph(spark, folder)
    return pagerank_bins(centrality.pagerank(g.nodes, g.edges))


def random_node_sample(spark: SparkSession, folder: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, count) correspondents."""
    return sampling.sample_nodes(mail_graph(spark, folder).nodes, n, seed)


RANDOM_NODE_SAMPLE_SQL = GRAPH_SQL_PREFIX + """
SELECT node_id FROM nodes ORDER BY md5('42' || node_id), node_id LIMIT 1000
"""


def top_degree_subgraph(spark: SparkSession, folder: str, n: int = 20000) -> DataFrame:
    """Edges among the 20,000 best-connected correspondents."""
    g = mail_graph(spark, folder)
    return sampling.top_degree_subgraph(g.nodes, g.edges, n)


TOP_DEGREE_SUBGRAPH_SQL = GRAPH_SQL_PREFIX + """,
und AS (SELECT DISTINCT least(source, target) AS a, greatest(source, target) AS b FROM edges WHERE source <> target),
deg AS (SELECT n.node_id, count(u.a) AS d FROM nodes n LEFT JOIN und u ON n.node_id = u.a OR n.node_id = u.b GROUP BY 1),
keep AS (SELECT node_id FROM deg ORDER BY d DESC, node_id LIMIT 20000)
SELECT source, target, weight FROM edges
WHERE source IN (SELECT node_id FROM keep) AND target IN (SELECT node_id FROM keep)
"""


def snowball_seeds(g: MailGraph, k: int = 5) -> DataFrame:
    """The k addresses with the most deliveries sent (ties by address)."""
    sent = g.edges.groupBy(F.col("source").alias("node_id")).agg(F.sum("weight").alias("sent"))
    return sent.orderBy(F.desc("sent"), F.asc("node_id")).limit(k).select("node_id")


def snowball_sample(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """Up to 2,000 correspondents reached outward from the five busiest senders."""
    g = mail_graph(spark, folder)
    return sampling.snowball_sample(g.edges, snowball_seeds(g), n)


def layout_meta_row(placed: DataFrame, nodes: DataFrame, algorithm: str = "spring_layout") -> DataFrame:
    """How many nodes a map placed, whether that is fewer than all, and the method name."""
    p = placed.agg(F.count(F.lit(1)).alias("node_count"))
    t = nodes.agg(F.count(F.lit(1)).alias("_total"))
    return p.crossJoin(t).select(
        "node_count", (F.col("node_count") < F.col("_total")).alias("subgraph_sampled"), F.lit(algorithm).alias("algorithm")
    )


def write_layout_meta(placed: DataFrame, nodes: DataFrame, path: str) -> None:
    """Write the map's meta row with the time of the run."""
    layout_meta_row(placed, nodes).withColumn("run_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(path)


def layout_meta(spark: SparkSession, folder: str, limit: int = 50000, out: str | None = None) -> DataFrame:
    """Write the meta row of a map of up to 50,000 nodes and return it: nodes placed, whether sampled, algorithm name."""
    g = mail_graph(spark, folder)
    out = out or new_scratch(spark, "layout-meta")
    write_layout_meta(g.nodes.select("node_id").orderBy("node_id").limit(limit), g.nodes, out)
    return spark.read.parquet(out).drop("run_at")


LAYOUT_META_SQL = GRAPH_SQL_PREFIX + """
SELECT least(50000, count(*)) AS node_count, least(50000, count(*)) < count(*) AS subgraph_sampled,
       'spring_layout' AS algorithm FROM nodes
"""


def node_metrics(g: MailGraph, exact: bool = False) -> DataFrame:
    """Degrees, betweenness, clustering and PageRank per node, highest PageRank first.

    Betweenness is estimated from ``BETWEENNESS_PIVOTS`` seeded sources, which
    is exact on graphs with no more nodes than that; ``exact`` asks for all
    sources, whose cost grows with the square of the nodes.
    """
    deg = node_degrees(g.nodes, g.edges)
    spark = g.nodes.sparkSession

    def stored(make, label):
        # Each metric is computed and written by its own thread.
        return lambda: materialize(make(), new_scratch(spark, label))

    bc, cc, pr = run_concurrently(
        stored(lambda: centrality.betweenness(g.nodes, g.edges, sources=None if exact else pivots(g)), "betweenness-out"),
        stored(lambda: centrality.clustering(g.nodes, g.edges), "clustering-out"),
        stored(lambda: centrality.pagerank(g.nodes, g.edges), "pagerank-out"),
    )
    return (
        deg.join(bc, "node_id", "left").join(cc, "node_id", "left").join(pr, "node_id", "left")
        .fillna(0, ["betweenness", "clustering_coeff", "pagerank"])
        .select("node_id", "indegree", "outdegree", "betweenness", "clustering_coeff", "pagerank")
        .orderBy(F.desc("pagerank"), F.asc("node_id"))
    )

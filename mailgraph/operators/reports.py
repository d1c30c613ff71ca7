"""Dashboard and report tables built from insights, layouts and graph metrics.

Insights have one row per (month, node_id) with anomaly_score,
dbscan_label, community_id, influence_flag, burnout_prob and burnout_label.
A layout has node_id, x, y (and a layout_key when several maps exist).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def burnout_ensemble(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """burnout_prob = mean of prob_lr and prob_xgb; label 1 only strictly above ``threshold``."""
    prob = (F.col("prob_lr") + F.col("prob_xgb")) / 2.0
    return df.withColumn("burnout_prob", prob).withColumn(
        "burnout_label", (F.col("burnout_prob") > threshold).cast("int")
    )


def insight_summary(insights: DataFrame) -> DataFrame:
    """One row: anomalous and high-risk sender-months, communities and the sorted influencer list.

    Counts are of sender-months. The influencer list is the output itself,
    so it is assembled as one sorted array of distinct addresses.
    """
    return insights.agg(
        F.count_if(F.col("anomaly_score") < 0).alias("total_anomalies"),
        F.count_if(F.col("burnout_label") == 1).alias("high_burnout"),
        F.count_distinct("community_id").alias("communities"),
        F.array_sort(F.collect_set(F.when(F.col("influence_flag"), F.col("node_id")))).alias("top_influencers"),
    )


def organisation_summary(insights: DataFrame, communities: DataFrame, influencers: DataFrame) -> DataFrame:
    """One row of counts; communities and influencers are those of the whole graph, whether or not they send mail."""
    months = insights.agg(
        F.count_if(F.col("anomaly_score") < 0).alias("total_anomalies"),
        F.count_if(F.col("burnout_label") == 1).alias("high_burnout"),
    )
    groups = communities.agg(F.count_distinct("community_id").alias("communities"))
    leaders = influencers.agg(F.count(F.lit(1)).alias("influencers"))
    return months.crossJoin(groups).crossJoin(leaders).select(
        "total_anomalies", "communities", "high_burnout", "influencers"
    )


def burnout_bars(insights: DataFrame) -> DataFrame:
    """Per month and sender: burnout_prob and burnout_label, no filter."""
    return insights.select("month", "node_id", "burnout_prob", "burnout_label")


def risk_snapshot(insights: DataFrame, layout: DataFrame) -> DataFrame:
    """Insight rows with map coordinates; senders the map lacks keep null x and y."""
    pos = layout.select("node_id", "x", "y")
    return insights.join(pos, "node_id", "left").select(
        "month", "node_id", "x", "y", "anomaly_score", "burnout_prob"
    )


def layout_risk_snapshot(layout: DataFrame, insights: DataFrame, month: str | None = None) -> DataFrame:
    """Every mapped node with its risk in ``month`` (default: the latest month), null when silent.

    Driven from the map side, so silent nodes stay. The latest month is a
    one-row aggregate joined to the insight rows.
    """
    if month is None:
        latest = insights.agg(F.max("month").alias("_m"))
        chosen = insights.join(F.broadcast(latest), F.col("month") == F.col("_m")).drop("_m")
    else:
        chosen = insights.where(F.col("month") == month)
    risk = chosen.select("node_id", "anomaly_score", "burnout_prob")
    return layout.select("node_id", "x", "y").join(risk, "node_id", "left")


def resolve_layout(months: DataFrame, layout_keys: DataFrame, fallback: str = "all") -> DataFrame:
    """For each month, its own layout key if one exists, else ``fallback``; per month, not per node.

    Raises ``ValueError`` when no layout exists at all.
    """
    keys = layout_keys.select(F.col("layout_key")).distinct()
    if not keys.take(1):
        raise ValueError("no layout is available for any month")
    own = keys.select(F.col("layout_key").alias("month"), F.lit(True).alias("_own"))
    return months.select("month").distinct().join(own, "month", "left").select(
        "month", F.when(F.col("_own"), F.col("month")).otherwise(F.lit(fallback)).alias("layout_key")
    )


def overview_kpis(nodes: DataFrame, edges: DataFrame, communities: DataFrame) -> DataFrame:
    """One row: nodes, distinct and weighted edges, density and community count."""
    n = nodes.agg(F.count(F.lit(1)).alias("nodes"))
    e = edges.agg(
        F.count(F.lit(1)).alias("unique_edges"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weighted_edges"),
    )
    c = communities.agg(F.count_distinct("community_id").alias("communities"))
    return n.crossJoin(e).crossJoin(c).select(
        "nodes", "unique_edges", "weighted_edges",
        F.when(F.col("nodes") <= 1, F.lit(0.0))
        .otherwise(F.col("unique_edges") / (F.col("nodes").cast("double") * (F.col("nodes") - 1)))
        .alias("density"),
        "communities",
    )


def community_burnout(insights: DataFrame) -> DataFrame:
    """Per community: sender-months and mean burnout probability."""
    return insights.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("sender_months"), F.avg("burnout_prob").alias("avg_burnout")
    )


def slice_insights(
    insights: DataFrame, month: str | None = None, community: int | None = None, influencer: bool | None = None
) -> DataFrame:
    """The dashboard's filters (each optional) and its detail columns."""
    out = insights
    if month is not None:
        out = out.where(F.col("month") == month)
    if community is not None:
        out = out.where(F.col("community_id") == community)
    if influencer is not None:
        out = out.where(F.col("influence_flag") == F.lit(influencer))
    return out.select("node_id", "anomaly_score", "burnout_prob", "community_id", "influence_flag")


def attach_community(insights: DataFrame, communities: DataFrame) -> DataFrame:
    """community_id from the community table by exact address, −1 when unknown."""
    table = communities.select("node_id", F.col("community_id").alias("_c"))
    return (
        insights.drop("community_id")
        .join(table, "node_id", "left")
        .withColumn("community_id", F.coalesce(F.col("_c"), F.lit(-1)).cast("bigint"))
        .drop("_c")
    )


def flag_influencers(insights: DataFrame, influencer_set: DataFrame) -> DataFrame:
    """influence_flag = membership in ``influencer_set`` (a node_id column)."""
    marks = influencer_set.select("node_id").distinct().withColumn("_in", F.lit(True))
    return (
        insights.drop("influence_flag")
        .join(marks, "node_id", "left")
        .withColumn("influence_flag", F.coalesce(F.col("_in"), F.lit(False)))
        .drop("_in")
    )


def layout_snapshot(layout: DataFrame, metrics: DataFrame) -> DataFrame:
    """Map coordinates with degree (in + out) and, when present, other metrics; zeros where missing."""
    m = metrics.withColumn("degree", (F.col("indegree") + F.col("outdegree")).cast("bigint"))
    extra = [c for c in ("pagerank", "betweenness", "clustering_coeff") if c in metrics.columns]
    joined = layout.select("node_id", "x", "y").join(m.select("node_id", "degree", *extra), "node_id", "left")
    return joined.select(
        "node_id", "x", "y",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in extra],
    )

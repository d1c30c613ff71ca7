"""Monthly insights: features, anomaly scores, clusters, communities, influence and risk.

``monthly_insights`` combines the operators into the insights table (one row
per month and sender); the queries below run it and its parts over a folder
of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.functions.text import strip_ws
from mailgraph.operators import community, features as feat_ops, reports, risk
from mailgraph.operators.anomaly import dbscan_volume_sentiment
from mailgraph.operators.growing_model import accuracy_by_month, predict_from_earlier_months
from mailgraph.operators.isolation import isolation_scores
from mailgraph.plans.centrality import influencers, node_metrics
from mailgraph.plans.graph_build import MailGraph, graph_from_messages, stored_graph, stored_mail_graph
from mailgraph.plans.sentiment import scored_message_table
from mailgraph.session import materialize, new_scratch, run_concurrently
from mailgraph.sources.mail_store import read_messages, read_table

ANOMALY_FEATURES = ["volume", "avg_sentiment", "indegree", "outdegree", "betweenness", "clustering_coeff", "pagerank"]
RISK_FEATURES = [*ANOMALY_FEATURES, "anomaly_score"]
INSIGHT_COLUMNS = [
    "month", "node_id", "anomaly_score", "dbscan_label", "community_id", "influence_flag", "burnout_prob", "burnout_label",
]
METRIC_COLUMNS = ("indegree", "outdegree", "betweenness", "clustering_coeff", "pagerank")


def monthly_features(scored: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per month and sender: volume and mean tone with all-time metrics (0 when missing)."""
    base = feat_ops.sender_month_features(scored, "compound")
    return feat_ops.attach_metrics(base, metrics, METRIC_COLUMNS)


def monthly_insights(scored: DataFrame, g: MailGraph, metrics: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insights, the community of every node and all influencers, from scored messages, the graph and its metrics.

    Columns of the insights: month, node_id, anomaly_score, dbscan_label, community_id,
    influence_flag, burnout_prob, burnout_label. All-time graph metrics feed
    every month, so early months see later mail; that is the design of the
    table, not a leak to fix here.
    """
    spark = scored.sparkSession
    feats = materialize(monthly_features(scored, metrics), new_scratch(spark, "features"))
    windows = feat_ops.training_windows(scored)

    def scored_base() -> DataFrame:
        anomaly = isolation_scores(feats, windows, ANOMALY_FEATURES, seed=seed)
        labels = dbscan_volume_sentiment(feats)
        return materialize(
            feats.join(anomaly, ["month", "node_id"]).join(labels, ["month", "node_id"])
            .withColumn("label", (F.col("anomaly_score") < 0).cast("int")),
            new_scratch(spark, "insight-base"),
        )

    def risks(base: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        # The carried-forward logistic model and the per-month trees are independent.
        lr, gb = run_concurrently(
            lambda: materialize(risk.logistic_risk(base, RISK_FEATURES), new_scratch(spark, "logistic-out")),
            lambda: risk.boosted_risk(base, RISK_FEATURES),
        )
        return base, lr, gb

    # Communities do not depend on the monthly rows, so they are found while
    # the anomaly and risk models run.
    comms, (base, lr, gb) = run_concurrently(
        lambda: community.communities(g.nodes, g.edges, seed=seed),
        lambda: risks(scored_base()),
    )
    infl = influencers(metrics.select("node_id", "pagerank"))
    joined = base.join(lr, ["month", "node_id"]).join(gb, ["month", "node_id"])
    joined = reports.attach_community(joined, comms)
    joined = reports.flag_influencers(joined, infl)
    return reports.burnout_ensemble(joined).select(*INSIGHT_COLUMNS), comms, infl


def scored_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, MailGraph]:
    """Distinct messages scored with the folder's lexicon, and their graph with mean tone per edge."""
    msgs = read_messages(spark, folder)
    scored = materialize(scored_message_table(msgs, read_table(spark, folder, "lexicon")), new_scratch(spark, "scored"))
    return scored, stored_graph(graph_from_messages(scored, score="compound"))


def write_insights(scored: DataFrame, g: MailGraph, metrics: DataFrame, out: str) -> None:
    """Write the insights by month, every node's community, all influencers and a summary row under ``out``."""
    spark = scored.sparkSession
    insights, comms, infl = monthly_insights(scored, g, metrics)
    insights.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{out}/insights")
    comms = materialize(comms, f"{out}/communities")
    infl = materialize(infl, f"{out}/influencers")
    reports.organisation_summary(spark.read.parquet(f"{out}/insights"), comms, infl).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out}/summary")


def _folder_insights(spark: SparkSession, folder: str, out: str | None) -> str:
    out = (out or new_scratch(spark, "insights")).rstrip("/")
    scored, g = scored_graph(spark, folder)
    write_insights(scored, g, materialize(node_metrics(g), new_scratch(spark, "metrics")), out)
    return out


def monthly_insights_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score messages, measure the graph and write the insights table partitioned by month."""
    return spark.read.parquet(f"{_folder_insights(spark, folder, out)}/insights").select(*INSIGHT_COLUMNS)


def organisation_insight_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole run in one row: unusual and high-risk sender-months, communities and influencers of the entire graph."""
    return spark.read.parquet(f"{_folder_insights(spark, folder, out)}/summary")


def latest_labels(labels: DataFrame) -> DataFrame:
    """One strain label per (month, person): the latest report wins; addresses trimmed and lower-cased."""
    norm = labels.select(
        "month", F.lower(strip_ws(F.col("node_id"))).alias("node_id"), "strained", "reported_at", "label_id"
    )
    return norm.groupBy("month", "node_id").agg(
        F.max_by("strained", F.struct("reported_at", "label_id")).alias("strained")
    )


def strain_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn reported strain from sender-month features and score every sender-month.

    Features: volume and mean lexicon tone of the month, with all-time degree
    and clustering. Labels: the latest report per person-month.
    """
    from mailgraph.operators.centrality import clustering
    from mailgraph.operators.network import node_degrees

    scored, g = scored_graph(spark, folder)
    metrics = node_degrees(g.nodes, g.edges).join(clustering(g.nodes, g.edges), "node_id")
    base = feat_ops.sender_month_features(scored, "compound")
    feats = feat_ops.attach_metrics(base, metrics, ("indegree", "outdegree", "clustering_coeff"))
    feats = feats.withColumn("node_key", F.lower("node_id"))
    labels = latest_labels(read_table(spark, folder, "risk_labels"))
    cols = ["volume", "avg_sentiment", "indegree", "outdegree", "clustering_coeff"]
    model_in = feats.select("month", F.col("node_key").alias("node_id"), F.col("node_id").alias("sender"), *cols)
    out = risk.strain_model(model_in, labels, cols, keep=("sender",))
    return out.select("month", F.col("sender").alias("node_id"), "strain_prob", "strain_label", "strained")


def strain_examples(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled sender-months that sent mail, with features from that month's messages alone.

    Columns: month, node_id (trimmed, lower case), label and the features:
    ``busy`` (logarithm of the message count), ``tone`` (mean score), ``low`` (share
    of messages with a negative tone) and ``spread`` (of the scores).
    """
    tone = F.coalesce(F.col("compound"), F.lit(0.0))
    sent = feat_ops.dated_senders(scored, ("compound",)).groupBy("month", F.lower("node_id").alias("node_id")).agg(
        F.log1p(F.count("*")).alias("busy"), F.avg(tone).alias("tone"),
        F.avg((tone <= -0.05).cast("double")).alias("low"), F.stddev_pop(tone).alias("spread"),
    )
    return sent.join(latest_labels(labels).withColumnRenamed("strained", "label"), ["month", "node_id"])


def sender_month_strain_eval(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How well strain is predicted in each month after learning from earlier months only; the predictions are written."""
    messages = read_messages(spark, folder, ["date", "sender", "subject", "body"])
    scored = scored_message_table(messages, read_table(spark, folder, "lexicon"))
    examples = materialize(strain_examples(scored, read_table(spark, folder, "risk_labels")), new_scratch(spark, "strain-examples"))
    predictions = predict_from_earlier_months(examples, ["busy", "tone", "low", "spread"])
    return accuracy_by_month(materialize(predictions, out or new_scratch(spark, "strain-predictions")))


def community_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of correspondents by weighted modularity, numbered by smallest member."""
    g = stored_mail_graph(spark, folder)
    return community.communities(g.nodes, g.edges)


def community_quality(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The modularity of the communities that are found and their number; the grouping is written, one row per node."""
    g = stored_mail_graph(spark, folder)
    grouping = materialize(community.communities(g.nodes, g.edges), out or new_scratch(spark, "communities"))
    found = grouping.select("community_id").distinct().count()
    return spark.createDataFrame([(community.modularity(g.edges, grouping), found)], "modularity double, communities long")

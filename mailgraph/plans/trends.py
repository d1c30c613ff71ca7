"""Questions about how correspondence changes: answers, influence by month, departments, earlier exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgraph.functions.dates import month_key
from mailgraph.functions.text import strip_ws
from mailgraph.operators import network
from mailgraph.operators.centrality import pagerank
from mailgraph.plans.graph_build import GRAPH_SQL_PREFIX, mail_graph
from mailgraph.session import materialize, new_scratch
from mailgraph.sources.mail_store import read_messages, read_table
from mailgraph.sources.records import latest_node_records, merged_edge_records


def differing_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs whose weight differs between two edge tables, or that only one of them has."""
    both = old.select("source", "target", F.col("weight").alias("old_weight")).join(
        new.select("source", "target", F.col("weight").alias("new_weight")), ["source", "target"], "full"
    )
    status = (
        F.when(F.col("new_weight").isNull(), "only_old").when(F.col("old_weight").isNull(), "only_new").otherwise("changed")
    )
    return both.where(~F.col("old_weight").eqNullSafe(F.col("new_weight"))).withColumn("status", status)


def reconcile_edge_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair on which an earlier edge export and the graph of the stored messages disagree."""
    old = merged_edge_records(read_table(spark, folder, "edge_records"))
    return differing_edges(old, mail_graph(spark, folder).edges)


RECONCILE_EDGE_EXPORT_SQL = GRAPH_SQL_PREFIX + """,
old AS (SELECT source, target, sum(CASE WHEN isfinite(try_cast(weight AS DOUBLE))
                                        THEN trunc(try_cast(weight AS DOUBLE))::BIGINT ELSE 1 END)::BIGINT AS old_weight
        FROM edge_records WHERE trim(source) <> '' AND trim(target) <> '' GROUP BY 1, 2),
new AS (SELECT source, target, weight AS new_weight FROM edges)
SELECT source, target, old_weight, new_weight,
       CASE WHEN new_weight IS NULL THEN 'only_old' WHEN old_weight IS NULL THEN 'only_new' ELSE 'changed' END AS status
FROM old FULL JOIN new USING (source, target) WHERE old_weight IS DISTINCT FROM new_weight
"""


def reply_latency(deliveries: DataFrame) -> DataFrame:
    """Per month: deliveries, those answered at any later time, and the median seconds to the first answer.

    An answer is the earliest delivery in the opposite direction strictly
    later. Deliveries of one pair at the same second are counted together
    first. Read from the latest backwards, the first answer is a running
    minimum per pair, so a busy pair costs one pass over its own rows.
    """
    forward = F.col("source") < F.col("target")
    events = (
        deliveries.where(F.col("t").isNotNull() & (F.col("source") != F.col("target")))
        .groupBy("source", "target", "t").agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"), forward.alias("forward"),
            month_key(F.col("t")).alias("month"), "n",
            F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("t")).alias("at"),
        )
    )
    later = Window.partitionBy("a", "b").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(
        F.col("forward"), F.min(F.when(~F.col("forward"), F.col("at"))).over(later)
    ).otherwise(F.min(F.when(F.col("forward"), F.col("at"))).over(later))
    delays = events.select("month", "n", (answer - F.col("at")).alias("delay"))
    answered = F.when(F.col("delay").isNotNull(), F.col("n"))
    return delays.groupBy("month").agg(
        F.sum("n").alias("deliveries"),
        F.coalesce(F.sum(answered), F.lit(0)).alias("answered"),
        F.percentile("delay", 0.5, F.col("n")).alias("median_delay_s"),
    )


def monthly_reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How fast people answer each other, month by month."""
    return reply_latency(mail_graph(spark, folder).deliveries)


MONTHLY_REPLY_LATENCY_SQL = GRAPH_SQL_PREFIX + """,
d AS (SELECT source, target, t FROM dlv WHERE t IS NOT NULL AND source <> target),
r AS (SELECT d.t, e.t AS answer FROM d ASOF LEFT JOIN d e ON d.source = e.target AND d.target = e.source AND d.t < e.t)
SELECT strftime(t, '%Y_%m') AS month, count(*) AS deliveries, count(answer) AS answered,
       median(epoch(answer) - epoch(t)) AS median_delay_s
FROM r GROUP BY 1
"""


def department_gaps(edges: DataFrame, departments: DataFrame) -> DataFrame:
    """Deliveries between departments against what their totals alone would suggest.

    ``departments`` has node_id and dept. Only mail with a department at both
    ends counts. Pairs of departments without mail are listed too, so the
    result has one row per sending and receiving department.
    """
    of = departments.select("node_id", "dept")
    flows = (
        edges.join(of.select(F.col("node_id").alias("source"), F.col("dept").alias("from_dept")), "source")
        .join(of.select(F.col("node_id").alias("target"), F.col("dept").alias("to_dept")), "target")
        .groupBy("from_dept", "to_dept").agg(F.sum("weight").alias("deliveries"))
    )
    flows = materialize(flows, new_scratch(edges.sparkSession, "department-mail"))
    sent = flows.groupBy("from_dept").agg(F.sum("deliveries").alias("sent"))
    received = flows.groupBy("to_dept").agg(F.sum("deliveries").alias("received"))
    total = flows.agg(F.sum("deliveries").alias("total"))
    return (
        sent.crossJoin(received).crossJoin(total)
        .join(flows, ["from_dept", "to_dept"], "left")
        .select(
            "from_dept", "to_dept", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
            (F.col("sent").cast("double") * F.col("received") / F.col("total")).alias("expected"),
        )
        .withColumn("ratio", F.col("deliveries") / F.col("expected"))
    )


def department_collaboration_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Departments that write to each other less, or more, than their mail volumes suggest."""
    def lower(df: DataFrame, *names: str) -> DataFrame:
        return df.withColumns({name: F.lower(name) for name in names})

    messages = lower(read_messages(spark, folder, network.DELIVERY_INPUT), "sender", "recipients", "cc", "bcc")
    records = latest_node_records(lower(read_table(spark, folder, "node_records"), "node_id", "id"))
    departments = records.select("node_id", strip_ws(F.col("dept")).alias("dept")).where(F.col("dept") != "")
    return department_gaps(network.correspondence_edges(network.deliveries(messages)), departments)


DEPARTMENT_COLLABORATION_GAPS_SQL = """
WITH msg AS (SELECT DISTINCT path, sender, recipients, cc, bcc FROM mail_messages),
dlv AS (
  SELECT DISTINCT path, lower(trim(sender)) AS source, lower(trim(a)) AS target
  FROM msg, unnest(string_split(coalesce(recipients, '') || ';' || coalesce(cc, '') || ';' || coalesce(bcc, ''), ';')) AS u(a)
  WHERE trim(coalesce(sender, '')) <> '' AND trim(a) <> ''),
rec AS (SELECT lower(trim(CASE WHEN trim(coalesce(node_id, '')) <> '' THEN node_id ELSE id END)) AS node_id, rec_no, dept
        FROM node_records),
dep AS (SELECT node_id, trim(last.dept) AS dept
        FROM (SELECT node_id, arg_max({'dept': dept}, rec_no) AS last FROM rec WHERE node_id <> '' GROUP BY 1)
        WHERE trim(last.dept) <> ''),
flow AS (SELECT s.dept AS from_dept, r.dept AS to_dept, count(*) AS deliveries
         FROM dlv JOIN dep s ON s.node_id = source JOIN dep r ON r.node_id = target GROUP BY 1, 2),
sent AS (SELECT from_dept, sum(deliveries) AS s FROM flow GROUP BY 1),
got AS (SELECT to_dept, sum(deliveries) AS r FROM flow GROUP BY 1)
SELECT from_dept, to_dept, coalesce(deliveries, 0) AS deliveries,
       s::DOUBLE * r / (SELECT sum(deliveries) FROM flow) AS expected,
       coalesce(deliveries, 0) / (s::DOUBLE * r / (SELECT sum(deliveries) FROM flow)) AS ratio
FROM sent CROSS JOIN got LEFT JOIN flow USING (from_dept, to_dept)
"""


def influence_by_month(messages: DataFrame) -> DataFrame:
    """PageRank of each correspondent within each month's own graph, beside the month before.

    The months' graphs share no node, so they are ranked in one run as parts
    of a single graph; scaled to sum to 1 per month, each part holds exactly
    the ranks of its own graph. The month before is the latest earlier one
    with any correspondent.
    """
    spark = messages.sparkSession
    dels = network.deliveries(messages).where(F.col("t").isNotNull())
    month = month_key(F.col("t"))
    edges = dels.groupBy(
        F.concat(month, "source").alias("source"), F.concat(month, "target").alias("target")
    ).agg(F.count(F.lit(1)).alias("weight"))
    root = new_scratch(spark, "monthly-influence")
    edges = materialize(edges, f"{root}/edges")
    sent = messages.select(
        network.sender_address().alias("sender"), month_key(network.iso_wall_clock(F.col("date"))).alias("month")
    ).where(F.col("month").isNotNull() & (F.col("sender") != ""))
    nodes = materialize(
        sent.select(F.concat("month", "sender").alias("node_id"))
        .unionByName(edges.select(F.col("target").alias("node_id"))).distinct(),
        f"{root}/nodes",
    )
    # The key starts with the month's seven characters, as in 2001_05.
    ranks = materialize(
        pagerank(nodes, edges, tol=1e-10).select(
            F.substring("node_id", 1, 7).alias("month"), F.expr("substring(node_id, 8)").alias("node_id"), "pagerank"
        ),
        f"{root}/ranks",
    )
    months = ranks.groupBy("month").agg(F.sum("pagerank").alias("total"))
    months = months.withColumn("previous", F.lag("month").over(Window.orderBy("month")))
    scaled = ranks.join(F.broadcast(months), "month").select(
        "month", "previous", "node_id", (F.col("pagerank") / F.col("total")).alias("pagerank")
    )
    before = scaled.select(F.col("month").alias("previous"), "node_id", F.col("pagerank").alias("previous_pagerank"))
    return scaled.join(before, ["previous", "node_id"], "left").select(
        "month", "node_id", "pagerank", "previous_pagerank"
    )


def monthly_influence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Who gains or loses influence from one month to the next."""
    return influence_by_month(read_messages(spark, folder, network.DELIVERY_INPUT))

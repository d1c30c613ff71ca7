"""The who-writes-to-whom graph, built from distinct stored messages.

A delivery is one (message, recipient) pair: the trimmed sender writes to each
distinct trimmed address of To, Cc and Bcc. Addresses compare exactly (case
and Unicode kept); a multi-address From such as ``a;b`` is one node; self-mail
is a loop. Empty cells never become a phantom address.

Every aggregate here is a hash aggregate keyed on addresses, so Spark combines
partial counts map-side before the shuffle; a mass sender writing to every
hub therefore costs one partial row per task, not one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.functions.addresses import address_items
from mailgraph.functions.dates import iso_wall_clock, month_key
from mailgraph.functions.text import source_bucket, strip_ws

DELIVERY_INPUT = ["path", "sender", "recipients", "cc", "bcc", "date"]


def sender_address(col: Column | None = None) -> Column:
    """The trimmed From cell; empty means no sender."""
    return strip_ws(col if col is not None else F.col("sender"))


def deliveries(messages: DataFrame, score: str | None = None) -> DataFrame:
    """One row per distinct (message, recipient): path, source, target, t[, score].

    ``messages`` must already hold distinct rows. ``t`` is the stored wall
    clock as ``timestamp_ntz`` (null when it does not parse). With ``score``,
    that column is carried along for tone aggregates.
    """
    src = sender_address()
    targets = F.array_distinct(
        F.concat(address_items(F.col("recipients")), address_items(F.col("cc")), address_items(F.col("bcc")))
    )
    extra = [F.col(score)] if score else []
    return (
        messages.where(src != "")
        .select(
            "path",
            src.alias("source"),
            F.explode(targets).alias("target"),
            iso_wall_clock(F.col("date")).alias("t"),
            *extra,
        )
    )


def correspondence_edges(dels: DataFrame, score: str | None = None) -> DataFrame:
    """Directed edges: weight = deliveries, mean tone, first and last contact.

    A null score counts as 0.0 in the mean; ``first_seen``/``last_seen``
    ignore unparseable dates.
    """
    mean = F.avg(F.coalesce(F.col(score), F.lit(0.0))) if score else F.lit(None).cast("double")
    return dels.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("weight"),
        mean.alias("mean_compound"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
    )


def correspondent_nodes(messages: DataFrame, dels: DataFrame) -> DataFrame:
    """Every non-empty sender (even without recipients) and every target, sorted."""
    senders = messages.select(sender_address().alias("node_id")).where(F.col("node_id") != "")
    targets = dels.select(F.col("target").alias("node_id"))
    return (
        senders.unionByName(targets)
        .distinct()
        .select("node_id", F.lit("").alias("name"))
        .orderBy("node_id")
    )


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct in- and out-neighbours per node; isolates get zeros; a loop adds one to each.

    Both endpoints are exploded into one stream and summed in a single
    aggregate, so the degree table costs one shuffle.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("target").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    deg = ends.groupBy("node_id").agg(F.sum("i").cast("bigint").alias("indegree"), F.sum("o").cast("bigint").alias("outdegree"))
    return (
        nodes.select("node_id")
        .join(deg, "node_id", "left")
        .select(
            "node_id",
            F.coalesce("indegree", F.lit(0)).cast("bigint").alias("indegree"),
            F.coalesce("outdegree", F.lit(0)).cast("bigint").alias("outdegree"),
        )
    )


def graph_density(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: m / (n(n-1)) over directed pairs, loops included; 0 when n <= 1."""
    n = nodes.agg(F.count(F.lit(1)).alias("n"))
    m = edges.agg(F.count(F.lit(1)).alias("m"))
    return n.crossJoin(m).select(
        F.when(F.col("n") <= 1, F.lit(0.0))
        .otherwise(F.col("m").cast("double") / (F.col("n").cast("double") * (F.col("n") - 1)))
        .alias("density")
    )


def network_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: nodes, distinct pairs, total deliveries and the export buckets used."""
    n = nodes.agg(F.count(F.lit(1)).alias("total_nodes"))
    e = edges.agg(
        F.count(F.lit(1)).alias("total_edges_unique"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_edges_weighted"),
        # at most 37 distinct buckets, so the set is bounded
        F.array_sort(F.collect_set(source_bucket(F.col("source")))).alias("partitions"),
    )
    return n.crossJoin(e).select("total_nodes", "total_edges_unique", "total_edges_weighted", "partitions")


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """One row per unordered pair {a, b}, a <= b, weight summed over both directions."""
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    return edges.groupBy(a.alias("node_a"), b.alias("node_b")).agg(F.sum("weight").cast("bigint").alias("weight"))


def undirected_adjacency(edges: DataFrame) -> DataFrame:
    """Loop-free undirected neighbour lists as (u, v) rows in both directions."""
    pairs = (
        edges.where(F.col("source") != F.col("target"))
        .select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"))
        .distinct()
    )
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b with deliveries both ways and the balance min/max of the two."""
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    sums = (
        edges.where(F.col("source") != F.col("target"))
        .groupBy(a.alias("node_a"), b.alias("node_b"))
        .agg(
            F.sum(F.when(F.col("source") == a, F.col("weight")).otherwise(0)).cast("bigint").alias("a_to_b"),
            F.sum(F.when(F.col("source") == b, F.col("weight")).otherwise(0)).cast("bigint").alias("b_to_a"),
        )
    )
    return sums.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)).select(
        "node_a", "node_b", "a_to_b", "b_to_a",
        (F.least("a_to_b", "b_to_a").cast("double") / F.greatest("a_to_b", "b_to_a")).alias("balance"),
    )


def monthly_new_pairs(dels: DataFrame) -> DataFrame:
    """Per month: deliveries, pairs seen for the first time, and active pairs.

    Deliveries are first reduced to (pair, month) counts; the first month of a
    pair is its smallest month key. Both month-level results are keyed by a
    calendar month, so their join is tiny.
    """
    dated = dels.where(F.col("t").isNotNull()).withColumn("month", month_key(F.col("t")))
    pair_month = dated.groupBy("source", "target", "month").agg(F.count(F.lit(1)).alias("n"))
    per_month = pair_month.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("active_pairs"),
    )
    first = (
        pair_month.groupBy("source", "target").agg(F.min("month").alias("month"))
        .groupBy("month").agg(F.count(F.lit(1)).alias("new_pairs"))
    )
    return (
        per_month.join(first, "month", "left")
        .select("month", "deliveries", F.coalesce("new_pairs", F.lit(0)).cast("bigint").alias("new_pairs"), "active_pairs")
        .orderBy("month")
    )


def approx_distinct_recipients(dels: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per sender, an HLL estimate of distinct targets.

    Sketches merge map-side, so no (sender, target) shuffle is needed. Small
    sets stay in the sketch's exact list mode; large ones have a relative
    standard error near 1.04/sqrt(2^lg_k) (0.8% at the default).
    """
    return dels.groupBy(F.col("source").alias("sender")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("target", lg_k)).cast("bigint").alias("recipients_est")
    )


def edge_source_buckets(edge_rows: DataFrame) -> DataFrame:
    """Rows and distinct sources per export bucket of the source's first character."""
    return edge_rows.groupBy(source_bucket(F.col("source")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_distinct("source").alias("sources"),
    )


def weighted_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node_id, name, indegree, outdegree, in_weight, out_weight of every address in ``nodes`` or ``edges``.

    ``edges`` has each directed pair once. Both ends of an edge and the node rows
    meet in one aggregate, so people without edges stay, with zeros, and addresses
    known from edges alone have no name. A loop counts on both sides.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    no_name = F.lit(None).cast("string").alias("name")
    sides = [
        nodes.select("node_id", "name", *(zero.alias(f"c{i}") for i in range(4))),
        edges.select(F.col("source"), no_name, zero, one, zero, F.col("weight")),
        edges.select(F.col("target"), no_name, one, zero, F.col("weight"), zero),
    ]
    names = ["indegree", "outdegree", "in_weight", "out_weight"]
    rows = sides[0].unionAll(sides[1]).unionAll(sides[2])
    return rows.groupBy("node_id").agg(F.max("name").alias("name"), *(F.sum(f"c{i}").alias(n) for i, n in enumerate(names)))

"""Communities by weighted modularity (Louvain-style local moves and contraction) as DataFrame rounds.

Modularity Q = sum_c [in(c)/m - (tot(c)/2m)^2] on the undirected weighted
graph (weights of both directions summed; a loop counts twice in a node's
strength). Each round, a hash-chosen half of the nodes (the half changes
every round, so neighbours rarely swap into each other's communities) moves
to the neighbouring community with the best modularity gain. The round is
kept only if Q rises. When it doesn't pay, a careful round follows: of all
nodes only those move whose gain is the highest at both the community they
leave and the one they join. Such moves don't disturb each other, so Q rises by
the sum of their gains. When that doesn't pay either, communities are contracted
into single nodes, which move the same way, and then the original nodes are
looked at again, as some now sit better elsewhere. Isolated nodes stay alone.
Communities are numbered 0, 1, … by their smallest member.

All state lives in DataFrames written to the work folder each round; the
driver reads only Q.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.operators.ranking import global_rank
from mailgraph.session import materialize, new_scratch, session_conf

# The rounds join tables with a row for each node again and again. Sent as
# broadcasts, all of them would pass through the driver in every round.
SHUFFLED_JOINS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _modularity(pairs: DataFrame, assign: DataFrame, strength: DataFrame, m: float) -> float:
    """Q of an assignment; ``pairs`` are (a, b, w) with a <= b over the current level's nodes."""
    ca = assign.select(F.col("node").alias("a"), F.col("comm").alias("ca"))
    cb = assign.select(F.col("node").alias("b"), F.col("comm").alias("cb"))
    inside = pairs.join(ca, "a").join(cb, "b").where(F.col("ca") == F.col("cb")).agg(
        F.lit("inside").alias("part"), F.sum("w").alias("v")
    )
    tot = strength.join(assign, "node").groupBy("comm").agg(F.sum("k").alias("t"))
    sq = tot.agg(F.lit("squares").alias("part"), F.sum(F.col("t") * F.col("t")).alias("v"))
    # Both one-row sums come back in one job.
    got = {r["part"]: (r["v"] or 0.0) for r in inside.unionByName(sq).collect()}
    return got.get("inside", 0.0) / m - got.get("squares", 0.0) / (4.0 * m * m)


def _without_conflicts(offers: DataFrame) -> DataFrame:
    """Of the moves (i, own, to, gain), those with the highest gain among all that touch either of their communities."""
    offers = offers.withColumn("rank", F.struct("gain", F.xxhash64("i").alias("h"), "i"))
    top = offers.select("rank", F.explode(F.array("own", "to")).alias("c")).groupBy("c").agg(F.max("rank").alias("top"))
    for side in ("own", "to"):
        offers = offers.join(top.select(F.col("c").alias(side), F.col("top").alias("rank")), [side, "rank"], "left_semi")
    return offers


def _local_moves(pairs: DataFrame, start: DataFrame, m: float, seed: int, scratch: str, tol: float, min_gain: float):
    """Move nodes between communities while Q rises; from ``start`` (node, comm) to (assignment, gain in Q)."""
    nodes = start.select("node")
    strength = materialize(
        pairs.select(F.col("a").alias("node"), "w")
        .unionByName(pairs.select(F.col("b").alias("node"), "w"))
        .groupBy("node").agg(F.sum("w").alias("k"))
        .join(nodes, "node", "right").fillna(0.0, ["k"]),
        f"{scratch}/strength",
    )
    assign = materialize(start.select("node", "comm"), f"{scratch}/assign-0")
    q = _modularity(pairs, assign, strength, m)
    nbr = pairs.where(F.col("a") != F.col("b"))
    nbr = nbr.select(F.col("a").alias("i"), F.col("b").alias("j"), "w").unionByName(
        nbr.select(F.col("b").alias("i"), F.col("a").alias("j"), "w")
    )
    first, careful = q, False
    for r in count(1):
        tot = strength.join(assign, "node").groupBy("comm").agg(F.sum("k").alias("tot"))
        own = assign.select(F.col("node").alias("i"), F.col("comm").alias("own"))
        links = (
            nbr.join(assign.select(F.col("node").alias("j"), F.col("comm").alias("c")), "j")
            .groupBy("i", "c").agg(F.sum("w").alias("kin"))
        )
        ki = strength.select(F.col("node").alias("i"), F.col("k").alias("ki"))
        cand = links.join(own, "i").join(ki, "i").join(tot.withColumnRenamed("comm", "c"), "c")
        # Weight from i into its own community (without i) and that community's total without i.
        own_in = cand.where(F.col("c") == F.col("own")).select("i", F.col("kin").alias("kin_own"))
        own_tot = own.join(tot.withColumnRenamed("comm", "own"), "own").join(ki, "i").select(
            "i", (F.col("tot") - F.col("ki")).alias("tot_own")
        )
        scored = (
            cand.where(F.col("c") != F.col("own"))
            .join(own_in, "i", "left").join(own_tot, "i")
            .select(
                "i", "c",
                (
                    (F.col("kin") - F.coalesce(F.col("kin_own"), F.lit(0.0))) / m
                    - F.col("ki") * (F.col("tot") - F.col("tot_own")) / (2.0 * m * m)
                ).alias("gain"),
            )
            .where(F.col("gain") > tol)
        )
        mover = F.pmod(F.xxhash64(F.lit(seed), F.lit(r), F.col("i")), F.lit(2)) == 0
        offers = (
            (scored if careful else scored.where(mover))
            .groupBy("i")
            .agg(F.max(F.struct(F.col("gain"), (-F.xxhash64("c")).alias("h"), F.col("c").alias("to"))).alias("best"))
            .select("i", "best.to", "best.gain")
        )
        if careful:
            offers = _without_conflicts(offers.join(own, "i"))
        proposal = assign.join(offers.select(F.col("i").alias("node"), "to"), "node", "left").select(
            "node", F.coalesce("to", "comm").alias("comm")
        )
        proposal = materialize(proposal, f"{scratch}/assign-{r}")
        q_new = _modularity(pairs, proposal, strength, m)
        pays = q_new > q + min_gain
        if q_new > q + tol:
            assign, q = proposal, q_new
        if careful and not pays:
            break
        careful = not pays
    return assign, q - first


def communities(
    nodes: DataFrame, edges: DataFrame, seed: int = 42, tol: float = 1e-7, min_gain: float = 1e-4
) -> DataFrame:
    """node_id, community_id (bigint, numbered by smallest member) maximising weighted modularity.

    Rounds go on while they still raise modularity by ``min_gain``, and so does
    the turn between single nodes and whole communities.
    """
    spark = nodes.sparkSession
    with session_conf(spark, SHUFFLED_JOINS):
        members = _grouped(nodes, edges, seed, tol, min_gain, new_scratch(spark, "communities"))
    members = members.select(F.col("node").alias("node_id"), F.col("comm").alias("node"))
    smallest = members.groupBy("node").agg(F.min("node_id").alias("first"))
    numbered = global_rank(smallest, [F.asc("first")], name="_r").select(
        "node", (F.col("_r") - 1).cast("bigint").alias("community_id")
    )
    return members.join(numbered, "node").select("node_id", "community_id")


def _grouped(nodes: DataFrame, edges: DataFrame, seed: int, tol: float, min_gain: float, scratch: str) -> DataFrame:
    """Every node with a member that stands for its community (node, comm)."""
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    pairs = materialize(
        edges.groupBy(a.alias("a"), b.alias("b")).agg(F.sum("weight").cast("double").alias("w")), f"{scratch}/pairs"
    )
    m = pairs.agg(F.sum("w")).first()[0] or 0.0
    members = materialize(nodes.select(F.col("node_id").alias("node"), F.col("node_id").alias("comm")).distinct(), f"{scratch}/members")
    for turn in count() if m > 0 else ():
        members, _ = _local_moves(pairs, members, m, seed + 2 * turn, f"{scratch}/nodes-{turn}", tol, min_gain)
        ca = members.select(F.col("node").alias("a"), F.col("comm").alias("x"))
        cb = members.select(F.col("node").alias("b"), F.col("comm").alias("y"))
        merged = materialize(
            pairs.join(ca, "a").join(cb, "b")
            .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.sum("w").alias("w")),
            f"{scratch}/pairs-{turn}",
        )
        whole = members.select(F.col("comm").alias("node"), "comm").distinct()
        whole, gain = _local_moves(merged, whole, m, seed + 2 * turn + 1, f"{scratch}/whole-{turn}", tol, min_gain)
        if gain > 0:
            whole = whole.select(F.col("node").alias("comm"), F.col("comm").alias("to"))
            members = materialize(members.join(whole, "comm").select("node", F.col("to").alias("comm")), f"{scratch}/members-{turn}")
        if gain < min_gain:
            break
    return members


def modularity(edges: DataFrame, membership: DataFrame) -> float:
    """Q of a node_id → community_id assignment on the undirected weighted graph."""
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    pairs = edges.groupBy(a.alias("a"), b.alias("b")).agg(F.sum("weight").cast("double").alias("w"))
    m = pairs.agg(F.sum("w")).first()[0] or 0.0
    if m == 0:
        return 0.0
    assign = membership.select(F.col("node_id").alias("node"), F.col("community_id").alias("comm"))
    strength = (
        pairs.select(F.col("a").alias("node"), "w").unionByName(pairs.select(F.col("b").alias("node"), "w"))
        .groupBy("node").agg(F.sum("w").alias("k"))
    )
    return _modularity(pairs, assign, strength, m)

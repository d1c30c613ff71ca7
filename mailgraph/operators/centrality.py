"""Centrality on the correspondence graph: PageRank, clustering and betweenness.

All three are distributed DataFrame jobs. Iterative ones write each round
to the shared work folder (see ``mailgraph.session.materialize``), which cuts
the lineage, survives executor loss and gives the optimizer real sizes. The
driver only reads convergence scalars.

Inputs: ``nodes`` has ``node_id``; ``edges`` has ``source``, ``target`` and
``weight`` (one row per directed pair).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.operators.network import undirected_adjacency
from mailgraph.operators.ranking import global_rank
from mailgraph.operators.shortest_paths import dependencies, packed_links, whole_dependencies
from mailgraph.session import ITERATIVE_LOOP_CONF, materialize, new_scratch, remove_own_folder, session_conf


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    alpha: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 200,
    rounds_per_cut: int = 10,
) -> DataFrame:
    """Weighted PageRank: node_id, pagerank (summing to 1).

    The fixed point of ``x(v) = alpha * (sum_u x(u) w(u,v)/W(u) + D/n) + (1 - alpha)/n``,
    ``W(u)`` being u's out-weight and ``D`` the rank held by nodes without
    out-edges (spread uniformly). Because the dangling and teleport terms add
    the same scalar to every node, ``x`` is the normalised solution of
    ``y = alpha * P^T y + (1 - alpha)/n``, where dangling nodes simply pass
    nothing on. That form needs no global sum inside a round.

    Nodes are numbered and cut into ranges whose out-links lie packed in one
    piece, or in several where a range has very many. In a round each piece adds up what
    its range was given and passes it on, as one packed row for each piece it
    reaches. Only these rows cross the network.

    Stops when the L1 change of the normalised vector over a cut is surely below
    ``tol`` (an absolute bound that does not loosen as the graph grows), or
    after ``max_iter`` rounds. ``rounds_per_cut`` rounds share one plan; then
    the values are written to the work folder and the change is read.
    """
    spark = nodes.sparkSession
    scratch = new_scratch(spark, "pagerank")
    ids = materialize(dense_ids(nodes.select("node_id").distinct()), f"{scratch}/nodes")
    n = ids.count()
    if n == 0:
        return ids.select("node_id", F.lit(0.0).alias("pagerank"))
    out_w = edges.groupBy("source").agg(F.sum("weight").cast("double").alias("W"))
    links = materialize(
        edges.join(out_w, "source")
        .join(ids.select(F.col("node_id").alias("source"), F.col("vid").alias("s")), "source")
        .join(ids.select(F.col("node_id").alias("target"), F.col("vid").alias("t")), "target")
        .select("s", "t", (alpha * F.col("weight") / F.col("W")).alias("p")),
        f"{scratch}/links",
    )
    ranges = min(n, max(spark.sparkContext.defaultParallelism, -(-links.count() // PIECE_LINKS)))
    width = -(-n // ranges)
    # A row without weight for each range, so that every range has a piece.
    links = links.unionByName(ids.where(F.col("vid") % width == 0).select(F.col("vid").alias("s"), F.col("vid").alias("t"), F.lit(0.0).alias("p")))
    links = links.withColumn("range", F.floor(F.col("s") / width))
    held = links.groupBy("range").agg(F.ceil(F.count("*") / PIECE_LINKS).alias("pieces")).orderBy("range").collect()
    pieces = np.array([r["pieces"] for r in held])
    first = np.cumsum(pieces) - pieces
    place = spark.createDataFrame([(r["range"], r["pieces"], int(f)) for r, f in zip(held, first)], "range long, pieces long, first long")
    links = links.join(F.broadcast(place), "range").withColumn("piece", F.col("first") + F.pmod(F.xxhash64("t"), "pieces"))
    packed = materialize(links.groupBy("piece", "range").applyInArrow(_packed_piece(width), PIECE_SCHEMA), f"{scratch}/pieces")
    parts = 2 * int(pieces.sum())
    packed = packed.repartition(parts, "piece").persist(StorageLevel.MEMORY_AND_DISK)
    teleport = (1.0 - alpha) / n

    def given(rows: pa.Table, own: int) -> np.ndarray:
        """The values of a range from what its pieces were given."""
        y = np.full(min(width, n - own * width), teleport)
        for at, value in zip(rows["at"], rows["value"]):
            y[np.frombuffer(at.as_py(), np.int32)] += np.frombuffer(value.as_py())
        return y

    def pass_on(rows: pa.Table, piece: pa.Table) -> pa.Table:
        if not piece.num_rows:  # all links of the range fell into its other pieces
            return rows.slice(0, 0)
        piece = piece.to_pylist()[0]
        y = given(rows, piece["range"]) if rows.num_rows else np.full(min(width, n - piece["range"] * width), 1.0 / n)
        start, share, runs, ends = (np.frombuffer(piece[c], k) for c, k in PIECE_ARRAYS)
        sums = np.add.reduceat(y[start] * share, runs)
        cuts = np.searchsorted(ends, np.arange(len(first) + 1) * width)
        # The first piece of its own range hears of it in any case.
        out = [(int(first[r]) + i, r, (ends[a:b] - r * width).astype(np.int32).tobytes(), sums[a:b].tobytes())
               for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a or r == piece["range"] for i in range(pieces[r])]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["piece", "range", "at", "value"])

    def change(new: pa.Table, old: pa.Table) -> pa.Table:
        own = new["range"][0].as_py()
        y = given(new, own)
        moved = np.abs(y - given(old, own)).sum() if old.num_rows else np.inf
        return pa.table({"moved": [float(moved)], "total": [float(y.sum())]})

    def values(rows: pa.Table) -> pa.Table:
        own = rows["range"][0].as_py()
        y = given(rows, own)
        return pa.table({"vid": own * width + np.arange(len(y)), "y": y})

    once = F.col("piece").isin(first.tolist())  # the pieces of a range are given the same
    schema = "piece long, range long, at binary, value binary"
    rows, before, total = spark.createDataFrame([], schema), None, 1.0
    with session_conf(spark, ITERATIVE_LOOP_CONF):
        for done in range(0, max_iter, rounds_per_cut):
            for _ in range(min(rounds_per_cut, max_iter - done)):
                rows = rows.repartition(parts, "piece").groupBy("piece").cogroup(packed.groupBy("piece")).applyInArrow(pass_on, schema)
            rows = materialize(rows, f"{scratch}/round-{done}")
            old = rows.limit(0) if before is None else before
            moved, total = (
                rows.where(once).groupBy("range").cogroup(old.where(once).groupBy("range"))
                .applyInArrow(change, "moved double, total double").agg(F.sum("moved"), F.sum("total")).first()
            )
            if before is not None:
                remove_own_folder(spark, f"{scratch}/round-{done - rounds_per_cut}")
            before = rows
            if 2 * moved < tol * total:
                break
    packed.unpersist()
    ranks = rows.where(once).groupBy("range").applyInArrow(values, "vid long, y double")
    return ids.join(ranks, "vid").select("node_id", (F.col("y") / total).alias("pagerank"))


# Links that a task holds at once in PageRank, about 30 bytes each.
PIECE_LINKS = 8_000_000
PIECE_SCHEMA = "piece long, range long, start binary, share binary, runs binary, ends binary"
PIECE_ARRAYS = (("start", np.int32), ("share", np.float64), ("runs", np.int64), ("ends", np.int64))


def _packed_piece(width: int):
    """Packs links (s, t, p) by target: starts within the range, shares, where each target's run begins, and the targets."""

    def pack(links: pa.Table) -> pa.Table:
        s, t, p = (links[c].to_numpy() for c in "stp")
        order = np.lexsort((s, t))
        ends, runs = np.unique(t[order], return_index=True)
        arrays = ((s[order] % width).astype(np.int32), p[order], runs, ends)
        return pa.table({"piece": links["piece"][:1], "range": links["range"][:1], **{c: [a.tobytes()] for (c, _), a in zip(PIECE_ARRAYS, arrays)}})

    return pack


# Links (directed rows of the adjacency) that each team of sources gets in one
# piece, about 30 bytes each during a search; the nodes of a larger graph are
# split into parts with their own tasks.
ADJACENCY_BROADCAST_LIMIT = 16_000_000
# A team has 32 sources, or more of a large batch, up to this many; fewer if a level
# could hold more values than this (one for each source and node, eight bytes).
TEAM_SOURCES = 256
TEAM_VALUES = 1 << 23


def degree_ordered_edges(edges: DataFrame) -> DataFrame:
    """Undirected loop-free edges oriented from the lower to the higher (degree, id).

    Orienting by degree bounds every node's out-list by about sqrt(2m), so the
    wedge join below stays small even for hubs that everybody writes to.
    """
    adj = undirected_adjacency(edges)
    deg = adj.groupBy(F.col("u").alias("node_id")).agg(F.count(F.lit(1)).alias("d"))
    keyed = (
        adj.join(deg.select(F.col("node_id").alias("u"), F.col("d").alias("du")), "u")
        .join(deg.select(F.col("node_id").alias("v"), F.col("d").alias("dv")), "v")
    )
    return keyed.where(F.struct("du", "u") < F.struct("dv", "v")).select("u", "v", "du", "dv")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each node (node_id, triangles) on the undirected loop-free view.

    Every triangle is found once, from its lowest-ordered corner: two oriented
    edges u→v, u→w with v before w form a wedge, closed when v→w exists.
    """
    spark = edges.sparkSession
    oriented = materialize(degree_ordered_edges(edges), new_scratch(spark, "oriented"))
    a = oriented.select("u", F.col("v").alias("v1"), F.col("dv").alias("d1"))
    b = oriented.select("u", F.col("v").alias("v2"), F.col("dv").alias("d2"))
    wedges = a.join(b, "u").where(F.struct("d1", "v1") < F.struct("d2", "v2")).select("u", "v1", "v2")
    closing = oriented.select(F.col("u").alias("v1"), F.col("v").alias("v2"))
    tri = wedges.join(closing, ["v1", "v2"])
    corners = tri.select(F.explode(F.array("u", "v1", "v2")).alias("node_id"))
    return corners.groupBy("node_id").agg(F.count(F.lit(1)).alias("triangles"))


def clustering(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Local clustering coefficient 2T/(d(d-1)) on the undirected loop-free view; 0 when d < 2."""
    adj = undirected_adjacency(edges)
    deg = adj.groupBy(F.col("u").alias("node_id")).agg(F.count(F.lit(1)).alias("d"))
    tri = triangle_counts(edges)
    return (
        nodes.select("node_id")
        .join(deg, "node_id", "left")
        .join(tri, "node_id", "left")
        .select(
            "node_id",
            F.when(F.coalesce("d", F.lit(0)) < 2, F.lit(0.0))
            .otherwise(2.0 * F.coalesce("triangles", F.lit(0)) / (F.col("d") * (F.col("d") - 1)))
            .alias("clustering_coeff"),
        )
    )


def hash_order(node_col: str, seed: int) -> F.Column:
    """Lower-case hex MD5 of ``seed || node_id``: a repeatable random order."""
    return F.md5(F.concat(F.lit(str(seed)), F.col(node_col)))


def dense_ids(node_ids: DataFrame) -> DataFrame:
    """node_id → a dense long id (0..n-1), numbered in node_id order without a global sort in one task."""
    ranked = global_rank(node_ids.select("node_id"), [F.asc("node_id")], name="vid")
    return ranked.select("node_id", (F.col("vid") - 1).alias("vid"))


def betweenness(
    nodes: DataFrame,
    edges: DataFrame,
    sources: DataFrame | None = None,
    batch_size: int = 4096,
) -> DataFrame:
    """Normalised shortest-path betweenness on the undirected, unweighted, loop-free view.

    Brandes' algorithm as DataFrame jobs: a breadth-first search from each
    source, then the dependency sweep back from the deepest level. Teams of
    sources search side by side, each in one task if the links fit there; on a
    larger graph a batch of sources goes level by level over the cluster (see
    ``shortest_paths``). Path counts are doubles so they cannot overflow. With ``sources``
    (a node_id column) only those start searches and the sum is scaled by
    n/k; without, every node is a source and the result is exact. Divided by
    (n-1)(n-2); 0 when n <= 2. Isolated nodes count in n.
    """
    spark = nodes.sparkSession
    scratch = new_scratch(spark, "betweenness")
    ids = materialize(dense_ids(nodes.select("node_id").distinct()), f"{scratch}/ids")
    n = ids.count()
    adj_named = undirected_adjacency(edges)
    adj = materialize(
        adj_named.join(ids.select(F.col("node_id").alias("u"), F.col("vid").alias("a")), "u")
        .join(ids.select(F.col("node_id").alias("v"), F.col("vid").alias("b")), "v")
        .select(F.col("a").alias("u"), F.col("b").alias("v")),
        f"{scratch}/adjacency",
    )
    if sources is None:
        src_all = ids.select(F.col("vid").alias("s"))
    else:
        src_all = sources.select("node_id").distinct().join(ids, "node_id").select(F.col("vid").alias("s"))
    src_all = materialize(global_rank(src_all, [F.asc("s")], name="place"), f"{scratch}/sources")
    k = src_all.count()
    adj_rows = adj.count()
    if n <= 2 or k == 0 or adj_rows == 0:
        return ids.select("node_id", F.lit(0.0).alias("betweenness"))
    parts = min(n, -(-adj_rows // max(1, ADJACENCY_BROADCAST_LIMIT)))
    links = materialize(packed_links(adj, parts), f"{scratch}/links")
    scale = 1.0 / ((n - 1) * (n - 2))
    if sources is not None:
        scale *= n / k
    if parts == 1:
        teams = min(k, 4 * spark.sparkContext.defaultParallelism)
        dealt = src_all.select(F.col("s").alias("node"), (F.col("place") % teams).cast("int").alias("team"))
        return _scaled(ids, materialize(whole_dependencies(dealt, links, n, teams), f"{scratch}/dependencies"), scale)
    batches = -(-k // batch_size)
    size = -(-k // batches)
    teams = -(-size // min(max(32, size // 32), TEAM_SOURCES, max(8, TEAM_VALUES // n)))
    place = F.col("place") - 1
    dep = None
    for b in range(batches):
        batch = src_all.where(place % batches == b).select(
            F.col("s").alias("node"), (F.floor(place / batches) % teams).cast("int").alias("team")
        )
        work = f"{scratch}/batch-{b}"
        with session_conf(spark, ITERATIVE_LOOP_CONF):
            found = dependencies(batch, links, n, parts, teams, lambda df, label: materialize(df, f"{work}/{label}"))
            found = materialize(found.groupBy("vid").agg(F.sum("delta").alias("delta")), f"{scratch}/dependencies-{b}")
        remove_own_folder(spark, work)
        dep = found if dep is None else dep.unionByName(found)
    return _scaled(ids, dep, scale)


def _scaled(ids: DataFrame, dependencies: DataFrame, scale: float) -> DataFrame:
    """node_id, betweenness: the summed dependencies of every node times ``scale``."""
    total = dependencies.groupBy("vid").agg(F.sum("delta").alias("dsum"))
    return ids.join(total, "vid", "left").select(
        "node_id", (F.coalesce(F.col("dsum"), F.lit(0.0)) * scale).alias("betweenness")
    )

"""Near-copies among embeddings by a pigeonhole join over subspaces.

Unit vectors with cosine c are sqrt(2 - 2c) apart. After a random rotation the
vector is split into blocks; the squared distance is the sum over blocks, so
two vectors within the limit are, in at least one block, within that block's
proportional share of it. Each block is joined by range on its first coordinate, and every
pair that some block proposes is checked exactly, in full and in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.components import connected_components
from mailgraph.llm.vectors import matrix, usable
from mailgraph.session import materialize, new_scratch

BLOCKS = 4
TILE_ROWS = 4096
SLACK = 1e-9


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """A fixed random rotation, so no block holds more than its share of the differences."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def block_bounds(dims: int) -> np.ndarray:
    return np.linspace(0, dims, min(BLOCKS, dims) + 1).astype(int)


def shares(dims: int, cosine: float) -> np.ndarray:
    """Each block's part of the squared distance limit, in proportion to its dimensions."""
    return (2 - 2 * cosine) * np.diff(block_bounds(dims)) / dims + SLACK


def link_groups(
    ids_a: np.ndarray, a: np.ndarray, ids_b: np.ndarray, b: np.ndarray, block: int, cosine: float, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (into a, into b) with at least ``cosine`` that ``block`` is the first to propose."""
    dims = a.shape[1]
    unit_a, unit_b = (m / np.linalg.norm(m, axis=1)[:, None] for m in (a, b))
    turned_a, turned_b = unit_a @ rotation(dims), unit_b @ rotation(dims)
    bounds, limits = block_bounds(dims), shares(dims, cosine)

    def near(k: int, i=slice(None), j=None) -> np.ndarray:
        x, y = turned_a[:, bounds[k] : bounds[k + 1]], turned_b[:, bounds[k] : bounds[k + 1]]
        if j is None:
            return (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T <= limits[k]
        return ((x[i] - y[j]) ** 2).sum(1) <= limits[k] - SLACK / 2

    i, j = np.nonzero(near(block))
    keep = ids_a[i] < ids_b[j] if same else np.ones(len(i), bool)
    # Borderline distances are decided by the same formula in every block.
    keep &= near(block, i, j)
    for earlier in range(block):
        keep &= ~near(earlier, i, j)
    i, j = i[keep], j[keep]
    exact = (a[i] * b[j]).sum(1) / (np.sqrt((a[i] ** 2).sum(1)) * np.sqrt((b[j] ** 2).sum(1)))
    return i[exact >= cosine], j[exact >= cosine]


def stars(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the pairs (i, j) connect it to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_links(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal, non-null ``label`` with at least ``cosine``: vec_id, n_links, component_id, kept.

    Every row of ``vectors`` comes back. A vector that is null, zero or holds
    a null or non-finite component, or whose label is null, has no link and is
    its own component; vectors of different lengths never link. Equal vectors
    are joined as one and counted with their number.
    """
    spark = vectors.sparkSession
    scratch = new_scratch(spark, "vector-links")
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>")
    )
    joined = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    kinds = materialize(
        rows.where(joined & F.col("vec_id").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        f"{scratch}/kinds",
    )
    found = materialize(_tiles(kinds, cosine, scratch), f"{scratch}/found")
    classes = connected_components(found.where("id <> root").select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    results = (
        kinds.join(links, "id", "left")
        .join(classes, "id", "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    own = F.coalesce("component_id", "vec_id")
    return rows.join(results, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _tiles(kinds: DataFrame, cosine: float, scratch: str) -> DataFrame:
    """Range-join all blocks: rows of id, links counted here, and the smallest id linked to it here.

    A row goes to its own interval and, as a visitor, to the next one, so two
    rows within a block's reach meet exactly once. Intervals with more than
    ``TILE_ROWS`` rows are dealt over several tasks, each of which compares two parts.
    """

    def place(batches):
        for batch in batches:
            out = []
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                rows = batch.take(pa.array(at))
                m = matrix(rows.column("embedding"), dims)
                turned = m / np.linalg.norm(m, axis=1)[:, None] @ rotation(dims)
                for k, (start, limit) in enumerate(zip(block_bounds(dims)[:-1], shares(dims, cosine))):
                    cell = np.floor(turned[:, start] / limit**0.5).astype(np.int32)
                    for visits in (0, 1):
                        out.append(pa.RecordBatch.from_arrays(
                            [rows.column("label").cast(pa.string()), *map(rows.column, ("id", "copies", "embedding")),
                             pa.array(np.full(len(m), k, np.int32)), pa.array(cell + visits), pa.array(np.full(len(m), visits, np.int32))],
                            ["label", "id", "copies", "embedding", "block", "cell", "visits"]))
            yield from out

    placed = materialize(
        kinds.select("label", "id", "copies", "embedding").mapInArrow(
            place, "label string, id long, copies long, embedding array<double>, block int, cell int, visits int"),
        f"{scratch}/placed",
    )
    key = ["label", "block", "cell"]
    parts = placed.groupBy(key).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        placed.join(parts, key)
        .withColumn("part", part)
        .withColumn("other", other)
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        sizes = np.array([len(v) for v in table.column("embedding")])
        results = []
        for dims in np.unique(sizes):
            rows = table.take(pa.array(np.flatnonzero(sizes == dims)))
            ids, copies, visits, own = (rows.column(c).to_numpy() for c in ("id", "copies", "visits", "part"))
            m, block = matrix(rows.column("embedding"), dims), rows.column("block")[0].as_py()
            if block >= min(BLOCKS, dims):
                continue
            low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
            home, guest = visits == 0, visits == 1
            pairs = []
            for x, y, same in (
                [(home, home, True), (home, guest, False)] if low == high
                else [(home & (own == low), home & (own == high), False), (home & (own == low), guest & (own == high), False),
                      (home & (own == high), guest & (own == low), False)]
            ):
                x, y = np.flatnonzero(x), np.flatnonzero(y)
                if len(x) and len(y):
                    i, j = link_groups(ids[x], m[x], ids[y], m[y], block, cosine, same)
                    pairs.append((x[i], y[j]))
            if pairs and sum(len(i) for i, _ in pairs):
                i, j = (np.concatenate(side) for side in zip(*pairs))
                order = np.argsort(ids, kind="stable")
                rank = np.empty(len(ids), np.int64)
                rank[order] = np.arange(len(ids))
                root = ids[order][stars(rank[i], rank[j], len(ids))][rank]
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                met = links > 0
                results.append(pa.table({"id": ids[met], "links": links[met].astype(np.int64), "root": root[met]}))
        return pa.concat_tables(results) if results else pa.table(
            {c: pa.array([], pa.int64()) for c in ("id", "links", "root")})

    return dealt.groupBy(*key, "low", "high").applyInArrow(compare, "id long, links long, root long")

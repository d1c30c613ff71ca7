"""Exact centroid clustering that skips distances which moved centroids can't have made matter.

Each vector keeps a lower bound on its distance to every centroid but its own.
When centroids move, the usual way is to lower that bound by the longest move.
Here a cluster is a sphere around its old centroid, and plane geometry tells
how much nearer a moved centroid can have come to anything inside it, which is
mostly far less. Only vectors whose own centroid is no longer surely the
nearest are compared with all centroids.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.vectors import matrix, usable
from mailgraph.session import materialize, new_scratch, remove_own_folder

LARGEST = 1 << 26  # squared distances of such components still fit 64 bits in up to 64 dimensions
EXACT_IN_DOUBLES = 1 << 53
SLACK = 1e-9  # covers the rounding of square roots and angles
STATE_SCHEMA = (
    "vec_ids array<long>, vectors binary, cluster binary, distance binary, lower binary,"
    " totals array<struct<cluster:int, n:long, radius:double, inertia:long, sums:array<long>>>"
)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors (rows) and integer centroids (columns)."""
    top = max(int(np.abs(a).max(initial=0)) for a in (vectors, centroids))
    if 4 * top * top * vectors.shape[1] < EXACT_IN_DOUBLES:  # doubles then hold every step without rounding
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def approach(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector in it.

    A centroid moves from a to b, m is halfway. For any x, |x-a| - |x-b| =
    2 (x-m)(b-a) / (|x-a| + |x-b|), and |x-a| + |x-b| >= 2 |x-m|, so the change
    is at most |b-a| times the cosine of the angle between x-m and b-a. Seen from
    m, a sphere around z spans asin(radius / |z-m|) to each side of z.
    """
    a, b = before.astype(np.float64), after.astype(np.float64)
    move, middle = b - a, (a + b) / 2
    length = np.linalg.norm(move, axis=1)
    most = np.zeros(len(a))
    for own in range(len(a)):
        reach = a[own] - middle
        gap = np.linalg.norm(reach, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip((reach * move).sum(1) / (gap * length), -1, 1))
            spread = np.arcsin(np.minimum(radius[own] / gap, 1))
            near = length * np.cos(np.clip(angle - spread, 0, np.pi / 2))
        near = np.where(gap <= radius[own], length, near) + SLACK * (gap + radius[own] + length)
        near[(length == 0) | (np.arange(len(a)) == own)] = 0
        most[own] = near.max()
    return most


@dataclass
class Step:
    """The centroids of a round and, from the second round on, each cluster's ``loss`` of its vectors' lower bounds."""

    centroids: np.ndarray
    loss: np.ndarray | None = None

    def settle(self, vectors: np.ndarray, own: np.ndarray | None, lower: np.ndarray | None):
        """Nearest centroid (the smaller number among equals), squared distance, lower bound, and which vectors were scanned."""
        if self.loss is None:
            own, lower = np.zeros(len(vectors), np.int64), np.full(len(vectors), -1.0)
        else:
            own, lower = own.astype(np.int64), lower - self.loss[own]
        distance = ((vectors - self.centroids[own]) ** 2).sum(1)
        unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) >= lower)
        every = squared_distances(vectors[unsure], self.centroids)
        nearest = every.argmin(1)
        at = np.arange(len(unsure))
        own[unsure], distance[unsure] = nearest, every[at, nearest]
        every[at, nearest] = np.iinfo(np.int64).max
        lower[unsure] = np.sqrt(every.min(1, initial=np.iinfo(np.int64).max)) * (1 - SLACK)
        return own, distance, lower, unsure


def _state(vec_ids: pa.Array, vectors: np.ndarray, own: np.ndarray, distance: np.ndarray, lower: np.ndarray) -> pa.RecordBatch:
    """A block of vectors with what is known of them, and the totals of each cluster in it."""
    order = np.argsort(own, kind="stable")
    clusters, first = np.unique(own[order], return_index=True)
    totals = {
        "cluster": clusters.tolist(),
        "n": np.diff(first, append=len(own)).tolist(),
        "radius": np.sqrt(np.maximum.reduceat(distance[order], first)).tolist(),
        "inertia": np.add.reduceat(distance[order], first).tolist(),
        "sums": np.add.reduceat(vectors[order], first).tolist(),
    }
    row = {
        "vec_ids": vec_ids.to_pylist(), "vectors": vectors.astype("<i4").tobytes(), "cluster": own.astype("<i4").tobytes(),
        "distance": distance.astype("<i8").tobytes(), "lower": lower.astype("<f8").tobytes(),
        "totals": [dict(zip(totals, values)) for values in zip(*totals.values())],
    }
    total = pa.struct({"cluster": pa.int32(), "n": pa.int64(), "radius": pa.float64(), "inertia": pa.int64(), "sums": pa.list_(pa.int64())})
    kinds = [pa.list_(pa.int64()), *[pa.binary()] * 4, pa.list_(total)]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _scaled(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    values = np.floor(matrix(column, dims) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"scaled components must lie within {LARGEST}")
    return values.astype(np.int64)


def _first_states(rows: DataFrame, step: Step, dims: int, scale: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _scaled(batch.column("embedding"), dims, scale)
                yield _state(batch.column("vec_id"), vectors, *step.settle(vectors, None, None)[:3])

    return rows.mapInArrow(run, STATE_SCHEMA)


def _next_states(states: DataFrame, step: Step, dims: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for vec_ids, *packed in zip(*(batch.column(c) for c in ("vec_ids", "vectors", "cluster", "lower"))):
                vectors, own, lower = (np.frombuffer(p.as_py(), t) for p, t in zip(packed, ("<i4", "<i4", "<f8")))
                vectors = vectors.reshape(-1, dims).astype(np.int64)
                yield _state(vec_ids.values, vectors, *step.settle(vectors, own, lower)[:3])

    return states.select("vec_ids", "vectors", "cluster", "lower").mapInArrow(run, STATE_SCHEMA)


def _totals(states: DataFrame, clusters: int, dims: int):
    """Sizes, radii, inertias and component sums of all clusters: clusters x dims numbers, whatever the number of vectors."""
    each = states.select(F.explode("totals").alias("t")).select("t.*")
    each = each.select("cluster", "n", "radius", "inertia", F.posexplode("sums").alias("at", "value"))
    found = each.groupBy("cluster", "at").agg(F.sum("n"), F.max("radius"), F.sum("inertia"), F.sum("value"))
    n, inertia = np.zeros(clusters, np.int64), np.zeros(clusters, np.int64)
    radius, sums = np.zeros(clusters), np.zeros((clusters, dims), np.int64)
    for cluster, at, size, reach, spent, value in found.collect():
        n[cluster], radius[cluster], inertia[cluster], sums[cluster, at] = size, reach, spent, value
    return n, radius, inertia, sums


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Reads ``vec_id`` and ``embedding``; other columns do no harm. Each component x
    becomes the integer floor(scale * x). Vectors that are null, have another
    number of components, or hold a null or non-finite one are left out; a
    scaled component beyond 2**26 is an error, as distances would not fit.
    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    sha256, fewer if there are fewer vectors; each round assigns all vectors (to
    the smaller number among equally near centroids) and moves every centroid
    with vectors to the floor of their mean. Repeated rows all count and all
    come back. Vectors with a null id are first centroids last.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == dims)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(hashed.asc_nulls_last(), "vec_id", "embedding").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _scaled(pa.array([r.embedding for r in first], pa.list_(pa.float64())), dims, scale)
    scratch = new_scratch(spark, "centroids")
    states = materialize(_first_states(rows, Step(centroids), dims, scale), f"{scratch}/0")
    for turn in range(1, rounds + 1):
        n, radius, _, sums = _totals(states, len(centroids), dims)
        moved = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        step = Step(moved, approach(centroids, moved, radius))
        states = materialize(_next_states(states, step, dims), f"{scratch}/{turn}")
        remove_own_folder(spark, f"{scratch}/{turn - 1}")
        centroids = moved
    inertia = _totals(states, len(centroids), dims)[2]
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def results(batches):
        for batch in batches:
            for vec_ids, own, distance in zip(*(batch.column(c) for c in ("vec_ids", "cluster", "distance"))):
                own = np.frombuffer(own.as_py(), "<i4")
                columns = [
                    vec_ids.values, pa.array(own), pa.array(np.frombuffer(distance.as_py(), "<i8")), pa.array(inertia[own]),
                    pa.array(np.full(len(own), inertia.sum())), digests.take(pa.array(own)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return states.select("vec_ids", "cluster", "distance").mapInArrow(
        results, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    )

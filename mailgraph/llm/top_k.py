"""Exact top-k search by inner product with a uniform threshold in three phases.

A vector's score is a sum over slices of its components. First every block of
candidates lists its best rows by the first slice and scores them in full; the
k-th best of them over all blocks is a cutoff no true answer lies below. With
the cutoff known everywhere, blocks add up slice after slice. What the slices
still to come can add is at most the product of both vectors' lengths there, so
pairs that can't reach the cutoff any more drop out, and only the remaining
ones are resolved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.llm.vectors import matrix, usable
from mailgraph.session import materialize, new_scratch

SLICES, LISTED = 4, 4  # parts of a vector; rows a block scores in full for each answer wanted
FEW, PAIRS_AT_ONCE = 1 / 16, 100_000
BLOCK_ROWS, QUERY_ROWS = 4096, 512  # scored at once
BLOCK_NUMBERS = 1 << 23  # components of candidates that a task holds at a time
LARGEST = 1 << 28
EXACT_IN_DOUBLE = 1 << 53
NONE = -(1 << 63)
ANSWER_SCHEMA = "query_id long, vec_id long, score long"


def _blocks(rows: DataFrame) -> int:
    """Blocks that hold at most about ``BLOCK_NUMBERS`` components each, and some for every core once there are rows enough."""
    size = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.size("numbers")), F.lit(0)).alias("numbers")).first()
    spread = min(3 * rows.sparkSession.sparkContext.defaultParallelism, size["rows"] // BLOCK_ROWS)
    return max(size["numbers"] // BLOCK_NUMBERS, spread) + 1


def _runs(batch: pa.RecordBatch):
    """The stretches of a batch with one block, length and role: (block, dims, asks), ids, cutoffs, numbers as a matrix."""
    keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "dims", "asks")])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        part, key = batch.slice(a, b - a), tuple(keys[:, a].tolist())
        yield key, part.column("vec_id").to_numpy(), part.column("cutoff").to_numpy(), matrix(part.column("numbers"), key[1])


def slices(dims: int) -> list[tuple[int, int]]:
    cuts = np.linspace(0, dims, min(SLICES, dims) + 1).astype(int).tolist()
    return list(zip(cuts, cuts[1:]))


def exact_kind(queries: np.ndarray, rows: np.ndarray) -> type:
    """Doubles where they hold every score of these whole numbers exactly, else 64-bit integers."""
    top = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(rows).max(initial=0))) * queries.shape[1]
    return np.float64 if top < EXACT_IN_DOUBLE else np.int64


def resolved(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The inner product of each pair (query q, row r)."""
    parts = [(queries[q[a : a + PAIRS_AT_ONCE]] * rows[r[a : a + PAIRS_AT_ONCE]]).sum(1) for a in range(0, len(q), PAIRS_AT_ONCE)]
    return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)


def local_lists(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, cutoff: np.ndarray, ids: np.ndarray, k: int):
    """Phase one: (query, full score, id) of the best among the rows that head the list by the first slice."""
    a, b = slices(queries.shape[1])[0]
    first = np.where(own, -np.inf, queries[:, a:b] @ rows[:, a:b].T)
    listed = min(k * LISTED, len(rows))
    heads = np.argpartition(-first, listed - 1, 1)[:, :listed]
    q, r = np.repeat(np.arange(len(queries)), listed), heads.ravel()
    q, r = q[~own[q, r]], r[~own[q, r]]
    return _best(q, resolved(queries, rows, q, r), ids[r], k)


def still_open(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Phase two: pairs (query, row) that can still reach the cutoff, their scores so far and the components those cover.

    It ends with the last slice or once few pairs are left.
    """
    known, least = np.zeros(own.shape, queries.dtype), cutoff.astype(float)
    least -= np.abs(least) * 1e-9  # room for rounding, as in the lengths below
    for a, b in slices(queries.shape[1]):
        known += queries[:, a:b] @ rows[:, a:b].T
        left = [np.linalg.norm(m[:, b:].astype(float), axis=1) * (1 + 1e-9) for m in (queries, rows)]
        reach = (known + np.outer(*left) >= least[:, None]) & ~own
        if reach.mean() < FEW:
            break
    q, r = np.nonzero(reach)
    return q, r, known[q, r].astype(np.int64), b


def above_cutoff(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, cutoff: np.ndarray, ids: np.ndarray, k: int):
    """Phases two and three: the remaining pairs resolved, k at most for each query."""
    q, r, known, done = still_open(queries, rows, own, cutoff)
    total = known + resolved(queries[:, done:], rows[:, done:], q, r) if done < queries.shape[1] else known
    kept = total >= cutoff[q]
    return _best(q[kept], total[kept], ids[r[kept]], k)


def _best(q: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int):
    order = np.lexsort((ids, -score, q))
    q, score, ids = q[order], score[order], ids[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], score[place < k], ids[place < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Components x count as floor(scale * x); one beyond 2**28 in size stops the
    search with an error, as scores might not fit a long. Candidates are all rows of the query's length but the
    query's own id; ties go to the smaller id, and a repeated row is an answer
    each time. A repeated query is answered once. Vectors that are null or hold a null or
    non-finite component, and rows without an id, take no part.
    """
    scratch = new_scratch(vectors.sparkSession, "top-k")

    def whole(x: Column) -> Column:
        number = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit(f"a vector component times {scale} is beyond {LARGEST}")).cast("int")
        return F.when(F.abs(number) <= LARGEST, number.cast("int")).otherwise(too_large)

    usable_rows = F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") > 0)
    rows = vectors.where(usable_rows).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", whole).alias("numbers"),
        F.lit(NONE).cast("long").alias("cutoff"),
        is_query.alias("asks"),
    )
    rows = rows.withColumn("dims", F.size("numbers"))
    candidates = materialize(rows.drop("asks"), f"{scratch}/candidates")
    queries = materialize(rows.where("asks").drop("asks").distinct(), f"{scratch}/queries")
    blocks = _blocks(candidates)

    def answers(asked: DataFrame, answer) -> DataFrame:
        """Deal the candidates to blocks, send every query to each block and let ``answer`` score them there.

        A block's candidates come first and are held; its queries pass by.
        """
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
        dealt = candidates.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "asks": F.lit(False)})
        dealt = dealt.unionByName(asked.withColumns({"block": everywhere, "asks": F.lit(True)}))

        def run(batches):
            held, of = [], None
            for (*block, asks), ids, cutoffs, numbers in (part for batch in batches if batch.num_rows for part in _runs(batch)):
                if block != of:
                    held, of = [], block
                if not asks:
                    held += [(ids[a : a + BLOCK_ROWS], numbers[a : a + BLOCK_ROWS]) for a in range(0, len(ids), BLOCK_ROWS)]
                    continue
                for a in range(0, len(ids) if held else 0, QUERY_ROWS):
                    asking, q, least = (x[a : a + QUERY_ROWS] for x in (ids, numbers, cutoffs))
                    found = []
                    for own_ids, x in held:
                        kind = exact_kind(q, x)
                        left, right = q.astype(kind, copy=False), x.astype(kind, copy=False)
                        found.append(answer(left, right, asking[:, None] == own_ids, least, own_ids, k))
                    at, score, ids_found = _best(*(np.concatenate(c) for c in zip(*found)), k)
                    columns = [pa.array(asking[at]), pa.array(ids_found), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        dealt = dealt.repartition(blocks, "block").sortWithinPartitions("block", "dims", "asks")
        return dealt.mapInArrow(run, ANSWER_SCHEMA)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (
        answers(queries, local_lists)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    )
    aimed = queries.drop("cutoff").join(cutoffs, "vec_id", "left").fillna({"cutoff": NONE})
    aimed = materialize(aimed, f"{scratch}/cutoffs")
    ranked = answers(aimed, above_cutoff).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

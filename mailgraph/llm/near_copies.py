"""Near-copies among documents by a chosen-path similarity join.

Documents are sets of word shingles. Each independent tree starts with all
documents in one node; a node picks two minwise hash functions and deals its
documents to children by the minwise token that each function selects, so alike documents
tend to stay together. Nodes small enough are compared exhaustively. A pair with the
wanted similarity s survives a level with probability 1 - (1 - s q)**2, where
q is its chance further down, which stays above 0.96 at s = 0.85 and above 0.93
at s = 0.8. Three trees at 0.85 and four at 0.8 together miss fewer than one such
pair in ten thousand.

Comparisons inside a node use short sketches. Only pairs they propose are
checked on the full sets: first along each node's strongest chain of pairs,
then, inside the node, between documents that are still in different groups.
So a group of thousands of copies never turns into a table of all its pairs,
and no link that could join two groups is left out.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.components import connected_components
from mailgraph.llm.shingles import shingler
from mailgraph.session import materialize, new_scratch

LEVELS, CHOICES = 8, 8
MISS = 0.0001
SKETCH = 128
NODE_ROWS = 4096
SKETCH_DEVIATIONS = 4.12
FILTER_BITS = 1 << 23
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, tokens binary, sketch binary"

_random = np.random.default_rng(5)
_FACTORS = (_random.integers(1, 1 << 31, SKETCH, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 31, SKETCH, np.uint32)[:, None]


def trees_for(similarity: float) -> int:
    """Trees that together miss a pair of this similarity with a chance of ``MISS`` at most; each starts with other functions."""
    kept = 1.0
    for _ in range(LEVELS):
        kept = 1 - (1 - similarity * kept) ** 2
    return min(CHOICES // 2, math.ceil(math.log(MISS) / math.log(1 - kept))) if kept < 1 else 1


def least_estimate(similarity: float) -> float:
    """The lowest estimate by sketches at which a pair of this similarity is still checked on the full sets."""
    return similarity - SKETCH_DEVIATIONS * math.sqrt(similarity * (1 - similarity) / SKETCH)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SKETCH`` hash functions."""
    least = np.full(SKETCH, 0xFFFFFFFF, np.uint32)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(codes), 1024):
        least = np.minimum(least, (codes[at : at + 1024] * _FACTORS + _SHIFTS).min(1))
    return least


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches):
        hasher = shingler(shingle_words)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own = hasher.distinct(text.as_py())
                least = minwise(own)
                rows.append((
                    len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                    least[: LEVELS * CHOICES].tobytes(), least.astype(np.uint8).tobytes(),
                ))
            columns = list(zip(*rows)) if rows else [()] * 4
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_shingles", "set_key", "tokens", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SKETCH_SCHEMA)


def _children(rows: DataFrame, level: int, trees: int) -> DataFrame:
    """Deal documents (id, tokens and, below the roots, node) to the nodes of the next level: (node, id)."""

    def run(batches):
        for batch in batches:
            tokens = np.array([np.frombuffer(t.as_py(), np.uint32) for t in batch.column("tokens")], np.uint32)
            tokens = tokens.reshape(-1, LEVELS * CHOICES)[:, level * CHOICES : (level + 1) * CHOICES]
            parents = [np.full(len(tokens), t, np.int64) for t in range(trees)] if not level else [batch.column("node").to_numpy()]
            for parent in parents:
                chosen = parent % (CHOICES // 2) * 2
                for function in (0, 1):
                    token = np.take_along_axis(tokens, (chosen + function)[:, None], 1)[:, 0]
                    key = pa.array(parent), pa.array(chosen + function), pa.array(token.astype(np.int64))
                    yield pa.RecordBatch.from_arrays([*key, batch.column("id")], ["parent", "function", "token", "id"])

    columns = [F.col("id"), F.col("tokens")] + ([F.col("node")] if level else [])
    dealt = rows.select(columns).mapInArrow(run, "parent long, function long, token long, id long")
    return dealt.select(F.xxhash64(F.lit(level), "parent", "function", "token").alias("node"), "id")


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of nodes that hold more than one document, with the node's size and smallest id."""
    sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("head")).where("size > 1")
    return rows.join(sizes, "node")


def alike(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch to others."""
    return (others == sketch).mean(1)


def strongest_chain(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The pairs of a maximum spanning forest over estimated similarities of ``least`` and more."""
    n = len(sketches)
    best, partner, outside = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
    pairs, now = [], 0
    for _ in range(n - 1):
        outside[now] = False
        near = alike(sketches[now], sketches)
        better = near > best
        best[better], partner[better] = near[better], now
        now = int(np.argmax(np.where(outside, best, -2.0)))
        if best[now] >= least:
            pairs.append((now, int(partner[now])))
    return pairs


def with_partner(sketches: np.ndarray, groups: np.ndarray, least: float) -> np.ndarray:
    """Which documents seem to be alike to one of another group."""
    met = np.zeros(len(groups), bool)
    for i in range(len(groups)):
        others = np.flatnonzero(groups != groups[i])
        met[i] = bool((alike(sketches[i], sketches[others]) >= least).any())
    return met


def links_between_groups(sets: list[np.ndarray], sketches: np.ndarray, groups: np.ndarray, least: float, percent: int) -> list[tuple[int, int]]:
    """Links on the full sets that join groups; a group that got joined is one with the other from then on."""
    groups, sizes = groups.copy(), np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    links, own = [], np.zeros(flat.max(initial=0) + 1, np.int64)
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        rest = rest[alike(sketches[i], sketches[rest]) >= least]
        if not len(rest):
            continue
        own[flat[first[i] : first[i] + sizes[i]]] = 1
        both = np.add.reduceat(own[flat[first[i + 1] :]], first[i + 1 :] - first[i + 1])[rest - i - 1]
        own[flat[first[i] : first[i] + sizes[i]]] = 0
        for j in rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)].tolist():
            if groups[j] != groups[i]:
                links.append((i, j))
                groups[groups == groups[j]] = groups[i]
    return links


def _in_nodes(rows: DataFrame, columns: list[str], compare, schema: str) -> DataFrame:
    """Run ``compare`` on each node's documents: it gets the node, ids, components and ``columns`` and returns rows."""

    def run(batches):
        held: list = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("node", "id", "component", *columns))):
                if held and held[-1][0] != row[0]:
                    yield from compared(held)
                    held = []
                held.append(row)
        if held:
            yield from compared(held)

    def compared(held: list):
        nodes, ids, groups, *values = zip(*held)
        if found := compare(nodes[0], ids, np.array(groups), *values):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    ordered = rows.select("node", "id", "component", *columns).repartition("node").sortWithinPartitions("node", "id")
    return ordered.mapInArrow(run, schema)


def _matrix(sketches: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), SKETCH)


def slot_of(name: str) -> Column:
    """The bit, from 1 up, that stands for a document id in the bitmap of wanted documents."""
    return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1


def _full_sets(ids: DataFrame, docs: DataFrame, shingle_words: int, path: str) -> DataFrame:
    """(id, shingles) of the documents in ``ids``, and possibly of a few others.

    A bitmap of fixed size over hashed ids tells tasks which texts to skip, so
    no text is shuffled; callers join on the id.
    """
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    parts = ids.select(slot_of("id").alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
    for row in parts.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect():
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.bucket - 1) * len(part) : row.bucket * len(part)] = part

    def sets(batches):
        hasher = shingler(shingle_words)
        for batch in batches:
            slots = batch.column("slot").to_numpy() - 1
            hit = bits[slots // 8] >> (slots % 8).astype(np.uint8) & 1
            for i in np.flatnonzero(hit).tolist():
                own = hasher.distinct(batch.column("text")[i].as_py())
                yield pa.RecordBatch.from_arrays([batch.column("id")[i : i + 1], pa.array([own.tobytes()])], ["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).where("id is not null")
    return materialize(texts.withColumn("slot", slot_of("id")).mapInArrow(sets, "id long, shingles binary"), path)


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int, path: str) -> DataFrame:
    """The pairs whose full shingle sets reach the wanted similarity."""
    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id")))
    full = _full_sets(wanted, docs, shingle_words, f"{path}-sets")

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sided = pairs.join(full.withColumnsRenamed({"id": "a", "shingles": "left"}), "a")
    sided = sided.join(full.withColumnsRenamed({"id": "b", "shingles": "right"}), "b")
    return materialize(sided.mapInArrow(check, "a long, b long").distinct(), f"{path}-links")


def near_copies(docs: DataFrame, percent: int = 85, shingle_words: int = 5, node_rows: int = NODE_ROWS) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` / 100 or more: doc_id, n_shingles, component_id, kept.

    Words are what ASCII white space separates, with A-Z in lower case. One
    row comes back for each row of ``docs``. A null text or one without words
    has no shingles and links with nothing. ``component_id`` is the smallest
    doc_id reachable over links; ``kept`` marks that document. Rows without
    an id link with nothing and are kept. Nodes of more than ``node_rows``
    documents branch on; those still larger at the deepest level are compared whole.
    """
    root = new_scratch(docs.sparkSession, "near-copies")
    least, trees = least_estimate(percent / 100), trees_for(percent / 100)
    sketches = materialize(_sketches(docs, shingle_words), f"{root}/sketches")
    whole = sketches.where("doc_id is not null and n_shingles > 0")
    alone = F.min(F.struct("doc_id", "tokens", "sketch")).alias("one")
    kinds = whole.groupBy("set_key").agg(alone).select("set_key", F.col("one.doc_id").alias("id"), "one.tokens", "one.sketch")
    kinds = materialize(kinds, f"{root}/kinds")

    def chain(_, ids, groups, sketches):
        pairs = strongest_chain(_matrix(sketches), least)
        return [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in pairs]

    def candidates(node, ids, groups, sketches):
        met = np.flatnonzero(with_partner(_matrix(sketches), groups, least)).tolist()
        return [(node, ids[i], int(groups[i])) for i in met]

    def exact(_, ids, groups, sketches, shingles):
        sets = [np.frombuffer(s, np.uint64) for s in shingles]
        return [(ids[i], ids[j]) for i, j in links_between_groups(sets, _matrix(sketches), groups, least, percent)]

    nodes = materialize(_shared(_children(kinds, 0, trees)), f"{root}/nodes-0")
    links = components = None
    compared = []
    for level in range(LEVELS):
        last = level == LEVELS - 1
        small = nodes if last else nodes.where(F.col("size") <= node_rows)
        compared.append(small)
        chains = _in_nodes(small.join(kinds, "id").withColumn("component", F.col("id")), ["sketch"], chain, "a long, b long")
        heads = nodes.where((F.col("size") > node_rows) & (F.col("id") != F.col("head"))).select(F.col("head").alias("a"), F.col("id").alias("b"))
        pairs = materialize(chains.unionAll(heads).distinct(), f"{root}/pairs-{level}")
        found = _confirmed(pairs, docs, shingle_words, percent, f"{root}/level-{level}")
        links = found if links is None else links.unionAll(found)
        components = materialize(connected_components(links), f"{root}/components-{level}")
        if last:
            break
        large = _divided(nodes.where(F.col("size") > node_rows), components)
        if large.isEmpty():
            break
        nodes = materialize(_shared(_children(large.join(kinds, "id"), level + 1, trees)), f"{root}/nodes-{level + 1}")

    nodes = reduce(DataFrame.unionAll, [_divided(small.where("size > 2"), components) for small in compared])
    apart = _in_nodes(nodes.join(kinds, "id"), ["sketch"], candidates, "node long, id long, component long")
    apart = materialize(apart, f"{root}/apart")
    full = _full_sets(apart.select("id"), docs, shingle_words, f"{root}/apart-sets")
    apart = apart.join(kinds.select("id", "sketch"), "id").join(full.dropDuplicates(["id"]), "id")
    links = links.unionAll(materialize(_in_nodes(apart, ["sketch", "shingles"], exact, "a long, b long"), f"{root}/rest"))
    components = connected_components(links)

    classes = kinds.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def _divided(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of nodes whose documents are not all in one component yet, with each document's component."""
    grouped = nodes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_nodes = grouped.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return grouped.join(open_nodes.select("node"), "node")


def keep_one_of_each(docs: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """The documents without those that only repeat a kept one; all columns unchanged."""
    spare = near_copies(docs, percent, shingle_words).where("not kept").select(F.col("doc_id").alias("_spare"))
    return docs.join(spare, docs["doc_id"] == spare["_spare"], "left_anti")

"""Token ids in shards compressed by Re-Pair, with random access to any document.

A shard holds consecutive documents. Re-Pair repeatedly replaces the shard's
most frequent neighbouring id pairs by new symbols. The shard keeps the
rules, how many ids each symbol stands for, the remaining symbols and the
documents' lengths, so a reader expands only the symbols that a document covers.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.word_ids import encoded_batches, word_ids

SHARD_TOKENS = 1 << 18
PAIRS_A_ROUND, LEAST_USES = 1024, 8
SLOTS = 1 << 16

SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " alphabet int, rules binary, lengths binary, width int, symbols binary"
)


def compress(ids: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols). Rule r makes symbol ``alphabet + r`` out of two earlier symbols.

    A round replaces the most frequent pairs together, left to right without
    overlaps, and the next round counts afresh. Rounds stop when no pair is
    frequent enough to pay for its rule.
    """
    symbols, rules = ids.astype(np.int64), np.empty((0, 2), np.int64)
    while True:
        left, right = symbols[:-1], symbols[1:]
        slot = (left * 40503 + right * 2654435761 >> 5) & (SLOTS - 1)
        load = np.bincount(slot, minlength=SLOTS)
        least = max(LEAST_USES, int(np.partition(load, -PAIRS_A_ROUND)[-PAIRS_A_ROUND]))
        at = np.flatnonzero(load[slot] >= least)  # pairs in a rarer slot can't be frequent
        pairs, which, uses = np.unique(left[at] << 32 | right[at], return_inverse=True, return_counts=True)
        chosen = np.flatnonzero(uses >= least)
        if not len(chosen):
            break
        symbol = np.full(len(pairs), -1)
        symbol[chosen] = alphabet + len(rules) + np.arange(len(chosen))
        made = symbol[which]
        at, made = at[made >= 0], made[made >= 0]
        # In a run of overlapping pairs every second one is replaced, from its left end.
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        offset = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
        at, made = at[offset % 2 == 0], made[offset % 2 == 0]
        symbols[at] = made
        symbols = np.delete(symbols, at + 1)
        rules = np.concatenate([rules, np.stack([pairs[chosen] >> 32, pairs[chosen] & 0xFFFFFFFF], 1)])
    return rules, symbols


def expansion_lengths(rules: np.ndarray, alphabet: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(alphabet + len(rules), np.int64)
    for r, (left, right) in enumerate(rules.tolist()):
        lengths[alphabet + r] = lengths[left] + lengths[right]
    return lengths[alphabet:]


def expand(symbols: np.ndarray, rules: np.ndarray, alphabet: int) -> np.ndarray:
    """Replace rule symbols by their pairs until only ids are left."""
    while len(at := np.flatnonzero(symbols >= alphabet)):
        copies = np.ones(len(symbols), np.int64)
        copies[at] = 2
        place = np.cumsum(copies) - copies
        pair = rules[symbols[at] - alphabet]
        symbols = np.repeat(symbols, copies)
        symbols[place[at]], symbols[place[at] + 1] = pair[:, 0], pair[:, 1]
    return symbols


def read_range(shard: dict, first: int, last: int) -> np.ndarray:
    """Ids ``first`` up to ``last`` of a shard, expanding only the symbols that cover them."""
    alphabet = shard["alphabet"]
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2).astype(np.int64)
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}").astype(np.int64)
    lengths = np.concatenate([np.ones(alphabet, np.int64), np.frombuffer(shard["lengths"], "<u4")])
    ends = np.cumsum(lengths[symbols])
    a, b = np.searchsorted(ends, [first, last - 1], "right")
    skipped = ends[a] - lengths[symbols[a]] if len(ends) else 0
    return expand(symbols[a : b + 1], rules, alphabet)[first - skipped : last - skipped].astype("<u4")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` and write their ids as shards in ascending ``doc_id`` order.

    Null text is empty and leaves just the end id. Rows with equal ids, or
    null ids (which come first), are all kept and lie in order of a hash of
    their text, so such rows spread over tasks too.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches):
        encoder = word_ids(tokenizer, blank_leads=False)
        alphabet = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part, part_start, size, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for doc_id, own in encoded_batches(batches, encoder, end):
            doc_ids.append(doc_id)
            ids.append(own)
            size += len(own) // 4
            if size >= SHARD_TOKENS:
                yield _shard(part, part_start, doc_ids, ids, alphabet)
                part_start, size, doc_ids, ids = part_start + size, 0, [], []
        if doc_ids:
            yield _shard(part, part_start, doc_ids, ids, alphabet)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    key = ("doc_id", F.xxhash64("text"))
    rows.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def _shard(part: int, part_start: int, doc_ids: list, ids: list[bytes], alphabet: int) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    rules, symbols = compress(tokens, alphabet)
    width = 2 if alphabet + len(rules) <= 1 << 16 else 4
    row = {
        "part": part, "part_start": part_start, "n_tokens": len(tokens),
        "doc_ids": doc_ids, "doc_tokens": [len(i) // 4 for i in ids], "alphabet": alphabet,
        "rules": rules.astype("<u4").tobytes(), "lengths": expansion_lengths(rules, alphabet).astype("<u4").tobytes(),
        "width": width, "symbols": symbols.astype(f"<u{width}").tobytes(),
    }
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def read_store(spark, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. Only one total per
    written partition passes through the driver to give each its first position.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = sorted(map(tuple, shards.groupBy("part").agg(F.sum("n_tokens")).collect()))
    starts, before = [], 0
    for part, n in totals:
        starts.append((part, before))
        before += n
    placed = shards.join(F.broadcast(spark.createDataFrame(starts, "part int, base long")), "part")

    def documents(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                ids = read_range(shard, 0, shard["n_tokens"]).tobytes()
                n = np.array(shard["doc_tokens"], np.int64)
                ends = np.cumsum(n)
                sums = [zlib.crc32(ids[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                start = shard["base"] + shard["part_start"] + ends - n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(start), pa.array(n), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Packing by binary decomposition: no padding and no sequence with two documents.

A document's token ids are cut into as many pieces of the full length as fit
and then into one piece for every set bit of the rest. Every piece is a
sequence of its own, its length is a power of two, and training takes each
batch from one bucket of equal lengths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.word_ids import encoded_batches, word_ids

SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
ROWS_AT_ONCE = 20_000


def binary_lengths(total: int, longest: int) -> list[int]:
    """Full pieces first, then the powers of two that make up the rest, largest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, longest: int = 1024) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit ids; each document ends with
    ``end_id``, so a null or empty text is one sequence of one id. ``longest``
    must be a power of two. A piece fills its sequence, so ``offset`` is 0.
    Other columns of ``docs`` are not read; rows with equal ids stay separate.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encoder = word_ids(tokenizer, blank_leads=True)
        rows: list[tuple] = []
        for doc_id, ids in encoded_batches(batches, encoder, end):
            total, start = len(ids) // 4, 0
            for length in binary_lengths(total, longest):
                rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                start += length
            if len(rows) >= ROWS_AT_ONCE:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, SCHEMA)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with one folder for each length, ready to draw equal-length batches from."""
    sequences.write.partitionBy("length").parquet(path)

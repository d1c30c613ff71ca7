"""BPE encoding of whole texts, with long texts encoded in parts and put together like a tree.

A long text is cut into equal parts wherever the cuts fall, and tasks encode
the parts side by side. Ids near a cut may be wrong, as the tokenizer didn't see
what lies beyond it. So neighbouring parts are joined in pairs, then the
results, and so on; at each join a window of text around the cut is encoded
again and grows until it reaches, on either side, a place where both
encodings surely start afresh. From there on the ids of both sides agree.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailgraph.llm.word_ids import WordIds, word_ids

PART_CHARS, WINDOW_CHARS = 1 << 14, 32
# The tokenizer always starts a new word in front of white space or a digit, whatever comes before.
FRESH = re.compile(r"[ \t\n\r0-9]")
SCHEMA = "doc_id long, ids array<int>"


def join_parts(text: str, cut: int, left: np.ndarray, right: np.ndarray, encoder: WordIds, window: int = WINDOW_CHARS) -> np.ndarray:
    """The ids of ``text`` from the ids of ``text[:cut]`` and of ``text[cut:]``."""
    before = after = None
    while before is None or after is None:
        low, high = max(0, cut - window), min(len(text), cut + window)
        if before is None:
            starts = [m.start() for m in FRESH.finditer(text, low, cut)]
            before = starts[-1] if starts else 0 if low == 0 else None
        if after is None:
            start = FRESH.search(text, cut, high)
            after = start.start() if start else len(text) if high == len(text) else None
        window *= 2
    own, other = _ids(encoder, text[before:cut]), _ids(encoder, text[cut:after])
    return np.concatenate([left[: len(left) - len(own)], _ids(encoder, text[before:after]), right[len(other) :]])


def join_tree(parts: list[str], ids: list[np.ndarray], encoder: WordIds) -> np.ndarray:
    """Join neighbouring parts in pairs until one is left."""
    while len(parts) > 1:
        pairs = range(0, len(parts) - 1, 2)
        joined = [join_parts(parts[i] + parts[i + 1], len(parts[i]), ids[i], ids[i + 1], encoder) for i in pairs]
        texts = [parts[i] + parts[i + 1] for i in pairs]
        odd = len(parts) % 2
        parts, ids = texts + parts[len(parts) - odd :], joined + ids[len(ids) - odd :]
    return ids[0]


def _ids(encoder: WordIds, text: str) -> np.ndarray:
    return np.frombuffer(encoder.encode(text), "<i4")


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


@lru_cache(maxsize=1)
def _tokens(tokenizer: str) -> pa.Array:
    own = Tokenizer.from_file(tokenizer)
    return pa.array([own.id_to_token(i) for i in range(own.get_vocab_size())], pa.string())


def _texts(ids: pa.ListArray, tokenizer: str) -> pa.Array:
    """The tokens of each list joined by blanks; null stays null."""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), _tokens(tokenizer).take(ids.flatten()))
    return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), None)


def encode(docs: DataFrame, tokenizer: str, part_chars: int = PART_CHARS, decoded: bool = False) -> DataFrame:
    """One row per document: doc_id and ids, as the tokenizers library encodes the whole text without special tokens.

    ``tokenizer`` is a file whose model drops white space. Null text is empty
    and has no ids. Repeated rows and null ids stay separate rows; other columns
    are not read. Texts above ``part_chars`` characters are encoded in parts by
    several tasks and joined by one task for each text. With ``decoded``, the tasks
    that have the ids also turn them back into ``text``, as ``decode`` does.
    """
    names = ["doc_id", "ids", "text"] if decoded else ["doc_id", "ids"]
    result = f"{SCHEMA}, text string" if decoded else SCHEMA

    def columns(doc_ids: pa.Array, ids: list[np.ndarray]) -> list[pa.Array]:
        lists = _id_lists(ids)
        return [doc_ids, lists, _texts(lists, tokenizer)] if decoded else [doc_ids, lists]

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > part_chars

    def whole(batches):
        encoder = word_ids(tokenizer, blank_leads=False)
        for batch in batches:
            ids = [_ids(encoder, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(columns(batch.column("doc_id"), ids), names)

    def cut(batches):
        for batch in batches:
            for doc_id, text, row in zip(*(batch.column(c) for c in ("doc_id", "text", "row"))):
                text = text.as_py()
                parts = [text[a : a + part_chars] for a in range(0, len(text), part_chars)]
                n = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(row, n), pa.repeat(doc_id, n), pa.array(range(n), pa.int32()), pa.array(parts)], ["row", "doc_id", "place", "part"]
                )

    def encode_parts(batches):
        encoder = word_ids(tokenizer, blank_leads=False)
        for batch in batches:
            ids = [_ids(encoder, t.as_py()) for t in batch.column("part")]
            yield pa.RecordBatch.from_arrays([*batch.columns, _id_lists(ids)], [*batch.schema.names, "ids"])

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ids = [np.array(i.values, np.int32) for i in table["ids"]]
        ids = join_tree(table["part"].to_pylist(), ids, word_ids(tokenizer, blank_leads=False))
        return pa.table(columns(table["doc_id"].slice(0, 1).combine_chunks(), [ids]), names)

    schema = "row long, doc_id long, place int, part string"
    parts = rows.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, schema)
    parts = parts.repartition("row", "place").mapInArrow(encode_parts, f"{schema}, ids array<int>")
    return rows.where(~long).mapInArrow(whole, result).unionAll(parts.groupBy("row").applyInArrow(joined, result))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``text``: the tokens joined by blanks, special tokens included.

    That is how the library decodes with a file that names no decoder. Null ids
    give a null text, no ids an empty one; an id outside the vocabulary is an error.
    """

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(batch.column("ids"), tokenizer)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"{SCHEMA}, text string")

"""Draw documents that look like a target collection, by importance weights over hashed word runs.

Texts are not handled one by one. A whole batch is joined into one string with
a line end between documents, one pattern pass finds all its words, and a
search among the documents' end positions tells which document each word is
in. Runs of words that reach over a document's end are masked out before they
are counted.
"""

from __future__ import annotations

import math
import re
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.operators.ranking import global_rank
from mailgraph.session import materialize, new_scratch

# Digits, letters and everything beyond ASCII, in lower-cased UTF-8. The separator between texts is in no word.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
SEPARATOR = b"\n"
STRETCH_BYTES = 1 << 20


def word_runs(texts: list[bytes | None], longest: int, buckets: int, stretch: int = STRETCH_BYTES):
    """Yield (document, bucket, is a single word) arrays over all runs of 1 to ``longest`` words within each text.

    A run's bucket is the crc32 of its words joined by blanks, modulo ``buckets``.
    The joined texts are handled in stretches that end behind a word; the last words
    of a stretch are carried into the next, so that no run is missed.
    """
    joined = SEPARATOR.join(t or b"" for t in texts).lower()  # bytes.lower changes A-Z only
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    at, words, places = 0, [], np.empty(0, np.int64)
    while at < len(joined):
        gap = GAP.search(joined, at + stretch)
        stop = gap.start() if gap else len(joined)
        found = list(WORD.finditer(joined, at, stop))
        at, carried = stop, len(words)
        words += map(re.Match.group, found)
        places = np.concatenate([places, np.fromiter(map(re.Match.start, found), np.int64, len(found))])
        document = np.searchsorted(ends, places, "right")
        codes: list[int] = []
        for size in range(1, longest + 1):
            # codes[i] belongs to the run of this size that ends in word i + size - 1.
            begun = map(zlib.crc32, repeat(b" "), codes[:-1]) if size > 1 else repeat(0)
            codes = list(map(zlib.crc32, words[size - 1 :], begun))
            new = max(0, carried - size + 1)  # earlier ones were yielded with the last stretch
            own, first = document[size - 1 :][new:], document[: len(codes)][new:]
            inside = own == first
            hashed = np.array(codes[new:], np.int64)[inside]
            yield own[inside], hashed % buckets, size == 1
        kept = max(0, len(words) - longest + 1)
        words, places = words[kept:], places[kept:]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; one number per bucket reaches the driver."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hashed, _ in word_runs(batch.column(0).to_pylist(), longest, buckets):
                counts += np.bincount(hashed, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = _as_bytes(texts).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def _as_bytes(rows: DataFrame, *others: str) -> DataFrame:
    return rows.select(F.col("text").cast("string").cast("binary").alias("text"), *others)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_source / ((source + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain of a text's word runs, rounded down) of every row."""
    buckets = len(gains)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            words, features, total = (np.zeros(n, np.int64) for _ in range(3))
            for document, hashed, single in word_runs(batch.column("text").to_pylist(), longest, buckets):
                seen = np.bincount(document, minlength=n)
                features += seen
                words += seen * single
                total += np.bincount(document, gains[hashed], minlength=n).astype(np.int64)
            weight = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"]
            )

    return _as_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long"
    )


def gumbel(key: Column) -> Column:
    """1000 times a Gumbel number that depends on ``key`` alone, rounded down."""
    part = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0))).cast("long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Every row of ``docs`` as doc_id, n_features, weight, score, rank; the drawn ones have a rank from 1 on.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn without replacement with chances in proportion to exp(weight / 1000):
    a Gumbel number is added to each weight and the highest sums win, ties to the
    smaller doc_id. Reads ``doc_id`` and ``text`` (only ``text`` of ``target``). Null
    texts have no words and weigh 0. Repeated rows are all weighed and drawn on
    their own, each with its own rank; a null id counts as the text "null".
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    weighed = weigh(docs, gains, longest).withColumns(
        {"score": F.col("weight") + gumbel(key), "eligible": F.col("n_words") >= least_words, "row": F.monotonically_increasing_id()}
    )
    weighed = materialize(weighed, new_scratch(docs.sparkSession, "resampling"))
    drawn = weighed.where("eligible").count() * percent // 100
    ranked = global_rank(weighed, [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("row")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))

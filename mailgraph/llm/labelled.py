"""A bounded, repeatable sample of labelled documents and one-task training on it."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % HOLD_OUT_FOLDS == 0


def train_on_sample(
    docs: DataFrame, labels: DataFrame, target: str, per_class: int, train: Callable[[list[str], list[int]], object]
) -> object:
    """Call ``train(texts, labels)`` in one task on at most ``per_class`` documents of each label.

    The sample is the labelled, not held-out documents that come first in
    hash order of ``doc_id``, so it is the same in every run and its size has a
    fixed bound however large the corpus is. Rows with a null label or id are
    not sampled; a null text counts as empty. The fitted object is returned to
    the driver, so it must be of bounded size.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(target).cast("int").alias("y")).where(
        F.col("id").isNotNull() & ~held_out(F.col("id"))
    )
    picked = reduce(
        DataFrame.unionAll,
        [known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(per_class) for y in (0, 1)],
    )
    sample = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked), "id"
    )

    def fit(frames):
        parts = [f for f in frames if len(f)]
        rows = pd.concat(parts).sort_values(["id", "y"]) if parts else pd.DataFrame({"text": [], "y": []})
        yield pd.DataFrame({"model": [pickle.dumps(train(list(rows.text), [int(y) for y in rows.y]))]})

    # One task has to see at least an empty frame, so an unlabelled corpus still gets a model.
    fitted = sample.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else train([], [])

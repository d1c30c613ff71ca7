"""From raw documents to training sequences: quality, toxicity, near-copies, packing.

Each stage reads all documents that the stage before it kept and writes its
own result as a table, so a failed run can be looked into and no stage is
computed twice. Labels for the two classifiers come from the table folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailgraph.llm.near_copies import keep_one_of_each
from mailgraph.llm.packing import pack
from mailgraph.llm.quality import keep_good
from mailgraph.llm.toxicity import drop_toxic
from mailgraph.session import materialize, new_scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.3)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 of 100 five-word shingles."""
    return keep_one_of_each(docs, percent=80, shingle_words=5)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 1,024 ids, none of which crosses documents."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0, longest=1024)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near_copies", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder; every result is written before the next stage reads it."""
    root = new_scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs

"""The corpus queries over a folder of tables: each is a function (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.llm import centroids, language_model, license_scan, near_copies, packing, quality, resampling, token_store, top_k, toxicity
from mailgraph.llm import transducer, tree_bpe, vector_links
from mailgraph.llm.labelled import held_out
from mailgraph.session import new_scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as compressed shards, read them back and return position, length and checksum."""
    path = new_scratch(spark, "token-store")
    token_store.write_store(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_store.read_store(spark, path)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks documents whose labels were not learnt from."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels"))
    return _scored(docs, toxicity.toxicity_score(F.col("text"), model), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; ``held_out`` marks documents whose labels were not learnt from."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality(docs, _table(spark, folder, "labels"))
    return _scored(docs, quality.quality_score(F.col("text"), model), 0.3)


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.93 or more and keep one of each linked group."""
    return vector_links.vector_links(_table(spark, folder, "embeddings"), cosine=0.93)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 of 100 five-word shingles and keep one of each group."""
    return near_copies.near_copies(_table(spark, folder, "documents"), percent=85, shingle_words=5)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again and return digests of ids and text."""
    return transducer.round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens without padding; one row per piece."""
    docs = _table(spark, folder, "documents")
    pieces = packing.pack(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, longest=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner-product matches of every fiftieth embedding among all others."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence notices in every document's whole text."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every embedding to one of 40 centroids, moved five times."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"), clusters=40, rounds=5, dims=64, scale=256)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by how much its words look like the benchmark's and draw a quarter of the longer ones."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=25)


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with word-end BPE, decode the ids again and return digests of both."""
    texts = tree_bpe.encode(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), decoded=True)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )

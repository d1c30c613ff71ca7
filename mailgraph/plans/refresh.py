"""Merge a late batch of stored messages into a month-partitioned message store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailgraph.session import child_names, path_exists, remove_own_folder


def merge_batch(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Replace store rows by path with the batch's rows (adding new paths) and return the store read back.

    Only months that the batch has rows for, or takes a row away from, are
    rewritten. Their new content is staged beside the store before anything is
    replaced. A merge that stopped while replacing months is finished from its
    staged rows when the next one starts, so a restart gives the same store and
    merging twice changes nothing.
    """
    schema = batch.schema
    staged = f"{store.rstrip('/')}_staging"
    for name in child_names(spark, staged):
        if path_exists(spark, f"{staged}/{name}/rows/_SUCCESS") and not path_exists(spark, f"{staged}/{name}/applied"):
            _apply(spark, f"{staged}/{name}", store, schema)
    reader = spark.read.schema(schema)  # a first load that stopped leaves a folder without rows
    current = reader.parquet(store) if path_exists(spark, store) else spark.createDataFrame([], schema)
    own = f"{staged}/{uuid.uuid4().hex}"
    paths = batch.select("path").distinct()
    months = batch.select("month").unionAll(current.join(paths, "path", "left_semi").select("month")).distinct()
    kept = current.join(F.broadcast(months), "month", "left_semi").join(paths, "path", "left_anti")
    merged = kept.unionByName(batch.select(*current.columns)).distinct()
    # Whole rows are read and compared only once, to write them; months and paths alone tell the rest.
    filled = kept.select("month").unionAll(batch.select("month")).distinct()
    months.join(filled, "month", "left_anti").write.parquet(f"{own}/emptied")
    merged.write.partitionBy("month").parquet(f"{own}/rows")
    _apply(spark, own, store, schema)
    remove_own_folder(spark, own)
    return reader.parquet(store)


def _apply(spark: SparkSession, staged: str, store: str, schema: StructType) -> None:
    """Put the staged months in place of the store's and mark the staged rows as applied."""
    rows = spark.read.schema(schema).parquet(f"{staged}/rows")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store)
    for row in spark.read.parquet(f"{staged}/emptied").collect():
        rows.drop("month").limit(0).write.mode("overwrite").parquet(f"{store}/month={row['month']}")
    spark.range(0).write.mode("overwrite").parquet(f"{staged}/applied")
